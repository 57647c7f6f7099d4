"""Operators that prepare text corpora for training language models.

A documents table has an integer `doc_id` column and a `text` column. Operators read only the columns
they document, so extra columns are allowed. Unless stated otherwise, null text is treated as empty,
each row is a separate document even if its id is null or duplicated, and empty input gives empty output.
"""
