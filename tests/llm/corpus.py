"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": ["ka", "ri", "tu", "mo", "ne", "sa", "lo", "vi", "pe", "du"],
    "south": ["zhé", "qua", "xob", "wy", "ghü", "jaf", "cey", "bux", "fiç", "hoz"],
    "east": ["да", "ни", "ко", "ту", "ре", "ва", "жи", "мо", "шу", "бе"],
}

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "whole",
    "owner",
    "shingles",
    "digest",
    "node",
    "segment",
    "size",
    "copies",
    "score",
    "spans",
    "content",
    "n_tokens",
    "start",
    "features",
    "signals",
    "weight",
    "token",
    "vector",
    "rank",
    "occurrence",
    "odd.name",
)


def generate_words(seed: object, num_words: int, language: str = "north") -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]


def text(seed: object, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(seed, num_words, language))


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, unbroken and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "x" * 5_000),
        (9005, text("long", 30_000)),
        (
            9006,
            "no\u00a0break\u2003space\x1cfile\x85next \x00 İstanbul ΟΔΟΣ e\u0301 😀 <|endoftext|> it's",
        ),
        (None, text("no id", 60)),
        (None, None),
        (9007, text("twice", 60)),
        (9007, text("twice", 60)),
        (9008, text("one", 60)),
        (9008, text("other", 60)),
        (-(2**63), "smallest"),
        (2**63 - 1, "largest id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame with extra conflicting columns. Trailing fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))
