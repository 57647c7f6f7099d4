"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the
last returns a DataFrame with the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.decontamination import drop_contaminated
from pitchframe.llm.jaccard import drop_near_duplicates
from pitchframe.llm.language import LanguageModel
from pitchframe.llm.mixing import mix_sources
from pitchframe.llm.queries import MIX_SETTINGS, read_table, store_and_verify
from pitchframe.llm.steps import save_step
from pitchframe.session import new_work_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below 0.5 for every trained language."""
    return LanguageModel.fit(docs).keep_identified(docs, min_score=0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and very short texts never match."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids."""
    return mix_sources(docs, MIX_SETTINGS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for all rows, including repeats. Return each row's location, length, checksum and `store` path."""
    output_dir = new_work_folder(spark, "token-ids")
    return store_and_verify(docs, output_dir).withColumn("store", F.lit(output_dir))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs
