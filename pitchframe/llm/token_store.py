"""Sharded storage of a corpus as one stream of token ids, with random access to any token.

    <folder>/shards/<name>.dac    consecutive documents, in the format of `addressable`
    <folder>/manifest/            each shard's name, `start` in the stream, `n_docs` and `n_tokens`

Every task attempt writes to unique file names. The manifest is committed last and lists only the files from
successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.addressable import ShardReader, write_shard
from pitchframe.llm.encoders import BroadcastTokenizer
from pitchframe.llm.steps import DOC_ID, SLICE_BYTES, TEXT, save_step, slice_by_bytes
from pitchframe.operators.ordering import with_preceding_sum, with_segments
from pitchframe.session import get_shuffle_partitions
from pitchframe.sources.files import Location, exists, resolve_location
from pitchframe.sources.parquet import save_new

# A shard is closed once it has this many tokens. Documents are never split.
SHARD_TOKENS = 4_000_000


@dataclass(frozen=True)
class TokenStore:
    """Token shards and their manifest, stored in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer_path: str | Path, end_id: int
    ) -> TokenStore:
        """Encode each text in full, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

        A null text is stored as just `end_id`. Rows with a null id come last, and rows with the same id are
        ordered deterministically by text hash. Empty input produces a store without shards.
        """
        spark = docs.sparkSession
        if not 0 <= end_id < 2**32:
            raise ValueError("An id is an unsigned 32-bit number.")
        if exists(spark, f"{folder}/manifest"):
            raise FileExistsError(f"{folder} already holds token ids.")
        tokenizer = BroadcastTokenizer(spark, tokenizer_path)
        shard_location = cls(spark, folder)._shards()
        shard_tokens = SHARD_TOKENS

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, documents in enumerate(
                _encode_shards(batches, tokenizer, shard_tokens)
            ):
                yield _save_shard(documents, end_id, shard_location, shard_index)

        # Only duplicate rows tie on id and text hash; the source partition id spreads them across partitions.
        sort_keys = F.col("doc_id").asc_nulls_last(), "tie", "origin"
        texts = docs.selectExpr(
            DOC_ID,
            f"{TEXT} AS text",
            f"xxhash64({TEXT}) AS tie",
            "spark_partition_id() AS origin",
        )
        sorted_texts = texts.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shard_stats = save_step(
            sorted_texts.mapInArrow(
                write_partition, "name string, n_docs bigint, n_tokens bigint"
            ),
            "shards",
        )
        manifest = with_preceding_sum(
            with_segments(shard_stats, [], ["name"]), [], ["name"], "n_tokens", "start"
        )
        save_new(manifest.drop("segment").hint("rebalance"), f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) from the shards."""
        shard_location = self._shards()

        def read_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = shard_location.open()
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{folder}/{entry['name']}") as file:
                    shard = ShardReader(file)
                    (doc_ids, offsets), ids = shard.documents(), shard.tokens(
                        0, len(shard)
                    )
                buffers = [
                    None,
                    pa.py_buffer(offsets * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_ids), buffers
                ).cast(pa.binary())
                starts = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "ids": packed_ids,
                    }
                )

        entries = (
            self.manifest()
            .select("name", "start")
            .repartition(get_shuffle_partitions(self.spark))
        )
        return entries.mapInArrow(
            read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct stream `position`. Null and out-of-range positions are dropped."""
        shard_location = self._shards()

        def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = shard_location.open()
            for batch in batches:
                ids = []
                for name, rows in groupby(batch.to_pylist(), lambda row: row["name"]):
                    with fs.open_input_file(f"{folder}/{name}") as file:
                        shard = ShardReader(file)
                        ids += [
                            int(shard.tokens(row["place"], row["place"] + 1)[0])
                            for row in rows
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token_id": pa.array(ids, pa.int64()),
                    }
                )

        bins_expr = f"sequence(start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS})"
        binned_positions = positions.selectExpr(
            "BIGINT(position) AS position", f"position div {SHARD_TOKENS} AS bin"
        ).distinct()
        shard_positions = (
            binned_positions.join(
                self.manifest().selectExpr("*", f"explode({bins_expr}) AS bin"), "bin"
            )
            .filter("position >= start AND position < start + n_tokens")
            .selectExpr("position", "name", "position - start AS place")
        )
        return shard_positions.sortWithinPartitions("position").mapInArrow(
            read_tokens, "position bigint, token_id bigint"
        )

    def _shards(self) -> Location:
        return resolve_location(self.spark, f"{self.folder}/shards")


def _encode_shards(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, shard_tokens: int
) -> Iterator[pa.Table]:
    """Encode a partition's documents and yield one table of `doc_id` and `ids` per shard."""
    pending_batches, n_tokens = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], min(2 * SLICE_BYTES, 2 * shard_tokens)
        ):
            ids = tokenizer.encoder().encode(batch["text"][row_slice])
            pending_batches.append(
                pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})
            )
            n_tokens += len(ids) + len(ids.values)
            if n_tokens >= shard_tokens:
                yield pa.Table.from_batches(pending_batches)
                pending_batches, n_tokens = [], 0
    if n_tokens:
        yield pa.Table.from_batches(pending_batches)


def _save_shard(
    documents: pa.Table, end_id: int, shard_location: Location, shard_index: int
) -> pa.RecordBatch:
    """Write one shard under a name that sorts in stream order, and return its metadata for the manifest."""
    ids = documents["ids"].combine_chunks()
    lengths = ids.value_lengths().to_numpy().astype(np.int64)
    stream = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)

    name = f"{TaskContext.get().partitionId():09d}-{shard_index:06d}-{uuid4().hex}.dac"
    fs, folder = shard_location.open()
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{name}") as file:
        write_shard(
            file, documents["doc_id"].combine_chunks(), np.cumsum(lengths + 1), stream
        )
    return pa.record_batch(
        {"name": [name], "n_docs": [len(lengths)], "n_tokens": [len(stream)]}
    )
