from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchframe.llm import encoders, token_store
from pitchframe.llm.addressable import ShardReader, write_shard
from pitchframe.llm.encoders import JsonEncoder, resolve_tokenizer_path
from pitchframe.llm.token_counts import count_tokens
from pitchframe.llm.token_store import TokenStore
from tests.llm.corpus import documents, edge_case_rows, text

WORD_BPE = "word_bpe_49k.json"
SPACES = [" ", " ", "  ", "\n", "\t\r", "\u00a0"]
TEXT_FRAGMENTS = [
    *SPACES,
    "word",
    "Ab",
    "'s",
    "'",
    "12",
    "...",
    "e\u0301",
    "\u0301",
    "語",
    "😀",
    "İ",
]
SPECIAL_TOKEN_FRAGMENTS = ["<|endoftext|>", "<|startoftext|>", "<|endof", "</s>"]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda content: tokenizer.encode(content, add_special_tokens=False).ids


def random_text(seed, length):
    return "".join(
        Random(seed).choices(TEXT_FRAGMENTS + SPECIAL_TOKEN_FRAGMENTS, k=length)
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    adversarial_texts = [
        f"{text(1, 90)} {filler * 700} {text(2, 900)}"
        for filler in ("a", "ab", " ", "\n", "7", "=", "\u0301")
    ]
    rows = [
        *enumerate(
            [*adversarial_texts, *(random_text(seed, 40 * seed) for seed in range(40))]
        ),
        *edge_case_rows(),
    ]
    actual = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap=64,
    ).collect()
    expected = [
        (doc_id, len((content or "").encode()), len(library(name)(content or "")))
        for doc_id, content in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)

    chunk_stats = {row.doc_id: (row.n_chunks, row.overlap) for row in actual}
    assert chunk_stats[9005][0] > 500 and chunk_stats[9005][1] == 64
    assert chunk_stats[0][0] > 1 and chunk_stats[0][1] > 64
    assert chunk_stats[9004] == chunk_stats[9001] == (1, 0)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_BPE)).collect()
        == []
    )


@pytest.mark.parametrize("memory", [0, 3_000, 10**8])
def test_word_cache_does_not_change_token_ids(monkeypatch, memory):
    monkeypatch.setattr(encoders, "WORD_MEMORY_BYTES", memory)
    encoder = JsonEncoder(resolve_tokenizer_path(WORD_BPE).read_bytes())
    for batch in range(6):
        texts = [
            "",
            " ",
            *(random_text(batch * 7 + seed, 10 * batch) for seed in range(10)),
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library(WORD_BPE), texts)
        )


class CountingFile:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def size(self):
        return len(self.content)

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


def shard_bytes(ids):
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([7, None]), np.array([1, len(ids)]), ids)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("symbols", [1, 256, 257, 70_000])
def test_random_token_access_reads_few_bytes(symbols):
    rng = np.random.default_rng(symbols)
    ranks = rng.permutation(
        np.concatenate([np.arange(symbols), rng.zipf(1.3, 50_000) % symbols])
    )
    ids = (2**32 - 1 - 5 * ranks).astype(np.uint32)
    file = CountingFile(shard_bytes(ids))
    shard = ShardReader(file)
    assert np.array_equal(shard.tokens(0, len(shard)), ids)
    assert np.array_equal(shard.tokens(511, 1_537), ids[511:1_537])
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(len(ids), size=500).tolist(),
    ]:
        file.bytes_read = 0
        assert shard.tokens(position, position + 1) == [ids[position]]
        assert file.bytes_read <= 150


def test_rejects_truncated_shard():
    with pytest.raises(OSError, match="incomplete"):
        ShardReader(CountingFile(shard_bytes(np.arange(9, dtype=np.uint32))[:-1]))


def test_token_store_round_trips_in_doc_id_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 700)
    rows = [
        *(
            (doc_id, random_text(doc_id, doc_id))
            for doc_id in Random(4).sample(range(200), 120)
        ),
        *edge_case_rows(),
    ]
    store = TokenStore.write(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE),
        end_id=2,
    )
    # Simulate a partial shard left behind by a lost executor.
    Path(tmp_path, "shards", "000000000-000000-lost.dac").write_bytes(b"TOKDAC")

    stored = store.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    ]
    assert Counter(actual) == Counter(
        (doc_id, (*library(WORD_BPE)(content or ""), 2)) for doc_id, content in rows
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()

    stream = [token for _, ids in actual for token in ids]
    valid_positions = [0, len(stream) - 1, *Random(5).sample(range(len(stream)), 300)]
    positions_df = spark.createDataFrame(
        [(i,) for i in [*valid_positions, 0, -1, len(stream), None]], "position bigint"
    )
    assert sorted(store.tokens_at(positions_df).collect()) == [
        (i, stream[i]) for i in sorted({*valid_positions})
    ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2
    assert TokenStore.write(*args).documents().collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)
