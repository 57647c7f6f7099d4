"""Wrappers for pretrained tokenizers, broadcast to executors for batch encoding or encoding with offsets."""

from __future__ import annotations

import os
from array import array
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchframe.llm.words import Words, lists, counts_to_offsets

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# Size limit of the word-to-token-ids cache in each Python worker.
WORD_MEMORY_BYTES = 64 * 1024 * 1024
_WORDS_PER_CALL = 100

# Pair each kind of whitespace with each kind of word to detect tokenization that depends on whitespace.
_PROBE_WORDS = ("It", "'s", "new", "york", "12", "3", "-", "!", "\u0301é", "語")
_PROBE = "".join(word + space for word in _PROBE_WORDS for space in " \t\n\v\f\r ")

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, folder: str | Path | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Tokens(NamedTuple):
    """Per-token ids, character offsets, and flags marking the first token of each pre-token.

    A pre-token, usually a word, is a span of text that the tokenizer encodes independently.
    """

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    opens: np.ndarray


class JsonEncoder:
    """A Hugging Face `.json` tokenizer, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._goes_by_words = self._ignores_white_space()

    def with_offsets(self, text: str) -> Tokens:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2).T
        )
        return Tokens(
            np.array(encoded.ids, np.int64),
            starts,
            ends,
            np.diff(encoded.word_ids, prepend=-1) != 0,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. If the tokenizer ignores whitespace, each distinct word is encoded once."""
        if not self._goes_by_words:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], self._known_ids.type
            )
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        ids_per_word = self._word_ids(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return lists(
            ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ignores_white_space(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self._tokenizer.pre_tokenizer is None or any(
            token.split() != [token] for token in added_tokens
        ):
            return False
        return (
            self._ids(_PROBE)
            == self._encode_words(pa.array(_PROBE.split())).flatten().to_pylist()
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words through the cache. The first words seen, mostly common ones, are never evicted."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        positions = np.full(len(words), -1)
        positions[input_indices[cache_hits]] = cache_hits

        uncached_words = words.filter(positions < 0)
        positions[positions < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        if (
            ids.nbytes + self._known_words.nbytes + uncached_words.nbytes
            <= WORD_MEMORY_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(positions)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in short lines, where the library is fastest, then map tokens back to words by offset."""
        batch_starts = np.arange(0, len(words), _WORDS_PER_CALL)
        ids = array("I")
        token_starts = array("q")
        tokens_per_line = array("q")
        for line in pc.binary_join(
            lists(np.append(batch_starts, len(words)), words), " "
        ).to_pylist():
            encoded = self._tokenizer.encode(line, add_special_tokens=False)
            ids.fromlist(encoded.ids)
            token_starts.fromlist([start for start, _ in encoded.offsets])
            tokens_per_line.append(len(encoded))
        word_starts = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return lists(
            np.searchsorted(
                np.repeat(word_starts[batch_starts], tokens_per_line) + token_starts,
                word_starts,
            ),
            np.asarray(ids),
        )


class PieceEncoder:
    """A SentencePiece `.model` tokenizer, without BOS or EOS tokens."""

    def __init__(self, definition: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=definition)

    def with_offsets(self, text: str) -> Tokens:
        encoded = self._processor.encode(text, out_type="offset_mapping")
        starts, ends = (
            np.fromiter(chain.from_iterable(encoded["offsets"]), np.int64)
            .reshape(-1, 2)
            .T
        )
        pieces = encoded["pieces"]
        is_word_start = [
            piece[0] == _WORD_START != previous[-1]
            for previous, piece in zip([" ", *pieces], pieces)
        ]
        return Tokens(
            np.array(encoded["ids"], np.int64),
            starts,
            ends,
            np.array(is_word_start, bool),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._processor.encode(text) for text in texts.to_pylist()],
            pa.list_(pa.uint32()),
        )


_ENCODERS = {".json": JsonEncoder, ".model": PieceEncoder}


class BroadcastTokenizer:
    """A tokenizer file, broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, file: str | Path) -> None:
        file = Path(file)
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer.")
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large for a tokenizer.")
        self._kind = _ENCODERS[file.suffix]
        self._shared = spark.sparkContext.broadcast({"definition": file.read_bytes()})

    def encoder(self) -> JsonEncoder | PieceEncoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across its tasks in a stage."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = self._kind(cache["definition"])
        return cache["encoder"]
