"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across the boundary between a word and the whitespace after it. Texts are split
into pieces at those boundaries and each distinct piece is encoded once per task and cached, which gives the same ids
at a fraction of the cost. All other tokenizers receive the texts unsplit.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.arrays import (
    binary_array,
    chunk_by_weight,
    flatten_with_offsets,
    lengths_to_offsets,
    with_memory_release,
    split_batches,
)

MAX_BATCH_TEXT_BYTES = 4 << 20
MAX_TOKENIZER_BATCH_BYTES = 64 << 10
PIECES_PER_RUN = 128
MAX_CACHE_BYTES = 8 << 20


def _has_independent_pieces(config: dict) -> bool:
    """Return whether pieces can be encoded independently, with each token mapping to exactly its own bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes Arrow arrays of texts into a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for rows in chunk_by_weight(
            np.diff(flatten_with_offsets(texts)[1]), MAX_TOKENIZER_BATCH_BYTES
        ):
            chunk = texts[rows].cast(pa.string()).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths))


class CachingEncoder(Encoder):
    """Encoder for byte-level tokenizers with a bounded cache of token ids per piece."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Lookup table of the last two bytes of non-ASCII whitespace. U+180E was whitespace until Unicode 6.3.
        unicode_spaces = [
            char for char in map(chr, range(0x80, 0x3001)) if char.isspace()
        ] + ["\u180e"]
        self.may_end_space = np.zeros((256, 256), bool)
        self.may_end_space[
            tuple(zip(*(char.encode()[-2:] for char in unicode_spaces)))
        ] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.binary()
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 through ``len(data)`` where a space or line feed follows non-whitespace."""
        mask = np.zeros(len(data) + 1, bool)
        mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
        non_ascii = np.flatnonzero(mask[1:] & (data >= 0x80))
        mask[non_ascii + 1] = ~self.may_end_space[data[non_ascii - 1], data[non_ascii]]
        return mask

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes. Pieces are concatenated into runs where tokens are unaffected."""
        data, offsets = flatten_with_offsets(pieces)
        is_run_start = ~self._may_cut(data)[offsets]
        is_run_start[::PIECES_PER_RUN] = True
        ids, _ = super().encode(binary_array(data, offsets[is_run_start]))
        return binary_array(
            ids,
            ids.itemsize
            * np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, "right"),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.known.nbytes > MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_with_offsets(texts)
        is_boundary = self._may_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self.known)
        pieces = pa.concat_arrays(
            [self.known, binary_array(data, boundaries)]
        ).dictionary_encode()
        self.known = pieces.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encode_pieces(self.known[n_cached:])]
        )
        ids, piece_offsets = flatten_with_offsets(
            self.known_ids.take(pieces.indices[n_cached:])
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )


def select_encoder_class(tokenizer_json: str) -> type[Encoder]:
    return (
        CachingEncoder
        if _has_independent_pieces(json.loads(tokenizer_json))
        else Encoder
    )


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Return a DataFrame of doc_id and ``ids`` (token ids followed by ``end_id``, as bytes), and the ids' dtype.

    The tokenizer file is read on the driver and broadcast to executors. Its truncation and padding are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
    encoder_class = select_encoder_class(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", MAX_BATCH_TEXT_BYTES):
            encoder = encoder or encoder_class(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            ids_by_row = binary_array(
                terminated_ids, id_dtype.itemsize * (offsets + np.arange(len(offsets)))
            )
            yield pa.record_batch([batch["doc_id"], ids_by_row], ["doc_id", "ids"])

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(string_or_empty("text"))
    ).toDF("doc_id", "text")
    return (
        texts.mapInArrow(
            with_memory_release(encode_partition), "doc_id bigint, ids binary"
        ),
        id_dtype,
    )
