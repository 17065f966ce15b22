"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from retailcast.llm.batches import offsets, configure_arrow_batch_size, iter_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
_MAX_CACHED_CHUNKS = 500_000
# The byte-level pre-tokenizer treats Latin letters with an optional leading space as one word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _byte_alphabet() -> list[str]:
    """Return the characters that represent bytes 0 to 255 in a byte-level vocabulary."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the byte-level pre-tokenizer always starts a word."""
    byte = np.arange(256)
    is_non_space = (byte > 0x20) & ~np.isin(byte, _MULTIBYTE_SPACE_LEAD_BYTES)
    prev, curr = data[:-1], data[1:]
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = after_letter & ((curr == ord(".")) | (curr == ord(",")))
    starts[1:-1] |= (curr == ord("\n")) & (prev > 0x20) & (prev < 0x7F)
    starts[: len(prev)] |= (prev == 0x20) & is_non_space[curr]
    return starts


class _Encoder:
    """Tokenizer wrapper that produces the same ids but encodes each distinct chunk only once.

    For a plain byte-level tokenizer, chunks are roughly one word long; for any other tokenizer,
    each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.by_word = by_word
        if by_word and isinstance(self.model, BPE):
            # Disable the BPE cache: it outlives the model, so a worker would leak one per task.
            self.model._resize_cache(0)
        self.alphabet = _byte_alphabet()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if not self.by_word:
            return array(
                "I", self.tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        if _PLAIN_WORD.fullmatch(text):
            tokens = self.model.tokenize(
                chunk.decode("latin-1").translate(self.alphabet)
            )
        else:
            words = self.splitter.pre_tokenize_str(text)
            tokens = [token for word, _ in words for token in self.model.tokenize(word)]
        ids = self.known[chunk] = array("I", [token.id for token in tokens]).tobytes()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(raw), np.uint8)
        text_starts = offsets([*map(len, raw)])
        is_boundary = (
            _word_starts(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _binary_array(boundaries, data).dictionary_encode()

        if len(self.known) > _MAX_CACHED_CHUNKS:
            self.known.clear()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self.known.get(chunk) or self._learn(chunk) for chunk in distinct_chunks
        ]
        ids_by_chunk = pa.array(encoded, pa.large_binary()).take(chunks.indices)
        ends = (
            np.frombuffer(ids_by_chunk.buffers()[1], np.int64, len(ids_by_chunk) + 1)
            // ID_BYTES
        )
        ids = np.frombuffer(ids_by_chunk.buffers()[2], np.uint32, ends[-1])
        return ids, ends[np.searchsorted(boundaries, text_starts[1:])]


def _binary_array(value_offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(value_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - offsets(n_pieces)[doc_index]
    stop = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "token_ids": _binary_array(
                offsets(stop - start) * ID_BYTES, token_ids.astype("<u4")
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int,
    eos_token_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split documents over ``max_tokens``.

    Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian uint32). Only a document's first piece
    can be shorter than ``max_tokens``. ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``; its contents are broadcast, so executors do not need the file.

    Null or empty text yields only the EOS token, and special token strings in the input are encoded
    as ordinary text. Rows are split independently, even if their ids are null or duplicated. Other
    columns are dropped.
    """
    configure_arrow_batch_size(docs.sparkSession)
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    by_word = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value, by_word)
            row_offset = 0
            for texts in iter_slices(batch["text"]):
                ids, ends = encoder.encode(texts)
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                doc_lengths = np.diff(ends, prepend=0) + 1
                yield _split_into_pieces(
                    doc_ids, np.insert(ids, ends, eos_token_id), doc_lengths, max_tokens
                )
                row_offset += len(texts)
        # Release Arrow memory: the idle worker stays alive while later stages need executor memory.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
