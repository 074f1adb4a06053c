"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from airledger.llm.documents import text_or_empty
from airledger.llm.ragged import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_ranges,
)

ID_TYPE = np.dtype("<u4")
# Concatenated token ids for a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
_VOCABULARY_BYTES = 1 << 25
_WORDS_PER_BATCH = 1 << 18
_WORDS_PER_CALL = 4096
_WORDS_PER_LINE = 128
_WORD_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenizer settings: the path to a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``word_by_word`` only if the tokenizer discards whitespace and encodes words independently. Each
    distinct word in a batch is then encoded once, producing the same ids several times faster.
    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    word_by_word: bool = False
    special_as_text: bool = False


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> EncodedBatch:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> EncodedBatch:
    """Encode words in batches delimited by a rare single-token separator, falling back to per-word encoding."""
    separator_ids, _ = _encode_each(tokenizer, [_WORD_SEPARATOR])
    if len(separator_ids) == 1:
        offsets = [*range(0, len(words), _WORDS_PER_LINE), len(words)]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words),
            pa.scalar(_WORD_SEPARATOR, words.type),
        )
        ids, _ = _encode_each(
            tokenizer, [line + _WORD_SEPARATOR for line in lines.to_pylist()]
        )
        is_separator = ids == separator_ids[0]
        if np.count_nonzero(is_separator) == len(words):
            return (
                ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )
    return _encode_each(tokenizer, words.to_pylist())


def _tokenize_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[EncodedBatch]:
    for start, stop in iter_batch_ranges(
        flatten_binary_array(texts)[1], _WORDS_PER_BATCH
    ):
        yield _encode_each(tokenizer, texts[start:stop].to_pylist())


def _tokenize_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[EncodedBatch]:
    word_lists = pc.ascii_split_whitespace(texts)
    text_offsets = word_lists.offsets.to_numpy()
    words = word_lists.flatten().dictionary_encode()
    encoded = [
        _encode_words(tokenizer, words.dictionary[offset : offset + _WORDS_PER_CALL])
        for offset in range(0, len(words.dictionary), _WORDS_PER_CALL)
    ]
    token_ids, word_lengths = map(np.concatenate, zip(*encoded, strict=True))
    word_starts = lengths_to_offsets(word_lengths)
    word_indices = words.indices.to_numpy()
    for start, stop in iter_batch_ranges(text_offsets, _WORDS_PER_BATCH):
        batch_indices = word_indices[text_offsets[start] : text_offsets[stop]]
        lengths = word_lengths[batch_indices]
        token_offsets = lengths_to_offsets(lengths)[
            text_offsets[start : stop + 1] - text_offsets[start]
        ]
        yield token_ids[concat_ranges(word_starts[batch_indices], lengths)], np.diff(
            token_offsets
        )


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
    end_id: int,
    max_tokens: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, np.cumsum(lengths), end_id)
    lengths = lengths + 1
    n_pieces = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": build_binary_array(
                ids.view(np.uint8), lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
            ),
        }
    )


def tokenize_documents(
    documents: DataFrame, config: TokenizerConfig, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). The tokenizer adds no special tokens, and its truncation
    and padding are disabled. Null or blank text yields only ``end_id``. Every row is encoded, so duplicate
    rows produce duplicate pieces. ``doc_id`` may be null, and other columns are ignored.
    """
    # Broadcast the tokenizer so executors do not need access to the file; the vocabulary has a fixed size.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(config.path).read_bytes()
    )
    encode = _tokenize_by_word if config.word_by_word else _tokenize_by_text

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the tokenizer starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = config.special_as_text
        for batch in batches:
            for offset, stop in iter_batch_ranges(
                flatten_binary_array(batch["text"])[1], _VOCABULARY_BYTES
            ):
                for ids, lengths in encode(tokenizer, batch["text"][offset:stop]):
                    doc_ids = batch["doc_id"].slice(offset, len(lengths))
                    yield _build_piece_batch(
                        doc_ids, ids, lengths, config.end_id, max_tokens
                    )
                    offset += len(lengths)

    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(encode_batches, schema)
