"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from typing import NamedTuple

import numpy as np
import xxhash

from airledger.llm.ragged import lengths_to_offsets, concat_ranges

_BYTE_VALUES = 256
_WORD_BUCKETS = 128
N_FEATURES = _BYTE_VALUES + _WORD_BUCKETS + 3

# A word's hash is the sum of its byte hashes. Whitespace bytes hash to zero.
_BYTE_HASHES = np.array(
    [
        0 if bytes([byte]).isspace() else xxhash.xxh32_intdigest(bytes([byte]))
        for byte in range(_BYTE_VALUES)
    ],
    np.uint32,
)


class Passages(NamedTuple):
    """Passage ``p`` is ``data[bounds[p]:bounds[p + 1]]``; text ``t`` starts at passage ``bags[t]``."""

    data: np.ndarray
    bounds: np.ndarray
    bags: np.ndarray


def split_passages(data: np.ndarray, offsets: np.ndarray, max_bytes: int) -> Passages:
    """Split each text evenly into the fewest passages of at most ``max_bytes``. Empty texts yield one passage."""
    sizes = np.diff(offsets)
    passage_counts = np.maximum(-(-sizes // max_bytes), 1)
    text_ids = np.repeat(np.arange(len(sizes)), passage_counts)
    starts = (
        offsets[text_ids]
        + concat_ranges(0, passage_counts) * sizes[text_ids] // passage_counts[text_ids]
    )
    return Passages(
        data, np.append(starts, offsets[-1]), lengths_to_offsets(passage_counts)
    )


def _sqrt_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, n_passages: int, n_values: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_values + values, minlength=n_passages * n_values
    ).reshape(-1, n_values)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repetition_ratio(
    passage_ids: np.ndarray, hashes: np.ndarray, n_passages: int
) -> np.ndarray:
    keys = np.sort(passage_ids << 32 | hashes)
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages
    )
    return duplicate_counts / np.maximum(
        np.bincount(passage_ids, minlength=n_passages), 1
    )


def extract_passage_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one row per passage: byte and hashed word frequencies, word and bigram repetition, and log length."""
    data = data[bounds[0] : bounds[-1]]
    sizes = np.diff(bounds)
    n_passages = len(bounds) - 1
    passage_ids = np.repeat(np.arange(n_passages), sizes)
    byte_hashes = _BYTE_HASHES[data]
    is_word_start = byte_hashes != 0
    is_word_start[1:] &= (byte_hashes[:-1] == 0) | (passage_ids[1:] != passage_ids[:-1])
    starts = np.flatnonzero(is_word_start)
    word_hashes = np.add.reduceat(byte_hashes, starts, dtype=np.uint32)
    word_passage_ids = passage_ids[starts]
    same_passage = word_passage_ids[1:] == word_passage_ids[:-1]
    bigram_hashes = (word_hashes[:-1] * np.uint32(31) + word_hashes[1:])[same_passage]
    return np.column_stack(
        [
            _sqrt_frequencies(passage_ids, data, n_passages, _BYTE_VALUES),
            _sqrt_frequencies(
                word_passage_ids, word_hashes % _WORD_BUCKETS, n_passages, _WORD_BUCKETS
            ),
            _repetition_ratio(word_passage_ids, word_hashes, n_passages),
            _repetition_ratio(
                word_passage_ids[1:][same_passage], bigram_hashes, n_passages
            ),
            np.log1p(sizes) / 8,
        ]
    )
