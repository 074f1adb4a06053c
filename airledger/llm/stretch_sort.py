"""External sample sort for the short substrings produced during suffix sorting.

Substring ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``, inclusive. Substrings follow the order of the
suffixes they start: one that is a prefix of another sorts after it, except for the last substring, which
reaches the end of the text. Multiple symbols are packed into each sort key and compared at once.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from airledger.llm.ragged import stable_argsort
from airledger.llm.spill import MemoryBudget, SpillQueue

_BLOCKS_PER_BATCH = 2
_SAMPLES_PER_BUCKET = 32
# The low bits of a key encode how early its substring ends, or 0 if it continues past the key.
_END_BITS = 4

SortedBlock = tuple[np.ndarray, np.ndarray]


def _is_unterminated(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << _END_BITS) - 1) == 0


class SubstringSorter:
    """Sorts substrings of ``symbols`` (values below ``n_symbols``), treating ties beyond ``depth`` as distinct."""

    def __init__(
        self,
        symbols: np.ndarray,
        n_symbols: int,
        bounds: np.ndarray,
        depth: int,
        memory: MemoryBudget,
    ):
        self.symbols = symbols
        self.bounds = bounds
        self.depth = depth
        self.memory = memory
        self.bits = max((n_symbols - 1).bit_length(), 8)
        self.per_key = (63 - _END_BITS) // self.bits
        self.capacity = _BLOCKS_PER_BATCH * memory.block

    def ascending(
        self, blocks: Iterable[np.ndarray], offset: int = 0
    ) -> Iterator[SortedBlock]:
        """Sort ids of substrings sharing their first ``offset`` symbols; flag each that differs from the previous."""
        with SpillQueue(self.memory.max_bytes) as queue:
            splitters = self._distribute(blocks, offset, queue)
            while queue:
                bucket, ids = queue.pop(self.capacity)
                remaining, is_equality_bucket = (
                    queue.drain(bucket, self.capacity),
                    bucket % 2,
                )
                if bucket not in queue:
                    yield self._in_memory(ids, offset)
                elif not is_equality_bucket:
                    yield from self.ascending(chain([ids], remaining), offset)
                elif (
                    unterminated := _is_unterminated(splitters[bucket // 2])
                ) and offset + self.per_key < self.depth:
                    yield from self.ascending(
                        chain([ids], remaining), offset + self.per_key
                    )
                else:
                    yield ids, (np.arange(len(ids)) == 0) | unterminated
                    yield from (
                        (batch, np.full(len(batch), unterminated))
                        for batch in remaining
                    )

    def _keys(self, ids: np.ndarray, offset: int) -> np.ndarray:
        starts = self.bounds[ids] + offset
        ends = self.bounds[1:][ids]
        keys = np.zeros(len(ids), np.int64)
        for i in range(self.per_key):
            keys <<= self.bits
            keys |= self.symbols[min(i, len(self.symbols) - 1) :].take(
                starts, mode="clip"
            )
        end_codes = np.clip(starts + self.per_key - ends, 0, self.per_key)
        at_text_end = np.flatnonzero(ends == len(self.symbols))
        keys[at_text_end] &= -1 << self.bits * end_codes[at_text_end]
        end_codes[at_text_end] = 0
        padding = (1 << self.bits * np.maximum(np.arange(self.per_key + 1) - 1, 0)) - 1
        return (keys | padding[end_codes]) << _END_BITS | end_codes

    def _distribute(
        self, blocks: Iterable[np.ndarray], offset: int, queue: SpillQueue
    ) -> np.ndarray:
        """Sample splitters and enqueue ids by bucket: odd for keys equal to a splitter, even for keys in between."""
        samples = []
        stride = max(self.capacity // (2 * _SAMPLES_PER_BUCKET), 1)
        for ids in blocks:
            queue.push(-1, ids)
            samples.append(self._keys(ids[::stride], offset))
        splitters = np.unique(
            np.sort(np.concatenate(samples))[:: self.capacity // (2 * stride)]
        )
        bucket_edges = np.column_stack([splitters, splitters + 1]).ravel()
        for ids in queue.drain(-1, self.capacity):
            keys = self._keys(ids, offset)
            order = np.argsort(keys)
            split_indices = np.searchsorted(keys, bucket_edges, sorter=order)
            for bucket, members in enumerate(np.split(ids[order], split_indices)):
                queue.push(bucket, members)
        return splitters

    def _in_memory(self, ids: np.ndarray, offset: int) -> SortedBlock:
        tied = np.arange(len(ids))
        differs_from_prev = tied == 0
        while len(tied) and offset < self.depth:
            tied_ids = ids[tied]
            is_group_start = differs_from_prev[tied]
            keys = self._keys(tied_ids, offset)
            order = np.argsort(keys)
            if is_group_start[1:].any():
                order = order[stable_argsort(np.cumsum(is_group_start)[order])]
            keys = keys[order]
            is_group_start[1:] |= keys[1:] != keys[:-1]
            ids[tied], differs_from_prev[tied] = tied_ids[order], is_group_start
            is_singleton = is_group_start & np.append(is_group_start[1:], True)
            tied = tied[np.flatnonzero(_is_unterminated(keys) & ~is_singleton)]
            offset = offset + self.per_key
        differs_from_prev[tied] = True
        return ids, differs_from_prev
