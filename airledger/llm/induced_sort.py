"""Induced suffix sorting with disk-backed priority queues (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise; an *LMS* (leftmost
S-type) suffix is an S-type suffix directly after an L-type one. Once the LMS suffixes are sorted, an
ascending pass sorts all L-type suffixes and a descending pass all S-type ones: each suffix popped from
the queue pushes the suffix that starts one symbol earlier. The LMS suffixes are sorted by replacing each
LMS substring with its rank and recursing on the reduced text, which is at most half as long.

Each queue entry is packed into a 64-bit integer: a position, a flag marking the seeds of a pass, and
the longest common prefix (LCP) length with the previous entry, where 0 means not yet computed. Entries
are processed in blocks. Texts that exceed the memory budget are memory-mapped from disk.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from airledger.llm.ragged import concat_ranges, stable_argsort
from airledger.llm.spill import MemoryBudget, SpillQueue, allocate_spillable_array
from airledger.llm.stretch_sort import SubstringSorter

_POSITION_SHIFT = 16
_SEED_FLAG = 1 << 15
MAX_DEPTH = 4096

Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _RecursionLevel:
    """One recursion level. ``edges`` partitions the alphabet into buckets used as queue priorities.

    A bucket either holds a single symbol or covers less than one block of positions.
    """

    symbols: np.ndarray
    edges: np.ndarray
    memory: MemoryBudget

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the pairwise LCP lengths of the suffixes at ``left`` and ``right``, capped at ``limit``."""

        def symbols_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            take = self.symbols.take
            return take(left[rows] + steps, mode="clip") == take(
                right[rows] + steps, mode="clip"
            )

        return _run_lengths(
            symbols_match,
            np.minimum(len(self.symbols) - np.maximum(left, right), limit),
        )


def _run_lengths(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Count the consecutive steps from 0 where ``predicate(rows, steps)`` holds, up to each row's limit."""
    lengths = np.zeros(len(limits), np.int64)
    rows = np.flatnonzero(limits > 0)
    offset = 0
    while len(rows):
        if len(rows) > 512:
            rows = rows[predicate(rows, offset)]
            lengths[rows] = offset = offset + 1
        else:
            steps = np.arange(offset, offset + min(offset + 32, 1024))[:, None]
            offset += len(steps)
            lengths[rows] = run_ends = np.where(
                predicate(rows, steps), offset, steps
            ).min(axis=0)
            rows = rows[run_ends == offset]
        rows = rows[limits[rows] > offset]
    return np.minimum(lengths, np.maximum(limits, 0))


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[left + 1 : right + 1]`` for each range, using a sparse table."""
    levels = np.frexp((right - left).astype(np.float32))[1] - 1
    table = np.empty((int(levels.max(initial=0)) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values) + 1
    return np.minimum(
        table.take(offsets + left), table.take(offsets - (1 << levels) + right)
    )


class _InductionPass:
    """An ascending or descending pass over the alphabet that also computes LCP lengths up to ``depth``."""

    def __init__(
        self, text: _RecursionLevel, queue: SpillQueue, depth: int, upward: bool
    ):
        self.text = text
        self.queue = queue
        self.depth = depth
        # Complement the symbols so the descending pass can reuse the ascending logic.
        max_symbol = np.iinfo(text.symbols.dtype).max
        self.flip = text.symbols.dtype.type(0 if upward else max_symbol)
        self.edges = text.edges if upward else max_symbol + 1 - text.edges[::-1]
        self.is_single = np.diff(self.edges) == 1

    def keys(self, positions: np.ndarray) -> np.ndarray:
        return self.text.symbols.take(positions, mode="clip") ^ self.flip

    def push(self, entries: np.ndarray, keys: np.ndarray, seeds: bool = False) -> None:
        """Enqueue entries already sorted by key. A symbol's seeds are ordered after its induced entries."""
        bounds = np.append(
            np.searchsorted(keys, self.edges[:-1].astype(keys.dtype)), len(keys)
        )
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            is_deferred = seeds and bool(self.is_single[bucket])
            self.queue.push(
                2 * bucket + is_deferred, entries[bounds[bucket] : bounds[bucket + 1]]
            )

    def seed(self, blocks: Iterable[Block]) -> None:
        for positions, lcp in blocks:
            self.push(
                positions << _POSITION_SHIFT | (lcp | _SEED_FLAG),
                self.keys(positions),
                seeds=True,
            )

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Drain the queue, yielding positions in suffix order with their LCP lengths and seed flags."""
        previous = len(self.text.symbols)
        while self.queue:
            entries, prev_keys, induces = self._next_block()
            positions = entries >> _POSITION_SHIFT
            flags = entries.astype(np.uint16)
            lcp = flags & (_SEED_FLAG - 1)
            unknown = np.flatnonzero(lcp == 0)
            predecessors = np.where(unknown > 0, positions[unknown - 1], previous)
            lcp[unknown] = self.text.common_prefix(
                positions[unknown], predecessors, self.depth
            )
            previous = positions[-1]
            self._induce(positions, lcp, prev_keys, np.flatnonzero(induces))
            yield positions, lcp, flags >= _SEED_FLAG

    def _induce(
        self,
        positions: np.ndarray,
        lcp: np.ndarray,
        prev_keys: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Enqueue the suffixes that start one symbol before those at ``rows``.

        Prepending the same symbol to two suffixes increases their LCP length by one.
        """
        rows = rows[stable_argsort(prev_keys[rows])]
        entries = (positions[rows] - 1) << _POSITION_SHIFT
        keys = prev_keys[rows]
        ties = np.flatnonzero(keys[1:] == keys[:-1])
        min_lcp = _range_minima(lcp, rows[ties], rows[1:][ties])
        entries[1:][ties] |= np.minimum(min_lcp + 1, self.depth)
        self.push(entries, keys)

    def _look_back(
        self, entries: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key one position before each entry, and whether this pass induces that suffix."""
        positions = entries >> _POSITION_SHIFT
        prev_keys = self.keys(positions - 1)
        induces = (prev_keys > keys) | (
            (prev_keys == keys) & (entries.astype(np.uint16) < _SEED_FLAG)
        )
        return prev_keys, induces & (positions > 0)

    def _next_block(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next entries in final order, with :meth:`_look_back` results for pending inductions."""
        priority, entries = self.queue.pop(self.text.memory.block)
        bucket = priority // 2
        if self.is_single[bucket]:
            keys = np.full(len(entries), self.edges[bucket], self.flip.dtype)
        else:
            keys = self.keys(entries >> _POSITION_SHIFT)
            order = stable_argsort(_class_keys(entries, keys))
            entries, keys = entries[order], keys[order]
        prev_keys, induces = self._look_back(entries, keys)
        last_key = int(self.edges[bucket + 1]) - 1
        roots = np.flatnonzero(induces & (prev_keys <= last_key))
        if priority in self.queue or not len(roots):
            return entries, prev_keys, induces

        max_steps = self.text.memory.block // (
            len(roots) if self.is_single[bucket] else 1
        )
        insert_at, new_entries, is_chain_end = self._chains(
            entries, keys, roots, last_key, max_steps
        )
        new_prev_keys, new_induces = self._look_back(
            new_entries, self.keys(new_entries >> _POSITION_SHIFT)
        )
        induces[roots] = False
        return (
            np.insert(entries, insert_at, new_entries),
            np.insert(prev_keys, insert_at, new_prev_keys),
            np.insert(induces, insert_at, new_induces & is_chain_end),
        )

    def _chains(
        self,
        entries: np.ndarray,
        keys: np.ndarray,
        roots: np.ndarray,
        last_key: int,
        max_steps: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand induction chains that stay within the block, avoiding a queue round trip per step.

        Returns the insertion indices, the new entries in sorted order, and a mask of chain ends.
        """
        starts = entries[roots] >> _POSITION_SHIFT

        def chain_continues(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            prev_keys = self.keys(starts[rows] - steps - 1)
            return (prev_keys >= self.keys(starts[rows] - steps)) & (
                prev_keys <= last_key
            )

        sizes = _run_lengths(chain_continues, np.minimum(starts, max_steps)) + 1
        chain_ids = np.repeat(np.arange(len(roots)), sizes)
        steps = concat_ranges(0, sizes)
        positions = starts[chain_ids] - steps
        chain_keys = self.keys(positions).astype(np.int64)
        insert_at = np.searchsorted(_class_keys(entries, keys), 2 * chain_keys + 1)

        # Break ties between equal keys by the rank of the next suffix in the text, using pointer doubling.
        ranks = chain_keys * (2 * len(entries) + 1) + np.where(
            steps == 0, 2 * roots[chain_ids] + 1, 2 * insert_at
        )
        successors = np.arange(len(steps)) - (steps > 0)
        while True:
            unique_ranks, ranks = np.unique(ranks, return_inverse=True)
            if len(unique_ranks) == len(ranks):
                break
            ranks = ranks * len(ranks) + ranks[successors]
            successors = successors[successors]
        order = np.argsort(ranks)
        order = order[steps[order] > 0]
        return (
            insert_at[order],
            positions[order] << _POSITION_SHIFT,
            (steps == sizes[chain_ids] - 1)[order],
        )


def _class_keys(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return 2 * keys.astype(np.int64) + (entries.astype(np.uint16) >= _SEED_FLAG)


def _reverse_blocks(blocks: Iterable[Block], memory: MemoryBudget) -> Iterator[Block]:
    """Reverse the suffix order, shifting LCP lengths so each still refers to the preceding suffix."""
    with SpillQueue(memory.max_bytes) as stack:
        for block_index, (positions, lcp) in enumerate(blocks):
            stack.push(-block_index, (positions << _POSITION_SHIFT | lcp)[::-1])
        carry = np.zeros(1, np.uint16)
        while stack:
            _, entries = stack.pop(memory.block)
            lcp = np.concatenate([carry, entries.astype(np.uint16)])
            carry = lcp[-1:]
            yield entries >> _POSITION_SHIFT, lcp[:-1]


def _induce_suffix_order(
    text: _RecursionLevel, lms_blocks: Iterable[Block], depth: int
) -> Iterator[Block]:
    """Induce the descending order of all suffixes from the LMS suffixes in ascending order."""

    def induce_l_suffixes() -> Iterator[Block]:
        with SpillQueue(text.memory.max_bytes) as queue:
            ascending_pass = _InductionPass(text, queue, depth, upward=True)
            # The last suffix is L-type because the empty suffix sorts before all others.
            ascending_pass.push(
                np.array([len(text.symbols) - 1]) << _POSITION_SHIFT, text.symbols[-1:]
            )
            ascending_pass.seed(lms_blocks)
            for positions, lcp, is_seed in ascending_pass.run():
                induced = np.flatnonzero(~is_seed)
                yield positions[induced], lcp[induced]

    with SpillQueue(text.memory.max_bytes) as queue:
        descending_pass = _InductionPass(text, queue, depth, upward=False)
        descending_pass.seed(_reverse_blocks(induce_l_suffixes(), text.memory))
        for positions, lcp, _ in descending_pass.run():
            yield positions, lcp


def _iter_block_slices(size: int, memory: MemoryBudget) -> Iterator[slice]:
    return (
        slice(start, min(start + memory.block, size))
        for start in range(0, size, memory.block)
    )


def _find_lms_positions(text: _RecursionLevel) -> np.ndarray:
    """Return the LMS positions in text order, followed by the text length as a sentinel."""
    symbols = text.symbols
    lms_positions = allocate_spillable_array(
        len(symbols) // 2 + 1, np.int64, text.memory.max_bytes
    )
    n_found = 0
    run_starts = np.empty(0, np.int64)
    for block in _iter_block_slices(len(symbols) - 1, text.memory):
        change_offsets = np.flatnonzero(symbols[1:][block] != symbols[block])
        run_starts = np.append(run_starts[-1:], change_offsets + (block.start + 1))
        is_descent = symbols[run_starts] < symbols[run_starts - 1]
        block_lms = run_starts[np.flatnonzero(is_descent[:-1] & ~is_descent[1:])]
        lms_positions[n_found : n_found + len(block_lms)] = block_lms
        n_found += len(block_lms)
    lms_positions[n_found] = len(symbols)
    return lms_positions[: n_found + 1]


def _build_reduced_text(
    text: _RecursionLevel, lms_positions: np.ndarray, depth: int
) -> _RecursionLevel:
    """Build the reduced text by replacing each LMS substring with its rank."""
    memory = text.memory
    n_lms = len(lms_positions) - 1
    sorter = SubstringSorter(
        text.symbols, int(text.edges[-1]), lms_positions, depth, memory
    )
    blocks = (
        np.arange(block.start, block.stop)
        for block in _iter_block_slices(n_lms, memory)
    )
    reduced = allocate_spillable_array(n_lms, np.uint32, memory.max_bytes)
    n_ranks = 0
    n_processed = 0
    edges = []
    for indices, differs in sorter.ascending(blocks):
        reduced[indices] = ranks = np.cumsum(differs) + (n_ranks - 1)
        splitters = ranks[-n_processed % memory.block :: memory.block]
        edges += [*splitters, *splitters + 1]
        n_ranks = int(ranks[-1]) + 1
        n_processed = n_processed + len(ranks)
    return _RecursionLevel(reduced, np.unique([*edges, n_ranks]), memory)


def _sort_by_first_symbol(text: _RecursionLevel) -> Iterator[Block]:
    """Sort suffixes by first symbol only, descending, with LCP lengths of 0 (the recursion's base case)."""
    with SpillQueue(text.memory.max_bytes) as queue:
        descending_pass = _InductionPass(text, queue, 0, upward=False)
        for block in _iter_block_slices(len(text.symbols), text.memory):
            positions = block.start + stable_argsort(~text.symbols[block])
            descending_pass.push(positions, descending_pass.keys(positions))
        while queue:
            _, positions = queue.pop(text.memory.block)
            yield positions[stable_argsort(descending_pass.keys(positions))], np.zeros(
                len(positions), np.uint16
            )


def _sort_lms_suffixes(text: _RecursionLevel, depth: int) -> Iterator[Block]:
    """Yield the LMS suffixes in descending order, with LCP lengths measured in this level's symbols."""
    lms_positions = _find_lms_positions(text)
    if len(lms_positions) == 1:
        return
    reduced = _build_reduced_text(text, lms_positions, depth)
    all_distinct = reduced.edges[-1] == len(reduced.symbols)
    # Each rank represents at least two symbols, so the next level needs only half the depth.
    is_base_case = all_distinct or depth // 2 <= 1
    previous = len(text.symbols)
    for indices, reduced_lcp in (
        _sort_by_first_symbol(reduced)
        if is_base_case
        else _sort_suffixes(reduced, depth // 2)
    ):
        positions = lms_positions[indices]
        predecessors = np.append(previous, positions[:-1])
        known_lcp = np.minimum(lms_positions[indices + reduced_lcp] - positions, depth)
        lcp = known_lcp + text.common_prefix(
            positions + known_lcp, predecessors + known_lcp, depth - known_lcp
        )
        previous = positions[-1]
        yield positions, lcp.astype(np.uint16)


def _sort_suffixes(text: _RecursionLevel, depth: int) -> Iterator[Block]:
    return _induce_suffix_order(
        text, _reverse_blocks(_sort_lms_suffixes(text, depth), text.memory), depth
    )


def iter_suffix_array(
    data: np.ndarray, depth: int, memory: MemoryBudget = MemoryBudget()
) -> Iterator[Block]:
    """Yield the suffix array of a byte array smaller than 4 GiB, in blocks and in descending order.

    Suffixes are compared by their first ``depth`` bytes; the order of ties is unspecified.
    Each block holds the positions and each suffix's LCP length with the previous suffix, capped at
    ``depth``.
    """
    if not 1 <= depth <= MAX_DEPTH or len(data) >= 2**32 - 1:
        raise ValueError(f"cannot sort {len(data)} bytes to a depth of {depth}")
    return (
        _sort_suffixes(_RecursionLevel(data, np.arange(257), memory), depth)
        if len(data)
        else iter(())
    )
