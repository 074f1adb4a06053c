"""Executor-side steps of substring deduplication, operating on Arrow batches of text chunks.

A *window* is a substring of ``width`` bytes at a given position in a document. A *chunk* is a row with a
document key, a ``start`` offset and ``data``; it represents all windows fully contained in that data.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from airledger.llm.documents import KEY_COLUMNS
from airledger.llm.induced_sort import iter_suffix_array
from airledger.llm.ragged import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_ranges,
)
from airledger.llm.spill import (
    MemoryBudget,
    allocate_spillable_array,
    create_spill_file,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASHES_PER_BATCH = 1 << 15
_POSITION_MASK = (1 << 16) - 1
_BYTES_PER_BATCH = 1 << 20
_NO_WINDOW, _REPEAT, _FIRST = range(3)


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` bytes at each position, using prefix doubling."""
    byte_hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    hashes, span = byte_hashes, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_MULTIPLIER, span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + byte_hashes[span:]
            span += 1
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _build_location_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    **columns: object,
) -> pa.RecordBatch:
    """Build a batch of document locations at ``offsets`` within the chunks indexed by ``rows``."""
    keys = {name: batch[name].take(rows) for name in KEY_COLUMNS}
    return pa.record_batch(
        {**keys, "start": batch["start"].to_numpy()[rows] + offsets, **columns}
    )


def _minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, width: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets where a chunk starts or the minimizer changes position, with the minimizer hashes."""
    for start in range(bounds[0], bounds[-1] - width + 1, _HASHES_PER_BATCH):
        hashes = _ngram_hashes(
            data[start : min(start + _HASHES_PER_BATCH + width - 1, bounds[-1])],
            anchor_bytes,
        )
        minimizers = _sliding_minima(
            hashes & ~_POSITION_MASK | np.arange(len(hashes)), width - anchor_bytes + 1
        )
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[
            bounds[slice(*np.searchsorted(bounds, [start, start + len(minimizers)]))]
            - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        yield run_starts + start, hashes[minimizers[run_starts] & _POSITION_MASK]


def find_anchors(
    batches: Iterable[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of ``n_windows`` windows sharing an ``anchor``, starting at ``offset`` in a chunk.

    A window's anchor is its minimizer: the minimum hash over its substrings of ``anchor_bytes`` bytes.
    It depends only on the window's content, so identical windows share an anchor wherever they occur.
    ``n_places`` is greater than one if the run itself may contain such duplicates.
    """
    for batch in batches:
        data, bounds = flatten_binary_array(batch["data"])
        for start, stop in iter_batch_ranges(bounds, _BYTES_PER_BATCH):
            runs = _minimizer_runs(data, bounds[start : stop + 1], width, anchor_bytes)
            run_starts, anchors = map(np.concatenate, zip(*runs, strict=True))
            rows = np.searchsorted(bounds, run_starts, "right") - 1
            merged = np.flatnonzero(
                np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
            )
            n_positions = np.diff(merged, append=len(run_starts))
            run_starts = run_starts[merged]
            rows = rows[merged]
            n_windows = (
                np.minimum(
                    np.append(run_starts[1:], len(data)), bounds[rows + 1] - width + 1
                )
                - run_starts
            )
            columns = {
                "offset": run_starts - bounds[rows],
                "n_windows": n_windows,
                "n_places": n_positions,
            }
            yield _build_location_batch(
                batch, rows, 0, **columns, anchor=anchors[merged]
            ).filter(n_windows > 0)


def cut_routes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Extract the windows listed in each chunk's sorted ``routes``.

    Runs with the same route are merged, even across a short gap of unique windows if that saves bytes.
    """
    for batch in batches:
        data, bounds = flatten_binary_array(batch["data"])
        rows = batch["routes"].value_parent_indices().to_numpy()
        routes = batch["routes"].flatten()
        offset, n_windows, route, is_hot = map(np.asarray, routes.flatten())
        starts = bounds[rows] + offset
        ends = starts + n_windows
        can_merge = (starts[1:] - ends[:-1] < width) & (rows[1:] == rows[:-1])
        can_merge &= (route[1:] == route[:-1]) & (is_hot[1:] == is_hot[:-1])
        first_runs = np.flatnonzero(np.append(True, ~can_merge))
        last_runs = np.flatnonzero(np.append(~can_merge, True))
        sizes = ends[last_runs] - starts[first_runs] + width - 1
        for start, stop in iter_batch_ranges(
            lengths_to_offsets(sizes), _BYTES_PER_BATCH
        ):
            idx = first_runs[start:stop]
            lengths = sizes[start:stop]
            chunks = build_binary_array(
                data[concat_ranges(starts[idx], lengths)], lengths_to_offsets(lengths)
            )
            yield _build_location_batch(
                batch,
                rows[idx],
                offset[idx],
                data=chunks,
                route=route[idx],
                crowded=is_hot[idx],
            )


def _mark_first_occurrences(
    text: np.ndarray, states: np.ndarray, width: int, memory: MemoryBudget
) -> None:
    """Mark the first occurrence in each group of identical windows, which are adjacent in the suffix array."""
    sentinel = earliest = len(text)
    for positions, lcp in iter_suffix_array(text, width, memory):
        windows = np.append(
            earliest, np.where(states[positions] != _NO_WINDOW, positions, sentinel)
        )
        first_positions = np.minimum.reduceat(
            windows, np.flatnonzero(np.append(True, lcp < width))
        )
        # Carry over the last group, which may continue in the next block.
        states[first_positions[:-1]], earliest = _FIRST, first_positions[-1]
    states[earliest] = _FIRST


def _classify_windows(
    batch: pa.RecordBatch, states: np.ndarray, width: int
) -> pa.RecordBatch:
    data, bounds = flatten_binary_array(batch["data"])
    is_run_start = np.append(True, states[1:] != states[:-1])
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    sizes = np.diff(run_starts, append=len(states)) + width - 1
    is_duplicate = states[run_starts] == _REPEAT
    is_unresolved = (states[run_starts] == _FIRST) & batch["crowded"].to_numpy(
        zero_copy_only=False
    )[rows]
    chunk_sizes = np.where(is_unresolved, sizes, 0)
    chunks = build_binary_array(
        data[concat_ranges(run_starts, chunk_sizes)], lengths_to_offsets(chunk_sizes)
    )
    runs = _build_location_batch(
        batch,
        rows,
        run_starts - bounds[rows],
        data=chunks,
        size=sizes,
        repeated=is_duplicate,
    )
    return runs.filter(is_duplicate | is_unresolved)


def judge_shard(
    batches: Iterable[pa.RecordBatch], width: int, memory: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in one shard using a suffix array. Chunks must arrive in corpus order.

    Each output row covers ``size`` bytes from ``start``. It is either ``repeated``, meaning all its windows
    occur earlier in the shard, or a new chunk of hot-key (``crowded``) windows that are first occurrences
    here but may occur earlier in another shard. The shard is spilled to disk rather than held in memory.
    """
    with create_spill_file() as spill_file:
        spill_index, total_bytes, schema = [], 0, None
        for batch in batches:
            schema, bounds = batch.schema, flatten_binary_array(batch["data"])[1]
            for start, stop in iter_batch_ranges(bounds, _BYTES_PER_BATCH):
                n_bytes = spill_file.write(batch.slice(start, stop - start).serialize())
                spill_index.append(
                    (
                        n_bytes,
                        slice(total_bytes + bounds[start], total_bytes + bounds[stop]),
                    )
                )
            total_bytes += int(bounds[-1])

        def iter_spilled_batches() -> Iterator[tuple[pa.RecordBatch, slice]]:
            spill_file.seek(0)
            for n_bytes, text_slice in spill_index:
                yield pa.ipc.read_record_batch(
                    pa.py_buffer(spill_file.read(n_bytes)), schema
                ), text_slice

        text, states = (
            allocate_spillable_array(n, np.uint8, memory.max_bytes)
            for n in (total_bytes, total_bytes + 1)
        )
        for batch, text_slice in iter_spilled_batches():
            text[text_slice], bounds = flatten_binary_array(batch["data"])
            states[text_slice][
                concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)
            ] = _REPEAT
        _mark_first_occurrences(text, states, width, memory)
        for batch, text_slice in iter_spilled_batches():
            yield _classify_windows(batch, states[text_slice], width)
