"""Arrays and priority queues that spill to the executor's disk when they exceed a memory budget.

Data spills to anonymous temporary files alongside Spark's own spill files. They are private to the task
and are deleted when it ends, so a failed task can simply be retried.
"""

import heapq
import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_TUPLE_BYTES = 8


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limit per queue or array (``max_bytes``) and number of tuples processed at once (``block``)."""

    max_bytes: int = 16 << 20
    block: int = 1 << 15


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_spillable_array(size: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds ``memory_bytes``."""
    if size * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(size, dtype)
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillQueue:
    """A priority queue of 64-bit tuples, with FIFO order within each priority.

    When buffered tuples exceed ``memory_bytes``, they spill to disk as one run per priority.
    """

    def __init__(self, memory_bytes: int):
        self._capacity = memory_bytes // _TUPLE_BYTES
        self._n_held = 0
        self._priorities: list[int] = []
        self._held: dict[int, deque[np.ndarray]] = {}
        self._runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def __enter__(self) -> "SpillQueue":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def __contains__(self, priority: int) -> bool:
        return priority in self._held

    def push(self, priority: int, tuples: np.ndarray) -> None:
        if not len(tuples):
            return
        if priority not in self._held:
            heapq.heappush(self._priorities, priority)
            self._held[priority] = deque()
        self._held[priority].append(tuples.copy())
        self._n_held += len(tuples)
        if self._n_held > self._capacity:
            self._spill()

    def pop(self, limit: int) -> tuple[int, np.ndarray]:
        """Remove up to ``limit`` of the oldest tuples at the lowest priority and return ``(priority, tuples)``."""
        priority = self._priorities[0]
        runs = self._runs[priority]
        buffer = self._held[priority]
        chunks = []
        while limit and (runs or buffer):
            chunks.append(
                self._read(runs, limit) if runs else self._take(buffer, limit)
            )
            limit -= len(chunks[-1])
        if not runs and not buffer:
            heapq.heappop(self._priorities)
            del self._runs[priority], self._held[priority]
        return priority, np.concatenate(chunks)

    def drain(self, priority: int, limit: int) -> Iterator[np.ndarray]:
        """Pop all tuples at ``priority``, which must be the lowest, in batches of up to ``limit``."""
        while priority in self:
            yield self.pop(limit)[1]

    def _spill(self) -> None:
        self._file = self._file or create_spill_file()
        offset = self._file.seek(0, os.SEEK_END)
        for priority, buffer in self._held.items():
            if buffer:
                self._runs[priority].append((offset, sum(map(len, buffer))))
                offset += sum(self._file.write(tuples) for tuples in buffer)
                buffer.clear()
        self._n_held = 0

    def _read(self, runs: deque[tuple[int, int]], limit: int) -> np.ndarray:
        offset, count = runs.popleft()
        if count > limit:
            runs.appendleft((offset + limit * _TUPLE_BYTES, count - limit))
        self._file.seek(offset)
        return np.frombuffer(
            self._file.read(min(count, limit) * _TUPLE_BYTES), np.int64
        )

    def _take(self, buffer: deque[np.ndarray], limit: int) -> np.ndarray:
        tuples = buffer.popleft()
        if len(tuples) > limit:
            buffer.appendleft(tuples[limit:])
        self._n_held -= min(len(tuples), limit)
        return tuples[:limit]
