import os
import tracemalloc
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.induced_sort import iter_suffix_array
from airledger.llm.spill import MemoryBudget, SpillQueue
from tests.llm.corpus import generate_prose


@st.composite
def repetitive_bytes(draw):
    alphabet = draw(
        st.sampled_from([b"a", b"ab", b"abc", b"\x00a\xff", bytes(range(256))])
    )
    phrase = st.lists(st.sampled_from(alphabet), max_size=12).map(bytes)
    phrases = draw(st.lists(phrase, min_size=1, max_size=4))
    return b"".join(draw(st.lists(st.sampled_from(phrases), max_size=30)))


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.booleans())),
    st.sampled_from([8, 80, 8000]),
)
def test_spill_queue_pops_lowest_priority_in_fifo_order(steps, memory_bytes):
    pending = []
    with SpillQueue(memory_bytes) as queue:
        for step, (priority, count, should_pop) in enumerate(steps):
            queue.push(priority, np.arange(count) + 10 * step)
            pending = sorted(
                pending + [(priority, i + 10 * step) for i in range(count)]
            )
            if should_pop and pending:
                expected = [entry for entry in pending[:5] if entry[0] == pending[0][0]]
                min_priority, values = queue.pop(5)
                assert [(min_priority, value) for value in values] == expected
                pending = pending[len(expected) :]
            assert bool(queue) == bool(pending)


@settings(max_examples=250)
@given(
    repetitive_bytes(),
    st.sampled_from([1, 2, 3, 4, 9, 100, 1000]),
    st.builds(
        MemoryBudget, st.sampled_from([64, 1 << 20]), st.sampled_from([3, 20, 1000])
    ),
)
def test_suffix_order_and_lcp_match_naive_sort(data, depth, memory_budget):
    blocks = list(
        iter_suffix_array(np.frombuffer(data, np.uint8), depth, memory_budget)
    )
    positions, lcp = (
        [value for block in blocks for value in block[field].tolist()]
        for field in (0, 1)
    )
    prefixes = [data[start : start + depth] for start in positions]
    assert sorted(positions) == list(range(len(data)))
    assert prefixes == sorted(prefixes, reverse=True)
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]


def test_peak_memory_is_well_below_suffix_array_size():
    data = f"{generate_prose(1, 100_000) * 2}{'=' * 100_000}{'ab' * 50_000}".encode()
    previous_prefix, n_suffixes = b"\xff", 0
    tracemalloc.start()
    try:
        for positions, lcp in iter_suffix_array(
            np.frombuffer(data, np.uint8), 100, MemoryBudget(1 << 17, 4096)
        ):
            first_prefix = data[positions[0] : positions[0] + 100]
            assert first_prefix <= previous_prefix
            assert lcp[0] == len(os.path.commonprefix([first_prefix, previous_prefix]))
            previous_prefix, n_suffixes = data[
                positions[-1] : positions[-1] + 100
            ], n_suffixes + len(positions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_suffixes == len(data)
    assert peak_bytes < 8 * len(data) / 3
