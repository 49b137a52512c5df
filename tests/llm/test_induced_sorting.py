import heapq
import tracemalloc
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlens.llm.induced_sorting import iter_suffixes_descending
from sensorlens.llm.spilling import MemoryBudget, SpillingQueue
from tests.llm.support import generate_text


def induced_suffix_sort(text, max_prefix, queue_bytes):
    padded = np.frombuffer(text + bytes(max_prefix), np.uint8)
    blocks = iter_suffixes_descending(padded, max_prefix, MemoryBudget(queue_bytes))
    return [
        entry
        for positions, lcp_lengths in blocks
        for entry in zip(positions.tolist(), lcp_lengths.tolist())
    ]


def naive_suffix_sort(text, max_prefix):
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [b"", *(text[start : start + max_prefix] for start in suffix_array)]
    return [
        (start, len(commonprefix(prefixes[rank : rank + 2])))
        for rank, start in enumerate(suffix_array)
    ]


@settings(deadline=None, max_examples=120, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(bytes),
    st.integers(1, 4),
    st.sampled_from([1, 7, 100, 300]),
    st.sampled_from([200, 40_000, 2**26]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    pattern, repeats, max_prefix, queue_bytes
):
    text = pattern * repeats
    assert induced_suffix_sort(text, max_prefix, queue_bytes) == naive_suffix_sort(
        text, max_prefix
    )


def test_deep_recursion_and_large_alphabets_with_spills():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (
        fibonacci,
        (
            generate_text(1, 500) + generate_text(2, 100) + generate_text(1, 400)
        ).encode(),
    ):
        assert induced_suffix_sort(text, 100, 20_000) == naive_suffix_sort(text, 100)


def test_peak_memory_scales_with_budget_not_input_size():
    def measure_peak_bytes(n_words, queue_bytes):
        text = generate_text(3, n_words).encode()
        blocks = iter_suffixes_descending(
            np.frombuffer(text + bytes(20), np.uint8), 20, MemoryBudget(queue_bytes)
        )
        tracemalloc.start()
        n_suffixes = sum(len(positions) for positions, _ in blocks)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n_suffixes == len(text)
        return peak

    unbounded_peak = measure_peak_bytes(60_000, 2**28)
    small_text_peak = measure_peak_bytes(20_000, 2**20)
    large_text_peak = measure_peak_bytes(60_000, 2**20)
    assert large_text_peak < min(1.3 * small_text_peak, unbounded_peak / 4)


def test_spilling_queue_is_a_stable_priority_queue():
    rng = np.random.default_rng(0)
    bucket_edges = np.unique([*range(0, 2000, 10), *range(1, 2000, 30)])
    queue = SpillingQueue(bucket_edges, MemoryBudget(3000))
    heap = []
    lower_bound = 0
    for step in range(100):
        rows = np.column_stack(
            [
                np.sort(rng.integers(lower_bound, lower_bound + 60, 80)),
                np.arange(80) + 80 * step,
            ]
        )
        queue.push(rows)
        for row in rows.tolist():
            heapq.heappush(heap, row)
        popped, lower_bound = queue.pop()
        assert popped.tolist() == [heapq.heappop(heap) for _ in popped]
        assert heap[0][0] >= lower_bound
