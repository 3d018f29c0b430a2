"""What a task needs at once doesn't follow the size of its batches. The texts are made up for the test."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from crashlens.llm import near_copies


def test_texts_are_counted_in_small_portions():
    texts = [" ".join(f"word{(i * j) % 997}" for j in range(300)) for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    list(near_copies._count_texts([batch.slice(0, 10)]))
    tracemalloc.start()
    try:
        list(near_copies._count_texts([batch]))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
