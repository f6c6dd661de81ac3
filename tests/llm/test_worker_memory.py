"""How much memory text workers take at once.  The texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from footfall.llm import near_duplicates, stretches, words


@pytest.mark.parametrize("work", [near_duplicates._sketched(5), near_duplicates._full_sets(5), stretches.anchored(words.words, 50, 8)])
def test_a_batch_of_texts_takes_bounded_memory(work):
    draw = random.Random(4)
    texts = [" ".join(str(draw.randrange(5000)) for _ in range(800)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        assert sum(1 for _ in work(iter([batch]))) > 1
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
