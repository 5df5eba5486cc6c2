"""Memory that a worker needs for long batches of text."""

import tracemalloc

import pyarrow as pa

from vigia.llm.hashing import WHITE_SPACE, grams_of, slices, words_of


def test_a_long_batch_of_texts_is_hashed_in_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [f"word{i} and other words " * 50 for i in range(4000)]})
    tracemalloc.start()
    try:
        words = 0
        for part in slices(iter([texts]), "text"):
            found = words_of(part.column("text"), WHITE_SPACE)
            words += len(found.hashes)
            grams_of(found, 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 4000 * 200
    assert peak < 40e6
