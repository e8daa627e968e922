import tracemalloc

import pyarrow as pa

from ledgerlens.llm.arrow_rows import rows_of


def test_only_a_few_rows_are_python_objects_at_a_time():
    texts = [f"{n:05d}" * 1000 for n in range(4000)]
    batch = pa.RecordBatch.from_pydict({"id": range(4000), "text": texts})
    tracemalloc.start()
    try:
        assert all(row == (n, texts[n]) for n, row in enumerate(rows_of([batch, batch.slice(0, 0)])))
        held = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert held < batch.nbytes / 5
