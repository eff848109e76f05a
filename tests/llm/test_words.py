import pyarrow as pa

from cinestat.llm.words import SLICE_BYTES, sliced


def test_slices_of_a_batch_are_lowered_one_at_a_time():
    texts = [None, "", *(f"ÄB {i} " + "Word " * 400 for i in range(8000))]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    held, found, most = pa.total_allocated_bytes(), [], 0
    for rows, slice_texts in sliced(iter([batch]), lower=True):
        assert rows.num_rows == len(slice_texts)
        found += slice_texts
        most = max(most, pa.total_allocated_bytes() - held)
    assert found == [(t or "").lower().encode() for t in texts]
    assert most < 4 * SLICE_BYTES  # the batch has 16 MB
