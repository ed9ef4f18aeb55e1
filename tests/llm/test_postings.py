import pyarrow.parquet as pq

from segmentary.llm import decontamination


def test_postings_are_written_in_small_row_groups(spark):
    words = "array_join(transform(sequence(1, 15000), x -> hex(xxhash64(id, x))), ' ') AS text"
    docs = spark.range(0, 120, 1, 1).selectExpr("id AS doc_id", words)
    index = decontamination.build_index(docs, segment_bytes=1)
    assert index.count() == 120
    for file in index.inputFiles():
        held = pq.ParquetFile(file.removeprefix("file://")).metadata
        sizes = [held.row_group(i).total_byte_size for i in range(held.num_row_groups)]
        assert max(sizes) < 12 << 20
