import pyarrow as pa
from pyspark.sql import functions as F

from tradelake.llm.tables import map_batches, sampled_ids


def test_batches_are_cut_and_keep_all_rows(spark):
    rows = [(i, None if i % 5 == 0 else f"text {i}") for i in range(23)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        assert batch.num_rows <= 4
        return batch

    assert sorted(map(tuple, map_batches(docs, run, docs.schema, rows=4).collect())) == rows


def test_a_sample_is_the_rows_of_smallest_hash(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    order = F.xxhash64(F.lit(17), "doc_id")
    for most in (0, 50, 3000, 20_000, 90_000):
        assert sampled_ids(ids, "doc_id", most).collect() == ids.orderBy(order).limit(most).collect()
    assert sampled_ids(ids.limit(0), "doc_id", 5).isEmpty()
