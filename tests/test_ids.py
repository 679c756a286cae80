from pyspark.sql import functions as F

from orderflow.sources.ids import assign_ids, max_id


def test_ids_are_dense_and_follow_the_key_across_partitions(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).repartition(13)
    numbered = assign_ids(rows, ["k"], 41, "new_id").collect()
    ordered = sorted(numbered, key=lambda r: r.k)
    assert [r.new_id for r in ordered] == list(range(42, 42 + 5000))


def test_empty_input_and_max_id(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert assign_ids(empty, ["k"], 0, "new_id").count() == 0
    assert max_id(empty.withColumnRenamed("k", "id"), "id") == 0
