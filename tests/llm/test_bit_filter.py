from pyspark.sql import functions as F

from modelherd.llm.bit_filter import rows_with_keys


def test_rows_keep_columns_that_only_spark_can_hold(spark):
    rows = spark.range(2000).select(F.xxhash64("id").alias("key"), "id", F.make_interval(F.lit(1), F.col("id").cast("int")).alias("span"))
    found = rows_with_keys(rows, "key", rows.where("id % 100 = 0").select("key"))
    assert found.columns == rows.columns
    assert {r.id for r in found.select("id", F.col("span").cast("string")).collect()} >= set(range(0, 2000, 100))
    assert found.count() < 100
