"""Cases that rarely occur in tables: unfittable models, text after a payload, null fields. All rows are made up."""

import json

from pyspark.sql import functions as F

from modelherd.functions.payloads import payload_error, request_records
from modelherd.plans import registry
from modelherd.sources.sinks import write_json_lines

ROW = '{"feature1": 1, "feature2": 2, "feature3": 3.5}'
GOOD = f'{{"dataframe_records": [{ROW}]}}'


def _rows(spark, name, target):
    rows = [(name, float(i), 2.0 * i, float(i * i % 7), target(i)) for i in range(12)]
    return spark.createDataFrame(rows, "model_name string, feature1 double, feature2 double, feature3 double, target double")


def test_text_after_the_payload_is_bad_json(spark):
    payloads = {GOOD: None, f" {GOOD}\n": None, '{"dataframe_records": []}': None, f"{GOOD} x": "bad_json", f"{GOOD}{GOOD}": "bad_json", f"{GOOD},{GOOD}": "bad_json",
                f"{GOOD}]": "bad_json", f'{GOOD},"x"': "bad_json", "": "bad_json", GOOD[:-3]: "bad_json", f"[{GOOD}]": "bad_json", '{"dataframe_records": [{}]}': "bad_record"}
    table = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = table.select("payload", payload_error(request_records("payload")).alias("error")).collect()
    assert {r.payload: r.error for r in found} == payloads


def test_json_lines_keep_null_fields(spark, scratch):
    write_json_lines(spark.createDataFrame([(1, None)], "a int, b string"), f"{scratch}/out")
    assert [json.loads(r.value) for r in spark.read.text(f"{scratch}/out").collect()] == [{"a": 1, "b": None}]


def test_registry_snapshot_keeps_every_column(spark, sf0001, scratch):
    added = registry.register_versions(spark, sf0001, out=scratch)
    before = spark.read.parquet(f"{sf0001}/versions.parquet")
    after = spark.read.parquet(f"{scratch}/versions")
    assert after.columns == before.columns
    assert after.count() == before.count() + added.count() and after.where(F.col("stage_ts").isNull()).count() == 0
