"""Readers and writers round-trip their rows in every supported file format."""

import pytest

from modelherd.plans.monitor import baseline_snapshot
from modelherd.sources.sinks import materialize, predictions_sink, table_exists, table_overwrite
from modelherd.sources.tables import table_scan


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_predictions_sink_round_trip(spark, tmp_path, fmt):
    scored = spark.createDataFrame([(1.0, 2.0, 3.0, 10.0, 9.5), (4.0, 5.0, 6.0, 20.0, None)],
                                   "feature1 double, feature2 double, feature3 double, target double, prediction double")
    predictions_sink(scored, str(tmp_path), ["feature1", "feature2", "feature3"], fmt=fmt)
    back = table_scan(spark, f"{tmp_path}/predictions", fmt,
                      schema=spark.createDataFrame([], "features array<double>, target double, prediction double").schema)
    got = sorted((tuple(r.features), r.target, r.prediction) for r in back.collect())
    assert got == [((1.0, 2.0, 3.0), 10.0, 9.5), ((4.0, 5.0, 6.0), 20.0, None)]


def test_overwrite_replaces_and_exists(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not table_exists(spark, path)
    table_overwrite(spark.range(5), path)
    table_overwrite(spark.range(3), path)
    assert table_exists(spark, path)
    assert sorted(r.id for r in table_scan(spark, path).collect()) == [0, 1, 2]


def tasks_of(folder):
    return {file.name.split("-")[1] for file in folder.glob("*/part-*")}


def test_folders_of_few_rows_are_made_by_many_tasks(spark, tmp_path):
    rows = [(f"run{i % 40}", i) for i in range(120)] + [(None, 1), (None, 1), ("run0", None), ("a b/c", 2), ("a b/c", 2)]
    df = spark.createDataFrame(rows, "run_id string, n int")
    found = materialize(df, str(tmp_path / "t"), partition_by=["run_id"], few_rows=True)
    assert sorted(map(tuple, found.select("run_id", "n").collect()), key=str) == sorted(rows, key=str)
    assert len(tasks_of(tmp_path / "t")) > 4 and len(list((tmp_path / "t").glob("*/part-*"))) == 42
    assert materialize(df.limit(0), str(tmp_path / "none"), partition_by=["run_id"], few_rows=True).count() == 0


def test_profiles_of_a_baseline_are_stored_by_many_tasks(spark, sf001, tmp_path):
    assert baseline_snapshot(spark, sf001, str(tmp_path)).count() > 0
    assert len(tasks_of(tmp_path / "profile")) > 1
