"""Jobs: outputs written, registry snapshots consistent, and reruns that add nothing."""

import json
import os

import pytest

from modelherd.operators import registry
from modelherd.plans import data, ingest, serving
from modelherd.sources.tables import Tables


def test_ingest_job_counts_add_up_and_rerun_changes_nothing(spark, sf001, scratch):
    state = f"{scratch}/ingest"
    report = ingest.ingest_incoming_job(spark, sf001, state).collect()
    t = Tables(spark, sf001)
    assert sum(r.rows for r in report) == t.incoming.count()
    for r in report:
        assert r.rows == r.quarantined + r.duplicates + r.superseded + r.applied
    observations = ingest.stored_observations(spark, state)
    merged, snapshot = observations.read(), observations.store.latest().number
    expected = data.merge_incoming_upsert(spark, sf001, f"{scratch}/m")
    expected = expected.select(*merged.columns)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    q_before = spark.read.parquet(f"{state}/quarantine").count()
    rerun = ingest.ingest_incoming_job(spark, sf001, state).collect()
    assert rerun == []
    assert spark.read.parquet(f"{state}/quarantine").count() == q_before
    assert observations.store.latest().number == snapshot


def test_a_small_ingest_writes_few_buckets(spark, sf0001, scratch):
    from modelherd.sources.tables import INCOMING, table_path

    state, t = f"{scratch}/ingest", Tables(spark, sf0001)
    ingest.ingest_incoming_job(spark, sf0001, state)
    observations = ingest.stored_observations(spark, state)
    before, rows = observations.store.latest(), observations.read().count()
    late = spark.read.schema(INCOMING).parquet(table_path(sf0001, "incoming")).where("feature1 is not null and not isnan(feature1)").limit(1).selectExpr(
        "5 * 10000000 + 1 as obs_id", "model_name", "1D as feature1", "2D as feature2", "3D as feature3", "target", "event_ts", "arrived_ts", "'landing/new' as source_file")
    assert [r.applied for r in ingest.ingest(spark, late, t.observations, state).collect()] == [1]
    after = observations.store.latest()
    assert sum(before.parts.get(b) != p for b, p in after.parts.items()) == 1
    assert observations.read().count() == rows + 1


def test_serving_rerun_appends_nothing(spark, sf001, scratch):
    log = f"{scratch}/log"
    first = serving.serve_requests(spark, sf001, log).count()
    assert serving.serve_requests(spark, sf001, log).count() == first


def test_ingest_rerun_after_lost_ledger_quarantines_nothing_twice(spark, sf001, scratch):
    from modelherd.operators.quality import quarantine_rows
    from modelherd.plans.ingest import ingest
    from modelherd.sources.tables import INCOMING, OBSERVATIONS

    landed = spark.read.schema(INCOMING).parquet(f"{sf001}/incoming.parquet")
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{sf001}/observations.parquet")
    first = f"{scratch}/first"
    ingest(spark, landed, obs, first)
    once = spark.read.parquet(f"{first}/quarantine").count()
    # Simulate a run that stopped before recording its files: ingest again into a copy
    # of the state that has the quarantine but no ledger.
    second = f"{scratch}/second"
    spark.read.parquet(f"{first}/quarantine").write.partitionBy("source_file").parquet(f"{second}/quarantine")
    ingest(spark, landed, obs, second)
    assert spark.read.parquet(f"{second}/quarantine").count() == once
    assert once == quarantine_rows(landed).count()
