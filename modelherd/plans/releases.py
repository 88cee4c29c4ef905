"""Checks around a release: input skew, drift by delivery, replay of a candidate, and rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.functions.columns import all_finite, finite_or_null, linear_prediction
from modelherd.functions.joins import broadcast_if_small
from modelherd.functions.payloads import payload_error, record_values, request_records
from modelherd.operators import distributions, drift, profiles, registry, scoring, serving
from modelherd.plans.monitor import Signals
from modelherd.session import fresh_dir
from modelherd.sources.registry_store import open_registry
from modelherd.sources.sinks import materialize
from modelherd.sources.tables import FEATURES, LABEL, Tables


def _valid_records(requests: DataFrame) -> DataFrame:
    """(request_id, model_name, ts, position, features) of every record that clients sent, retries counted once."""
    sent = serving.dedupe_requests(requests).withColumn("records", request_records("payload"))
    valid = sent.where(payload_error(F.col("records")).isNull())
    return valid.select("request_id", "model_name", "ts", F.posexplode(record_values(F.col("records"))).alias("position", "r")).select(
        "request_id", "model_name", "ts", "position", "r.*")


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Values that clients send for scoring against each production model's training data."""
    s = Signals(spark, root)
    models = s.cutoffs.where("cutoff is not null").select("model_name", "cutoff")
    current = _valid_records(s.t.requests).join(broadcast_if_small(models), "model_name").where(F.col("ts") > F.col("cutoff"))
    folder = fresh_dir(spark, "skew")
    current = materialize(current.groupBy("model_name").agg(F.count(F.lit(1)).alias("records"), *[
        a for i, f in enumerate(FEATURES) for a in (F.avg(finite_or_null(f)).alias(f"m{i}"), F.stddev_samp(finite_or_null(f)).alias(f"s{i}"))]), f"{folder}/current")
    parts = ", ".join(f"'{f}', m{i}, s{i}" for i, f in enumerate(FEATURES))
    compared = drift.compare_profiles(s.baseline(), current.selectExpr("model_name", f"stack({len(FEATURES)}, {parts}) AS (feature, mean, stddev)"))
    return compared.join(current.select("model_name", "records"), "model_name", "left").select(
        "model_name", "feature", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "current_mean", "current_stddev", "mean_shift", "spread_shift",
        F.col("drift").alias("skew"))


def feature_drift_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each landing file's rows, whatever their event time, against the production baseline."""
    s, keys = Signals(spark, root), ["model_name", "source_file"]
    models = s.cutoffs.where("cutoff is not null").select("model_name")
    current = profiles.feature_profile(s.t.incoming.join(broadcast_if_small(models), "model_name", "left_semi"), by=keys)
    compared = drift.compare_profiles(s.baseline(), current, keys)
    return compared.join(current.select(*keys, "feature", "n"), [*keys, "feature"]).select(
        *keys, "feature", "n", "current_mean", "current_stddev", "mean_shift", "spread_shift", "drift")


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Greatest difference between the distributions of each feature before and after training."""
    s = Signals(spark, root)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), finite_or_null(f).alias("value")) for f in FEATURES])).alias("v")
    sides = [rows.select("model_name", values, F.lit(current).alias("current"))
             for rows, current in ((profiles.baseline_rows(s.t.observations, s.cutoffs), False), (s.current_rows(), True))]
    long = sides[0].unionByName(sides[1]).select("model_name", "v.*", "current").where("value is not null")
    found = distributions.distances(long, ["model_name", "feature"], f"{fresh_dir(spark, 'distributions')}/values")
    grid = s.cutoffs.where("cutoff is not null").select("model_name", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return grid.join(found, ["model_name", "feature"], "left").select("model_name", "feature", count("baseline_n"), count("current_n"), "distance")


def replay_candidate_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer captured requests with each model's newest unstaged version and its production version, and compare.

    Both predictions of every record are stored; stages, routes and the inference log stay as they are.
    """
    t, folder = Tables(spark, root), out or fresh_dir(spark, "replay")
    roles = {role: scoring.aligned(registry.stage_coefficients(t.versions, t.coefficients, stage, True)).withColumnsRenamed(
        {c: f"{role}_{c}" for c in ("version", "intercept", *[f"w_{f}" for f in FEATURES])})
        for role, stage in (("challenger", registry.UNSTAGED), ("champion", registry.PRODUCTION))}
    both = materialize(roles["challenger"].join(roles["champion"], "model_name"), f"{folder}/versions")
    predict = lambda role: linear_prediction(f"{role}_intercept", {f: f"{role}_w_{f}" for f in FEATURES}, {f: f for f in FEATURES}).alias(role)
    answers = _valid_records(t.requests).join(broadcast_if_small(both), "model_name").select(
        "request_id", "position", "model_name", "challenger_version", "champion_version", predict("challenger"), predict("champion"))
    answers = materialize(answers, f"{folder}/predictions").withColumn("apart", F.abs(F.col("challenger") - F.col("champion")))
    keys = ["model_name", "challenger_version", "champion_version"]
    means = answers.groupBy(*keys).agg(
        F.count_if(F.col("position") == 0).alias("requests"), F.count(F.lit(1)).alias("records"), F.avg("champion").alias("champion_mean"),
        F.avg("challenger").alias("challenger_mean"), F.avg("apart").alias("mean_abs_diff"), F.max("apart").alias("max_abs_diff"))
    high = distributions.percentile(answers, ["model_name"], "apart", 0.99, f"{folder}/ranks").withColumnRenamed("percentile", "p99_abs_diff")
    return means.join(high, "model_name").select(*keys, "requests", "records", "champion_mean", "challenger_mean", "mean_abs_diff", "p99_abs_diff", "max_abs_diff")


def rollback_models_job(spark: SparkSession, root: str, out: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Where an archived earlier version predicts recent labelled rows better than a degraded production version, restore it.

    Stages and routes change in one commit. A restored version gets all traffic of its model, if that has routes.
    """
    folder = out or fresh_dir(spark, "rollback")
    store, base = open_registry(spark, root, registry_path or f"{folder}/registry")
    s = Signals(spark, root, base.tables(root))
    recent = materialize(s.recent(), f"{folder}/recent")
    degraded = s.degradation().where("degraded").select("model_name")
    bad = materialize(recent.where("n > 0").join(degraded, "model_name", "left_semi").select(
        "model_name", F.col("version").alias("production_version"), "n", F.col("recent_rmse").alias("production_rmse")), f"{folder}/degraded")
    archived = base.versions.where(F.col("stage") == registry.ARCHIVED).join(bad.select("model_name", "production_version"), "model_name")
    earlier = archived.where("version < production_version").join(base.coefficients.select("run_id", "features", "weights", "intercept"), "run_id")
    rows = s.current_rows().where(all_finite([*FEATURES, LABEL])).select("model_name", *FEATURES, LABEL)
    error = F.col(LABEL) - F.col("prediction")
    tried = scoring.predict(rows, earlier).groupBy("model_name", "version").agg(F.sqrt(F.avg(error * error)).alias("rmse"))
    best = tried.groupBy("model_name").agg(F.min(F.struct("rmse", (-F.col("version")).alias("order"))).alias("best")).select(
        "model_name", (-F.col("best.order")).alias("best_version"), F.col("best.rmse").alias("best_rmse"))
    report = materialize(bad.join(best, "model_name", "left").withColumn(
        "restored", F.coalesce(F.col("best_rmse") < F.col("production_rmse"), F.lit(False))), f"{folder}/report")
    winners = report.where("restored").select("model_name", F.col("best_version").alias("version"))
    before = base.versions.withColumn("stage before", F.col("stage"))
    after = registry.apply_promotions(before, winners).withColumn(
        "stage_ts", F.when(F.col("stage") != F.col("stage before"), F.current_timestamp()).otherwise(F.col("stage_ts")))
    routed = winners.join(base.routes.select("model_name").distinct(), "model_name", "left_semi")
    store.commit(base, "rollback", replace={"versions": after.select(*base.versions.columns), "routes": serving.send_all_traffic(base.routes, routed)})
    return report.select("model_name", "production_version", "n", "production_rmse", "best_version", "best_rmse", "restored")
