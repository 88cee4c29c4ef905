"""Run history and model registry as ordinary tables: lookups, registration and promotion.

``runs`` holds one row per tracked run (tags, params and metrics as maps) and
``versions`` one row per registered model version. Every lookup covers all
models at once; the per-model tables it produces are small and are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.functions.columns import parse_utc_iso, utc_iso_text, weight_of
from modelherd.sources.tables import FEATURES

PRODUCTION = "Production"
ARCHIVED = "Archived"
UNSTAGED = "None"
INFINITY = float("inf")


def metric(name: str):
    """A value of the run's ``metrics`` map; null when the key is missing."""
    return F.try_element_at(F.col("metrics"), F.lit(name))


def tag(name: str):
    return F.try_element_at(F.col("tags"), F.lit(name))


def highest_in_stage(versions: DataFrame, stage: str = PRODUCTION, version_col: str = "version",
                     run_col: str = "run_id") -> DataFrame:
    """Per model, the highest version whose stage is exactly ``stage`` and its run."""
    return (versions.where(F.col("stage") == F.lit(stage))
            .groupBy("model_name")
            .agg(F.max("version").alias(version_col), F.max_by("run_id", "version").alias(run_col)))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Highest version of every model in every stage, with that version's run."""
    return (versions.groupBy("model_name", "stage")
            .agg(F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id")))


def production_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model with a production version: version, run, RMSE, training time and the training_date tag.

    ``cutoff`` is the run's training_ts, the high-water mark after which rows count as new.
    """
    prod = highest_in_stage(versions)
    facts = runs.select(
        "run_id", F.col("training_ts").alias("cutoff"), metric("rmse").alias("rmse"),
        parse_utc_iso(tag("training_date")).alias("trained_at"),
    )
    return prod.join(facts, "run_id", "left")


def production_baseline(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per model in runs with its production version, RMSE and training times (nulls if none)."""
    models = runs.select("model_name").distinct()
    prod = production_runs(versions, runs)
    return models.join(prod, "model_name", "left").select(
        "model_name", "version", "run_id", "rmse", F.col("cutoff").alias("training_ts"), "trained_at",
    )


def register_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Next version numbers, in stage 'None', for finished training runs not yet registered.

    Candidates of a model are numbered by (training_ts, run_id) after the model's
    highest existing version. Running it again on the updated registry gives no rows.
    """
    registered = versions.select("run_id").distinct()
    cands = (runs.where((F.col("status") == "FINISHED") & F.col("training_ts").isNotNull())
             .select("model_name", "run_id", "training_ts")
             .join(registered, "run_id", "left_anti"))
    top = versions.groupBy("model_name").agg(F.max("version").alias("top"))
    order = Window.partitionBy("model_name").orderBy("training_ts", "run_id")
    return cands.join(top, "model_name", "left").select(
        "model_name",
        (F.coalesce(F.col("top"), F.lit(0)) + F.row_number().over(order)).cast("bigint").alias("version"),
        "run_id",
        F.lit(UNSTAGED).alias("stage"),
    )


def promotion_decision(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model with an unstaged version: should its newest one replace production, by recorded RMSE.

    A missing RMSE counts as infinity; a tie keeps the incumbent; no incumbent promotes.
    """
    rmse = runs.select("run_id", metric("rmse").alias("rmse"))
    cand = (highest_in_stage(versions, UNSTAGED, "candidate_version", "cand_run")
            .join(rmse.withColumnRenamed("run_id", "cand_run").withColumnRenamed("rmse", "candidate_rmse"),
                  "cand_run", "left"))
    inc = (highest_in_stage(versions, PRODUCTION, "incumbent_version", "inc_run")
           .join(rmse.withColumnRenamed("run_id", "inc_run").withColumnRenamed("rmse", "incumbent_rmse"),
                 "inc_run", "left"))
    both = cand.join(inc, "model_name", "left")
    inf = F.lit(INFINITY)
    promote = (F.col("incumbent_version").isNull()
               | (F.coalesce(F.col("candidate_rmse"), inf) < F.coalesce(F.col("incumbent_rmse"), inf)))
    return both.select("model_name", "candidate_version", "candidate_rmse", "incumbent_version",
                       "incumbent_rmse", promote.alias("promote"))


def apply_promotions(versions: DataFrame, winners: DataFrame) -> DataFrame:
    """New registry snapshot: each winner (model_name, version) moves to Production and the
    model's other Production versions are archived; every other row keeps its stage."""
    w = winners.select("model_name", F.col("version").alias("winner_version"))
    joined = versions.join(w, "model_name", "left")
    stage = (F.when(F.col("winner_version").isNull(), F.col("stage"))
             .when(F.col("version") == F.col("winner_version"), F.lit(PRODUCTION))
             .when(F.col("stage") == PRODUCTION, F.lit(ARCHIVED))
             .otherwise(F.col("stage")))
    cols = [c for c in versions.columns if c != "stage"]
    return joined.select(*cols, stage.alias("stage")).select(*versions.columns)


def stage_transition(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply ``promotion_decision``: winners to Production, the versions they replace archived.

    Every column of ``versions`` stays; a row whose stage changes gets the current time as its
    ``stage_ts``, where there is such a column.
    """
    winners = (promotion_decision(runs, versions).where("promote")
               .select("model_name", F.col("candidate_version").alias("version")))
    after = apply_promotions(versions.withColumn("stage before", F.col("stage")), winners)
    if "stage_ts" in versions.columns:
        moved = ~F.col("stage").eqNullSafe(F.col("stage before"))
        after = after.withColumn("stage_ts", F.when(moved, F.current_timestamp()).otherwise(F.col("stage_ts")))
    return after.select(*versions.columns)


def best_run_per_model(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model, the finished run with the lowest RMSE (ties: earlier training, smaller run id)."""
    r = metric("rmse")
    considered = runs.where((F.col("status") == "FINISHED") & F.col("training_ts").isNotNull()
                            & r.isNotNull() & ~F.isnan(r))
    best = (considered.groupBy("model_name")
            .agg(F.min(F.struct(r.alias("rmse"), F.col("training_ts"), F.col("run_id"))).alias("b"))
            .select("model_name", "b.run_id", "b.rmse", "b.training_ts"))
    version_of = versions.groupBy("run_id").agg(F.max("version").alias("version"))
    return best.join(version_of, "run_id", "left").select("model_name", "run_id", "rmse", "training_ts", "version")


def run_metric_history(runs: DataFrame) -> DataFrame:
    """One row per run and logged metric, for history charts across models."""
    return runs.select("run_id", "model_name", "experiment", "training_ts", "status",
                       F.explode("metrics").alias("metric", "value"))


def run_metadata(runs: DataFrame) -> DataFrame:
    """The metadata line of every training run: id, model, UTC training time, model type, features."""
    return runs.where(F.col("training_ts").isNotNull()).select(
        "run_id", "model_name", utc_iso_text("training_ts").alias("training_timestamp"),
        tag("model_type").alias("model_type"), "features",
    )


def coefficient_table(coefficients: DataFrame, versions: DataFrame, features=FEATURES) -> DataFrame:
    """One row per stored model: weights aligned to feature names, with its registry version."""
    reg = versions.groupBy("run_id").agg(
        F.max("version").alias("version"),
        F.max_by("model_name", "version").alias("model_name"),
        F.max_by("stage", "version").alias("stage"),
    )
    aligned = coefficients.select(
        "run_id", *[weight_of("features", "weights", f).alias(f"w_{f}") for f in features], "intercept",
    )
    return aligned.join(reg, "run_id", "left").select(
        "run_id", "model_name", "version", "stage", *[f"w_{f}" for f in features], "intercept",
    )


def stage_coefficients(versions: DataFrame, coefficients: DataFrame, stage: str = PRODUCTION,
                       require_coefficients_first: bool = False) -> DataFrame:
    """Per model, the coefficients of its highest version in ``stage``.

    By default the highest version is chosen first and models whose run has no
    coefficients are left out; with ``require_coefficients_first`` the highest
    version that has coefficients is chosen instead.
    """
    coef = coefficients.select("run_id", "features", "weights", "intercept")
    if require_coefficients_first:
        staged = versions.where(F.col("stage") == stage).join(coef.select("run_id"), "run_id", "left_semi")
        top = highest_in_stage(staged, stage)
    else:
        top = highest_in_stage(versions, stage)
    return top.join(coef, "run_id", "inner").select("model_name", "version", "run_id", "features",
                                                     "weights", "intercept")


def production_coefficients(versions: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Coefficients of every model's highest Production version (models without them are left out)."""
    return stage_coefficients(versions, coefficients, PRODUCTION)


def version_lineage(versions: DataFrame, runs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Per registered version: its run's training time, model type, data source, penalty
    settings and recorded accuracy, and whether its coefficients are stored."""
    stored = coefficients.select("run_id").distinct().withColumn("has_coefficients", F.lit(True))
    r = runs.select(
        "run_id", "training_ts", "status", tag("model_type").alias("model_type"),
        tag("data_source").alias("data_source"),
        F.try_element_at(F.col("params"), F.lit("regParam")).try_cast("double").alias("reg_param"),
        F.try_element_at(F.col("params"), F.lit("elasticNetParam")).try_cast("double").alias("elastic_net_param"),
        metric("rmse").alias("rmse"), metric("r2").alias("r2"), metric("mae").alias("mae"),
    )
    return (versions.select("model_name", "version", "stage", "stage_ts", "run_id")
            .join(r, "run_id", "left").join(stored, "run_id", "left")
            .select("model_name", "version", "stage", "stage_ts", "run_id", "training_ts", "status", "model_type",
                    "data_source", "reg_param", "elastic_net_param", "rmse", "r2", "mae",
                    F.coalesce(F.col("has_coefficients"), F.lit(False)).alias("has_coefficients")))
