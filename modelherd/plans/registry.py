"""Queries over the run history and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.operators import registry
from modelherd.session import fresh_dir
from modelherd.sources.sinks import materialize, table_overwrite, write_json_lines
from modelherd.sources.tables import Tables


def register_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New registry rows for finished, unregistered training runs; the registry with them is
    written as a new snapshot next to the returned rows."""
    t = Tables(spark, root)
    new = registry.register_versions(t.runs, t.versions)
    folder = out or fresh_dir(spark, "registry")
    added = materialize(new, f"{folder}/registered")
    snapshot = t.versions.unionByName(added.withColumn("stage_ts", F.current_timestamp()))
    table_overwrite(snapshot, f"{folder}/versions")
    return added


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Highest version of every model in every stage."""
    return registry.latest_versions(Tables(spark, root).versions)


def production_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per model: production version, its RMSE and training times, or nulls."""
    t = Tables(spark, root)
    return registry.production_baseline(t.runs, t.versions)


def promotion_decision(spark: SparkSession, root: str) -> DataFrame:
    """Per model with an unstaged version: promote it over production by recorded RMSE?"""
    t = Tables(spark, root)
    return registry.promotion_decision(t.runs, t.versions)


def stage_transition(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registry snapshot after promotion, written to a new folder and read back."""
    t = Tables(spark, root)
    path = f"{out or fresh_dir(spark, 'registry')}/versions"
    return materialize(registry.stage_transition(t.runs, t.versions), path).select("model_name", "version", "run_id", "stage")


def best_run_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the finished run with the lowest RMSE and its version if registered."""
    t = Tables(spark, root)
    return registry.best_run_per_model(t.runs, t.versions)


def run_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and logged metric."""
    return registry.run_metric_history(Tables(spark, root).runs)


def run_metadata_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One JSON line per training run, written to one folder per export and read back."""
    path = f"{out or fresh_dir(spark, 'metadata')}/run_metadata"
    write_json_lines(registry.run_metadata(Tables(spark, root).runs), path)
    return spark.read.schema("run_id string, model_name string, training_timestamp string, "
                             "model_type string, features array<string>").json(path)


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored models with weights aligned to feature names and their registry version."""
    t = Tables(spark, root)
    return registry.coefficient_table(t.coefficients, t.versions)


def version_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per registered version: training run facts, penalty settings, recorded accuracy and
    whether its coefficients are stored, for audits of what is or was serving."""
    t = Tables(spark, root)
    return registry.version_lineage(t.versions, t.runs, t.coefficients)
