"""Queries over labelled rows: validation, cleaning, upserts, splits and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelherd.operators import quality, splits
from modelherd.session import fresh_dir
from modelherd.sources.sinks import materialize
from modelherd.sources.tables import FEATURES, Tables


def quarantine_incoming(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows that fail validation, each with the first failing check."""
    return quality.quarantine_rows(Tables(spark, root).incoming)


def merge_incoming_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Observations after applying the good incoming rows as upserts by obs_id.

    The merged table is written as a new observations version (under ``out``, a new
    folder by default) and read back, so what is returned is what was stored.
    """
    t = Tables(spark, root)
    merged = quality.merge_upserts(t.observations, t.incoming)
    path = f"{out or fresh_dir(spark, 'observations')}/observations"
    return materialize(merged, path)


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Training-ready observations: valid, copies collapsed, conflicts dropped, segment normalised."""
    return quality.clean_observations(Tables(spark, root).observations)


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Observation ids recorded more than once with different values."""
    return quality.conflicting_duplicates(Tables(spark, root).observations)


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every observation id with its keyed uniform number and split."""
    return splits.keyed_train_test_split(Tables(spark, root).observations)


def assemble_features(spark: SparkSession, root: str, features: list[str] | None = None,
                      skip_invalid: bool = True) -> DataFrame:
    """Observation features packed into one array per row, in list order (rows that cannot be
    assembled are skipped here; pass ``skip_invalid=False`` to fail on them instead)."""
    return splits.assemble_features(Tables(spark, root).observations, features or FEATURES,
                                    skip_invalid=skip_invalid)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per model: usable rows and the train and test split sizes."""
    obs = Tables(spark, root).observations
    return splits.split_sizes(obs, quality.clean_observations(obs))


def feature_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model and numeric column: null, NaN and infinite counts and the finite range."""
    return quality.feature_quality_summary(Tables(spark, root).observations)


__all__ = [
    "assemble_features", "clean_observations", "conflicting_duplicates", "feature_quality_summary",
    "keyed_train_test_split", "merge_incoming_upsert", "quarantine_incoming", "split_sizes",
]
