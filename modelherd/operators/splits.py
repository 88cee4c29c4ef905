"""Keyed train/test splits, feature assembly and split sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.functions.columns import keyed_uniform
from modelherd.sources.tables import FEATURES

TRAIN = "train"
TEST = "test"


def with_split(df: DataFrame, key: str = "obs_id", seed: int = 42, train_weight: float = 0.8,
               u_col: str | None = None) -> DataFrame:
    """Add ``split`` ('train' when the keyed uniform of ``key`` is below ``train_weight``).

    The number depends only on the key, so copies of an id share a split, the split
    ignores partitioning, and adding rows never moves an existing id.
    """
    u = keyed_uniform(key, seed)
    out = df.withColumn(u_col, u) if u_col else df
    src = F.col(u_col) if u_col else u
    return out.withColumn("split", F.when(src < F.lit(train_weight), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def keyed_train_test_split(df: DataFrame, key: str = "obs_id", seed: int = 42, train_weight: float = 0.8) -> DataFrame:
    """One row per distinct key with its uniform number ``u`` and its ``split``."""
    ids = df.select(key).distinct()
    return with_split(ids, key, seed, train_weight, u_col="u").select(key, "u", "split")


def random_split_column(df: DataFrame, seed: int = 42, train_weight: float = 0.8) -> DataFrame:
    """``split`` from ``rand(seed)``: the unkeyed form, which depends on partitioning."""
    return df.withColumn("split", F.when(F.rand(seed) < train_weight, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def check_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail before any row is read when a listed column is missing from the schema."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}; available: {df.columns}")


class UnassemblableRowsError(ValueError):
    """Raised when rows with a null or NaN feature would enter a feature array."""


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, output: str = "features",
                      keep: Sequence[str] = ("obs_id", "model_name"), skip_invalid: bool = False) -> DataFrame:
    """Pack the listed columns into one ``array<double>`` in list order.

    A null or NaN value cannot be assembled: by default the job fails with the count
    of such rows; with ``skip_invalid`` those rows are left out. Infinities are kept.
    """
    check_columns(df, [*features, *keep])
    bad = F.lit(False)
    for f in features:
        bad = bad | F.col(f).isNull() | F.isnan(F.col(f))
    if not skip_invalid:
        n_bad = df.where(bad).count()
        if n_bad:
            raise UnassemblableRowsError(f"{n_bad} rows have a null or NaN feature among {list(features)}")
    packed = F.array(*[F.col(f).cast("double") for f in features]).alias(output)
    return df.where(~bad).select(*keep, packed)


def split_sizes(models: DataFrame, clean: DataFrame, key: str = "obs_id", seed: int = 42,
                train_weight: float = 0.8) -> DataFrame:
    """Per model: usable rows and train and test sizes; models without clean rows get zeros."""
    counted = (with_split(clean, key, seed, train_weight)
               .groupBy("model_name")
               .agg(F.count(F.lit(1)).alias("dataset_size"),
                    F.count_if(F.col("split") == TRAIN).alias("train_size")))
    names = models.select("model_name").distinct()
    out = names.join(counted, "model_name", "left")
    size = F.coalesce(F.col("dataset_size"), F.lit(0)).cast("bigint")
    train = F.coalesce(F.col("train_size"), F.lit(0)).cast("bigint")
    return out.select("model_name", size.alias("dataset_size"), train.alias("train_size"),
                      (size - train).alias("test_size"))
