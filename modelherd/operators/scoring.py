"""Scoring rows with stored coefficients and measuring accuracy per model, segment or version.

Coefficients are joined to rows by model (or by model and version); Spark
broadcasts them when their size allows and otherwise runs a skew-aware
sort-merge join. Accuracy is one partially combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.functions.columns import all_finite, linear_prediction, weight_of
from modelherd.functions.joins import broadcast_if_small
from modelherd.functions.metrics import regression_aggregates
from modelherd.operators.splits import TEST, with_split
from modelherd.sources.tables import FEATURES, LABEL


def aligned(coefs: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("model_name", "version")) -> DataFrame:
    """Coefficients with one weight column per feature name (``w_<name>``) and ``intercept``."""
    return coefs.select(*keep, *[weight_of("features", "weights", f).alias(f"w_{f}") for f in features], "intercept")


def predict(df: DataFrame, coefs: DataFrame, features: Sequence[str] = FEATURES, on: Sequence[str] = ("model_name",),
            keep: Sequence[str] = ("version",), out: str = "prediction", finite_only: bool = False) -> DataFrame:
    """Join coefficients on ``on`` and add ``out`` = intercept + sum of weight * feature.

    With ``finite_only`` the prediction is null when a feature is null or not finite.
    """
    a = broadcast_if_small(aligned(coefs, features, [*on, *keep]))
    j = df.join(a, list(on), "inner")
    pred = linear_prediction("intercept", {f: f"w_{f}" for f in features}, {f: f for f in features})
    if finite_only:
        pred = F.when(all_finite(features), pred)
    j = j.withColumn(out, pred)
    return j.drop("intercept", *[f"w_{f}" for f in features])


def test_rows(clean: DataFrame, key: str = "obs_id", seed: int = 42, train_weight: float = 0.8) -> DataFrame:
    return with_split(clean, key, seed, train_weight).where(F.col("split") == TEST).drop("split")


def production_model_metrics(clean: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES,
                             label: str = LABEL) -> DataFrame:
    """RMSE, R-squared and MAE of each production model on its held-out (test) rows."""
    scored = predict(test_rows(clean), prod_coefs, features)
    return scored.groupBy("model_name", "version").agg(*regression_aggregates(label, "prediction")) \
        .select("model_name", "version", "n", "rmse", "r2", "mae")


def segment_metrics(clean: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES,
                    label: str = LABEL) -> DataFrame:
    """Accuracy of each production model per (normalised) segment; null segment is its own group."""
    scored = predict(clean, prod_coefs, features, keep=())
    return scored.groupBy("model_name", "segment").agg(*regression_aggregates(label, "prediction")) \
        .select("model_name", "segment", "n", "rmse", "mae", "r2")


def model_rmse(clean: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES,
               label: str = LABEL) -> DataFrame:
    """(model_name, model_rmse) of each production model over all its rows."""
    e = F.col(label) - F.col("prediction")
    return predict(clean, prod_coefs, features, keep=()).groupBy("model_name").agg(
        F.sqrt(F.avg(e * e)).alias("model_rmse"))


def residual_outliers(clean: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES,
                      label: str = LABEL, factor: float = 3.0, model_rmse: DataFrame | None = None) -> DataFrame:
    """Rows whose absolute error is strictly above ``factor`` times their model's RMSE.

    ``model_rmse`` may be given already computed (for example written to storage), so
    the rows are not scored twice to learn it.
    """
    scored = predict(clean, prod_coefs, features, keep=()).withColumn("residual", F.col(label) - F.col("prediction"))
    rmse = model_rmse if model_rmse is not None else scored.groupBy("model_name").agg(
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("model_rmse"))
    return (scored.join(broadcast_if_small(rmse), "model_name", "inner")
            .where(F.abs(F.col("residual")) > F.lit(factor) * F.col("model_rmse"))
            .select("obs_id", "model_name", label, "prediction", "residual", "model_rmse"))


def version_backtest(clean: DataFrame, versions: DataFrame, coefficients: DataFrame,
                     features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Every registered version with coefficients, evaluated on its model's same test rows."""
    per_version = (versions.select("model_name", "version", "run_id", "stage")
                   .join(coefficients.select("run_id", "features", "weights", "intercept"), "run_id", "inner"))
    scored = predict(test_rows(clean), per_version, features, keep=("version", "stage"))
    return scored.groupBy("model_name", "version", "stage").agg(*regression_aggregates(label, "prediction")) \
        .select("model_name", "version", "stage", "n", "rmse", "mae", "r2")


def champion_challenger(clean: DataFrame, challengers: DataFrame, champions: DataFrame,
                        features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Score the challenger and champion of each model on the same test rows and decide promotion."""
    roles = (challengers.withColumn("role", F.lit("challenger"))
             .unionByName(champions.withColumn("role", F.lit("champion"))))
    scored = predict(test_rows(clean), roles, features, keep=("version", "role"))
    e = F.col(label) - F.col("prediction")
    per_role = scored.groupBy("model_name", "role", "version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"))

    def of(role: str, c: str):
        return F.max(F.when(F.col("role") == role, F.col(c)))

    # Both roles come out of one aggregation over the small per-role table (no self-join),
    # so the held-out rows are scored in a single pass.
    out = per_role.groupBy("model_name").agg(
        of("challenger", "version").alias("challenger_version"), of("champion", "version").alias("champion_version"),
        of("challenger", "n").alias("n"), of("challenger", "rmse").alias("challenger_rmse"),
        of("champion", "rmse").alias("champion_rmse")).where(F.col("challenger_version").isNotNull())
    promote = F.col("champion_version").isNull() | (F.col("challenger_rmse") < F.col("champion_rmse"))
    return out.select("model_name", "challenger_version", "champion_version", "n", "challenger_rmse",
                      "champion_rmse", promote.alias("promote"))


def input_examples(clean: DataFrame, prod_coefs: DataFrame, n: int = 100, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per model, its ``n`` rows with the smallest obs_id, with the production prediction.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows of each model in
    every partition before the shuffle, so a large model sends at most ``n`` rows per
    partition to the final ranking.
    """
    models = broadcast_if_small(prod_coefs.select("model_name"))
    rows = clean.join(models, "model_name", "left_semi")
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy("obs_id"))
    top = rows.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")
    scored = predict(top, prod_coefs, features, keep=())
    return scored.select("model_name", "obs_id", *features, "prediction")


def batch_score(df: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Score every row of models with production coefficients; null when a feature is not finite."""
    return predict(df, prod_coefs, features, finite_only=True)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, MAE and R-squared of ``prediction`` against ``label``, per group of ``by``, in one pass."""
    aggs = regression_aggregates(label, prediction)
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
