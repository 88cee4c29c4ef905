"""Fitting, scoring and evaluation queries for every model at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.functions.metrics import regression_aggregates
from modelherd.operators import fitting, quality, registry, scoring
from modelherd.operators.splits import TEST, TRAIN, with_split
from modelherd.session import fresh_dir
from modelherd.sources.registry_store import registry_tables
from modelherd.sources.sinks import materialize, table_overwrite
from modelherd.sources.tables import FEATURES, LABEL, Tables


def clean_with_split(spark: SparkSession, root: str) -> DataFrame:
    return with_split(quality.clean_observations(Tables(spark, root).observations))


def fit_ols_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients (intercept and one weight per feature) of every model on its
    clean training rows; models with under four rows or a rank-deficient design are left out."""
    train = clean_with_split(spark, root).where(F.col("split") == TRAIN)
    return fitting.coefficient_terms(fitting.fit_ols(train))


def fit_elastic_net_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net coefficients (regParam 0.1, elasticNetParam 0.1, standardised, with intercept)
    of every model on its clean training rows."""
    train = clean_with_split(spark, root).where(F.col("split") == TRAIN)
    return fitting.coefficient_terms(fitting.fit_elastic_net(train))


def batch_score_incoming(spark: SparkSession, root: str, out: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Score every incoming row with its model's production coefficients; the scored rows are
    written as a table and read back."""
    t = registry_tables(spark, root, registry_path)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    scored = scoring.batch_score(t.incoming, coefs).select("obs_id", "model_name", "version", "event_ts", "prediction")
    path = f"{out or fresh_dir(spark, 'scored')}/scored_incoming"
    return materialize(scored, path)


def save_models(coefs: DataFrame, path: str) -> None:
    """Store each model version (feature list, weights, intercept) in its own folder,
    ``<path>/model=<m>/v=<v>``, in one distributed write.

    The folder names repeat values that the files also hold, so joins on model_name
    use an ordinary column rather than a partition column (which would make Spark prune
    partitions by evaluating the large side of the join a second time).
    """
    out = coefs.select("model_name", "version", "run_id", "features", "weights", "intercept",
                       F.col("model_name").alias("model"), F.col("version").alias("v"))
    table_overwrite(out, path, partition_by=["model", "v"])


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read models stored by :func:`save_models`."""
    return spark.read.schema(
        "model_name string, version bigint, run_id string, features array<string>, weights array<double>, "
        "intercept double, model string, v bigint").parquet(path).drop("model", "v")


def score_saved_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the production models, then score the clean observations in a separate step that
    reads only the saved models."""
    t = Tables(spark, root)
    path = f"{out or fresh_dir(spark, 'models')}/models"
    save_models(registry.production_coefficients(t.versions, t.coefficients), path)
    saved = load_models(spark, path)
    clean = quality.clean_observations(t.observations)
    return scoring.predict(clean, saved).select("obs_id", "model_name", "version", "prediction")


def input_examples(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Per production model: its ``n`` clean rows with the smallest obs_id and their predictions."""
    t = Tables(spark, root)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    return scoring.input_examples(quality.clean_observations(t.observations), coefs, n)


def production_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R-squared and MAE of every production model on its held-out rows."""
    t = Tables(spark, root)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    return scoring.production_model_metrics(quality.clean_observations(t.observations), coefs)


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every production model per customer segment."""
    t = Tables(spark, root)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    return scoring.segment_metrics(quality.clean_observations(t.observations), coefs)


def residual_outliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows whose error is over three times their production model's RMSE.

    The per-model RMSE needs a full pass over the scored rows; it is written once (one
    row per model) and the second pass joins the stored table.
    """
    t = Tables(spark, root)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    clean = quality.clean_observations(t.observations)
    rmse = materialize(scoring.model_rmse(clean, coefs), f"{out or fresh_dir(spark, 'residuals')}/model_rmse")
    return scoring.residual_outliers(clean, coefs, model_rmse=rmse)


def version_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every registered version with coefficients, evaluated on its model's same held-out rows."""
    t = Tables(spark, root)
    return scoring.version_backtest(quality.clean_observations(t.observations), t.versions, t.coefficients)


def champion_challenger_eval(spark: SparkSession, root: str) -> DataFrame:
    """Newest unstaged version against the production version on the same held-out rows."""
    t = Tables(spark, root)
    challengers = registry.stage_coefficients(t.versions, t.coefficients, registry.UNSTAGED, True)
    champions = registry.stage_coefficients(t.versions, t.coefficients, registry.PRODUCTION, True)
    return scoring.champion_challenger(quality.clean_observations(t.observations), challengers, champions)


def notebook_ols_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Least squares per model on the keyed train split; test RMSE and R-squared.

    The test predictions are written per model (``<out>/predictions/model_name=<m>``)
    and the metrics are computed from what was written.
    """
    folder = out or fresh_dir(spark, "notebook")
    rows = clean_with_split(spark, root)
    # The fitted coefficients (one row per model) are written once, so scoring joins the
    # stored table instead of running the fit again.
    fits = materialize(fitting.fit_ols(rows.where(F.col("split") == TRAIN)), f"{folder}/models")
    test = rows.where(F.col("split") == TEST)
    scored = scoring.predict(test, fits.select("model_name", "features", "weights", "intercept"), keep=())
    preds = scored.select("model_name", "obs_id", F.array(*FEATURES).alias("features"), LABEL, "prediction")
    written = materialize(preds, f"{folder}/predictions", partition_by=["model_name"])
    m = written.groupBy("model_name").agg(*regression_aggregates(LABEL, "prediction", ("n_test", "rmse", "mae", "r2")))
    return m.where(F.col("n_test") >= 2).select("model_name", "rmse", "r2", "n_test")
