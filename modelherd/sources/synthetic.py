"""Generated training tables: ids, and uniform features with a linear target plus noise.

With U(s) uniform on [0, 1) from seed s, the default table is

    feature1 = 100 U(42), feature2 = 50 U(123), feature3 = 25 U(456)
    target   = 0.5 feature1 + 0.3 feature2 + 0.2 feature3 + 10 U(789)

so a correct fit recovers the weights with intercept 5, RMSE about 2.887 and R^2 about 0.965.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature scales, seeds, true weights and noise scale of the generated table.
SCALES = (100.0, 50.0, 25.0)
FEATURE_SEEDS = (42, 123, 456)
WEIGHTS = (0.5, 0.3, 0.2)
NOISE = 10.0
NOISE_SEED = 789


def range_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Ids in [start, end)."""
    return spark.range(start, end)


def synthetic_regression(spark: SparkSession, n: int = 10_000, scales=SCALES, weights=WEIGHTS, noise: float = NOISE,
                         seeds=FEATURE_SEEDS, noise_seed: int = NOISE_SEED, keyed: bool = True) -> DataFrame:
    """A training table (id, feature1..k, target) of ``n`` rows.

    With ``keyed`` the uniforms come from the keyed hash of (seed, 'generated:' id), so the
    table is the same however it is partitioned, and its numbers never coincide with
    the keyed train/test split of the same ids; otherwise ``rand(seed)`` is used.
    """
    from modelherd.functions.columns import keyed_uniform

    key = F.concat(F.lit("generated:"), F.col("id").cast("string"))

    def u(seed: int):
        return keyed_uniform(key, seed) if keyed else F.rand(seed)

    df = spark.range(0, n)
    names = [f"feature{i + 1}" for i in range(len(scales))]
    for name, scale, seed in zip(names, scales, seeds):
        df = df.withColumn(name, F.lit(scale) * u(seed))
    target = F.lit(noise) * u(noise_seed)
    for name, w in zip(names, weights):
        target = target + F.lit(w) * F.col(name)
    return df.withColumn("target", target)


def write_ids(spark: SparkSession, path: str, n: int = 1000, fmt: str = "parquet") -> DataFrame:
    """Write ids 0 .. n-1 as a table (replacing any table there) and return what was written."""
    from modelherd.sources.sinks import table_overwrite

    table_overwrite(range_source(spark, 0, n), path, fmt)
    return spark.read.format(fmt).load(path)
