"""Declared schemas of the tables the library reads, and a reader for a folder of them.

Reads always pass a declared schema, so no file is opened to infer one and a
changed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


OBSERVATIONS = _schema(
    ("obs_id", _L), ("model_name", _S), ("segment", _S),
    ("feature1", _D), ("feature2", _D), ("feature3", _D), ("target", _D), ("event_ts", _TS),
)

INCOMING = _schema(
    ("obs_id", _L), ("model_name", _S),
    ("feature1", _D), ("feature2", _D), ("feature3", _D), ("target", _D),
    ("event_ts", _TS), ("arrived_ts", _TS), ("source_file", _S),
)

RUNS = _schema(
    ("run_id", _S), ("experiment", _S), ("model_name", _S), ("training_ts", _TS), ("status", _S),
    ("features", T.ArrayType(_S)),
    ("tags", T.MapType(_S, _S)), ("params", T.MapType(_S, _S)), ("metrics", T.MapType(_S, _D)),
)

VERSIONS = _schema(("model_name", _S), ("version", _L), ("run_id", _S), ("stage", _S), ("stage_ts", _TS))

COEFFICIENTS = _schema(
    ("run_id", _S), ("features", T.ArrayType(_S)), ("weights", T.ArrayType(_D)), ("intercept", _D),
)

ROUTES = _schema(("model_name", _S), ("target", _S), ("traffic_percentage", T.IntegerType()))

MONITOR_SETTINGS = _schema(
    ("model_name", _S), ("updated_ts", _TS), ("retrain_interval_days", T.IntegerType()),
    ("drift_threshold", _D), ("performance_threshold", _D), ("features", T.ArrayType(_S)),
    ("label", _S), ("output_format", _S), ("enabled", T.BooleanType()),
)

REQUESTS = _schema(
    ("request_id", _L), ("client_request_id", _S), ("model_name", _S), ("ts", _TS),
    ("latency_ms", _D), ("payload", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "incoming": INCOMING,
    "runs": RUNS,
    "versions": VERSIONS,
    "coefficients": COEFFICIENTS,
    "routes": ROUTES,
    "monitor_settings": MONITOR_SETTINGS,
    "requests": REQUESTS,
}

# The feature columns of the observation tables, in their natural order.
FEATURES = ["feature1", "feature2", "feature3"]
LABEL = "target"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(table_path(root, name))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a table by path in the given format (Parquet by default, Delta if installed)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).observations``.

    Tables given by name take the place of the folder's own.
    """

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
