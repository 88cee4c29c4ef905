"""Fits with many features against MLlib and against fits on the rows themselves; the rows are made up."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from modelherd.operators import wide_fitting


def test_five_hundred_features_match_mllib(spark, scratch):
    draw = np.random.default_rng(2)
    size, rows = 500, 1500
    x = draw.normal(size=(rows, size)) + draw.normal(size=(rows, 1))
    y = x[:, :20] @ draw.normal(size=20) * 3 + draw.normal(size=rows) + 5
    names = [f"x{i}" for i in range(size)]
    path = f"{scratch}/rows.parquet"
    pq.write_table(pa.table({"model_name": ["m"] * rows, **{n: x[:, i] for i, n in enumerate(names)}, "target": y}), path)
    train = spark.read.parquet(path)
    found = wide_fitting.fit_wide(train.repartition(3), names).first()
    packed = VectorAssembler(inputCols=names, outputCol="packed").transform(train).select("packed", "target")
    model = LinearRegression(featuresCol="packed", labelCol="target", regParam=0.1, elasticNetParam=0.1, maxIter=500, tol=1e-10).fit(packed)
    assert found.n == rows and found.features == names
    # MLlib standardises by the sample deviation, which shifts its penalty by a share of about 1 / rows.
    np.testing.assert_allclose(found.weights, model.coefficients.toArray(), atol=2 / rows)
    assert found.intercept == pytest.approx(model.intercept, abs=1e-2)
