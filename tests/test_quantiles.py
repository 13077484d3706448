"""Exact quantiles of columns with many ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from suite_analytics.functions.quantiles import exact_quantile


@pytest.mark.parametrize("value", ["id % 2", "id % 3", "if(id < 100000, 7, id)", "id * 0.5"])
def test_quantiles_equal_numpy(spark, value):
    table = spark.range(120_000).select(F.expr(value).cast("double").alias("x"))
    values = table.toPandas()["x"]
    for q in (0.0, 0.5, 0.95, 1.0):
        assert exact_quantile(table, "x", q) == pytest.approx(np.quantile(values, q), abs=1e-12)
