"""Exact percentiles equal numpy's linear interpolation, also for repeats, nulls and no rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import exact_percentiles

SHARES = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("size", [0, 1, 2, 501])
def test_exact_percentiles(spark, size):
    rng = random.Random(size)
    values = [float(rng.randrange(60)) for _ in range(size)]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    found = exact_percentiles(rows, F.col("v"), SHARES).first()["p"]
    if values:
        assert found == pytest.approx(list(np.quantile(values, SHARES)))
    else:
        assert found == [None] * len(SHARES)
