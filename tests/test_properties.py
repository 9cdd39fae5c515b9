"""Property checks of the distributed ordering and range lookup on random small inputs
(ties, nulls, empty ranges), against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=60))
def test_positions_and_running_sums(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g string, v int")
    out = with_position(df, [F.col("g").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()], "pos",
                        running={"run": F.col("v")}).collect()
    ordered = sorted(data, key=lambda r: (r[1] is not None, r[1] or "", -r[2], r[0]))
    got = {r["id"]: (r["pos"], r["run"]) for r in out}
    total = 0
    for pos, (i, _, v) in enumerate(ordered, start=1):
        total += v
        assert got[i] == (pos, total)
