"""Global positions, ranks and range lookups agree with brute-force Python versions on
small hand-built rows with ties and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.ordering import with_dense_rank, with_position, with_rank_stats
from quarry.operators.relational import group_ranks, ntile_of_position


def test_position_and_running_sum_match_python(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    out = with_position(df, [F.col("v").desc(), F.col("id").asc()], "pos",
                        running={"run": F.col("v")}).collect()
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))
    by_id = {r["id"]: r for r in out}
    running = 0
    for pos, r in enumerate(expected, start=1):
        running += r[2]
        assert by_id[r[0]]["pos"] == pos
        assert by_id[r[0]]["run"] == running


def test_dense_rank_and_rank_stats(spark):
    values = [5.5, 3.0, 5.5, None, 1.0, 3.0, 3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    dense = {r["id"]: r["r"] for r in with_dense_rank(df, "v", name="r").collect()}
    distinct_desc = sorted({v for v in values if v is not None}, reverse=True)
    for i, v in enumerate(values):
        assert dense[i] == (distinct_desc.index(v) + 1 if v is not None else len(distinct_desc) + 1)
    stats = {r["id"]: r for r in with_rank_stats(df, "v", [F.col("id").asc()]).collect()}
    assert stats[1]["__first_pos"] == 3 and stats[1]["__last_pos"] == 5


def test_group_ranks_match_sql_windows(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), f"s{i:03d}", rng.randint(0, 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    ours = {r["id"]: (r["row_number"], r["rank"], r["dense_rank"])
            for r in group_ranks(df, ["g"], "v", [F.col("id").asc()]).collect()}
    df.createOrReplaceTempView("ranked_input")
    ref = spark.sql("""SELECT id, row_number() OVER (PARTITION BY g ORDER BY v DESC, id) AS a,
                              rank() OVER (PARTITION BY g ORDER BY v DESC) AS b,
                              dense_rank() OVER (PARTITION BY g ORDER BY v DESC) AS c FROM ranked_input""")
    assert ours == {r["id"]: (r["a"], r["b"], r["c"]) for r in ref.collect()}


def test_ntile_rule(spark):
    for total in (1, 7, 10, 23, 100):
        df = spark.range(1, total + 1).select(F.col("id").alias("p"))
        ours = [r[0] for r in df.select(ntile_of_position(F.col("p"), F.lit(total), 10)).collect()]
        df.createOrReplaceTempView("ntile_input")
        ref = [r[0] for r in spark.sql("SELECT ntile(10) OVER (ORDER BY p) FROM ntile_input ORDER BY p").collect()]
        assert ours == ref
