"""Generic operators on small hand-built tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import udf
from quarry.operators import aggregates, joins, layout, quality, reshape, setops, windows
from quarry.sources import files

def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_set_operations(spark):
    # Two depots' valve lists: one repeated row, one null, one code that differs in size.
    north = spark.createDataFrame([(7, 15), (7, 15), (9, None), (12, 40)], "valve int, size int")
    south = spark.createDataFrame([(7, 15), (9, None), (12, 50), (30, 80), (31, 80)], "valve int, size int")
    assert setops.union_all(north, south).count() == 9
    assert setops.union_distinct(north, south).count() == 6
    assert _ids(setops.intersect(north, south)) == [7, 9]
    assert _ids(setops.except_distinct(north, south)) == [12]
    codes_n, codes_s = north.select("valve"), south.select("valve")
    assert _ids(setops.symmetric_difference(codes_n, codes_s)) == [30, 31]
    assert _ids(setops.intersect_all(north, north)) == [7, 7, 9, 12]
    assert _ids(setops.except_all(north, south)) == [7, 12]
    rel = setops.set_relation(codes_n, codes_s).first()
    assert rel["is_subset"] and rel["is_proper_subset"] and not rel["is_disjoint"]
    cat = spark.createDataFrame([("x",), ("y",), ("z",), ("w",)], "sku string")
    la = spark.createDataFrame([("x",), ("y",), ("q",)], "sku string")
    lb = spark.createDataFrame([("y",), ("z",)], "sku string")
    got = {r["sku"]: r["status"] for r in setops.compare_inventory(cat, la, lb, "sku").collect()}
    assert got == {"x": "only_a", "y": "both", "z": "only_b", "w": "missing", "q": "unknown"}


def test_reshape(spark):
    df = spark.createDataFrame([("a", "p", 1), ("a", "q", 2), ("b", "p", 3), ("b", "p", 4)],
                               "k string, c string, v int")
    wide = {r["k"]: (r["p"], r["q"]) for r in reshape.pivot(df, ["k"], "c", "v", ["p", "q"]).collect()}
    assert wide == {"a": (1, 2), "b": (7, 0)}
    with pytest.raises(Exception):
        reshape.pivot(df, ["k"], "c", "v", ["p", "q"], strict=True).collect()
    long = reshape.unpivot(spark.createDataFrame([("a", 1, 2)], "k string, x int, y int"), ["k"], ["x", "y"])
    assert sorted((r["variable"], r["value"]) for r in long.collect()) == [("x", 1), ("y", 2)]
    codes = reshape.map_codes(df, "c", {"p": "Paid"}, "Other", "label")
    assert sorted({r["label"] for r in codes.collect()}) == ["Other", "Paid"]
    bands = reshape.classify(df, [(F.col("v") >= 4, "high"), (F.col("v") >= 2, "mid")], "low", "band")
    assert [r["band"] for r in bands.orderBy("v").collect()] == ["low", "mid", "mid", "high"]
    clipped = reshape.clip(spark.createDataFrame([(1,), (None,), (9,)], "x int"), "x", 2, 5)
    assert sorted(clipped.collect(), key=lambda r: (r[0] is None, r[0])) == [(2,), (5,), (None,)]
    arrays = spark.createDataFrame([(1, ["a", "b"], [1, 2]), (2, [], [])], "id int, s array<string>, n array<int>")
    assert reshape.explode_paired(arrays, ["s", "n"]).count() == 2
    bad = spark.createDataFrame([(1, ["a"], [1, 2])], "id int, s array<string>, n array<int>")
    with pytest.raises(Exception):
        reshape.explode_paired(bad, ["s", "n"]).collect()
    assert reshape.explode_items(arrays, "s").count() == 3
    batches = reshape.assign_batches(spark.range(10), [F.col("id")], 4)
    assert [r["batch"] for r in batches.orderBy("id").collect()] == [1, 1, 1, 1, 2, 2, 2, 2, 3, 3]
    firsts = reshape.drop_duplicates(df, ["k"], keep="last", order=[F.col("v")])
    assert sorted((r["k"], r["v"]) for r in firsts.collect()) == [("a", 2), ("b", 4)]
    spark.createDataFrame([(1, "x"), (2, "y")], "id int, t string").createOrReplaceTempView("opt_view")
    assert reshape.optional_filter(spark, "opt_view", "t", None).count() == 2
    assert reshape.optional_filter(spark, "opt_view", "t", "x").count() == 1


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", None, "x"), ("b", 3, "y"), ("b", 3, None)],
                               "k string, v int, t string")
    cd = aggregates.count_distinct(df, ["v", "t"], include_null=True).first()
    assert (cd["v_distinct"], cd["t_distinct"]) == (3, 3)
    fa = aggregates.filtered_agg(spark.createDataFrame([("1",), ("x",), ("5",)], "v string"), "v",
                                 [F.col("v") != "5"]).first()
    assert (fa["count"], fa["sum"], fa["min"], fa["max"]) == (2, 1.0, 1.0, 1.0)
    empty = aggregates.filtered_agg(spark.createDataFrame([("1",)], "v string"), "v", [F.lit(False)]).first()
    assert (empty["count"], empty["sum"], empty["mean"]) == (0, 0.0, None)
    modes = {r["k"]: r["t_mode"] for r in aggregates.group_mode(df, ["k"], "t").collect()}
    assert modes == {"a": "x", "b": "y"}
    ct = {(r["k"], r["t"]): r["value"] for r in aggregates.crosstab(df, "k", "t").collect()}
    assert ct[("All", "All")] == 4 and ct[("a", "All")] == 2
    q = aggregates.quantiles(spark.range(1, 101).toDF("v"), "v", [0.25, 0.5]).first()
    assert (q["p25"], q["p50"]) == (25.75, 50.5)
    h = aggregates.histogram(spark.range(0, 11).toDF("v"), "v", 5).collect()
    assert [r["count"] for r in h] == [2, 2, 2, 2, 3]
    domain = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert {r["k"]: r["count"] for r in aggregates.group_all_categories(df, domain, "k").collect()}["c"] == 0
    flags = aggregates.any_all(spark.createDataFrame([(True, False), (True, True)], "p boolean, q boolean"),
                               ["p", "q"]).first()
    assert flags["p_all"] and not flags["q_all"] and flags["rows_all"] == 1


def test_windows_and_joins(spark):
    sales = spark.createDataFrame([("e1", dt.date(2024, 1, d), float(d)) for d in (1, 2, 4)] +
                                  [("e2", dt.date(2024, 1, 1), 10.0)], "emp string, day date, amount double")
    w = windows.moving_average(sales, ["emp"], [F.col("day")], "amount", 1, 1)
    assert [r["moving_average_amount"] for r in w.where("emp = 'e1'").orderBy("day").collect()] == [1.5, 7 / 3, 3.0]
    rt = windows.running_total(sales, ["emp"], [F.col("day")], "amount")
    assert [r["running_amount"] for r in rt.where("emp = 'e1'").orderBy("day").collect()] == [1.0, 3.0, 7.0]
    share = windows.share_of_total(sales, ["emp"], "amount").where("emp = 'e2'").first()
    assert share["percent_of_group"] == 100.0 and abs(share["percent_of_total"] - 10 / 17 * 100) < 1e-9
    assert windows.filter_groups(sales, ["emp"], F.count(F.lit(1)) > 1).count() == 3
    ranks = windows.rank_rows(spark.createDataFrame([("g", 1, "a"), ("g", 1, "b"), ("g", 0, "c")],
                                                    "g string, v int, id string"),
                              ["g"], [F.col("v").desc()], [F.col("id")])
    assert sorted((r["id"], r["row_number"], r["rank"], r["dense_rank"]) for r in ranks.collect()) == [
        ("a", 1, 1, 1), ("b", 2, 1, 1), ("c", 3, 3, 2)]
    monthly = spark.createDataFrame([("s", "2024-01", 1), ("s", "2024-04", 4)], "s string, m string, v int")
    assert windows.fill_calendar(monthly, ["s"], "m", ["v"]).count() == 4
    dim = spark.createDataFrame([("e1", "x"), ("e1", "y")], "emp string, d string")
    with pytest.raises(Exception):
        joins.validated_join(sales, dim, ["emp"]).collect()
    added = {r["k"]: r["v"] for r in joins.align_add(spark.createDataFrame([("a", 1)], "k string, v int"),
                                                     spark.createDataFrame([("b", 2)], "k string, v int"),
                                                     "k", "v", fill=0).collect()}
    assert added == {"a": 1, "b": 2}
    assert joins.recursive_series(spark, 1, 5).count() == 5
    assert joins.cte_pipeline(spark, {"a": "SELECT 1 AS x", "b": "SELECT x + 1 AS y FROM a"},
                              "SELECT y FROM b").first()["y"] == 2


def test_quality_and_layout(spark, workdir):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, None, -1)], "id int, t string, v int")
    report = {r["constraint"]: r["violations"] for r in quality.check_constraints(
        df, ["id", "t", "missing"], ["t"], {"v_positive": F.col("v") > 0}, [["id"]]).collect()}
    assert report["column missing missing"] == 1 and report["not null t"] == 1
    assert report["check v_positive"] == 1 and report["unique id"] == 2
    dep = quality.check_dependency(spark.createDataFrame([("z1", "A"), ("z1", "B"), ("z2", "C")],
                                                         "zip string, city string"), ["zip"], "city")
    assert [r["zip"] for r in dep.collect()] == ["z1"]
    lossless = quality.check_lossless(spark.createDataFrame([(1, "a", "x"), (1, "b", "y")],
                                                            "k int, p string, q string"), [["k", "p"], ["k", "q"]])
    assert lossless.first()["spurious_rows"] == 2
    ok, bad = quality.quarantine_rows(df, [("id positive", F.col("id") > 0), ("t present", F.col("t").isNotNull())], "id")
    assert ok.count() == 2 and [r["reject_reason"] for r in bad.collect()] == ["t present"]
    good, malformed = quality.quarantine_json(spark.createDataFrame([('{"a": 1}',), ("oops",)], "j string"),
                                              "j", "a int")
    assert good.count() == 1 and malformed.count() == 1
    assert quality.compare_tables(df, df).first()["identical"]
    upd = layout.update_where(df, F.col("id") == 2, {"v": F.lit(0)})
    assert sorted(r["v"] for r in upd.collect()) == [0, 5, 5]
    kept, children = layout.delete_where(df, F.col("id") == 2, "id",
                                         {"c": spark.createDataFrame([(2,), (3,)], "id int")})
    assert kept.count() == 2 and [r["id"] for r in children["c"].collect()] == [3]
    typed, failures = layout.curate(spark.createDataFrame([(" 1 ", ""), ("x", "2024-01-02")], "a string, b string"),
                                    {"a": "int", "b": "date"})
    assert [r["a"] for r in typed.collect()] == [1, None] and failures.first()["a"] == 1
    label = layout.range_label(F.col("id"), [2], ["p_low"])
    assert sorted({r[0] for r in df.select(label).collect()}) == ["p_low", "p_max"]
    hist = layout.attribute_history(spark.createDataFrame(
        [("p", 1, "A"), ("p", 2, "A"), ("p", 3, "B")], "key string, ts int, name string"), "key", "ts", "name")
    assert [(r["name"], r["valid_from"], r["valid_to"]) for r in hist.orderBy("valid_from").collect()] == [
        ("A", 1, 3), ("B", 3, None)]


def test_files_and_udfs(spark, workdir):
    df = spark.createDataFrame([(1, 'a,"b"\nc', dt.date(2024, 1, 1))], "id int, t string, d date")
    files.write_csv(df, f"{workdir}/csv")
    assert files.read_csv_quoted(spark, f"{workdir}/csv", df.schema).collect() == df.collect()
    report = files.convert_format(spark, df, f"{workdir}/orc", "orc").first()
    assert report["only_in_a"] == 0 and report["only_in_b"] == 0 and report["bytes"] > 0
    files.write_parquet(df, f"{workdir}/pq", codec="zstd")
    assert files.read_parquet(spark, f"{workdir}/pq", ["id"]).columns == ["id"]
    udf.sql_function(spark, "tank_litres", "side_cm INT", "DOUBLE", "power(side_cm, 3) / 1000")
    assert spark.sql("SELECT tank_litres(30) AS t").first()["t"] == 27.0
    doubled = udf.apply_rows(spark.range(3), "id", lambda s: s * 2, "long", "twice")
    assert [r["twice"] for r in doubled.orderBy("id").collect()] == [0, 2, 4]
    grouped = udf.apply_groups(spark.createDataFrame([("a", 1), ("a", 3)], "k string, v long"), ["k"],
                               lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "v": [pdf.v.sum()]}),
                               "k string, v long")
    assert grouped.first()["v"] == 4
