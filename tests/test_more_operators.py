"""Remaining generic operators on small hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import udf
from quarry.functions.columns import collated
from quarry.operators import aggregates, joins, layout, quality, reshape, windows
from quarry.sources import files


def test_windows_and_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 10.0, dt.date(2024, 1, 1)), ("a", 2, 30.0, dt.date(2024, 1, 3)),
                                ("a", 3, 20.0, dt.date(2024, 1, 6)), ("b", 1, 5.0, dt.date(2024, 2, 1))],
                               "g string, i int, v double, d date")
    order = [F.col("i")]
    lc = {r["i"]: (r["previous_v"], r["v_change"]) for r in windows.lag_change(df.where("g = 'a'"), ["g"], order, "v").collect()}
    assert lc == {1: (None, None), 2: (10.0, 20.0), 3: (30.0, -10.0)}
    gaps = [r["days_until_next"] for r in windows.lead_gap(df, ["g"], order, "d").where("g = 'a'").orderBy("i").collect()]
    assert gaps == [2, 3, None]
    fl = windows.first_last(df, ["g"], order, "v").where("g = 'a'").first()
    assert (fl["first_v"], fl["last_v"]) == (10.0, 20.0)
    assert [r["band"] for r in windows.ntile_bands(df, [F.col("v")], 2).orderBy("v").collect()] == [1, 1, 2, 2]
    pr = {r["i"]: r["percent_rank"] for r in windows.percent_rank(df.where("g = 'a'"), ["g"], [F.col("v")]).collect()}
    assert pr == {1: 0.0, 3: 0.5, 2: 1.0}
    cd = {r["i"]: r["cume_dist"] for r in windows.cume_dist(df.where("g = 'a'"), ["g"], [F.col("v")]).collect()}
    assert abs(cd[3] - 2 / 3) < 1e-12
    above = windows.above_group_mean(df, ["g"], "v")
    assert sorted(r["i"] for r in above.where("g = 'a'").collect()) == [2]
    th = windows.cumulative_threshold(spark.createDataFrame([(1,), (1,), (2,), (3,)], "x int"), "x", 0.5)
    assert [r["x"] for r in th.collect()] == [1]
    firsts = {r["g"]: r["v"] for r in aggregates.group_first(df, ["g"], "v", "i").collect()}
    assert firsts == {"a": 10.0, "b": 5.0}
    coll = {r["g"]: r["i"] for r in aggregates.group_collect(df, ["g"], "i", "joined").collect()}
    assert coll == {"a": "1,2,3", "b": "1"}
    rat = aggregates.ratio_agg(df.withColumn("w", F.lit(2.0)), [], "v", "w").first()
    assert rat["ratio_of_sums"] == 65.0 / 8 and rat["mean_of_ratios"] == 65.0 / 8
    cond = aggregates.conditional_agg(df, ["g"], {"big": ("count", F.col("v") > 15, "v"),
                                                  "big_sum": ("sum", F.col("v") > 15, "v")}).where("g = 'a'").first()
    assert (cond["big"], cond["big_sum"]) == (2, 50.0)
    assert {r["g"]: r["count"] for r in aggregates.value_counts(df, "g").collect()} == {"a": 3, "b": 1}
    monthly = {r["period"].month: r["n"] for r in aggregates.resample(
        df.withColumn("ts", F.col("d").cast("timestamp")), "ts", "month", [F.count(F.lit(1)).alias("n")]).collect()}
    assert monthly == {1: 3, 2: 1}
    summary = spark.createDataFrame([("x", 1, 2), ("y", 3, 4)], "name string, p int, q int")
    assert reshape.transpose(summary, "name").count() == 2


def test_joins_and_quality(spark):
    parent = spark.createDataFrame([(1, "A"), (2, "B")], "k int, name string")
    child = spark.createDataFrame([(1, 5.0), (1, 7.0)], "k int, v double")
    grain = {r["k"]: r["total"] for r in joins.join_at_grain(parent, "k", {"c": (child, [F.sum("v").alias("total")])}).collect()}
    assert grain == {1: 12.0, 2: None}
    facts = spark.createDataFrame([(1, dt.datetime(2024, 1, 5))], "k int, ts timestamp_ntz")
    hist = spark.createDataFrame([(1, "old", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)),
                                  (1, "new", dt.datetime(2024, 1, 5), None)],
                                 "k int, label string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert joins.as_of_join(facts, hist, "k", "ts").first()["label"] == "new"
    assert joins.scalar_subquery(child, "v").count() == 1
    assert joins.recursive_cte(spark, "SELECT 1 AS n", "SELECT n + 1 FROM r WHERE n < 5").count() == 5
    dup = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z")], "k int, seq int, t string")
    marked = {r["seq"] if r["k"] == 1 else 0: r["is_duplicate"]
              for r in quality.mark_duplicates(dup, ["k"], "first", [F.col("seq")]).collect()}
    assert marked == {1: False, 2: True, 0: False}
    equal = spark.createDataFrame([(1, 5), (1, 5), (1, 5), (None, 2), (None, 3)], "k int, seq int")
    flags = sorted((r["k"] or 0, r["seq"], r["is_duplicate"]) for r in quality.mark_duplicates(equal, ["k"], "last", [F.col("seq")]).collect())
    assert flags == [(0, 2, True), (0, 3, False), (1, 5, False), (1, 5, True), (1, 5, True)]
    assert all(r["is_duplicate"] for r in quality.mark_duplicates(equal, ["k"], "none").collect())
    outliers = quality.iqr_outliers(spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100]], "q int"), "q")
    assert [r["q"] for r in outliers.collect()] == [100]
    miss = quality.missing_by_group(spark.createDataFrame([("g", None, "x"), ("g", " ", None)], "g string, a string, b string"),
                                    ["g"], ["a", "b"]).first()
    assert (miss["a_missing_percent"], miss["all_missing"], miss["some_missing"]) == (100.0, 1, 1)
    formats = {r["rule"]: (r["valid"], r["invalid"]) for r in quality.check_formats(
        spark.createDataFrame([("01234",), ("12ab5",), (None,)], "zip string"), {"zip": ("zip", "[0-9]{5}")}).collect()}
    assert formats == {"zip": (1, 2)}
    filled = reshape.handle_missing(spark.createDataFrame([(float("nan"), None)], "a double, b string"), {"a": 0.0, "b": "?"})
    assert filled.first()["a"] == 0.0 and filled.first()["b"] == "?"
    cities = spark.createDataFrame([("São Paulo",), ("sao paulo",), ("SAO PAULO",)], "c string")
    assert cities.groupBy(collated("c")).count().count() == 1


def test_catalog_and_layout(spark, workdir):
    import uuid
    tag = uuid.uuid4().hex[:8]
    df = spark.createDataFrame([(1, "2024-01", 5.0), (2, "2024-02", 7.0), (3, "2024-03", 9.0)],
                               "id int, month string, v double")
    layout.write_partitioned(df, f"{workdir}/p", F.col("month"), "month_part")
    layout.external_table(spark, f"ext_sales_test_{tag}", "id int, month string, v double, month_part string",
                          f"{workdir}/p", partition_by=["month_part"])
    assert layout.read_partitions(spark, f"ext_sales_test_{tag}", "month_part", values=["2024-02"]).count() == 1
    layout.drop_partitions(spark, f"ext_sales_test_{tag}", "month_part", ["2024-01"])
    assert spark.table(f"ext_sales_test_{tag}").count() == 2
    layout.create_table_as(df, f"managed_sales_test_{tag}")
    assert layout.load_table(df, f"managed_sales_test_{tag}", mode="if_empty") is False
    layout.load_table(df, f"managed_sales_test_{tag}", mode="overwrite")
    assert spark.table(f"managed_sales_test_{tag}").count() == 3
    layout.create_view(spark, f"sales_view_test_{tag}", f"SELECT id FROM managed_sales_test_{tag} WHERE v > 6")
    assert spark.table(f"sales_view_test_{tag}").count() == 2
    layout.temp_table(df.where("v > 8"), f"temp_sales_test_{tag}")
    assert spark.table(f"temp_sales_test_{tag}").count() == 1
    dictionary = layout.data_dictionary(spark)
    assert dictionary.where(f"table_name = 'managed_sales_test_{tag}'").count() == 3
    layout.bucket_table(df, f"bucketed_sales_test_{tag}", ["id"], 4, sort_by=["id"])
    assert spark.table(f"bucketed_sales_test_{tag}").count() == 3
    rows = layout.relayout_table(df, f"{workdir}/relayout", partition_by=["month"])
    assert rows == 3
    keyed = layout.assign_keys(df, [F.col("id").desc()], start=100, name="sk")
    assert sorted((r["id"], r["sk"]) for r in keyed.collect()) == [(1, 102), (2, 101), (3, 100)]
    merged = layout.insert_missing(df, spark.createDataFrame([(3, "x", 0.0), (4, "2024-04", 1.0)], df.schema), ["id"])
    assert merged.count() == 4
    labels = df.select(layout.list_label(F.col("month"), {"q1": ["2024-01", "2024-02", "2024-03"]}).alias("l"))
    assert {r["l"] for r in labels.collect()} == {"q1"}


def test_files_and_functions(spark, workdir):
    import os
    os.makedirs(f"{workdir}/parts")
    for i in range(2):
        with open(f"{workdir}/parts/part-{i}.csv", "w") as fh:
            fh.write("id,name\n" + f"{i},n{i}\n")
    lines, per_file = files.read_text_parts(spark, f"{workdir}/parts", skip_header="id,name")
    assert lines.count() == 2 and per_file.count() == 2
    kinds = {r["column_name"]: r["inferred_type"] for r in files.infer_csv_schema(spark, f"{workdir}/parts").collect()}
    assert kinds == {"id": "int", "name": "string"}
    typed = files.read_csv(spark, f"{workdir}/parts", "id int, name string")
    files.split_files(typed, f"{workdir}/split", 2, ["id"])
    assert spark.read.parquet(f"{workdir}/split").count() == 2
    files.write_jsonl(typed, f"{workdir}/jsonl")
    assert files.read_jsonl(spark, f"{workdir}/jsonl", "id int, name string").count() == 2
    udf.table_function(spark, "names_over", "n INT", "id INT, name STRING",
                       "SELECT id, name FROM VALUES (1, 'a'), (2, 'b') AS t(id, name) WHERE id > n")
    assert spark.sql("SELECT * FROM names_over(1)").count() == 1
    agg = udf.aggregate_groups(spark.createDataFrame([("a", 1.0), ("a", 3.0)], "k string, v double"), ["k"], "v",
                               lambda s: float(s.median()), "double", "median_v")
    assert agg.first()["median_v"] == 2.0
    back = files.pandas_interop(spark, pd.DataFrame({"x": [1, 2, 3]}), "pdf_view_test", "SELECT sum(x) AS s FROM pdf_view_test")
    assert int(back["s"][0]) == 6
