"""Shop reports and one conformance check per family of built-in scalar functions
(rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import windows
from quarry.plans import shop

CATALOG = "sku string, name string, category string, price double, stock int"
LINES = "order_id int, customer_id string, sku string, quantity int, status string"


def _shop(spark):
    catalog = spark.createDataFrame([("A1", "Lamp", "home", 84.0, 10), ("B2", "Mug", "home", 7.45, 0),
                                     ("C3", "Desk", "office", 420.0, 5)], CATALOG)
    lines = spark.createDataFrame([(1, "c1", "A1", 2, "paid"), (1, "c1", "A1", 1, "paid"), (2, "c2", "C3", 4, "paid"),
                                   (3, "c2", "B2", 1, "cancelled"), (4, "c3", "ZZ", 1, "paid"),
                                   (5, "c3", "B2", 2, "paid"), (6, "c1", "A1", 17, "paid")], LINES)
    return catalog, lines


def test_shop_reports(spark):
    catalog, lines = _shop(spark)
    terms = spark.createDataFrame([(1, " Lamp "), (2, "mug"), (3, "lamp"), (4, "  ")], "position int, term string")
    assert [r["term"] for r in shop.normalize_terms(terms).collect()] == ["lamp", "mug"]
    carts = {(r["order_id"], r["sku"]): (r["quantity"], r["status"]) for r in shop.validate_carts(lines, catalog).collect()}
    assert carts[(1, "A1")] == (3, "valid") and carts[(4, "ZZ")][1] == "unknown" and carts[(5, "B2")][1] == "unavailable"
    top = [(r["sku"], round(r["revenue"], 2)) for r in shop.product_revenue(lines, catalog, 3).collect()]
    assert top == [("A1", 1680.0), ("C3", 1680.0), ("B2", 14.9)]
    summary = {r["customer_id"]: r for r in shop.customer_order_summary(lines, catalog).collect()}
    assert summary["c1"]["orders"] == [1, 6] and summary["c1"]["units"] == 20
    orders = spark.createDataFrame([(1, 300.0), (2, 40.0)], "order_id int, amount double")
    priced = shop.apply_pricing(orders, F.col("amount") > 0, F.col("amount") * 0.2, F.col("amount") * 0.8 * 0.05)
    assert round(priced.where("order_id = 1").first()["payable"], 2) == 252.0


def test_top_k_operators(spark):
    df = spark.createDataFrame([("g", 5, "a"), ("g", 5, "b"), ("g", 3, "c"), ("h", 1, "d")], "g string, v int, id string")
    top = windows.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 1)
    assert sorted(r["id"] for r in top.collect()) == ["a", "d"]
    ties = windows.top_k_with_ties(df.where("g = 'g'"), [F.col("v").desc()], 1)
    assert sorted(r["id"] for r in ties.collect()) == ["a", "b"]


def test_scalar_function_families(spark):
    row = spark.createDataFrame([("  Hello World\r", "a1b22c333", dt.datetime(2024, 3, 1, 13, 5), [3, 1, 2],
                                  {"a": "1"}, '{"k": {"x": 7}, "t": [1, 2]}', None)],
                                "s string, r string, ts timestamp_ntz, arr array<int>, m map<string,string>, "
                                "j string, n double")
    out = row.select(
        F.trim(F.expr("trim(TRAILING '\\r' FROM s)")).alias("trimmed"), F.upper("s").alias("up"),
        F.initcap(F.lower(F.trim("s"))).alias("cap"),  # plain trim keeps the carriage return
        F.regexp_extract_all("r", F.lit(r"(\d+)"), 1).alias("digits"),
        F.regexp_replace("r", r"\d", "#").alias("masked"), F.col("r").rlike("^a1").alias("starts"),
        F.date_format("ts", "yyyy-MM").alias("month"), F.date_format("ts", "EEEE").alias("weekday"),
        F.hour("ts").alias("hour"), F.datediff(F.to_date(F.lit("2024-03-10")), F.to_date("ts")).alias("days"),
        F.round(F.lit(2.5), 0).alias("half_up"), F.bround(F.lit(2.5), 0).alias("half_even"),
        F.try_divide(F.lit(1), F.lit(0)).alias("safe"), F.array_sort("arr").alias("sorted"),
        F.transform("arr", lambda x: x * 2).alias("doubled"), F.aggregate("arr", F.lit(0), lambda a, x: a + x).alias("total"),
        F.map_keys("m").alias("keys"), F.map_zip_with("m", F.create_map(F.lit("a"), F.lit("2")),
                                                       lambda k, v1, v2: F.coalesce(v2, v1)).alias("merged"),
        F.get_json_object("j", "$.k.x").alias("jx"), F.coalesce("n", F.lit(0.0)).alias("filled"),
        F.try_to_timestamp(F.lit("01/Mar/2024:10:00:00 +0100"), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("parsed"),
        F.timestamp_seconds(F.lit(0)).alias("epoch")).first()
    assert out["trimmed"] == "Hello World" and out["cap"] == "Hello World\r"
    assert out["digits"] == ["1", "22", "333"] and out["masked"] == "a#b##c###" and out["starts"]
    assert (out["month"], out["weekday"], out["hour"], out["days"]) == ("2024-03", "Friday", 13, 9)
    assert float(out["half_up"]) == 3.0 and float(out["half_even"]) == 2.0 and out["safe"] is None
    assert out["sorted"] == [1, 2, 3] and out["doubled"] == [6, 2, 4] and out["total"] == 6
    assert out["keys"] == ["a"] and out["merged"] == {"a": "2"} and out["jx"] == "7" and out["filled"] == 0.0
    assert out["parsed"] is not None and out["epoch"] is not None
