"""Quality reports over the marketplace tables: profiles, keys, references and formats.

``m`` is any object whose attributes are the marketplace tables. The checks report
counts; none of them enforces or repairs anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quality import (count_orphans, format_counts, key_violations,
                                      profile_columns, rule_counts, union_all)
from quarry.sources.catalog import MARKETPLACE_TABLES

TABLE_KEYS = {
    "mkt_orders": ["order_id"],
    "mkt_customers": ["customer_id"],
    "mkt_order_items": ["order_id", "order_item_id"],
    "mkt_payments": ["order_id", "payment_sequential"],
    "mkt_reviews": ["review_id", "order_id"],
    "mkt_products": ["product_id"],
    "mkt_sellers": ["seller_id"],
    "mkt_category_names": ["product_category_name"],
}


def marketplace_profile(m) -> DataFrame:
    """Per column of every marketplace table: type, rows, nulls, null percent and exact distinct values."""
    frames = [profile_columns(getattr(m, t), t) for t in MARKETPLACE_TABLES]
    return union_all(frames).select("table_name", "column_name", "data_type", "rows",
                                    "null_count", "null_percent", "distinct_count")


def marketplace_foreign_keys(m) -> DataFrame:
    """Child rows whose parent row is missing, for each relationship between marketplace tables."""
    checks = [
        ("orders without customer", m.mkt_orders, m.mkt_customers, "customer_id", "customer_id", False),
        ("items without order", m.mkt_order_items, m.mkt_orders, "order_id", "order_id", False),
        ("items without product", m.mkt_order_items, m.mkt_products, "product_id", "product_id", False),
        ("items without seller", m.mkt_order_items, m.mkt_sellers, "seller_id", "seller_id", False),
        ("payments without order", m.mkt_payments, m.mkt_orders, "order_id", "order_id", False),
        ("reviews without order", m.mkt_reviews, m.mkt_orders, "order_id", "order_id", False),
        ("products without category", m.mkt_products, m.mkt_category_names,
         "product_category_name", "product_category_name", True),
    ]
    return union_all([
        count_orphans(child, parent, ck, pk, allow_null).select(
            F.lit(name).alias("check_name"), F.col("problem_rows").cast("long"))
        for name, child, parent, ck, pk, allow_null in checks])


def marketplace_row_counts(m, expected: dict[str, int] | None = None) -> DataFrame:
    """Actual row counts of the marketplace tables against caller-supplied expected counts."""
    expected = expected or {}
    frames = []
    for t in MARKETPLACE_TABLES:
        exp = F.lit(expected.get(t)).cast("long")
        frames.append(getattr(m, t).agg(F.count(F.lit(1)).alias("actual_rows")).select(
            F.lit(t).alias("table_name"), "actual_rows", exp.alias("expected_rows"),
            (F.col("actual_rows") == exp).alias("matches")))
    return union_all(frames)


def value_rules() -> dict[str, dict[str, Column]]:
    """Per table, named conditions that mark a row as violating a value rule."""
    return {
        "mkt_reviews": {"score_1_to_5": ~F.coalesce(F.col("review_score").between(1, 5), F.lit(False))},
        "mkt_order_items": {"price_negative": F.col("price") < 0,
                            "freight_negative": F.col("freight_value") < 0},
        "mkt_payments": {"value_negative": F.col("payment_value") < 0},
        "mkt_orders": {"delivered_before_purchase":
                       F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")},
    }


def marketplace_constraint_check(m) -> DataFrame:
    """Key-null, key-duplicate and value-range violations per marketplace table, reported not enforced."""
    frames = []
    rules = value_rules()
    for t in MARKETPLACE_TABLES:
        df = getattr(m, t)
        keys = key_violations(df, TABLE_KEYS[t])
        frames.append(keys.select(F.explode(F.array(
            F.struct(F.lit("key_null").alias("rule"), F.col("key_null").cast("long").alias("violations")),
            F.struct(F.lit("key_duplicate").alias("rule"),
                     F.col("key_duplicate").cast("long").alias("violations")))).alias("r"))
            .select(F.lit(t).alias("table_name"), "r.rule", "r.violations"))
        if t in rules:
            frames.append(rule_counts(df, rules[t], {"table_name": t})
                          .select("table_name", "rule", "violations"))
    return union_all(frames)


HEX32 = "[0-9a-f]{32}"


def marketplace_format_check(m) -> DataFrame:
    """Valid and invalid counts of ZIP, state and identifier formats."""
    return union_all([
        format_counts(m.mkt_customers, "customer_zip", "customer_zip_code_prefix", "[0-9]{5}"),
        format_counts(m.mkt_sellers, "seller_zip", "seller_zip_code_prefix", "[0-9]{5}"),
        format_counts(m.mkt_customers, "customer_state", "customer_state", "[A-Z]{2}"),
        format_counts(m.mkt_sellers, "seller_state", "seller_state", "[A-Z]{2}"),
        format_counts(m.mkt_orders, "order_id", "order_id", HEX32),
        format_counts(m.mkt_order_items, "item_product_id", "product_id", HEX32),
    ])


def clean_city_name(city: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case; accents are kept."""
    trimmed = F.regexp_replace(city, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def zip_city_dependency(m, normalize: bool = False) -> DataFrame:
    """ZIP prefixes with more than one city spelling (optionally after normalising), with the spellings."""
    pairs = (m.mkt_customers.select(F.col("customer_zip_code_prefix").alias("zip"),
                                    F.col("customer_city").alias("city"))
             .unionByName(m.mkt_sellers.select(F.col("seller_zip_code_prefix").alias("zip"),
                                               F.col("seller_city").alias("city"))))
    if normalize:
        pairs = pairs.withColumn("city", clean_city_name(F.col("city")))
    # Distinct (zip, city) first: each zip then holds only its few spellings.
    return (pairs.distinct().groupBy("zip")
            .agg(F.count("city").alias("city_count"), F.sort_array(F.collect_list("city")).alias("cities"))
            .where(F.col("city_count") > 1))


def city_name_cleanup(m) -> DataFrame:
    """Normalised customer city names per state with the number of raw spellings and customers behind each."""
    return (m.mkt_customers.withColumn("clean_city", clean_city_name(F.col("customer_city")))
            .groupBy("customer_state", "clean_city")
            .agg(F.count_distinct("customer_city").alias("raw_spellings"),
                 F.count(F.lit(1)).alias("customers")))
