"""Small-shop order reports: search-term clean-up, cart validation against a catalog,
product revenue, per-customer order summaries and rule-based pricing.

Inputs: a catalog (sku, name, category, price, stock) and order lines (order_id,
customer_id, sku, quantity, status); search terms (position, term).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import top_rows


def normalize_terms(searches: DataFrame) -> DataFrame:
    """Trimmed, lower-cased, non-blank terms once each, in first-seen order."""
    cleaned = searches.select("position", F.lower(F.trim("term")).alias("term")).where(F.col("term") != "")
    return cleaned.groupBy("term").agg(F.min("position").alias("first_position")).orderBy("first_position")


def validate_carts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order and SKU: summed quantity, then 'valid', 'unknown' (not in the catalog)
    or 'unavailable' (not enough stock)."""
    cart = lines.groupBy("order_id", "sku").agg(F.sum("quantity").alias("quantity"))
    joined = cart.join(catalog.select("sku", "stock"), "sku", "left")
    status = (F.when(F.col("stock").isNull(), "unknown")
              .when(F.col("quantity") > F.col("stock"), "unavailable").otherwise("valid"))
    return joined.select("order_id", "sku", "quantity", status.alias("status"))


def product_revenue(lines: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` SKUs by revenue (quantity * price), ignoring cancelled lines and SKUs not
    in the catalog; ties by SKU."""
    valid = lines.where(~F.coalesce(F.lower("status") == "cancelled", F.lit(False)))
    revenue = (valid.join(catalog.select("sku", "price"), "sku")
               .groupBy("sku").agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    return top_rows(revenue, [F.col("revenue").desc(), F.col("sku").asc()], k)


def customer_order_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per customer: sorted distinct orders and SKUs, units and spend (known SKUs,
    cancelled lines excluded)."""
    valid = lines.where(~F.coalesce(F.lower("status") == "cancelled", F.lit(False))).join(
        catalog.select("sku", "price"), "sku")
    return valid.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("orders"), F.sort_array(F.collect_set("sku")).alias("skus"),
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("spend"))


def apply_pricing(orders: DataFrame, keep: Column, discount: Column, tax: Column) -> DataFrame:
    """Caller-supplied pricing rules as column expressions: which orders to keep, the
    discount amount and the tax amount; adds discount, tax and payable."""
    kept = orders.where(F.coalesce(keep, F.lit(False)))
    priced = kept.withColumn("discount", discount)
    priced = priced.withColumn("tax", tax)
    return priced.withColumn("payable", F.col("amount") - F.col("discount") + F.col("tax"))
