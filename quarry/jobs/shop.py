"""Small-shop jobs: cart checks against the catalogue, revenue by product and restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize, with_position
from quarry.operators.relational import top_rows
from quarry.plans.tables import publish_together, read_current
from quarry.session import new_work_dir
from quarry.sources.catalog import load_table


def shop_cart_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each order could get: per SKU 'valid', 'unknown' (not in the catalogue) or
    'unavailable' (more than the stock). One quantity of 0 or below makes the whole cart
    invalid; the lines of such carts are stored apart in ``out_dir``/invalid_carts."""
    lines = load_table(spark, data_dir, "shop_order_lines")
    stock = load_table(spark, data_dir, "shop_products").select("sku", "stock", F.lit(True).alias("known"))
    invalid = lines.where(F.col("quantity") <= 0).select("order_id").distinct()
    lines.join(invalid, "order_id", "left_semi").write.mode("errorifexists").parquet(
        f"{out_dir or new_work_dir(spark, 'carts')}/invalid_carts")
    wanted = lines.groupBy("order_id", "sku").agg(F.sum("quantity").alias("quantity"))
    result = (F.when(F.col("known").isNull(), "unknown").when(F.col("quantity") > F.col("stock"), "unavailable")
              .otherwise("valid"))
    return (wanted.join(invalid, "order_id", "left_anti").join(stock, "sku", "left")
            .select("order_id", "sku", "quantity", result.alias("result")))


def shop_product_revenue(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue from lines that aren't cancelled. Units are
    added up per SKU before they meet the catalogue, so a best-seller is one row in the join."""
    sold = (load_table(spark, data_dir, "shop_order_lines")
            .where(~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
            .groupBy("sku").agg(F.sum("quantity").cast("decimal(18,0)").alias("units")))
    revenue = sold.join(load_table(spark, data_dir, "shop_products"), "sku").select(
        "sku", "name", (F.col("units") * F.col("price")).cast("decimal(22,2)").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("sku").asc()]
    return top_rows(revenue, order, max(k, 0), "rank").select("rank", "sku", "name", "revenue")


def shop_restock(spark: SparkSession, data_dir: str, limit: int = 20, amount: int = 10,
                 out_dir: str | None = None) -> DataFrame:
    """Add ``amount`` to every stock below ``limit``. The new catalogue and an audit table with
    the old and new stock of each changed product are published together."""
    out_dir = out_dir or new_work_dir(spark, "restock")
    old = load_table(spark, data_dir, "shop_products")
    low = F.coalesce(F.col("previous_stock") < limit, F.lit(False))
    new = old.withColumn("previous_stock", F.col("stock")).withColumn(
        "stock", F.when(low, F.col("previous_stock") + amount).otherwise(F.col("previous_stock")).cast("int"))
    audit = new.where(low).select("sku", F.col("previous_stock").alias("old_stock"), F.col("stock").alias("new_stock"))
    publish_together(spark, {"products": new, "stock_audit": audit}, out_dir)
    return read_current(spark, out_dir, "products")


def reserved_stock(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Serve confirmed orders in ascending order_id: what each asked of a SKU and what it got.

    What earlier orders asked for is a running sum in one global order by SKU and order, less
    the sum at which the SKU begins, so a best-seller's orders don't meet in one task."""
    wanted = lines.where("status = 'paid' AND quantity > 0").groupBy("order_id", "sku").agg(F.sum("quantity").alias("requested"))
    queue = materialize(with_position(wanted, [F.asc("sku"), F.asc("order_id")], running={"asked": F.col("requested")}))
    begins = queue.groupBy("sku").agg(F.min(F.col("asked") - F.col("requested")).alias("begin"))
    stock = begins.join(products.select("sku", "stock"), "sku", "left").select("sku", "begin", F.coalesce("stock", F.lit(0)).alias("stock"))
    left = F.col("stock") - (F.col("asked") - F.col("requested") - F.col("begin"))
    return queue.join(stock, "sku").select("order_id", "sku", "requested", F.greatest(F.least("requested", left), F.lit(0)).cast("long").alias("reserved"))


def shop_stock_reservation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve stock for all confirmed orders, first come, first served. The reservations and a
    catalogue with the stock that is left are published together."""
    out_dir = out_dir or new_work_dir(spark, "reservations")
    products = load_table(spark, data_dir, "shop_products")
    served = materialize(reserved_stock(load_table(spark, data_dir, "shop_order_lines"), products))
    orders = served.groupBy("order_id").agg(F.bool_and(F.col("reserved") == F.col("requested")).alias("order_complete"))
    taken = served.groupBy("sku").agg(F.sum("reserved").alias("taken"))
    rest = products.join(taken, "sku", "left").withColumn("stock", (F.col("stock") - F.coalesce("taken", F.lit(0))).cast("int"))
    publish_together(spark, {"reservations": served.join(orders, "order_id"), "products": rest.select(*products.columns)}, out_dir)
    return read_current(spark, out_dir, "reservations")
