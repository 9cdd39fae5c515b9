"""Marketplace questions about prices and about who sells what, where and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import place_name
from quarry.operators.graphs import shared_item_groups
from quarry.operators.ordering import with_position
from quarry.operators.quality import mark_duplicates
from quarry.sources.catalog import Tables, load_table


def item_price_distribution(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Share of items at or below each price, and the lowest price that covers ``p`` of them.
    Only distinct prices are put in order. Items without a price don't count."""
    prices = load_table(spark, data_dir, "mkt_order_items").where(F.col("price").isNotNull()).groupBy("price").agg(
        F.count(F.lit(1)).alias("items"))
    ordered = with_position(prices, [F.col("price").asc()], running={"cumulative_items": F.col("items")})
    total = ordered.select(F.sum("items")).scalar()
    return ordered.select(
        "price", "items", F.col("cumulative_items").cast("long").alias("cumulative_items"),
        (F.col("cumulative_items") / total).alias("cumulative_share"),
        ((F.col("cumulative_items") / total >= p) & ((F.col("cumulative_items") - F.col("items")) / total < p)).alias("covers_p"))


def seller_price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Items priced at ``factor`` or more times the mean item of their seller, compared exactly."""
    items = load_table(spark, data_dir, "mkt_order_items").select("order_id", "order_item_id", "seller_id", "price")
    sellers = items.groupBy("seller_id").agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    average = F.col("total").cast("double") / F.col("n")
    return items.join(sellers, "seller_id").where(F.col("price") * F.col("n") >= F.col("total") * factor).select(
        "order_id", "order_item_id", "seller_id", "price", average.alias("seller_average"),
        (F.col("price").cast("double") - average).alias("difference"))


def seller_month_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, sellers that stayed, joined or dropped out against the month before. Each
    active month of a seller also counts as "the month before" of the next one, which takes
    the place of a join of the table with itself."""
    t = Tables(spark, data_dir)
    at = F.col("order_purchase_timestamp")
    months = t.mkt_orders.where(at.isNotNull()).select("order_id", (F.year(at) * 12 + F.month(at) - 1).alias("m"))
    active = t.mkt_order_items.where("seller_id IS NOT NULL").join(months, "order_id").select("seller_id", "m").distinct()
    both = active.select("seller_id", F.explode(F.array(
        F.struct(F.col("m"), F.lit(True).alias("now")), F.struct((F.col("m") + 1).alias("m"), F.lit(False).alias("now")))).alias("s"))
    flags = both.groupBy("seller_id", "s.m").agg(F.bool_or("s.now").alias("now"), F.bool_or(~F.col("s.now")).alias("before"))
    counts = flags.groupBy("m").agg(
        F.count_if("now").alias("active"), F.count_if(F.col("now") & F.col("before")).alias("stayed"),
        F.count_if(F.col("now") & ~F.col("before")).alias("joined"), F.count_if(~F.col("now")).alias("dropped"))
    calendar = active.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi")).alias("m"))
    label = F.date_format(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)), "yyyy-MM")
    return calendar.join(counts, "m", "left").select(label.alias("purchase_month"), *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "stayed", "joined", "dropped")])


def supply_triple_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether three lists of pairs can stand for who sells which product into which state.

    The pairs are joined back on all their common columns and the rebuilt triples counted
    per state. A seller's products only meet the states that the seller delivers to, which
    are few."""
    t = Tables(spark, data_dir)
    triples = (t.mkt_order_items.select("order_id", "seller_id", "product_id")
               .join(t.mkt_orders.select("order_id", "customer_id"), "order_id")
               .join(t.mkt_customers.select("customer_id", "customer_state"), "customer_id")
               .select("seller_id", "product_id", "customer_state").distinct())
    rebuilt = (triples.select("seller_id", "product_id").distinct()
               .join(triples.select("seller_id", "customer_state").distinct(), "seller_id")
               .join(triples.select("product_id", "customer_state").distinct(), ["product_id", "customer_state"]))
    found = rebuilt.groupBy("customer_state").agg(F.count(F.lit(1)).alias("rebuilt"))
    real = triples.groupBy("customer_state").agg(F.count(F.lit(1)).alias("triples"))
    return real.join(found, "customer_state").select(
        "customer_state", "triples", "rebuilt", (F.col("rebuilt") - F.col("triples")).alias("spurious"),
        (F.col("rebuilt") == F.col("triples")).alias("lossless"))


def superseded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review of an order with ``is_duplicate``: whether a later answered review of the
    same order takes its place. Reviews that name no order are left out."""
    reviews = load_table(spark, data_dir, "mkt_reviews").where(F.col("order_id").isNotNull()).select(
        "order_id", "review_id", "review_score", "review_answer_timestamp")
    return mark_duplicates(reviews, ["order_id"], "last", [F.col("review_answer_timestamp"), F.col("review_id")])


def seller_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate markets: every seller with its group of sellers, linked by products that two of
    them sell, the group's size and how many products it sells."""
    items = load_table(spark, data_dir, "mkt_order_items")
    return shared_item_groups(items, "seller_id", "product_id").select(
        "seller_id", "group_id", F.col("group_members").alias("group_sellers"), F.col("group_items").alias("group_products"))


def city_seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and sellers of every customer city, however its name is spelled. Names meet
    under a collation that ignores case and accents; the commonest spelling stands for the
    city. Spellings are counted before they meet, so a large city is a few rows."""
    t = Tables(spark, data_dir)
    spelled = t.mkt_customers.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("n"))
    cities = spelled.groupBy("customer_state", place_name("customer_city").alias("place")).agg(
        F.min(F.struct((-F.col("n")).alias("order"), "customer_city"))["customer_city"].alias("city"),
        F.sort_array(F.collect_set("customer_city")).alias("spellings"), F.sum("n").alias("customers"))
    sellers = (t.mkt_sellers.groupBy("seller_state", "seller_city").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("seller_state", place_name("seller_city").alias("seller_place")).agg(F.sum("n").alias("sellers")))
    found = cities.join(sellers, (F.col("customer_state") == F.col("seller_state")) & (F.col("place") == F.col("seller_place")), "left")
    return found.select("customer_state", "city", "spellings", "customers", F.coalesce("sellers", F.lit(0)).cast("long").alias("sellers"))
