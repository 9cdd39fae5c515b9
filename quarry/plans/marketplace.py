"""Marketplace reports over orders, items, payments, reviews, products and sellers.

Every function takes ``m``, any object whose attributes are the marketplace tables
(``m.mkt_orders``, ``m.mkt_order_items`` ...), and returns a DataFrame. The recurring
rule is *grain first*: a one-to-many child (items, payments, reviews) is aggregated to the
order before it meets another child, so nothing is multiplied by a join fan-out.

Scale notes. Order and customer keys are unique, so their joins shuffle evenly. Items are
skewed on seller and product (ten sellers hold almost half of the items, twenty products a
quarter): per-seller and per-product measures aggregate with map-side partial results
before any shuffle, and the adaptive planner splits a skewed join partition. Within-group
ranks and global running shares use range-partitioned positions, never a window without
a partition key over entity-grain rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import calendar_days, exact_mean, month_label, percent, weekday_name
from quarry.operators.ordering import with_neighbours, with_position, with_rank_stats
from quarry.operators.quality import missing_by_group
from quarry.operators.relational import (group_ranks, latest_per_key, ntile_of_position,
                                         top_rows)

DELIVERED = "delivered"
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "bank_slip", "voucher", "debit_card", "not_defined")


def _count() -> Column:
    return F.count(F.lit(1))


def _items_with_english_category(m) -> DataFrame:
    """Item rows with their product's English category name (rows without one dropped)."""
    products = m.mkt_products.select("product_id", "product_category_name")
    names = (m.mkt_category_names.where(F.col("product_category_name_english").isNotNull())
             .select("product_category_name", F.col("product_category_name_english").alias("category")))
    return m.mkt_order_items.join(products, "product_id").join(names, "product_category_name")


def _order_payments(m) -> DataFrame:
    """One row per order that has payments: the sum of its payment values."""
    return m.mkt_payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_payment"))


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Each order's latest review: largest creation date, ties by largest review id."""
    return latest_per_key(reviews, ["order_id"], ["review_creation_date", "review_id"],
                          ["review_score", "review_creation_date", "review_id"])


def _is_late() -> Column:
    return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")


# ---------------------------------------------------------------- buyers and payments

def customers_by_state(m) -> DataFrame:
    """Customer records (one per order-level customer id) per customer state."""
    return m.mkt_customers.groupBy("customer_state").agg(_count().alias("customer_count"))


def top_buyers(m, k: int = 10) -> DataFrame:
    """The k persons who paid the most, with their number of distinct orders."""
    per_order = (m.mkt_orders.select("order_id", "customer_id")
                 .join(m.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id")
                 .join(_order_payments(m), "order_id"))
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("order_payment").cast("decimal(22,2)").alias("total_spent"))
    return top_rows(per_person, [F.col("total_spent").desc(), F.col("customer_unique_id").asc()], k)


def _payment_stats(df: DataFrame) -> list[Column]:
    return [_count().alias("payment_count"),
            F.min("payment_value").alias("minimum_payment"),
            F.max("payment_value").alias("maximum_payment"),
            exact_mean("payment_value").alias("average_payment"),
            F.sum("payment_value").alias("total_payment")]


def payment_summary(m) -> DataFrame:
    """Count, extremes, mean and total payment value per payment type, undefined payments excluded."""
    p = m.mkt_payments.where(F.col("payment_type") != "not_defined")
    return p.groupBy("payment_type").agg(*_payment_stats(p))


def installment_summary(m, min_rows: int = 100) -> DataFrame:
    """Credit-card payment statistics per installment count 1-12, for counts with at least
    ``min_rows`` payments."""
    p = m.mkt_payments.where((F.col("payment_type") == "credit_card")
                             & F.col("payment_installments").between(1, 12))
    return (p.groupBy("payment_installments").agg(*_payment_stats(p))
            .where(F.col("payment_count") >= min_rows))


def large_orders(m, min_items: int = 5, k: int = 10) -> DataFrame:
    """The k delivered orders with the most item rows, with item, freight and combined totals."""
    delivered = m.mkt_orders.where(F.col("order_status") == DELIVERED).select("order_id")
    per_order = m.mkt_order_items.groupBy("order_id").agg(
        _count().alias("item_count"), F.sum("price").alias("item_total"),
        F.sum("freight_value").alias("freight_total"))
    kept = (per_order.where(F.col("item_count") >= min_items).join(delivered, "order_id", "left_semi")
            .withColumn("order_total", F.col("item_total") + F.col("freight_total")))
    return top_rows(kept, [F.col("item_count").desc(), F.col("order_total").desc(),
                           F.col("order_id").asc()], k)


def seller_state_summary(m, min_sellers: int = 100, min_revenue: float = 1000000) -> DataFrame:
    """Sellers, items sold and item revenue per seller state, for states with many sellers and high
    revenue."""
    per_seller = m.mkt_order_items.groupBy("seller_id").agg(
        _count().alias("n"), F.sum("price").alias("revenue"))
    return (per_seller.join(m.mkt_sellers.select("seller_id", "seller_state"), "seller_id")
            .groupBy("seller_state")
            .agg(F.count_distinct("seller_id").alias("seller_count"),
                 F.sum("n").alias("items_sold"),
                 F.sum("revenue").cast("decimal(22,2)").alias("item_revenue"))
            .where((F.col("seller_count") >= min_sellers) & (F.col("item_revenue") > F.lit(min_revenue))))


def category_revenue(m, k: int = 10, keep_untranslated: bool = False) -> DataFrame:
    """Top k English categories by item revenue, with distinct orders, items sold and mean item price."""
    if keep_untranslated:
        products = (m.mkt_products.where(F.col("product_category_name").isNotNull())
                    .select("product_id", "product_category_name"))
        items = (m.mkt_order_items.join(products, "product_id")
                 .join(m.mkt_category_names, "product_category_name", "left")
                 .withColumn("category", F.coalesce("product_category_name_english",
                                                    "product_category_name")))
    else:
        items = _items_with_english_category(m)
    per_cat = items.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"), _count().alias("items_sold"),
        exact_mean("price").alias("average_item_price"), F.sum("price").alias("item_revenue"))
    return top_rows(per_cat, [F.col("item_revenue").desc(), F.col("category").asc()], k)


def premium_categories(m, price: float = 500, min_items: int = 20) -> DataFrame:
    """Price statistics of items priced at or above ``price`` per English category with enough of them."""
    items = _items_with_english_category(m).where(F.col("price") >= F.lit(price))
    return (items.groupBy("category").agg(
        _count().alias("premium_item_count"), F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"), exact_mean("price").alias("average_price"),
        F.sum("price").alias("total_revenue"))
        .where(F.col("premium_item_count") >= min_items))


def reviews_by_status(m, min_reviews: int = 10) -> DataFrame:
    """Review score statistics per order status (every review row counts), for statuses with enough
    reviews."""
    joined = m.mkt_orders.select("order_id", "order_status").join(
        m.mkt_reviews.select("order_id", "review_score"), "order_id")
    return (joined.groupBy("order_status").agg(
        _count().alias("review_count"), F.min("review_score").alias("minimum_score"),
        F.max("review_score").alias("maximum_score"), exact_mean("review_score").alias("average_score"))
        .where(F.col("review_count") >= min_reviews))


def freight_by_state(m) -> DataFrame:
    # Items are reduced to one row per order before meeting orders and customers.
    """Freight statistics of delivered item rows per customer state."""
    per_order = m.mkt_order_items.groupBy("order_id").agg(
        _count().alias("n"), F.min("freight_value").alias("lo"), F.max("freight_value").alias("hi"),
        F.sum("freight_value").alias("total"))
    orders = m.mkt_orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    joined = (per_order.join(orders, "order_id")
              .join(m.mkt_customers.select("customer_id", "customer_state"), "customer_id"))
    return joined.groupBy("customer_state").agg(
        F.sum("n").alias("item_count"), F.min("lo").alias("minimum_freight"),
        F.max("hi").alias("maximum_freight"),
        F.try_divide(F.sum("total").cast("double"), F.sum("n").cast("double")).alias("average_freight"),
        F.sum("total").cast("decimal(22,2)").alias("total_freight"))


def busy_cities(m, min_orders: int = 500) -> DataFrame:
    """Customer (state, city) spellings with at least ``min_orders`` delivered orders."""
    orders = m.mkt_orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    joined = orders.join(m.mkt_customers.select("customer_id", "customer_state", "customer_city"),
                         "customer_id")
    return (joined.groupBy("customer_state", "customer_city")
            .agg(F.count_distinct("order_id").alias("delivered_orders"))
            .where(F.col("delivered_orders") >= min_orders))


def _items_with_states(m) -> DataFrame:
    """Item rows with the buyer's state (via order and customer) and the seller's state."""
    return (m.mkt_order_items.select("order_id", "seller_id", "price")
            .join(m.mkt_orders.select("order_id", "customer_id"), "order_id")
            .join(m.mkt_customers.select("customer_id", "customer_state"), "customer_id")
            .join(m.mkt_sellers.select("seller_id", "seller_state"), "seller_id"))


def same_state_sales(m, min_orders: int = 500) -> DataFrame:
    """Sales where buyer and seller share a state, per state, for states with enough such orders."""
    same = _items_with_states(m).where(F.col("seller_state") == F.col("customer_state"))
    return (same.groupBy(F.col("customer_state").alias("state")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        _count().alias("items_sold"), exact_mean("price").alias("average_item_price"),
        F.sum("price").alias("item_revenue"))
        .where(F.col("order_count") >= min_orders))


def orders_by_status_month(m) -> DataFrame:
    """Order counts per status and purchase month."""
    return (m.mkt_orders.groupBy("order_status",
                                 month_label("order_purchase_timestamp").alias("purchase_month"))
            .agg(_count().alias("orders")))


def monthly_delivered(m) -> DataFrame:
    """Delivered orders, distinct buyers and total payment per purchase month (payments summed per
    order first)."""
    orders = (m.mkt_orders.where(F.col("order_status") == DELIVERED)
              .select("order_id", "customer_id",
                      month_label("order_purchase_timestamp").alias("purchase_month")))
    joined = (orders.join(_order_payments(m), "order_id", "left")
              .join(m.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id", "left"))
    return joined.groupBy("purchase_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum(F.coalesce(F.col("order_payment"), F.lit(0).cast("decimal(22,2)")))
        .cast("decimal(22,2)").alias("total_payment"))


def _delivered_with_dates(m) -> DataFrame:
    return m.mkt_orders.where((F.col("order_status") == DELIVERED)
                              & F.col("order_delivered_customer_date").isNotNull())


def delivery_performance(m) -> DataFrame:
    """Per customer state: delivered orders, mean actual and estimated delivery days, percent late
    by calendar date."""
    orders = _delivered_with_dates(m).join(
        m.mkt_customers.select("customer_id", "customer_state"), "customer_id")
    late = _is_late()
    return orders.groupBy("customer_state").agg(
        _count().alias("order_count"),
        exact_mean(calendar_days("order_delivered_customer_date", "order_purchase_timestamp"))
        .alias("average_delivery_days"),
        exact_mean(calendar_days("order_estimated_delivery_date", "order_purchase_timestamp"))
        .alias("average_estimated_days"),
        percent(F.count_if(late), _count()).alias("late_percent"))


def reviews_by_lateness(m) -> DataFrame:
    """Score statistics of delivered orders' latest reviews, on-time against late."""
    orders = _delivered_with_dates(m).select("order_id", _is_late().alias("is_late"))
    scored = orders.join(latest_review_scores(m.mkt_reviews).select("order_id", "review_score"),
                         "order_id")
    return scored.groupBy("is_late").agg(
        _count().alias("reviewed_orders"), exact_mean("review_score").alias("average_score"),
        percent(F.count_if(F.col("review_score") <= 2), _count()).alias("low_score_percent"))


def payment_by_review_score(m) -> DataFrame:
    """Orders, mean and total order payment per latest review score, each order counted once."""
    scored = (latest_review_scores(m.mkt_reviews).select("order_id", "review_score")
              .join(_order_payments(m), "order_id"))
    return scored.groupBy("review_score").agg(
        _count().alias("reviewed_orders"), exact_mean("order_payment").alias("average_payment"),
        F.sum("order_payment").cast("decimal(22,2)").alias("total_payment"))


def freight_burden(m, min_items: int = 500, k: int = 10) -> DataFrame:
    """English categories where freight is the largest share of price plus freight (top k, enough items)."""
    per_cat = _items_with_english_category(m).groupBy("category").agg(
        _count().alias("item_rows"), F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight_total"))
    per_cat = (per_cat.where(F.col("item_rows") >= min_items)
               .withColumn("freight_percent",
                           percent(F.col("freight_total"), F.col("item_revenue") + F.col("freight_total"))))
    return top_rows(per_cat, [F.col("freight_percent").desc_nulls_last(), F.col("category").asc()], k)


def supply_coverage(m) -> DataFrame:
    """Per customer state, the distinct sellers and seller states that supplied its orders."""
    pairs = (m.mkt_order_items.select("order_id", "seller_id")
             .join(m.mkt_orders.select("order_id", "customer_id"), "order_id")
             .join(m.mkt_customers.select("customer_id", "customer_state"), "customer_id")
             .select("customer_state", "seller_id").distinct()
             .join(m.mkt_sellers.select("seller_id", "seller_state"), "seller_id"))
    return pairs.groupBy("customer_state").agg(
        F.count_distinct("seller_state").alias("seller_states"),
        F.count_distinct("seller_id").alias("sellers"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One representative point per ZIP prefix: the median latitude and longitude of its
    points, so that joining locations to customers or sellers adds no rows."""
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        _count().alias("points"),
        F.median("geolocation_lat").cast("double").alias("latitude"),
        F.median("geolocation_lng").cast("double").alias("longitude"),
        F.mode("geolocation_state", deterministic=True).alias("state"))


# ---------------------------------------------------------------- sellers

def _seller_item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("seller_id").agg(
        _count().alias("item_count"), F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("item_revenue"))


def seller_leaderboard(m, k: int = 15, min_revenue: float = 0) -> DataFrame:
    """Top k sellers by item revenue with items, distinct orders, location and rank."""
    located = (_seller_item_totals(m.mkt_order_items)
               .join(m.mkt_sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
               .where(F.col("item_revenue") >= F.lit(min_revenue)))
    top = top_rows(located, [F.col("item_revenue").desc(), F.col("seller_id").asc()], k, "revenue_rank")
    return top.select("seller_id", "seller_city", "seller_state", "item_count", "order_count",
                      "item_revenue", "revenue_rank")


def high_revenue_sellers(m, min_revenue: float = 100000) -> DataFrame:
    """Sellers whose item revenue reaches ``min_revenue``, with item and order counts."""
    return _seller_item_totals(m.mkt_order_items).where(F.col("item_revenue") >= F.lit(min_revenue))


def seller_delivered_sales(m, min_orders: int = 100) -> DataFrame:
    """Seller totals over delivered orders, for sellers with at least ``min_orders`` of them."""
    delivered = m.mkt_orders.where(F.col("order_status") == DELIVERED).select("order_id")
    items = m.mkt_order_items.join(delivered, "order_id", "left_semi")
    return (items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"), _count().alias("delivered_items"),
        F.sum("price").alias("item_revenue"))
        .where(F.col("delivered_orders") >= min_orders))


def _seller_revenue(m) -> DataFrame:
    return m.mkt_order_items.groupBy("seller_id").agg(F.sum("price").alias("seller_revenue"))


def seller_state_share(m, min_revenue: float = 0) -> DataFrame:
    """Each seller's revenue beside its seller state's revenue and its percentage share."""
    sellers = _seller_revenue(m).join(m.mkt_sellers.select("seller_id", "seller_state"), "seller_id")
    # One row per state; joined back by state (a tiny table the planner broadcasts).
    states = sellers.groupBy("seller_state").agg(F.sum("seller_revenue").alias("state_revenue"))
    return (sellers.join(states, "seller_state")
            .where(F.col("seller_revenue") >= F.lit(min_revenue))
            .select("seller_id", "seller_state", "seller_revenue",
                    F.col("state_revenue").cast("decimal(32,2)").alias("state_revenue"),
                    percent(F.col("seller_revenue"), F.col("state_revenue")).alias("share_percent")))


def seller_state_rank(m) -> DataFrame:
    """Row number, rank and dense rank of sellers by revenue within their state."""
    sellers = _seller_revenue(m).join(m.mkt_sellers.select("seller_id", "seller_state"), "seller_id")
    ranked = group_ranks(sellers, ["seller_state"], "seller_revenue", [F.col("seller_id").asc()])
    return ranked.select("seller_state", "seller_id", "seller_revenue",
                         F.col("row_number").alias("row_number_in_state"),
                         F.col("rank").alias("revenue_rank"),
                         F.col("dense_rank").alias("dense_revenue_rank"))


def seller_category_diversity(m, min_categories: int = 20) -> DataFrame:
    """Sellers selling in at least ``min_categories`` English categories, with items and revenue."""
    return (_items_with_english_category(m).groupBy("seller_id").agg(
        F.count_distinct("category").alias("category_count"), _count().alias("item_count"),
        F.sum("price").alias("item_revenue"))
        .where(F.col("category_count") >= min_categories))


def seller_concentration(m, share: float = 0.8) -> DataFrame:
    """Sellers whose leading category brings at least ``share`` of their item revenue."""
    items = (m.mkt_order_items.select("seller_id", "product_id", "price")
             .join(m.mkt_products.select("product_id", "product_category_name"), "product_id", "left")
             .join(m.mkt_category_names, "product_category_name", "left")
             .withColumn("category", F.coalesce("product_category_name_english",
                                                "product_category_name", F.lit("unknown"))))
    per_cat = items.groupBy("seller_id", "category").agg(F.sum("price").alias("category_revenue"))
    # Largest revenue first, then the smallest category name: min over (-revenue, name).
    lead_key = F.struct((-F.col("category_revenue")).alias("r"), F.col("category").alias("c"))
    per_seller = per_cat.groupBy("seller_id").agg(
        F.min_by(F.struct("category", "category_revenue"), lead_key).alias("lead"),
        F.sum("category_revenue").alias("total_revenue"))
    return (per_seller.select(
        "seller_id", F.col("lead.category").alias("leading_category"),
        F.col("lead.category_revenue").cast("decimal(22,2)").alias("leading_revenue"),
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.try_divide(F.col("lead.category_revenue").cast("double"),
                     F.col("total_revenue").cast("double")).alias("leading_share"))
        .where((F.col("total_revenue") > 0) & (F.col("leading_share") >= F.lit(share))))


def seller_review_quality(m, min_orders: int = 100, min_score: float = 4.0) -> DataFrame:
    """Review statistics per seller (weighted by item), for busy sellers with a high mean score."""
    joined = m.mkt_order_items.select("seller_id", "order_id").join(
        m.mkt_reviews.select("order_id", "review_score"), "order_id")
    return (joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("reviewed_orders"),
        F.min("review_score").alias("minimum_score"), F.max("review_score").alias("maximum_score"),
        exact_mean("review_score").alias("average_score"))
        .where((F.col("reviewed_orders") >= min_orders) & (F.col("average_score") >= F.lit(min_score))))


def seller_local_split(m, min_orders: int = 100) -> DataFrame:
    """Each busy seller's revenue from buyers in its own state against other states."""
    items = _items_with_states(m)
    same = F.col("seller_state") == F.col("customer_state")
    zero = F.lit(0).cast("decimal(22,2)")
    return (items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.coalesce(F.sum(F.when(same, F.col("price"))), zero).cast("decimal(22,2)").alias("same_state_revenue"),
        F.coalesce(F.sum(F.when(~same, F.col("price"))), zero).cast("decimal(22,2)")
        .alias("different_state_revenue"))
        .where(F.col("order_count") >= min_orders))


def seller_monthly(m, year: int = 2023, min_orders: int = 50) -> DataFrame:
    # Half-open range on the raw timestamp, so the scan can skip row groups.
    """Orders and item revenue per seller and purchase month of one year, for busy seller-months."""
    start, end = f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    orders = (m.mkt_orders
              .where((F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz"))
                     & (F.col("order_purchase_timestamp") < F.lit(end).cast("timestamp_ntz")))
              .select("order_id", month_label("order_purchase_timestamp").alias("purchase_month")))
    items = m.mkt_order_items.select("order_id", "seller_id", "price").join(orders, "order_id")
    return (items.groupBy("seller_id", "purchase_month").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("price").alias("item_revenue"))
        .where(F.col("order_count") >= min_orders))


def active_sellers(m) -> DataFrame:
    """Active sellers and distinct seller-order pairs per purchase month."""
    pairs = m.mkt_order_items.select("order_id", "seller_id").distinct()
    months = m.mkt_orders.select("order_id", month_label("order_purchase_timestamp").alias("purchase_month"))
    return (pairs.join(months, "order_id").groupBy("purchase_month").agg(
        F.count_distinct("seller_id").alias("active_sellers"), _count().alias("seller_order_pairs")))


def above_average_sellers(m) -> DataFrame:
    """Sellers whose item revenue exceeds the mean seller revenue."""
    revenue = _seller_revenue(m)
    # The mean over sellers is a scalar subquery: computed once, then compared per row.
    mean = revenue.select(exact_mean("seller_revenue")).scalar()
    return (revenue.where(F.col("seller_revenue").cast("double") > mean)
            .select("seller_id", F.col("seller_revenue").cast("decimal(22,2)").alias("seller_revenue"),
                    mean.alias("average_seller_revenue")))


def seller_reach(m, k: int = 20) -> DataFrame:
    """The k sellers serving the most distinct customer states, with their location."""
    pairs = (m.mkt_order_items.select("order_id", "seller_id")
             .join(m.mkt_orders.select("order_id", "customer_id"), "order_id")
             .join(m.mkt_customers.select("customer_id", "customer_state"), "customer_id")
             .select("seller_id", "customer_state").distinct())
    reach = (pairs.groupBy("seller_id").agg(_count().alias("customer_states"))
             .join(m.mkt_sellers.select("seller_id", "seller_city", "seller_state"), "seller_id"))
    return top_rows(reach, [F.col("customer_states").desc(), F.col("seller_id").asc()], k).select(
        "seller_id", "seller_city", "seller_state", "customer_states")


def seller_scorecard(m, min_orders: int = 200, min_reviewed: int = 100, k: int = 20) -> DataFrame:
    """Seller dashboard: sales and freight, reviewed orders and mean latest score, on-time percent,
    for high-volume sellers."""
    items = m.mkt_order_items
    sales = items.groupBy("seller_id").agg(
        _count().alias("item_count"), F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("item_revenue"), F.sum("freight_value").alias("freight_total"))
    pairs = items.select("seller_id", "order_id").distinct()
    orders = m.mkt_orders.select(
        "order_id",
        F.when((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull(),
               ~_is_late()).alias("on_time"))
    reviews = latest_review_scores(m.mkt_reviews).select("order_id", "review_score")
    per_pair = pairs.join(orders, "order_id", "left").join(reviews, "order_id", "left")
    quality = per_pair.groupBy("seller_id").agg(
        F.count("review_score").alias("reviewed_orders"),
        exact_mean("review_score").alias("average_review_score"),
        percent(F.count_if(F.col("on_time")), F.count("on_time")).alias("on_time_percent"))
    card = (sales.join(quality, "seller_id")
            .join(m.mkt_sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
            .where((F.col("order_count") >= min_orders) & (F.col("reviewed_orders") >= min_reviewed)))
    return top_rows(card, [F.col("item_revenue").desc(), F.col("seller_id").asc()], k).select(
        "seller_id", "seller_city", "seller_state", "item_count", "order_count", "item_revenue",
        "freight_total", "reviewed_orders", "average_review_score", "on_time_percent")


def seller_revenue_trend(m) -> DataFrame:
    """Per seller and active month: revenue, running revenue and the mean over the last three
    active months."""
    items = m.mkt_order_items.select("order_id", "seller_id", "price").join(
        m.mkt_orders.select("order_id", month_label("order_purchase_timestamp").alias("purchase_month")),
        "order_id")
    monthly = items.groupBy("seller_id", "purchase_month").agg(F.sum("price").alias("monthly_revenue"))
    # A seller has at most one row per month, so this window's groups stay small.
    w = Window.partitionBy("seller_id").orderBy("purchase_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = w.rowsBetween(-2, Window.currentRow)
    return monthly.select(
        "seller_id", "purchase_month", "monthly_revenue",
        F.sum("monthly_revenue").over(running).cast("decimal(32,2)").alias("running_revenue"),
        (F.sum("monthly_revenue").over(last3).cast("double")
         / F.count("monthly_revenue").over(last3)).alias("three_row_moving_average"))


def seller_review_trend(m) -> DataFrame:
    """Centred three-review moving mean of each seller's latest review scores, one per seller-order pair."""
    pairs = m.mkt_order_items.select("seller_id", "order_id").distinct()
    reviews = latest_review_scores(m.mkt_reviews).select("order_id", "review_creation_date", "review_score")
    rows = pairs.join(reviews, "order_id")
    # A hot seller holds a large share of all orders, so neighbours are found in a global,
    # range-partitioned order instead of a window per seller.
    ordered = with_neighbours(rows, [F.col("seller_id").asc(), F.col("review_creation_date").asc(), F.col("order_id").asc()],
                              ["seller_id", "review_score"], "__pos")
    joined = ordered.withColumns({
        "__prev": F.when(F.col("previous.seller_id") == F.col("seller_id"), F.col("previous.review_score")),
        "__next": F.when(F.col("next.seller_id") == F.col("seller_id"), F.col("next.review_score"))})
    window_sum = (F.col("review_score") + F.coalesce(F.col("__prev"), F.lit(0))
                  + F.coalesce(F.col("__next"), F.lit(0)))
    window_n = 1 + F.col("__prev").isNotNull().cast("int") + F.col("__next").isNotNull().cast("int")
    return joined.select("seller_id", "order_id", "review_creation_date", "review_score",
                         (window_sum.cast("double") / window_n).alias("centered_three_review_average"))


def seller_pareto(m, p: float = 0.8) -> DataFrame:
    """Sellers by revenue with their running share of all revenue, marking the head that reaches ``p``."""
    revenue = _seller_revenue(m)
    total = revenue.select(F.sum("seller_revenue")).scalar()
    ranked = with_position(revenue, [F.col("seller_revenue").desc(), F.col("seller_id").asc()],
                           "position", running={"cumulative_revenue": F.col("seller_revenue")})
    share = F.try_divide(F.col("cumulative_revenue").cast("double"), total.cast("double"))
    before = F.try_divide((F.col("cumulative_revenue") - F.col("seller_revenue")).cast("double"),
                          total.cast("double"))
    return ranked.select(
        "seller_id", F.col("seller_revenue").cast("decimal(22,2)").alias("seller_revenue"),
        F.col("position").cast("int").alias("position"),
        F.col("cumulative_revenue").cast("decimal(32,2)").alias("cumulative_revenue"),
        share.alias("cumulative_share"),
        F.coalesce(before < F.lit(p), F.lit(False)).alias("in_head"))


def seller_revenue_bands(m, bands: int = 10) -> DataFrame:
    """Ten equal-count revenue bands per seller, with percent rank and cumulative distribution."""
    revenue = _seller_revenue(m)
    n = revenue.select(F.count(F.lit(1))).scalar()
    ranked = with_rank_stats(revenue, "seller_revenue", [F.col("seller_id").asc()])
    return ranked.select(
        "seller_id", F.col("seller_revenue").cast("decimal(22,2)").alias("seller_revenue"),
        ntile_of_position(F.col("position"), n, bands).alias("band"),
        F.when(n <= 1, F.lit(0.0)).otherwise(
            (F.col("__first_pos") - 1).cast("double") / (n - 1).cast("double")).alias("percent_rank"),
        (F.col("__last_pos").cast("double") / n.cast("double")).alias("cume_dist"))


# ---------------------------------------------------------------- trends and categories

def monthly_trend(m) -> DataFrame:
    """Per month: order count with its three-row mean, delivered revenue with its running total."""
    orders = m.mkt_orders.select("order_id", "order_status",
                                 month_label("order_purchase_timestamp").alias("purchase_month"))
    order_counts = orders.groupBy("purchase_month").agg(_count().alias("order_count"))
    delivered_items = (m.mkt_order_items.select("order_id", "price")
                       .join(orders.where(F.col("order_status") == DELIVERED), "order_id")
                       .groupBy("purchase_month").agg(F.sum("price").alias("delivered_revenue")))
    months = (order_counts.join(delivered_items, "purchase_month", "left")
              .withColumn("delivered_revenue", F.coalesce("delivered_revenue",
                                                          F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")))
    # Month grain: a few dozen rows, so one ordered window is cheap.
    w = Window.orderBy("purchase_month")
    return months.select(
        "purchase_month", "order_count", "delivered_revenue",
        F.sum("delivered_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(32,2)").alias("running_delivered_revenue"),
        F.avg("order_count").over(w.rowsBetween(-2, 0)).alias("three_row_order_average"))


def monthly_sales_calendar(m) -> DataFrame:
    """Delivered revenue for every calendar month of the purchase span (zero-filled) and a true
    three-month mean."""
    orders = m.mkt_orders
    span = orders.agg(F.min("order_purchase_timestamp").alias("lo"),
                      F.max("order_purchase_timestamp").alias("hi"))
    calendar = span.select(F.explode(F.sequence(
        F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("month_start")).select(
        month_label("month_start").alias("purchase_month"))
    revenue = (m.mkt_order_items.select("order_id", "price")
               .join(orders.where(F.col("order_status") == DELIVERED)
                     .select("order_id", month_label("order_purchase_timestamp").alias("purchase_month")),
                     "order_id")
               .groupBy("purchase_month").agg(F.sum("price").alias("delivered_revenue")))
    filled = (calendar.join(revenue, "purchase_month", "left")
              .withColumn("delivered_revenue",
                          F.coalesce("delivered_revenue", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")))
    w = Window.orderBy("purchase_month").rowsBetween(-2, 0)
    return filled.select("purchase_month", "delivered_revenue",
                         (F.sum("delivered_revenue").over(w).cast("double")
                          / F.count("delivered_revenue").over(w)).alias("three_month_average"))


def category_growth(m) -> DataFrame:
    """Month-over-month revenue change per English category against its previous active month."""
    items = (_items_with_english_category(m).select("order_id", "category", "price")
             .join(m.mkt_orders.select("order_id",
                                       month_label("order_purchase_timestamp").alias("purchase_month")),
                   "order_id"))
    monthly = items.groupBy("category", "purchase_month").agg(F.sum("price").alias("monthly_revenue"))
    w = Window.partitionBy("category").orderBy("purchase_month")
    prev = F.lag("monthly_revenue").over(w)
    return (monthly.withColumn("previous_month_revenue", prev)
            .withColumn("revenue_change", F.col("monthly_revenue") - F.col("previous_month_revenue"))
            .withColumn("revenue_change_percent",
                        percent(F.col("revenue_change"), F.col("previous_month_revenue"))))


def category_top_products(m, k: int = 3) -> DataFrame:
    """The top k product revenues per English category (ties included) and the gap to the leader."""
    per_product = _items_with_english_category(m).groupBy("category", "product_id").agg(
        F.sum("price").alias("product_revenue"))
    # The literal limit lets every task drop all but its own top revenues before the shuffle;
    # the leader is always among what remains.
    best = Window.partitionBy("category").orderBy(F.desc("product_revenue"))
    ranked = per_product.where("category IS NOT NULL").withColumn("revenue_rank", F.dense_rank().over(best)).where(F.col("revenue_rank") <= k)
    return (ranked.withColumn("leader_revenue", F.max("product_revenue").over(Window.partitionBy("category")))
            .select("category", "product_id", "product_revenue", "revenue_rank", "leader_revenue",
                    (F.col("leader_revenue") - F.col("product_revenue")).alias("gap_from_leader")))


def order_price_bounds(m) -> DataFrame:
    """Every item of a multi-item order beside the order's first and last item price."""
    items = m.mkt_order_items.select("order_id", "order_item_id", "price")
    bounds = (items.groupBy("order_id").agg(
        _count().alias("n"), F.min_by("price", "order_item_id").alias("first_item_price"),
        F.max_by("price", "order_item_id").alias("last_item_price"))
        .where(F.col("n") > 1).drop("n"))
    return items.join(bounds, "order_id")


# ---------------------------------------------------------------- persons over time

def _person_orders(m) -> DataFrame:
    return m.mkt_orders.join(m.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id")


def buyer_timeline(m) -> DataFrame:
    """Per person and order: payment, previous payment and change, next purchase and days until it,
    first and last purchase."""
    orders = (_person_orders(m).select("customer_unique_id", "order_id", "order_purchase_timestamp")
              .join(_order_payments(m), "order_id", "left"))
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    whole = Window.partitionBy("customer_unique_id")
    nxt = F.lead("order_purchase_timestamp").over(w)
    return orders.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        F.col("order_payment").cast("decimal(22,2)").alias("order_payment"),
        F.lag("order_payment").over(w).cast("decimal(22,2)").alias("previous_order_payment"),
        (F.col("order_payment") - F.lag("order_payment").over(w)).cast("decimal(23,2)")
        .alias("change_from_previous"),
        nxt.alias("next_purchase_timestamp"),
        F.datediff(F.to_date(nxt), F.to_date("order_purchase_timestamp")).alias("days_until_next_order"),
        F.min("order_purchase_timestamp").over(whole).alias("first_purchase_timestamp"),
        F.max("order_purchase_timestamp").over(whole).alias("last_purchase_timestamp"))


def buyer_lifetime_value(m) -> DataFrame:
    """Per person's orders: sequence, running payments and lifetime payments."""
    orders = (_person_orders(m).select("customer_unique_id", "order_id", "order_purchase_timestamp")
              .join(_order_payments(m), "order_id", "left")
              .withColumn("order_payment", F.coalesce("order_payment", F.lit(0).cast("decimal(22,2)"))
                          .cast("decimal(22,2)")))
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    return orders.select(
        "customer_unique_id", "order_id", F.row_number().over(w).alias("order_sequence"),
        "order_payment",
        F.sum("order_payment").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(32,2)").alias("running_payment"),
        F.sum("order_payment").over(Window.partitionBy("customer_unique_id"))
        .cast("decimal(32,2)").alias("lifetime_payment"))


def repeat_buyers(m) -> DataFrame:
    """Persons with more than one order, with their first and last purchase."""
    return (_person_orders(m).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
        .where(F.col("orders") > 1))


def buyer_cohorts(m) -> DataFrame:
    """Persons, repeat persons and later orders per month of first purchase."""
    persons = _person_orders(m).groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.count_distinct("order_id").alias("orders"))
    return persons.groupBy(month_label("first_ts").alias("cohort_month")).agg(
        _count().alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum(F.col("orders") - 1).alias("later_orders"))


def order_reconciliation(m, tolerance: float = 0.01) -> DataFrame:
    """Each order as balanced, underpaid, overpaid or incomplete, comparing item-plus-freight with
    payments."""
    items = m.mkt_order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("item_total"))
    pays = m.mkt_payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_total"))
    rows = (m.mkt_orders.select("order_id", "order_status")
            .join(items, "order_id", "left").join(pays, "order_id", "left")
            .withColumn("difference", F.col("payment_total") - F.col("item_total")))
    tol = F.lit(tolerance).cast("decimal(12,4)")
    status = (F.when(F.col("item_total").isNull() | F.col("payment_total").isNull(), "incomplete")
              .when(F.abs(F.col("difference")) <= tol, "balanced")
              .when(F.col("difference") < -tol, "underpaid")
              .otherwise("overpaid"))
    return rows.select("order_id", "order_status", F.col("item_total").cast("decimal(23,2)").alias("item_total"),
                       F.col("payment_total").cast("decimal(22,2)").alias("payment_total"),
                       F.col("difference").cast("decimal(24,2)").alias("difference"),
                       status.alias("status"))


def late_streaks(m) -> DataFrame:
    """Per person's delivered orders: lateness, transitions into and out of lateness, and streak groups."""
    orders = (_delivered_with_dates(m)
              .join(m.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("customer_unique_id", "order_id", "order_purchase_timestamp",
                      _is_late().alias("is_late")))
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    prev = F.lag("is_late").over(w)
    flagged = orders.withColumn("previous_is_late", prev).withColumn(
        "__changed", (F.col("previous_is_late").isNotNull()
                      & (F.col("previous_is_late") != F.col("is_late"))).cast("int"))
    streaks = flagged.withColumn(
        "streak_id", (1 + F.sum("__changed").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    return streaks.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "is_late", "previous_is_late",
        F.when(~F.col("previous_is_late") & F.col("is_late"), "into_late")
        .when(F.col("previous_is_late") & ~F.col("is_late"), "out_of_late").alias("transition"),
        "streak_id",
        F.count(F.lit(1)).over(Window.partitionBy("customer_unique_id", "streak_id")).alias("streak_length"))


# ---------------------------------------------------------------- pivots and crosstabs

def payment_type_month_pivot(m) -> DataFrame:
    """Payment totals per purchase month with one column per payment type and an overall total."""
    pays = m.mkt_payments.select("order_id", "payment_type", "payment_value").join(
        m.mkt_orders.select("order_id", month_label("order_purchase_timestamp").alias("purchase_month")),
        "order_id")
    zero = F.lit(0).cast("decimal(22,2)")
    # Long to wide in one aggregation: one conditional sum per declared payment type.
    cells = [F.coalesce(F.sum(F.when(F.col("payment_type") == t, F.col("payment_value"))), zero)
             .cast("decimal(22,2)").alias(t) for t in PAYMENT_TYPES]
    return pays.groupBy("purchase_month").agg(
        *cells, F.sum("payment_value").cast("decimal(22,2)").alias("total"))


def category_item_counts_all(m) -> DataFrame:
    """Items sold and revenue for every declared category, zero for those that sold nothing."""
    per_cat = (m.mkt_order_items.select("product_id", "price")
               .join(m.mkt_products.select("product_id", "product_category_name"), "product_id")
               .groupBy("product_category_name").agg(_count().alias("items_sold"),
                                                      F.sum("price").alias("item_revenue")))
    return (m.mkt_category_names.join(per_cat, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english",
                    F.coalesce("items_sold", F.lit(0)).cast("long").alias("items_sold"),
                    F.coalesce("item_revenue", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
                    .alias("item_revenue")))


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def orders_by_weekday_hour(m) -> DataFrame:
    """Order counts by weekday and hour with 'All' margins; empty cells are zero."""
    cells = m.mkt_orders.select(weekday_name("order_purchase_timestamp").alias("weekday"),
                                F.date_format("order_purchase_timestamp", "HH").alias("hour"))
    cube = (cells.cube("weekday", "hour").agg(_count().alias("orders"),
                                               F.grouping("weekday").alias("gw"),
                                               F.grouping("hour").alias("gh"))
            .select(F.when(F.col("gw") == 1, "All").otherwise(F.col("weekday")).alias("weekday"),
                    F.when(F.col("gh") == 1, "All").otherwise(F.col("hour")).alias("hour"), "orders"))
    spark = m.mkt_orders.sparkSession
    grid = spark.createDataFrame([(d, h) for d in (*WEEKDAYS, "All")
                                  for h in (*[f"{i:02d}" for i in range(24)], "All")],
                                 "weekday string, hour string")
    return (grid.join(cube, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def delivery_time_quantiles(m, probabilities=(0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Per state, nearest-rank quantiles of whole delivery days.

    Days are few distinct values, so each state is reduced to a histogram (day, count)
    first; the quantile is the day whose cumulative count covers rank
    round(p * (n - 1)). The histogram, not the orders, goes through the window.
    """
    days = (_delivered_with_dates(m)
            .join(m.mkt_customers.select("customer_id", "customer_state"), "customer_id")
            .select("customer_state",
                    calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("d")))
    hist = days.groupBy("customer_state", "d").agg(_count().alias("c"))
    w = Window.partitionBy("customer_state").orderBy("d")
    hist = (hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("n", F.sum("c").over(Window.partitionBy("customer_state"))))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    picks = [F.min(F.when(F.col("cum") > F.round((F.col("n") - 1) * F.lit(p)), F.col("d"))).alias(name)
             for p, name in zip(probabilities, names)]
    return hist.groupBy("customer_state").agg(F.first("n").alias("orders"), *picks).select(
        "customer_state", F.col("orders").cast("long").alias("orders"),
        *[F.col(name).cast("int").alias(name) for name in names])


def missing_dates_by_status(m) -> DataFrame:
    """Per order status: how often approval, carrier and delivery dates are missing, all or some of them."""
    a = F.col("order_approved_at").isNull()
    c = F.col("order_delivered_carrier_date").isNull()
    d = F.col("order_delivered_customer_date").isNull()
    missing = a.cast("int") + c.cast("int") + d.cast("int")
    return m.mkt_orders.groupBy("order_status").agg(
        _count().alias("orders"), F.count_if(a).alias("approved_missing"),
        F.count_if(c).alias("carrier_missing"), F.count_if(d).alias("delivered_missing"),
        F.count_if(missing == 3).alias("all_missing"),
        F.count_if((missing > 0) & (missing < 3)).alias("some_missing"),
        percent(F.count_if(d), _count()).alias("delivered_missing_percent"))


def seller_delivery_lateness(m, min_orders: int = 50) -> DataFrame:
    """Per seller: delivered orders (with a delivery date) among its distinct orders,
    how many arrived after the estimated date (by calendar date) and the late percent,
    for sellers with at least ``min_orders`` such orders."""
    pairs = m.mkt_order_items.select("seller_id", "order_id").distinct()
    delivered = _delivered_with_dates(m).select("order_id", _is_late().alias("is_late"))
    return (pairs.join(delivered, "order_id").groupBy("seller_id").agg(
        _count().alias("delivered_orders"), F.count_if("is_late").alias("late_orders"))
        .where(F.col("delivered_orders") >= min_orders)
        .withColumn("late_percent", percent(F.col("late_orders"), F.col("delivered_orders"))))


def review_missing_by_score(m) -> DataFrame:
    """Per review score: reviews, the share with no (or blank) title and message, and
    how many reviews miss both or only one of them."""
    return missing_by_group(m.mkt_reviews, ["review_score"], ["review_comment_title", "review_comment_message"])
