"""Marketplace jobs: each reads the marketplace tables of a data folder and returns a report.

Every function takes ``(spark, data_dir)`` plus the report's own parameters and
delegates to :mod:`quarry.plans.marketplace` or :mod:`quarry.plans.marketplace_checks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import marketplace as mk
from quarry.plans import marketplace_checks as checks
from quarry.sources.catalog import Tables


def customers_by_state(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Customer records (one per order-level customer id) per customer state."""
    return mk.customers_by_state(Tables(spark, data_dir), **params)


def top_buyers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The k persons who paid the most, with their number of distinct orders."""
    return mk.top_buyers(Tables(spark, data_dir), **params)


def payment_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Count, extremes, mean and total payment value per payment type, undefined payments excluded."""
    return mk.payment_summary(Tables(spark, data_dir), **params)


def installment_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Credit-card payment statistics per installment count 1-12, for counts with at least
    ``min_rows`` payments."""
    return mk.installment_summary(Tables(spark, data_dir), **params)


def large_orders(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The k delivered orders with the most item rows, with item, freight and combined totals."""
    return mk.large_orders(Tables(spark, data_dir), **params)


def seller_state_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers, items sold and item revenue per seller state, for states with many sellers and high
    revenue."""
    return mk.seller_state_summary(Tables(spark, data_dir), **params)


def category_revenue(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Top k English categories by item revenue, with distinct orders, items sold and mean item
    price."""
    return mk.category_revenue(Tables(spark, data_dir), **params)


def premium_categories(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Price statistics of items priced at or above ``price`` per English category with enough of
    them."""
    return mk.premium_categories(Tables(spark, data_dir), **params)


def reviews_by_status(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Review score statistics per order status (every review row counts), for statuses with enough
    reviews."""
    return mk.reviews_by_status(Tables(spark, data_dir), **params)


def freight_by_state(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Freight statistics of delivered item rows per customer state."""
    return mk.freight_by_state(Tables(spark, data_dir), **params)


def busy_cities(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Customer (state, city) spellings with at least ``min_orders`` delivered orders."""
    return mk.busy_cities(Tables(spark, data_dir), **params)


def same_state_sales(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sales where buyer and seller share a state, per state, for states with enough such orders."""
    return mk.same_state_sales(Tables(spark, data_dir), **params)


def orders_by_status_month(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Order counts per status and purchase month."""
    return mk.orders_by_status_month(Tables(spark, data_dir), **params)


def monthly_delivered(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Delivered orders, distinct buyers and total payment per purchase month (payments summed per
    order first)."""
    return mk.monthly_delivered(Tables(spark, data_dir), **params)


def delivery_performance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per customer state: delivered orders, mean actual and estimated delivery days, percent late
    by calendar date."""
    return mk.delivery_performance(Tables(spark, data_dir), **params)


def reviews_by_lateness(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Score statistics of delivered orders' latest reviews, on-time against late."""
    return mk.reviews_by_lateness(Tables(spark, data_dir), **params)


def payment_by_review_score(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Orders, mean and total order payment per latest review score, each order counted once."""
    return mk.payment_by_review_score(Tables(spark, data_dir), **params)


def freight_burden(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """English categories where freight is the largest share of price plus freight (top k, enough
    items)."""
    return mk.freight_burden(Tables(spark, data_dir), **params)


def supply_coverage(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per customer state, the distinct sellers and seller states that supplied its orders."""
    return mk.supply_coverage(Tables(spark, data_dir), **params)


def seller_leaderboard(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Top k sellers by item revenue with items, distinct orders, location and rank."""
    return mk.seller_leaderboard(Tables(spark, data_dir), **params)


def high_revenue_sellers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers whose item revenue reaches ``min_revenue``, with item and order counts."""
    return mk.high_revenue_sellers(Tables(spark, data_dir), **params)


def seller_delivered_sales(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Seller totals over delivered orders, for sellers with at least ``min_orders`` of them."""
    return mk.seller_delivered_sales(Tables(spark, data_dir), **params)


def seller_state_share(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each seller's revenue beside its seller state's revenue and its percentage share."""
    return mk.seller_state_share(Tables(spark, data_dir), **params)


def seller_state_rank(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Row number, rank and dense rank of sellers by revenue within their state."""
    return mk.seller_state_rank(Tables(spark, data_dir), **params)


def seller_category_diversity(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers selling in at least ``min_categories`` English categories, with items and revenue."""
    return mk.seller_category_diversity(Tables(spark, data_dir), **params)


def seller_concentration(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers whose leading category brings at least ``share`` of their item revenue."""
    return mk.seller_concentration(Tables(spark, data_dir), **params)


def seller_review_quality(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Review statistics per seller (weighted by item), for busy sellers with a high mean score."""
    return mk.seller_review_quality(Tables(spark, data_dir), **params)


def seller_local_split(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each busy seller's revenue from buyers in its own state against other states."""
    return mk.seller_local_split(Tables(spark, data_dir), **params)


def seller_monthly(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Orders and item revenue per seller and purchase month of one year, for busy seller-months."""
    return mk.seller_monthly(Tables(spark, data_dir), **params)


def active_sellers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Active sellers and distinct seller-order pairs per purchase month."""
    return mk.active_sellers(Tables(spark, data_dir), **params)


def above_average_sellers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers whose item revenue exceeds the mean seller revenue."""
    return mk.above_average_sellers(Tables(spark, data_dir), **params)


def seller_reach(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The k sellers serving the most distinct customer states, with their location."""
    return mk.seller_reach(Tables(spark, data_dir), **params)


def seller_scorecard(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Seller dashboard: sales and freight, reviewed orders and mean latest score, on-time percent,
    for high-volume sellers."""
    return mk.seller_scorecard(Tables(spark, data_dir), **params)


def seller_revenue_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per seller and active month: revenue, running revenue and the mean over the last three
    active months."""
    return mk.seller_revenue_trend(Tables(spark, data_dir), **params)


def seller_review_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Centred three-review moving mean of each seller's latest review scores, one per seller-order
    pair."""
    return mk.seller_review_trend(Tables(spark, data_dir), **params)


def seller_pareto(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sellers by revenue with their running share of all revenue, marking the head that reaches
    ``p``."""
    return mk.seller_pareto(Tables(spark, data_dir), **params)


def seller_revenue_bands(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Ten equal-count revenue bands per seller, with percent rank and cumulative distribution."""
    return mk.seller_revenue_bands(Tables(spark, data_dir), **params)


def monthly_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per month: order count with its three-row mean, delivered revenue with its running total."""
    return mk.monthly_trend(Tables(spark, data_dir), **params)


def monthly_sales_calendar(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Delivered revenue for every calendar month of the purchase span (zero-filled) and a true
    three-month mean."""
    return mk.monthly_sales_calendar(Tables(spark, data_dir), **params)


def category_growth(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Month-over-month revenue change per English category against its previous active month."""
    return mk.category_growth(Tables(spark, data_dir), **params)


def category_top_products(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The top k product revenues per English category (ties included) and the gap to the leader."""
    return mk.category_top_products(Tables(spark, data_dir), **params)


def order_price_bounds(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Every item of a multi-item order beside the order's first and last item price."""
    return mk.order_price_bounds(Tables(spark, data_dir), **params)


def buyer_timeline(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per person and order: payment, previous payment and change, next purchase and days until it,
    first and last purchase."""
    return mk.buyer_timeline(Tables(spark, data_dir), **params)


def buyer_lifetime_value(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per person's orders: sequence, running payments and lifetime payments."""
    return mk.buyer_lifetime_value(Tables(spark, data_dir), **params)


def repeat_buyers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Persons with more than one order, with their first and last purchase."""
    return mk.repeat_buyers(Tables(spark, data_dir), **params)


def buyer_cohorts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Persons, repeat persons and later orders per month of first purchase."""
    return mk.buyer_cohorts(Tables(spark, data_dir), **params)


def order_reconciliation(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each order as balanced, underpaid, overpaid or incomplete, comparing item-plus-freight with
    payments."""
    return mk.order_reconciliation(Tables(spark, data_dir), **params)


def late_streaks(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per person's delivered orders: lateness, transitions into and out of lateness, and streak
    groups."""
    return mk.late_streaks(Tables(spark, data_dir), **params)


def payment_type_month_pivot(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Payment totals per purchase month with one column per payment type and an overall total."""
    return mk.payment_type_month_pivot(Tables(spark, data_dir), **params)


def category_item_counts_all(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Items sold and revenue for every declared category, zero for those that sold nothing."""
    return mk.category_item_counts_all(Tables(spark, data_dir), **params)


def orders_by_weekday_hour(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Order counts by weekday and hour with 'All' margins; empty cells are zero."""
    return mk.orders_by_weekday_hour(Tables(spark, data_dir), **params)


def delivery_time_quantiles(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per state, nearest-rank quantiles of whole delivery days."""
    return mk.delivery_time_quantiles(Tables(spark, data_dir), **params)


def missing_dates_by_status(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per order status: how often approval, carrier and delivery dates are missing, all or some of
    them."""
    return mk.missing_dates_by_status(Tables(spark, data_dir), **params)


def seller_delivery_lateness(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per seller: delivered orders (with a delivery date) among its distinct orders, how many
    arrived after the estimated date (by calendar date) and the late percent, for sellers with at
    least ``min_orders`` such orders."""
    return mk.seller_delivery_lateness(Tables(spark, data_dir), **params)


def review_missing_by_score(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per review score: reviews, the share with no (or blank) title and message, and how many
    reviews miss both or only one of them."""
    return mk.review_missing_by_score(Tables(spark, data_dir), **params)


def marketplace_profile(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per column of every marketplace table: type, rows, nulls, null percent and exact distinct
    values."""
    return checks.marketplace_profile(Tables(spark, data_dir), **params)


def marketplace_foreign_keys(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Child rows whose parent row is missing, for each relationship between marketplace tables."""
    return checks.marketplace_foreign_keys(Tables(spark, data_dir), **params)


def marketplace_row_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Actual row counts of the marketplace tables against caller-supplied expected counts."""
    return checks.marketplace_row_counts(Tables(spark, data_dir), **params)


def marketplace_constraint_check(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Key-null, key-duplicate and value-range violations per marketplace table, reported not
    enforced."""
    return checks.marketplace_constraint_check(Tables(spark, data_dir), **params)


def marketplace_format_check(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Valid and invalid counts of ZIP, state and identifier formats."""
    return checks.marketplace_format_check(Tables(spark, data_dir), **params)


def zip_city_dependency(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """ZIP prefixes with more than one city spelling (optionally after normalising), with the
    spellings."""
    return checks.zip_city_dependency(Tables(spark, data_dir), **params)


def city_name_cleanup(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Normalised customer city names per state with the number of raw spellings and customers
    behind each."""
    return checks.city_name_cleanup(Tables(spark, data_dir), **params)
