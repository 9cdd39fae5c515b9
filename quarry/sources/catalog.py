"""Declared schemas of the input tables and a loader that reads them by name.

Inputs are Parquet tables stored as ``<data_dir>/<name>.parquet``. Reading with a
declared schema keeps the types fixed (money stays decimal, ZIP prefixes stay text,
zoneless timestamps stay ``timestamp_ntz``) and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_SIZE = T.DecimalType(10, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "mkt_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "mkt_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "mkt_order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "mkt_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)),
    "mkt_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "mkt_products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I),
        ("product_weight_g", _SIZE), ("product_length_cm", _SIZE),
        ("product_height_cm", _SIZE), ("product_width_cm", _SIZE)),
    "mkt_sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "mkt_category_names": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "retail_lines": _schema(
        ("InvoiceNo", _S), ("StockCode", _S), ("Description", _S), ("Quantity", _L),
        ("InvoiceDate", _TS), ("UnitPrice", _D), ("CustomerID", _L), ("Country", _S)),
    "movie_titles": _schema(("movieId", _L), ("title", _S), ("genres", _S)),
    "movie_ratings": _schema(
        ("userId", _L), ("movieId", _L), ("rating", _F), ("timestamp", _L)),
    "log_lines": _schema(("log_file", _S), ("line_no", _L), ("line", _S)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", _D), ("props", _S)),
    "shop_products": _schema(
        ("sku", _S), ("name", _S), ("category", _S), ("price", T.DecimalType(12, 2)), ("stock", _I)),
    "shop_order_lines": _schema(
        ("order_id", _L), ("customer_id", _S), ("sku", _S), ("quantity", _I), ("status", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
}

MARKETPLACE_TABLES = (
    "mkt_orders", "mkt_customers", "mkt_order_items", "mkt_payments",
    "mkt_reviews", "mkt_products", "mkt_sellers", "mkt_category_names",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (or the file's own if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy attribute access to the input tables of one data folder.

    ``Tables(spark, data_dir).mkt_orders`` is a fresh scan each time it is used, so Catalyst
    prunes columns and pushes filters separately for every query that reads it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name)

    def marketplace(self) -> dict[str, DataFrame]:
        return {name: load_table(self.spark, self.data_dir, name) for name in MARKETPLACE_TABLES}
