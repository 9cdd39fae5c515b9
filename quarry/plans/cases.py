"""Case files for customer support: complaints with all orders of the person behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udf import table_function
from quarry.sources.files import write_orc

PERSON = "customer_unique_id"
ORDER = "order_id STRING, order_purchase_timestamp TIMESTAMP_NTZ, order_status STRING"


def store_person_orders(orders: DataFrame, customers: DataFrame, path: str) -> None:
    """Store every order with its person as ORC. Orders of a person lie together, and stripes
    carry value ranges and a Bloom filter of the persons, so a lookup skips all others.
    Orders without a known customer are left out."""
    owned = orders.select("customer_id", "order_id", "order_purchase_timestamp", "order_status").join(
        customers.select("customer_id", PERSON), "customer_id").select(PERSON, "order_id", "order_purchase_timestamp", "order_status")
    write_orc(owned.repartitionByRange(PERSON, "order_id").sortWithinPartitions(PERSON, "order_id"), path, bloom_filter=[PERSON])


def offer_person_orders(spark: SparkSession, path: str, name: str = "person_orders") -> None:
    """Register ``name``(person), a query for one person's orders by date."""
    source = path.replace("`", "``")
    table_function(spark, name, "person STRING", ORDER,
                   f"SELECT order_id, order_purchase_timestamp, order_status FROM orc.`{source}` "
                   f"WHERE {PERSON} = person ORDER BY order_purchase_timestamp, order_id")


def complaints(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews with the lowest score and the person behind each, null if unknown."""
    bad = reviews.where("review_score = 1").select("review_id", F.col("order_id").alias("complaint_order_id")).distinct()
    return (bad.join(orders.select(F.col("order_id").alias("complaint_order_id"), "customer_id"), "complaint_order_id", "left")
            .join(customers.select("customer_id", PERSON), "customer_id", "left").select("review_id", "complaint_order_id", PERSON))


def case_files(known: DataFrame, name: str = "person_orders") -> DataFrame:
    """Every complaint with each order of its person, as the query ``name`` gives them."""
    return known.sparkSession.sql(
        f"SELECT c.review_id, c.complaint_order_id, c.{PERSON}, o.* FROM {{known}} AS c, LATERAL {name}(c.{PERSON}) AS o", known=known)
