"""Jobs for customer service: case files, pages of orders and reviews to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pages
from quarry.operators.sampling import sample_per_group
from quarry.plans import cases
from quarry.session import new_work_dir
from quarry.sources.catalog import Tables, load_table


def complaint_case_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every complaint, all orders of the person who complained. Stores the orders by
    person in ``out_dir``/person_orders, offers them as the query person_orders(person), and
    keeps complaints without a known person in ``out_dir``/unknown_person."""
    out_dir = out_dir or new_work_dir(spark, "cases")
    t = Tables(spark, data_dir)
    cases.store_person_orders(t.mkt_orders, t.mkt_customers, f"{out_dir}/person_orders")
    cases.offer_person_orders(spark, f"{out_dir}/person_orders")
    found = cases.complaints(t.mkt_reviews, t.mkt_orders, t.mkt_customers)
    found.where(F.col(cases.PERSON).isNull()).write.mode("errorifexists").parquet(f"{out_dir}/unknown_person")
    return cases.case_files(found)


def orders_page_view(spark: SparkSession, data_dir: str, page: int | None = None, size: int = 50, store: str | None = None) -> DataFrame:
    """One page of all orders, newest first; the last page unless ``page`` is given. The
    numbered orders are stored in ``store`` by the first call and reused by later ones."""
    store = store or new_work_dir(spark, "pages")
    if not pages.stored(spark, store):
        orders = load_table(spark, data_dir, "mkt_orders").select("order_id", "order_purchase_timestamp", "order_status")
        pages.store_pages(orders, [F.desc("order_purchase_timestamp"), F.asc("order_id")], store)
    return pages.read_page(spark, store, size, page).select("position", "order_id", "order_purchase_timestamp", "order_status")


def review_reading_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` written reviews of each score, drawn at random but the same ones every time."""
    written = load_table(spark, data_dir, "mkt_reviews").where("review_comment_message IS NOT NULL").select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message")
    return sample_per_group(written, ["review_score"], n, ["review_id", "order_id"], seed).drop("draw")
