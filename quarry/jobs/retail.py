"""Retail invoice-line jobs: each reads ``retail_lines`` of a data folder and returns a report.

See :mod:`quarry.plans.retail` for what each report computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import demand, retail
from quarry.session import new_work_dir
from quarry.sources.catalog import load_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "retail_lines")


def retail_clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact duplicates once, no cancellations or non-positive lines; anonymous buyers stay. Adds
    revenue and calendar parts. Stores the sales and the raw and kept row counts."""
    return retail.store_clean_sales(_lines(spark, data_dir), out_dir or new_work_dir(spark, "retail-sales"))


def retail_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, invoices and customers of cleaned sales by month, country and product."""
    return retail.sales_summary(_lines(spark, data_dir))


def retail_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice of cleaned sales: date, buyer, country, revenue, units and distinct
    products."""
    return retail.basket_summary(_lines(spark, data_dir))


def retail_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers by spend on valid lines (duplicates kept) with invoices, units, last
    purchase and dense rank."""
    return retail.customer_ranking(_lines(spark, data_dir))


def retail_sku_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes by units sold on valid lines with revenue, invoices, commonest description and
    dense rank."""
    return retail.sku_ranking(_lines(spark, data_dir))


def retail_invoice_ranking(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k largest and k smallest invoices by amount over valid lines, with dense rank over all
    invoices."""
    return retail.invoice_ranking(_lines(spark, data_dir), k=k)


def retail_return_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-quantity lines per reason (cancellation or adjustment) and in total: rows, units,
    anonymous rows, value lost."""
    return retail.return_losses(_lines(spark, data_dir))


def retail_rfm(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every known customer of the cleaned sales."""
    return retail.rfm(_lines(spark, data_dir), as_of=as_of)


def retail_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sold units that come back through cancellations, per product and per country."""
    return retail.return_rates(_lines(spark, data_dir))


def retail_invoice_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's pricing rule per invoice: 10% off from 2,000 and 15% off from 5,000, 18% tax
    after discount, and a flat 120 shipping (untaxed) below 3,000 after discount."""
    return retail.invoice_pricing(_lines(spark, data_dir))


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, nulls, null percent and exact distinct values."""
    return retail.column_profile(_lines(spark, data_dir))


def retail_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines breaking each business rule (duplicates, cancellations, non-positive values,
    missing data) with percents."""
    return retail.rule_flags(_lines(spark, data_dir))


def retail_cancel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab of non-positive quantity against cancellation invoices with margins; all nine cells
    present."""
    return retail.cancel_crosstab(_lines(spark, data_dir))


def retail_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity exceeds the upper interquartile fence of positive quantities."""
    return retail.quantity_outliers(_lines(spark, data_dir))


def retail_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact percentiles of Quantity and UnitPrice."""
    return retail.numeric_describe(_lines(spark, data_dir))


def retail_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines occurring more than once, with their number of copies."""
    return retail.duplicate_lines(_lines(spark, data_dir))


def retail_catalog_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock code as adjustment, both, only sales, only cancellations or neither."""
    return retail.catalog_compare(_lines(spark, data_dir))


def retail_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer of cleaned sales: sorted distinct invoices and stock codes, units and
    spend."""
    return retail.customer_order_summary(_lines(spark, data_dir))


def retail_missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (trimmed) country: raw lines, the share without a customer or without a description
    (null or blank), and lines missing both or only one."""
    return retail.missing_by_country(_lines(spark, data_dir))


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return retail.cohort_retention(_lines(spark, data_dir))


def retail_assortment_changes(spark: SparkSession, data_dir: str, split: str = "2023-06-01") -> DataFrame:
    """Per country, stock codes sold before and since the day ``split``: kept, dropped and added."""
    return retail.assortment_changes(_lines(spark, data_dir), split)


def retail_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units of each product expected in each of the next four weeks. The error on held-out
    weeks, beside that of a plain mean, is stored in ``out_dir``/errors."""
    found, errors = demand.demand_forecast(retail.clean_sales(_lines(spark, data_dir)))
    errors.write.mode("errorifexists").parquet(f"{out_dir or new_work_dir(spark, 'demand')}/errors")
    return found


def retail_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the three products most often bought on the same invoice."""
    return retail.also_bought(_lines(spark, data_dir))
