"""Gift-shop invoice-line reports: cleaning, summaries, rankings, returns and profiling.

``lines`` is the raw invoice-line table (InvoiceNo, StockCode, Description, Quantity,
InvoiceDate, UnitPrice, CustomerID, Country). A ``C`` invoice prefix marks a
cancellation. Summaries work on the cleaned, de-duplicated sales; the rankings follow
the shop's historical definitions and keep duplicate lines, as stated per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import month_label, percent, starts_with, weekday_name
from quarry.operators.ordering import with_dense_rank
from quarry.operators.pairs import counted_together
from quarry.operators.quality import (describe_numeric, duplicate_rows, iqr_outliers, missing_by_group, profile_columns,
                                      rule_counts, union_all)
from quarry.operators.relational import top_rows
from quarry.operators.setops import membership

LINE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                "UnitPrice", "CustomerID", "Country"]


def _strip(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def _cancelled() -> Column:
    return starts_with("InvoiceNo", "C")


def _valid_sale() -> Column:
    """A positive, non-cancelled sales line."""
    return ~_cancelled() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def _exact_amount() -> Column:
    """Sum of quantity times price as a decimal: equal totals are equal in any order of
    addition, so they share a rank."""
    return F.sum(F.col("Quantity").cast("decimal(18,0)") * F.col("UnitPrice").cast("decimal(14,4)"))


def clean_sales(lines: DataFrame) -> DataFrame:
    """Exact duplicates once, no cancellations or non-positive lines; anonymous buyers
    stay. Adds revenue and calendar parts."""
    kept = lines.select(*LINE_COLUMNS).distinct().where(_valid_sale())
    return kept.select(
        "InvoiceNo", "StockCode",
        F.coalesce(_strip(F.col("Description")), F.lit("Unknown product")).alias("Description"),
        "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
        _strip(F.col("Country")).alias("Country"),
        (F.col("Quantity") * F.col("UnitPrice")).alias("LineRevenue"),
        month_label("InvoiceDate").alias("InvoiceMonth"),
        F.hour("InvoiceDate").alias("InvoiceHour"),
        weekday_name("InvoiceDate").alias("DayName"))


def store_clean_sales(lines: DataFrame, base_dir: str) -> DataFrame:
    """Write the cleaned sales to ``base_dir``/sales and the numbers of raw and kept rows to
    ``base_dir``/row_counts; returns the stored sales."""
    spark = lines.sparkSession
    clean_sales(lines).write.mode("errorifexists").parquet(f"{base_dir}/sales")
    sales = spark.read.parquet(f"{base_dir}/sales")
    kept = sales.select(F.count(F.lit(1))).scalar()
    lines.agg(F.count(F.lit(1)).alias("raw_rows")).select("raw_rows", kept.alias("kept_rows")).write.mode(
        "errorifexists").parquet(f"{base_dir}/row_counts")
    return sales


def _sales_measures() -> list[Column]:
    return [F.sum("LineRevenue").alias("revenue"), F.sum("Quantity").alias("units"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count_distinct("CustomerID").alias("customers")]


def sales_summary(lines: DataFrame) -> DataFrame:
    """Revenue, units, invoices and customers of cleaned sales by month, country and product."""
    sales = clean_sales(lines)
    null_text = F.lit(None).cast("string")
    by_month = sales.groupBy(F.col("InvoiceMonth").alias("value")).agg(*_sales_measures()).select(
        F.lit("month").alias("dimension"), "value", null_text.alias("description"),
        "revenue", "units", "invoices", "customers")
    by_country = sales.groupBy(F.col("Country").alias("value")).agg(*_sales_measures()).select(
        F.lit("country").alias("dimension"), "value", null_text.alias("description"),
        "revenue", "units", "invoices", "customers")
    by_product = (sales.groupBy(F.col("StockCode").alias("value"), F.col("Description").alias("description"))
                  .agg(*_sales_measures())
                  .select(F.lit("product").alias("dimension"), "value", "description",
                          "revenue", "units", "invoices", "customers"))
    return union_all([by_month, by_country, by_product])


def basket_summary(lines: DataFrame) -> DataFrame:
    """One row per invoice of cleaned sales: date, buyer, country, revenue, units and distinct products."""
    return clean_sales(lines).groupBy("InvoiceNo").agg(
        F.min("InvoiceDate").alias("invoice_date"), F.min("CustomerID").alias("customer_id"),
        F.min("Country").alias("country"), F.sum("LineRevenue").alias("basket_revenue"),
        F.sum("Quantity").alias("units"), F.count_distinct("StockCode").alias("distinct_products"))


def customer_ranking(lines: DataFrame) -> DataFrame:
    """Known customers by spend on valid lines (duplicates kept) with invoices, units, last
    purchase and dense rank."""
    kept = lines.where(F.col("CustomerID").isNotNull() & _valid_sale())
    per_customer = kept.groupBy("CustomerID").agg(
        _exact_amount().alias("total_spent"),
        F.count_distinct("InvoiceNo").alias("invoice_count"),
        F.sum("Quantity").alias("units_purchased"), F.max("InvoiceDate").alias("last_purchase"))
    per_customer = per_customer.withColumn(
        "average_invoice_value", F.col("total_spent").cast("double") / F.col("invoice_count"))
    return with_dense_rank(per_customer, "total_spent", name="spend_rank").select(
        "CustomerID", F.col("total_spent").cast("double").alias("total_spent"), "invoice_count", "units_purchased", "last_purchase",
        "average_invoice_value", "spend_rank")


def sku_ranking(lines: DataFrame) -> DataFrame:
    """Stock codes by units sold on valid lines with revenue, invoices, commonest description and
    dense rank."""
    kept = lines.where(_valid_sale())
    per_code = kept.groupBy("StockCode").agg(
        F.sum("Quantity").alias("units_sold"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("total_revenue"),
        F.count_distinct("InvoiceNo").alias("invoice_count"),
        F.mode("Description", deterministic=True).alias("description"))
    return with_dense_rank(per_code, "units_sold", name="units_rank").select(
        "StockCode", "units_sold", "total_revenue", "invoice_count", "description", "units_rank")


def invoice_ranking(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k largest and k smallest invoices by amount over valid lines, with dense rank over all invoices."""
    kept = lines.where(_valid_sale())
    per_invoice = kept.groupBy("InvoiceNo").agg(
        _exact_amount().alias("total_amount"),
        F.sum("Quantity").alias("total_quantity"), F.count(F.lit(1)).alias("total_items"))
    ranked = with_dense_rank(per_invoice, "total_amount", name="amount_rank")
    top = top_rows(ranked, [F.col("total_amount").desc(), F.col("InvoiceNo").asc()], k)
    bottom = top_rows(ranked, [F.col("total_amount").asc(), F.col("InvoiceNo").asc()], k)
    columns = ["side", "InvoiceNo", F.col("total_amount").cast("double").alias("total_amount"), "total_quantity", "total_items", "amount_rank"]
    return (top.withColumn("side", F.lit("top")).select(*columns)
            .unionByName(bottom.withColumn("side", F.lit("bottom")).select(*columns)))


def return_losses(lines: DataFrame) -> DataFrame:
    """Negative-quantity lines per reason (cancellation or adjustment) and in total: rows, units,
    anonymous rows, value lost."""
    neg = lines.where(F.col("Quantity") < 0).withColumn(
        "reason_group", F.when(_cancelled(), "Cancellation / return")
        .otherwise("Stock or administrative adjustment"))
    measures = [F.count(F.lit(1)).alias("rows"), F.sum(-F.col("Quantity")).alias("units_removed"),
                F.count_if(F.col("CustomerID").isNull()).alias("missing_customer_rows"),
                F.sum(F.greatest(-F.col("Quantity") * F.col("UnitPrice"), F.lit(0.0))).alias("estimated_loss")]
    groups = neg.groupBy("reason_group").agg(*measures)
    total = neg.agg(*measures).select(F.lit("All").alias("reason_group"), "*")
    return groups.unionByName(total).select(
        "reason_group", "rows", F.coalesce("units_removed", F.lit(0)).cast("long").alias("units_removed"),
        "missing_customer_rows", F.coalesce("estimated_loss", F.lit(0.0)).alias("estimated_loss"))


def rfm(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every known customer of the cleaned sales."""
    sales = clean_sales(lines).where(F.col("CustomerID").isNotNull())
    if as_of is None:
        as_of_col = sales.select(F.date_add(F.to_date(F.max("InvoiceDate")), 1)).scalar()
    else:
        as_of_col = F.to_date(F.lit(as_of))
    per_customer = sales.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_purchase"), F.count_distinct("InvoiceNo").alias("frequency"),
        F.sum("LineRevenue").alias("monetary"))
    return per_customer.select(
        "CustomerID", "last_purchase",
        F.datediff(as_of_col, F.to_date("last_purchase")).alias("recency_days"),
        "frequency", "monetary")


def return_rates(lines: DataFrame) -> DataFrame:
    """Share of sold units that come back through cancellations, per product and per country."""
    rows = lines.select(*LINE_COLUMNS).distinct()
    sold = F.when(_valid_sale(), F.col("Quantity"))
    returned = F.when(_cancelled() & (F.col("Quantity") < 0), -F.col("Quantity"))
    rows = rows.select("StockCode", _strip(F.col("Country")).alias("Country"),
                       sold.alias("sold"), returned.alias("returned")).where(
        F.col("sold").isNotNull() | F.col("returned").isNotNull())

    def per(dimension: str, column: str) -> DataFrame:
        agg = rows.groupBy(F.col(column).alias("value")).agg(
            F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold_units"),
            F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned_units"))
        return agg.select(F.lit(dimension).alias("dimension"), "value", "sold_units", "returned_units",
                          F.try_divide(F.col("returned_units").cast("double"),
                                       F.col("sold_units").cast("double")).alias("return_rate"))
    return per("product", "StockCode").unionByName(per("country", "Country"))


def invoice_pricing(lines: DataFrame) -> DataFrame:
    """The shop's pricing rule per invoice: 10% off from 2,000 and 15% off from 5,000,
    18% tax after discount, and a flat 120 shipping (untaxed) below 3,000 after discount."""
    kept = lines.select(*LINE_COLUMNS).distinct().where(_valid_sale())
    per_invoice = kept.groupBy("InvoiceNo").agg(
        _exact_amount().cast("decimal(26,4)").alias("subtotal"))
    # Exact decimals up to the end: a total on a limit must not tip over it by a last bit.
    rate = F.when(F.col("subtotal") >= 5000, "0.15").when(F.col("subtotal") >= 2000, "0.10").otherwise("0").cast("decimal(3,2)")
    priced = (per_invoice.withColumn("discount_rate", rate)
              .withColumn("discount_amount", F.col("subtotal") * F.col("discount_rate"))
              .withColumn("discounted_total", F.col("subtotal") - F.col("discount_amount"))
              .withColumn("shipping_fee", F.when(F.col("discounted_total") >= 3000, 0).otherwise(120))
              .withColumn("tax_amount", F.col("discounted_total") * F.lit("0.18").cast("decimal(3,2)"))
              .withColumn("grand_total", F.col("discounted_total") + F.col("tax_amount") + F.col("shipping_fee")))
    return priced.select("InvoiceNo", *[F.col(c).cast("double").alias(c) for c in priced.columns if c != "InvoiceNo"])


def column_profile(lines: DataFrame) -> DataFrame:
    """Per raw column: type, nulls, null percent and exact distinct values."""
    return profile_columns(lines).select("column_name", "data_type", "null_count", "null_percent",
                                         "distinct_count")


def rule_flags(lines: DataFrame) -> DataFrame:
    """Raw lines breaking each business rule (duplicates, cancellations, non-positive values,
    missing data) with percents."""
    rows = lines.select(F.count(F.lit(1))).scalar()
    simple = rule_counts(lines, {
        "cancelled_invoice": _cancelled(),
        "quantity_non_positive": F.col("Quantity") <= 0,
        "price_non_positive": F.col("UnitPrice") <= 0,
        "customer_missing": F.col("CustomerID").isNull(),
        "description_missing_or_blank": F.col("Description").isNull()
        | F.col("Description").rlike(r"^\s*$"),
        "date_invalid": F.col("InvoiceDate").isNull(),
    }, value_name="affected_rows")
    dupes = duplicate_rows(lines.select(*LINE_COLUMNS)).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("affected_rows")).select(
        F.lit("exact_duplicate").alias("rule"), "affected_rows")
    return union_all([dupes, simple]).select(
        "rule", "affected_rows",
        F.coalesce(percent(F.col("affected_rows"), rows), F.lit(0.0)).alias("affected_pct"))


def cancel_crosstab(lines: DataFrame) -> DataFrame:
    """Crosstab of non-positive quantity against cancellation invoices with margins; all nine cells
    present."""
    flags = lines.select((F.col("Quantity") <= 0).cast("string").alias("q"),
                         _cancelled().cast("string").alias("c"))
    cube = flags.cube("q", "c").agg(F.count(F.lit(1)).alias("rows"), F.grouping("q").alias("gq"),
                                    F.grouping("c").alias("gc"))
    cells = cube.select(F.when(F.col("gq") == 1, "All").otherwise(F.col("q")).alias("quantity_non_positive"),
                        F.when(F.col("gc") == 1, "All").otherwise(F.col("c")).alias("cancelled_invoice"),
                        "rows")
    labels = ("true", "false", "All")
    grid = lines.sparkSession.createDataFrame([(a, b) for a in labels for b in labels],
                                              "quantity_non_positive string, cancelled_invoice string")
    return grid.join(cells, ["quantity_non_positive", "cancelled_invoice"], "left").select(
        "quantity_non_positive", "cancelled_invoice",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def quantity_outliers(lines: DataFrame) -> DataFrame:
    """Lines whose quantity exceeds the upper interquartile fence of positive quantities."""
    return iqr_outliers(lines.select(*LINE_COLUMNS), "Quantity").withColumnRenamed("upper_fence", "fence")


def numeric_describe(lines: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and exact percentiles of Quantity and UnitPrice."""
    return describe_numeric(lines, ["Quantity", "UnitPrice"])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines occurring more than once, with their number of copies."""
    return duplicate_rows(lines.select(*LINE_COLUMNS))


def catalog_compare(lines: DataFrame) -> DataFrame:
    """Each stock code as adjustment, both, only sales, only cancellations or neither."""
    per_code = lines.groupBy("StockCode").agg(
        F.bool_or(~_cancelled() & (F.col("Quantity") > 0)).alias("in_sales"),
        F.bool_or(_cancelled()).alias("in_cancellations"))
    adjustment = ~F.coalesce(F.col("StockCode").rlike("[0-9]"), F.lit(False))
    status = (F.when(adjustment, "adjustment")
              .when(F.col("in_sales") & F.col("in_cancellations"), "both")
              .when(F.col("in_sales"), "only_sales")
              .when(F.col("in_cancellations"), "only_cancellations")
              .otherwise("neither"))
    return per_code.select("StockCode", status.alias("status"))


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per known customer of cleaned sales: sorted distinct invoices and stock codes, units and spend."""
    sales = clean_sales(lines).where(F.col("CustomerID").isNotNull())
    return sales.groupBy("CustomerID").agg(
        F.sort_array(F.collect_set("InvoiceNo")).alias("invoices"),
        F.sort_array(F.collect_set("StockCode")).alias("stock_codes"),
        F.sum("Quantity").alias("units"), F.sum("LineRevenue").alias("spend"))


def missing_by_country(lines: DataFrame) -> DataFrame:
    """Per (trimmed) country: raw lines, the share without a customer or without a
    description (null or blank), and lines missing both or only one."""
    trimmed = lines.withColumn("Country", _strip(F.col("Country")))
    return missing_by_group(trimmed, ["Country"], ["CustomerID", "Description"])


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy again in later months. A customer is one
    row with the set of months in which they bought, so one shuffle of customers is enough."""
    at = F.col("InvoiceDate")
    customers = clean_sales(lines).where(F.col("CustomerID").isNotNull() & at.isNotNull()).groupBy("CustomerID").agg(
        F.collect_set(F.year(at) * 12 + F.month(at) - 1).alias("months"))
    first = F.array_min("months")
    active = customers.select(first.alias("cohort"), F.explode("months").alias("m")).groupBy("cohort", "m").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = customers.groupBy(first.alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return active.join(sizes, "cohort").select(
        label.alias("cohort_month"), (F.col("m") - F.col("cohort")).alias("months_since"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def assortment_changes(lines: DataFrame, split: str) -> DataFrame:
    """Per country, how many stock codes were sold before the day ``split``, since then, in
    both periods, only before (dropped) and only since (added)."""
    sold = lines.where(_valid_sale()).select(_strip(F.col("Country")).alias("Country"), "StockCode", "InvoiceDate")
    day = F.lit(split).cast("timestamp_ntz")
    before = sold.where(F.col("InvoiceDate") < day).drop("InvoiceDate")
    since = sold.where(F.col("InvoiceDate") >= day).drop("InvoiceDate")
    return membership(before, since).groupBy("Country").agg(
        F.count_if("in_a").alias("codes_before"), F.count_if("in_b").alias("codes_since"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("kept"),
        F.count_if(~F.col("in_b")).alias("dropped"), F.count_if(~F.col("in_a")).alias("added"))


def also_bought(lines: DataFrame, k: int = 3) -> DataFrame:
    """For each product the ``k`` others on most of its invoices, ties by code. Codes without a
    digit stand for postage, fees and the like and are left out."""
    sold = lines.where(_valid_sale() & F.col("StockCode").rlike("[0-9]"))
    order = Window.partitionBy("item").orderBy(F.desc("together"), "companion")
    return (counted_together(sold, "InvoiceNo", "StockCode").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias("StockCode"), "rank", "companion", F.col("together").alias("invoices_together"),
                    (F.col("together") / F.col("total")).alias("share")))
