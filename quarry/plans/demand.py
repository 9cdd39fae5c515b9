"""Forecast weekly units per product from past sales.

A product's forecast is its recent weekly mean, weeks without sales included, where later
weeks count more. How fast the past loses weight is chosen by trying each rate on the last
full weeks, which the trial may not learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize

AHEAD = 4
RATES = (0.5, 0.7, 0.85, 0.95, 1.0)  # weight of a week relative to the next one


def weekly_units(sales: DataFrame) -> tuple[DataFrame, int | None]:
    """``StockCode, week, units`` per calendar week with a sale, and the last full week. Weeks
    are numbered from Monday, 5 January 1970."""
    day = F.unix_date(F.to_date("InvoiceDate"))
    week = F.floor((day - 4) / 7)
    weeks = materialize(sales.where(F.col("StockCode").rlike("[0-9]")).groupBy("StockCode", week.alias("week")).agg(
        F.sum("Quantity").alias("units"), F.max(day).alias("day")))
    latest = weeks.agg(F.max("day")).first()[0]
    return weeks.drop("day"), None if latest is None else (latest - 4 + 1) // 7 - 1


def forecasts(weeks: DataFrame, last: int, rates: tuple[float, ...]) -> DataFrame:
    """``StockCode`` and ``forecasts``, one weekly mean for each rate, learned from the weeks up
    to ``last``. A product counts from its first sale on; one first sold later has none."""
    known = F.col("week") <= last
    age = F.greatest(F.lit(last) - F.col("week"), F.lit(0)).cast("double")
    first = F.min(F.when(known, F.col("week")))
    span = (F.lit(last) - first + 1).cast("double")
    means = []
    for rate in rates:
        weight = span if rate == 1 else (1 - F.pow(F.lit(rate), span)) / (1 - rate)
        means.append(F.sum(F.when(known, F.col("units") * F.pow(F.lit(rate), age))) / weight)
    return weeks.groupBy("StockCode").agg(F.array(*means).alias("forecasts"), first.alias("first"), F.sum("units").alias("units"))


def held_out_errors(weeks: DataFrame, last: int, rates: tuple[float, ...] = RATES) -> DataFrame:
    """Root mean squared error over the AHEAD weeks up to ``last`` of a forecast without them,
    per rate, beside that of always predicting the mean week of all products."""
    cut = last - AHEAD
    learned = materialize(forecasts(weeks, cut, rates).where("first IS NOT NULL").drop("units"))
    mean = weeks.where(F.col("week") <= cut).agg(F.sum("units")).first()[0]
    cells = learned.agg(F.count(F.lit(1)) * (F.lit(cut) - F.min("first") + 1)).first()[0]
    ahead = learned.select("StockCode", "forecasts", F.explode(F.sequence(F.lit(cut + 1), F.lit(last))).alias("week"))
    sold = ahead.join(weeks, ["StockCode", "week"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("units") - guess, F.lit(2))))
    tried = sold.agg(F.array(*[F.struct(F.lit(r).alias("rate"), error(F.col("forecasts")[i]).alias("error")) for i, r in enumerate(rates)]).alias("tried"),
                     error(F.lit((mean or 0) / (cells or 1))).alias("error_of_mean"))
    return tried.select(F.inline("tried"), "error_of_mean")


def demand_forecast(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts (``StockCode, week_start, forecast_units``) for the AHEAD weeks after the last
    full one, and the errors of the trial that chose the rate. A product first sold since then
    is expected to sell each week what it has sold so far."""
    weeks, last = weekly_units(sales)
    if last is None:
        weeks, last = weeks.where(F.lit(False)), 0
    errors = materialize(held_out_errors(weeks, last))
    best = errors.where("error IS NOT NULL").orderBy("error", "rate").first()
    found = forecasts(weeks, last, (best.rate if best else RATES[-1],))
    monday = F.date_from_unix_date((F.lit(4) + 7 * F.col("week")).cast("int"))
    return found.select("StockCode", F.coalesce(F.col("forecasts")[0], F.col("units").cast("double")).alias("forecast_units"),
                        F.explode(F.sequence(F.lit(last + 1), F.lit(last + AHEAD))).alias("week")).select(
        "StockCode", monday.alias("week_start"), "forecast_units"), errors
