"""Weekly demand on made-up sales, and the error on held-out weeks of the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.jobs import retail
from quarry.plans import demand

SALES = "StockCode string, InvoiceDate timestamp_ntz, Quantity long"


def test_forecast_of_steady_new_and_special_products(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [("1a", monday + dt.timedelta(weeks=w, days=w % 7, hours=23), 10) for w in range(12)]
    rows += [("2b", monday + dt.timedelta(weeks=11, days=6), 4), ("3c", monday + dt.timedelta(weeks=12), 7), ("POST", monday, 99)]
    found, errors = demand.demand_forecast(spark.createDataFrame(rows, SALES))
    units = {(r.StockCode, r.week_start): r.forecast_units for r in found.collect()}
    assert {week for _, week in units} == {dt.date(2024, 3, 25) + dt.timedelta(weeks=w) for w in range(4)}
    assert len(units) == 12 and {code: units[code, dt.date(2024, 3, 25)] for code in ("1a", "2b", "3c")} == pytest.approx({"1a": 10, "2b": 4, "3c": 7})
    assert {round(r.error, 6) for r in errors.collect()} == {0}
    assert demand.demand_forecast(spark.createDataFrame([], SALES))[0].count() == 0


def test_forecast_beats_the_mean(spark, data_root, workdir):
    found = retail.retail_demand_forecast(spark, f"{data_root}/sf0.1", workdir)
    assert found.where("forecast_units IS NULL OR forecast_units < 0 OR isnan(forecast_units)").count() == 0
    errors = spark.read.parquet(f"{workdir}/errors").collect()
    assert min(r.error for r in errors) < errors[0].error_of_mean
