"""Copies that are stopped half-way, ranks of equal totals, and the size of global orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import ordering
from quarry.plans import retail, tables
from quarry.sources import storage


def test_copy_stopped_before_its_mark_then_given_new_rows(spark, workdir, monkeypatch):
    rows = spark.sql("SELECT id, timestamp_ntz'2024-01-01' + make_dt_interval(int(id)) AS ts FROM range(3)")
    record, calls = storage.append_state, []

    def stop_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        record(*args)

    monkeypatch.setattr(storage, "append_state", stop_second)
    copy = lambda source: tables.incremental_copy(spark, source, "ts", f"{workdir}/copy", f"{workdir}/state")
    with pytest.raises(RuntimeError):
        copy(rows.where("id < 2"))
    copy(rows)
    copy(rows)
    assert sorted(r.id for r in tables.read_incremental_target(spark, f"{workdir}/copy", ["id"]).collect()) == [0, 1, 2]


def test_equal_totals_share_a_rank(spark):
    lines = [("1", 0.1), ("1", 0.2), ("1", 0.3), ("2", 0.3), ("2", 0.2), ("2", 0.1), ("3", 0.6), ("4", 0.5)]
    table = spark.createDataFrame([(i, "A", "d", 1, p, 7) for i, p in lines], "InvoiceNo string, StockCode string, Description string, Quantity long, UnitPrice double, CustomerID long")
    ranks = {r.InvoiceNo: r.amount_rank for r in retail.invoice_ranking(table, k=9).where("side = 'top'").collect()}
    assert ranks == {"1": 1, "2": 1, "3": 1, "4": 2}


def test_small_input_after_joins_gets_few_ranges(spark):
    small = spark.range(50)
    joined = small.join(small, "id").join(small, "id").join(small, "id")
    laid = ordering.range_layout(joined, [F.col("id")])
    assert laid.select("__range_id").distinct().count() <= 8
    assert [r.position for r in ordering.with_position(joined, [F.col("id")]).orderBy("id").collect()] == list(range(1, 51))
