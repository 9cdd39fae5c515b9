"""Curated order tables are bucketed on order_id, so a report joining them reuses that
partitioning: the order-keyed sides are not shuffled."""

from __future__ import annotations

from quarry.jobs import tables
from quarry.plans import marketplace
from quarry.plans.tables import CuratedTables


def test_curated_tables_skip_order_shuffles(spark, data_root, workdir):
    report = {r["table_name"]: r for r in tables.marketplace_load(
        spark, f"{data_root}/sf0.01", out_dir=f"{workdir}/cur", table_prefix="curated_test_").collect()}
    assert all(r["rows_written"] == r["rows_read"] + r["placeholder_rows"] for r in report.values())
    again = {r["table_name"]: r["rows_written"] for r in tables.marketplace_load(
        spark, f"{data_root}/sf0.01", out_dir=f"{workdir}/cur", table_prefix="curated_test_").collect()}
    assert again == {k: v["rows_written"] for k, v in report.items()}
    curated = CuratedTables(spark, "curated_test_")
    df = marketplace.order_reconciliation(curated)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" not in plan, plan
