"""Reference SQL for the reports whose result plain SQL can state.

Each ``sql/<name>.sql`` file beside this module computes what the report of the same
name returns, over views named like the input tables; the test suite runs it in DuckDB
and compares it with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of every report that has one, keyed by report name."""
    folder = resources.files("quarry.plans") / "sql"
    return {item.name.removesuffix(".sql"): item.read_text(encoding="utf-8")
            for item in folder.iterdir() if item.name.endswith(".sql")}
