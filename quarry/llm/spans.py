"""Rewrite every match of a pattern inside a text column with column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def between(text: Column, pattern: str) -> Column:
    """What stands before, between and after the matches: one part more than matches."""
    return F.split(text, pattern, -1)


def joined(parts: Column, replacements: Column) -> Column:
    """Parts and replacements in turn, as one text again."""
    return F.array_join(F.zip_with(parts, replacements, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replaced(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with each match of ``pattern`` changed. Texts without a match, and null,
    pass through and cost only the search for the first match."""
    return F.when(text.rlike(pattern), joined(between(text, pattern), F.transform(matches(text, pattern), change))).otherwise(text)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, made longer until no column of ``df`` has them in any case."""
    taken = {column.lower() for column in df.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if name + "_" * n not in taken) for name in names]
