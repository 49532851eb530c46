"""Helpers for naming, selecting and previewing the columns of tables with inferred schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Metadata key that stores the original name of a renamed field.
INPUT_NAME = "input_name"


def quoted(name: str) -> str:
    """Quote a column name for Spark so that it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to case-insensitive duplicate names, which Spark cannot read."""
    seen = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def select_fields(
    df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Select the given top-level fields in order, including their nested fields.

    Missing fields are skipped, or raise ValueError if ``strict`` is set.
    """
    missing = [name for name in names if name not in df.columns]
    if strict and missing:
        raise ValueError(f"No such fields: {', '.join(missing)}")
    return df.select(*(quoted(name) for name in names if name not in missing))


def preview(
    df: DataFrame, max_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``max_rows`` rows. Pass ``order_by`` if the result must be deterministic."""
    return (df.orderBy(*map(quoted, order_by)) if order_by else df).limit(max_rows)
