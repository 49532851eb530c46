"""Optimizer barriers that prevent expensive expressions from being re-evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even if downstream filters reference it.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would
    re-parse a record for every reference. It cannot push the filter below a generator.
    """
    return explode(array(value))
