"""What jobs tell their log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from quayside.operators.fields import preview

log = logging.getLogger("quayside.jobs")


@contextmanager
def logged_job(job_name: str, source: str, destination: str) -> Iterator[None]:
    """Log the start and the end of a job. An error is logged and still fails the run."""
    log.info("Job %s: %s -> %s", job_name, source, destination)
    try:
        yield
    except Exception as error:
        log.error("Job %s failed: %s", job_name, error)
        raise
    log.info("Job %s succeeded", job_name)


def log_rows(title: str, df: DataFrame, rows: int = 20) -> None:
    """Log a few rows, untruncated. Nothing is computed if no one listens."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s (up to %d):\n%s", title, rows, _format_rows(df, rows) or "  none")


def warn_if_nonempty(title: str, df: DataFrame, rows: int = 20) -> None:
    """Log a warning with a few rows of ``df``, unless it has none."""
    if log.isEnabledFor(logging.WARNING) and (listed := _format_rows(df, rows)):
        log.warning("%s (up to %d):\n%s", title, rows, listed)


def _format_rows(df: DataFrame, rows: int) -> str:
    return "\n".join(
        f"  {row.asDict(recursive=True)}" for row in preview(df, rows).collect()
    )
