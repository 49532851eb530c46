"""Process each file's lines in order, regardless of file size.

Files that fit in one block need only a window function, and all share a single shuffle.
Larger files stay partitioned by block, which takes more steps but avoids oversized tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.operators.checkpoints import checkpoint_to_parquet
from quayside.operators.lookup import LookupTable
from quayside.operators.ordering import (
    RunningAggregate,
    with_running,
    with_window_aggregates,
)
from quayside.sources.landing import BLOCK_LINES, line_block


@dataclass(frozen=True)
class LineOrder:
    """Computes running aggregates over the lines of either single-block or multi-block files."""

    in_blocks: bool

    def with_running(
        self,
        lines: DataFrame,
        then_by: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running ``aggregates`` per upload, ordered by ``line_no`` and then ``then_by``."""
        order = ["line_no", *then_by]
        if self.in_blocks:
            return with_running(lines, ["upload_id"], order, line_block(), **aggregates)
        return with_window_aggregates(lines, ["upload_id"], order, **aggregates)

    def reusable(self, lines: DataFrame) -> DataFrame:
        """Checkpoint an expensive input for large files, which :meth:`with_running` reads twice."""
        return checkpoint_to_parquet(lines, "lines") if self.in_blocks else lines


def apply_in_line_order(
    files: LookupTable,
    lines: DataFrame,
    transform: Callable[[DataFrame, LineOrder], DataFrame],
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to the lines of ``files``, which must have a ``last_line`` column."""
    small_files = files.where(f"last_line < {BLOCK_LINES}")
    large_files = files.where(f"last_line >= {BLOCK_LINES}")
    result = transform(
        small_files.attach(lines, line_block(), file_columns),
        LineOrder(in_blocks=False),
    )
    if large_files.table.isEmpty():
        return result
    return result.unionByName(
        transform(
            large_files.attach(lines, line_block(), file_columns),
            LineOrder(in_blocks=True),
        )
    )


def with_position(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Add a consecutive, 1-based ``position``. A transform for :func:`apply_in_line_order`."""
    return order.with_running(lines, position=RunningAggregate("sum", "1"))
