"""Read RFC 4180 CSV, where quoted cells may contain line breaks and doubled quotes.

Spark's ``multiLine`` option reads each file in a single task. This reader keeps files split
across tasks. A line break is inside a cell if and only if an odd number of quotes precede it,
which is computed with a running sum. Only lines of the same well-formed record are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.operators.checkpoints import checkpoint_to_parquet
from quayside.operators.lookup import LookupTable
from quayside.operators.ordering import RunningAggregate
from quayside.sources.landing import Landing, with_text
from quayside.sources.line_order import LineOrder, apply_in_line_order

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_CELL_TEXTS_SQL = rf"""transform(
    regexp_extract_all(concat(',', text), r',({_CELL_PATTERN})'),
    cell -> IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)
)"""


class MultilineScan:
    """A multiline CSV scan of the selected uploads that skips each file's header record."""

    def __init__(self, landing: Landing):
        last_lines = landing.lines.groupBy("upload_id").agg(
            expr("max(line_no) AS last_line")
        )
        files = landing.uploads.select("upload_id", "source_file").join(
            last_lines, "upload_id"
        )
        lines = with_text(landing.lines).drop("line_text")
        records = apply_in_line_order(
            LookupTable(files, "upload_id"), lines, _assemble_records, ["source_file"]
        )
        self._found = checkpoint_to_parquet(records, "records")

    def records(self) -> DataFrame:
        """Return one row per well-formed record, with its first ``line_no`` and cell ``texts``."""
        return self._found.where("problem IS NULL").selectExpr(
            "upload_id", "source_file", "line_no", f"{_CELL_TEXTS_SQL} AS texts"
        )

    def set_aside(self) -> DataFrame:
        """Return the lines of each malformed record, with its ``problem`` and ``first_line``."""
        return self._found.where("problem IS NOT NULL")


def _assemble_records(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Concatenate the lines of each well-formed record.

    A malformed record can be arbitrarily long, so its lines remain separate rows.
    """
    lines = _with_record_bounds(order.reusable(_with_quote_state(lines, order)), order)
    group_key = expr("IF(problem IS NULL, first_line, line_no) AS line_no")
    text = expr(
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
    )
    return lines.groupBy(
        "upload_id", group_key, "source_file", "first_line", "problem"
    ).agg(text)


def _with_quote_state(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Flag whether each line ``starts`` or ``ends`` a record and has valid quoting (``sound``).

    Each line is validated independently, after adding the quotes opened or closed on other lines.
    """
    quote_count_expr = (
        """octet_length(text) - octet_length(replace(text, '"', '')) AS quotes"""
    )
    balanced_text_expr = """concat(IF(starts, '', '"'), text, IF(ends, '', '"'))"""
    return (
        order.with_running(
            lines.selectExpr("*", quote_count_expr),
            seen=RunningAggregate("sum", "quotes"),
        )
        .selectExpr("*", "(seen - quotes) % 2 = 0 AS starts", "seen % 2 = 0 AS ends")
        .where("NOT starts OR ltrim(text) != ''")
        .selectExpr(
            "*",
            f"quotes = 0 OR {balanced_text_expr} RLIKE r'{_RECORD_PATTERN}' AS sound",
        )
        .drop("quotes", "seen")
    )


def _with_record_bounds(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Drop the header and tag each line with its record's ``first_line`` and ``problem``, if any."""
    invalid_line_expr = "IF(sound, NULL, line_no)"
    lines_with_bounds = order.with_running(
        lines,
        header_line=RunningAggregate("min", "line_no"),
        first_line=RunningAggregate("max", "IF(starts, line_no, NULL)"),
        last_line=RunningAggregate("min", "IF(ends, line_no, NULL)", backward=True),
        fault_before=RunningAggregate("max", invalid_line_expr),
        fault_after=RunningAggregate("min", invalid_line_expr, backward=True),
    )
    problem_expr = """CASE
        WHEN last_line IS NULL THEN 'unfinished'
        WHEN fault_before >= first_line OR fault_after <= last_line THEN 'stray_quote'
    END AS problem"""
    return lines_with_bounds.where("first_line > header_line").selectExpr(
        "*", problem_expr
    )
