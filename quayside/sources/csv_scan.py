"""Read any number of CSV files in one pass, each with its own header and column types."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    transform,
)

from quayside.functions import csv_cells
from quayside.functions.cell_types import (
    preferred_type_col,
    compatible_type_mask,
    try_cast_cell,
)
from quayside.operators.lookup import LookupTable
from quayside.sources.landing import Landing, filter_non_blank_lines, line_block

# The header is almost always within this many leading lines, so a second scan is rarely needed.
_HEADER_SEARCH_LINES = 8


def read_current_csv(spark: SparkSession, tables_dir: str) -> Landing:
    """Return the latest version of each CSV file."""
    return Landing.from_tables(spark, tables_dir).of_format("csv").current()


def aggregate_line_stats(lines: DataFrame) -> DataFrame:
    """Compute ``header_line``, ``last_line``, ``n_records`` and ``n_bytes`` for each upload.

    Also returns the header ``text`` if it is within the first ``_HEADER_SEARCH_LINES`` lines.
    Aggregating strings would force a sort of all lines, so the text of the leading lines is used
    as a grouping key instead, which allows a hash aggregate.
    """
    return (
        lines.groupBy(
            "upload_id",
            expr(f"IF(line_no <= {_HEADER_SEARCH_LINES}, text, NULL) AS opening"),
        )
        .agg(
            expr("min(line_no) AS first_line"),
            expr("max(line_no) AS last_line"),
            expr("count(*) AS n_lines"),
            expr("sum(octet_length(text) + 1) AS n_bytes"),
        )
        .groupBy("upload_id")
        .agg(
            expr("min(first_line) AS header_line"),
            expr("max(last_line) AS last_line"),
            expr("min_by(opening, first_line) AS text"),
            expr("sum(n_lines) - 1 AS n_records"),
            expr("sum(n_bytes) AS n_bytes"),
        )
    )


class CsvScan:
    """A scan that reads the selected uploads as CSV files with headers.

    Headers are located on construction. :attr:`files` then has one row per upload, with

    * ``header_line`` and ``last_line``: the first and last non-blank line numbers, if any,
    * ``names``, ``lowered`` and ``width``: the column names, their lowercase forms and their count,
    * ``n_records``: the non-blank line count after the header, and ``n_bytes``: the text size,
    * ``separator``, if ``detect_separator`` is set,
    * the ``derived`` columns, which may reference ``header``, the lowercase header cells.
    """

    def __init__(
        self,
        landing: Landing,
        detect_separator: bool = False,
        derived: Mapping[str, Column] | None = None,
    ):
        self.landing = landing
        if detect_separator:
            self._layout = ["header_line", "separator"]
            self._split = csv_cells.split_cells_by("text", "separator")
        else:
            self._layout = ["header_line"]
            self._split = csv_cells.split_cells("text")
        self._derived = derived or {}
        if landing.splits:
            self._files = self._described(
                landing.uploads.selectExpr("* EXCEPT (head)", "head.*")
            )
        else:
            self._files = self._described_by_lines(
                LookupTable(landing.uploads, "upload_id")
            )
        self.n_files: int = self._files.totals["n_rows"]
        self.n_records: int = self._files.totals["n_records"]
        self.n_bytes: int = self._files.totals["n_bytes"]
        self._widest: int = self._files.totals["widest"]

    @property
    def files(self) -> DataFrame:
        return self._files.table

    def with_files(self, files: LookupTable) -> CsvScan:
        """Return a copy of this scan over a table derived from :attr:`files`, with totals unchanged.

        Use it to read a subset of the files, or to join an earlier pass's results to the records.
        """
        scan = copy.copy(self)
        scan._files = files
        return scan

    def records(self, *file_columns: str) -> DataFrame:
        """Return one row per record, with its ``text``, raw ``cells`` and the ``file_columns``."""
        lines = (
            self.landing.splits.lines(self.files)
            if self.landing.splits
            else self.landing.lines
        )
        columns = [*self._layout, *file_columns]
        lines = self._files.attach(filter_non_blank_lines(lines), line_block(), columns)
        return lines.where("line_no > header_line").withColumn("cells", self._split)

    def with_cells(self, records: DataFrame) -> DataFrame:
        """Prepare records that have only ``upload_id`` and ``text`` for :meth:`schemas`.

        That method ignores cells beyond a file's own header, so the maximum header width can be
        used as the ``width`` of every file, which avoids a join.
        """
        return records.withColumns({"cells": self._split, "width": lit(self._widest)})

    def columns(
        self, records: DataFrame | None = None, **aggregates: Column
    ) -> DataFrame:
        """Return one row per column of each file, along with the file's metadata.

        Includes ``ordinal``, ``column_name``, the non-null count ``n_values`` and the inferred
        ``data_type``, computed over ``records`` (all records by default). ``is_repeat`` flags a name
        that duplicates an earlier one in the file, even after renaming. ``aggregates`` may reference
        the record columns, each ``cell`` and ``types``, the bitmask of its compatible types.
        """
        is_repeat_expr = (
            "array_position(lowered, lowered[ordinal]) <= ordinal AS is_repeat"
        )
        return (
            self.files.selectExpr("*", "posexplode(names) AS (ordinal, column_name)")
            .selectExpr("* EXCEPT (names, lowered)", is_repeat_expr)
            .join(self._profile(records, aggregates), ["upload_id", "ordinal"], "left")
            .fillna({"n_values": 0, "data_type": "string"})
        )

    def schemas(
        self, records: DataFrame | None = None, **count_conditions: str
    ) -> DataFrame:
        """Return :attr:`files` with ``columns``, an ordered array of ``name`` and inferred ``type``.

        Types are inferred from ``records`` (all records by default). The same pass counts the
        records matching each SQL predicate in ``count_conditions``.
        """
        # Every record has a first cell, so counting cells at ordinal 0 gives the record count.
        count_aggs = {
            n: expr(f"count_if(ordinal = 0 AND ({c}))")
            for n, c in count_conditions.items()
        }
        file_profiles = (
            self._profile(records, count_aggs)
            .groupBy("upload_id")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(ordinal, data_type))) AS types"
                ),
                *(expr(f"sum({name}) AS {name}") for name in count_conditions),
            )
        )
        column_expr = "named_struct('name', name, 'type', coalesce(types[i], 'string'))"
        return self.files.join(file_profiles, "upload_id", "left").selectExpr(
            *self.files.columns,
            f"transform(names, (name, i) -> {column_expr}) AS columns",
            *(f"coalesce({name}, 0) AS {name}" for name in count_conditions),
        )

    def feed_columns(self) -> DataFrame:
        """Return one row per feed and lowercase ``column_name``, inferring its type across files."""
        return (
            self.columns()
            .where("NOT is_repeat")
            .groupBy("feed", expr("lower(column_name) AS column_name"))
            .agg(
                preferred_type_col("bit_and(types)").alias("data_type"),
                expr("count(*) AS n_files"),
                expr("sum(n_values) AS n_values"),
            )
        )

    def _described_by_lines(self, uploads: LookupTable) -> LookupTable:
        """Build file metadata from line stats, rescanning only if a header is past the search limit."""
        lines = filter_non_blank_lines(self.landing.lines_of(uploads))
        file_stats = uploads.table.join(
            aggregate_line_stats(lines), "upload_id", "left"
        )
        files = self._described(file_stats)
        if files.totals["last_header"] <= _HEADER_SEARCH_LINES:
            return files
        lines = lines.where(col("line_no") <= files.totals["last_header"])
        headers = files.attach(lines, line_block(), ["header_line"]).where(
            "line_no = header_line"
        )
        file_stats = files.table.select(*file_stats.drop("text").columns)
        return self._described(
            file_stats.join(headers.select("upload_id", "text"), "upload_id", "left")
        )

    def _described(self, file_stats: DataFrame) -> LookupTable:
        """Parse each file's header ``text`` into column names."""
        if "separator" in self._layout:
            file_stats = file_stats.withColumn(
                "separator", csv_cells.likely_separator("text")
            )
        files = (
            file_stats.withColumn("cells", coalesce(self._split, array()))
            .withColumn("cells", csv_cells.parse_cells("cells"))
            .withColumn("header", csv_cells.lowercase_names("cells"))
            .withColumns(
                {
                    "names": csv_cells.column_names("cells", "header"),
                    "width": size("cells"),
                    "n_records": expr("coalesce(n_records, 0)"),
                    **self._derived,
                }
            )
            .withColumn("lowered", csv_cells.lowercase_names("names"))
            .drop("text", "cells", "header")
        )
        totals = {
            "n_records": "sum(n_records)",
            "n_bytes": "sum(n_bytes)",
            "widest": "max(width)",
        }
        return LookupTable(files, "upload_id", last_header="max(header_line)", **totals)

    def _profile(
        self, records: DataFrame | None, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate cells by file and ordinal. Only partial aggregates are shuffled, not cells."""
        return (
            (self.records("width") if records is None else records)
            .selectExpr("*", "posexplode_outer(cells) AS (ordinal, cell)")
            .where("ordinal < width")
            .withColumn("cell", csv_cells.parse_cell("cell"))
            .withColumn("types", compatible_type_mask("cell"))
            .groupBy("upload_id", "ordinal")
            .agg(
                expr("count(cell) AS n_values"),
                expr("bit_and(types) AS types"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
            .withColumn("data_type", preferred_type_col("types"))
        )


def schema_text(columns: str = "columns") -> Column:
    """Format a schema from :meth:`CsvScan.schemas` as ``name:type,name:type``."""
    return expr(
        f"array_join(transform({columns}, c -> concat(c.name, ':', c.type)), ',')"
    )


class DeclaredScan(CsvScan):
    """A CSV scan with a declared ``schema``, a mapping from column name to type name.

    Each declared column maps to the first header cell with the same name, ignoring case, so column
    order may vary between files. ``ordinals`` holds the positions, with -1 for a missing column.
    """

    def __init__(self, landing: Landing, schema: Mapping[str, str]):
        names = (lit(name.lower()) for name in schema)
        positions = array(*(array_position("header", name) for name in names))
        ordinals = transform(positions, lambda position: position - 1).cast(
            "array<int>"
        )
        super().__init__(landing, derived={"ordinals": ordinals})
        self.schema = dict(schema)

    def typed_records(self, *file_columns: str) -> DataFrame:
        """Return the records with a ``cell_<i>`` per declared column and a typed ``values`` struct.

        A value is null if the file lacks the column or the cell cannot be cast to its type.
        """
        records = self.records("ordinals", *file_columns)
        ordinals = [f"ordinals[{i}]" for i in range(len(self.schema))]
        texts = csv_cells.parse_line("text")
        return with_typed_values(
            records.withColumn("texts", texts), self.schema, ordinals
        )


def with_typed_values(
    records: DataFrame, schema: Mapping[str, str], ordinals: Iterable
) -> DataFrame:
    """Cast the ``texts`` at ``ordinals`` to the ``schema`` types. Ordinals may be SQL expressions."""
    cells = {
        f"cell_{i}": expr(f"nullif(get(texts, {ordinal}), '')")
        for i, ordinal in enumerate(ordinals)
    }
    values = [
        try_cast_cell(f"cell_{i}", data_type).alias(name)
        for i, (name, data_type) in enumerate(schema.items())
    ]
    return records.withColumns(cells).withColumn("values", struct(*values))
