"""Read JSON files of any layout without dropping records or loading whole files into memory.

A file's layout is ``lines`` if every line is one object, otherwise ``document`` if the whole file
is one object, or ``array`` if it is one array of objects. Any other file is unreadable.

A JSON string cannot span lines, so each line can be split at its braces independently. The running
brace depth then identifies record boundaries, and fragments are grouped per record only. This
lets a very large array be distributed across the cluster like JSON Lines.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.operators.checkpoints import eager_checkpoint, checkpoint_to_parquet
from quayside.operators.json_records import with_is_object
from quayside.operators.lookup import LookupTable, hash_salt
from quayside.operators.ordering import RunningAggregate
from quayside.sources.landing import Landing, filter_non_blank_lines, line_block
from quayside.sources.line_order import LineOrder, apply_in_line_order, with_position

# Outside string literals, braces can only be the first or last character of a fragment.
_FRAGMENT_PATTERN = r'(?s)(?=.)\{?+(?:"(?:[^"\\]++|\\.?+)*+"?+|[^"{}]++)*+\}?+'
_FRAGMENTS_SQL = rf"regexp_extract_all(concat(text, '\n'), r'{_FRAGMENT_PATTERN}', 0)"
_DEPTH_CHANGE_SQL = (
    "CAST(startswith(piece, '{') AS INT) - CAST(endswith(piece, '}') AS INT)"
)
_NON_BRACKET_PATTERN = r'(?s)"(?:[^"\\]++|\\.?+)*+"?+|[^"{}\[\]]++'
_WHITESPACE_SQL = r"' \t\r\n'"

# Copying the JSON lines saves two full table scans. Writing the copy and reading it three times
# costs about six scans of the copy, so it is worthwhile up to this fraction of the table's text.
_MAX_COPIED_FRACTION = 2 / 6


class JsonScan:
    """A scan that reads the selected uploads as JSON.

    :attr:`files` has one row per upload, with its text size ``n_bytes``, ``last_line``,
    ``layout`` and ``n_records``. The last two are null for an unreadable file.

    ``other_bytes`` is the known size of the other files' text in the lines table. If that makes up
    most of the table, the selected lines are checkpointed once and every pass reads the checkpoint.
    """

    def __init__(self, landing: Landing, other_bytes: int = 0):
        # Uploads with a null size are assumed to be of average size.
        uploads = LookupTable(
            landing.uploads, "upload_id", own_bytes="avg(size_bytes) * count(*)"
        )
        selected_bytes = uploads.totals["own_bytes"]
        is_selective = (
            0 < selected_bytes <= _MAX_COPIED_FRACTION * (selected_bytes + other_bytes)
        )
        if landing.splits is None and (is_selective or not uploads.fits(uploads.keys)):
            # The semi join scans, and may shuffle, the lines of every format, so run it only once.
            selected_lines = uploads.attach(
                landing.lines, line_block(), [], "left_semi"
            )
            lines = checkpoint_to_parquet(selected_lines, "json-lines")
        else:
            lines = landing.lines_of(uploads)
        self._lines = filter_non_blank_lines(lines).select(
            "upload_id", "line_no", "text"
        )
        classified = _classify_uploads(landing.with_uploads(uploads.table), self._lines)
        file_lookup = LookupTable(classified, "upload_id", n_bytes="sum(n_bytes)")
        self.n_files: int = file_lookup.totals["n_rows"]
        self.n_bytes: int = file_lookup.totals["n_bytes"]

        self._line_files = file_lookup.where("outline = 'lines'")
        multiline = file_lookup.where("outline = 'spanning'")
        assembled = apply_in_line_order(
            multiline, self._lines, _assemble_records, ["is_array"]
        )
        self._assembled = eager_checkpoint(assembled)
        self._assembled_files = LookupTable(
            _detect_multiline_layouts(self._assembled), "upload_id"
        )
        self.files = file_lookup.table.join(
            self._assembled_files.table, "upload_id", "left"
        ).selectExpr(
            *landing.uploads.columns,
            "IF(outline = 'lines', 'lines', layout) AS layout",
            "IF(outline = 'lines', coalesce(n_lines, 0), n_records) AS n_records",
            "n_bytes",
            "last_line",
        )

    def with_files(self, files: LookupTable) -> JsonScan:
        """Return a copy restricted to a readable subset of :attr:`files`. Totals are unchanged."""
        scan = copy.copy(self)
        scan.files = files.table
        scan._line_files, scan._assembled_files = files.where("layout = 'lines'"), files
        return scan

    def records(self, *file_columns: str, numbered: bool = False) -> DataFrame:
        """Return ``upload_id``, ``layout``, ``record_no`` and ``text`` for readable files' records.

        ``record_no`` orders the records within a file. It is only consecutive from 1 if
        ``numbered`` is set, which requires a shuffle. ``file_columns`` are joined from the table
        passed to :meth:`with_files`.
        """
        if numbered:
            lines = apply_in_line_order(
                self._line_files, self._lines, with_position, file_columns
            )
        else:
            lines = self._line_files.attach(self._lines, line_block(), file_columns)
        order_column = "position" if numbered else "line_no"
        assembled = self._assembled_files.attach(
            self._assembled.where("is_object").select("upload_id", "record_no", "text"),
            hash_salt("record_no"),
            ["layout", *file_columns],
        )
        return lines.selectExpr(
            "upload_id",
            "'lines' AS layout",
            f"{order_column} AS record_no",
            "text",
            *file_columns,
        ).unionByName(assembled)


def _classify_uploads(landing: Landing, lines: DataFrame) -> DataFrame:
    """Classify uploads as JSON Lines (``lines``), possibly multiline (``spanning``) or neither.

    Files that do not start with a bracket or have unbalanced brackets are rejected here, so that a
    truncated line early in a large file does not merge the rest into one record. Files with more
    lines that open an object than positions allowing one, like malformed JSON Lines, are too.
    """
    brackets_sql = f"IF(is_object, '', {_extract_brackets_sql('text', '{}[]')})"
    last_char_sql = f"right(rtrim({_WHITESPACE_SQL}, text), 1)"
    file_stats = (
        with_is_object(lines)
        .selectExpr(
            "upload_id",
            "line_no",
            "is_object",
            "octet_length(text) AS n_bytes",
            f"ascii(IF(text >= '!', text, ltrim({_WHITESPACE_SQL}, text))) AS opener",
            f"NOT is_object AND {last_char_sql} IN ('[', ',', ':') AS expects_value",
            f"{brackets_sql} AS brackets",
        )
        .groupBy("upload_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("max(line_no) AS last_line"),
            expr("sum(n_bytes) AS n_bytes"),
            expr("bool_and(is_object) AS all_objects"),
            expr(
                "count_if(opener = ascii('{')) - count_if(expects_value) AS n_outermost"
            ),
            expr("min_by(opener, IF(opener = 0, NULL, line_no)) AS opener"),
            expr(
                f"sum({_bracket_balance_sql('{}')}) = 0 AND sum({_bracket_balance_sql('[]')}) = 0 AS balanced"
            ),
        )
    )
    classification_sql = """CASE
        WHEN is_binary THEN NULL
        WHEN all_objects IS NOT FALSE THEN 'lines'
        WHEN opener IN (ascii('{'), ascii('[')) AND balanced AND n_outermost <= 1 THEN 'spanning'
    END AS outline"""
    return (
        landing.uploads.join(file_stats, "upload_id", "left")
        .join(
            landing.blobs.selectExpr("upload_id", "true AS is_binary"),
            "upload_id",
            "left",
        )
        .selectExpr(
            *landing.uploads.columns,
            "n_lines",
            "last_line",
            "n_bytes",
            "opener = ascii('[') AS is_array",
            classification_sql,
        )
    )


def _extract_brackets_sql(column: str, bracket_chars: str) -> str:
    """Build SQL that extracts all brackets outside string literals from ``column``.

    The expression returns an empty string if the value contains none of ``bracket_chars``.
    """
    has_any_sql = " OR ".join(
        f"contains({column}, '{bracket}')" for bracket in bracket_chars
    )
    return f"IF({has_any_sql}, regexp_replace({column}, r'{_NON_BRACKET_PATTERN}', ''), '')"


def _bracket_balance_sql(pair: str) -> str:
    """Build SQL for the opening minus closing count of ``pair`` in the ``brackets`` column."""
    len_no_open, len_no_close = (
        f"length(replace(brackets, '{bracket}', ''))" for bracket in pair
    )
    return f"{len_no_close} - {len_no_open}"


def _assemble_records(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Return one row per outermost brace pair, with its ``text`` and stats on the gap after it.

    Record 0 represents the gap before the first record.

    A nested object needs a key unless it is inside one of the record's arrays. If such objects
    outnumber the keys, a brace was left unclosed and the subsequent records only appear to be
    nested. The enclosing record is flagged ``is_broken``, and their text is not collected.
    """
    fragments = lines.selectExpr(
        "upload_id",
        "line_no",
        "is_array",
        f"posexplode({_FRAGMENTS_SQL}) AS (piece_no, piece)",
    ).withColumn("brackets", expr(_extract_brackets_sql("piece", "[]")))
    fragments = fragments.selectExpr(
        "* EXCEPT (brackets)", f"{_bracket_balance_sql('[]')} AS arrays_opened"
    )
    depths = {
        "depth": RunningAggregate("sum", _DEPTH_CHANGE_SQL, exclusive=True),
        "n_arrays": RunningAggregate("sum", "arrays_opened", exclusive=True),
    }
    fragments = order.reusable(order.with_running(fragments, ["piece_no"], **depths))
    record_no = RunningAggregate(
        "sum", "CAST(depth = 0 AND startswith(piece, '{') AS INT)"
    )
    needs_key_sql = "depth > 0 AND startswith(piece, '{') AND n_arrays <= INT(is_array)"
    ends_with_key_sql = f"""endswith(rtrim({_WHITESPACE_SQL}, piece), ':')
        AND n_arrays + arrays_opened <= INT(is_array)"""
    n_unnamed = RunningAggregate(
        "sum", f"INT({needs_key_sql}) - INT({ends_with_key_sql})"
    )
    in_record_sql = "(depth > 0 OR startswith(piece, '{'))"
    records = (
        order.with_running(
            fragments, ["piece_no"], record_no=record_no, n_unnamed=n_unnamed
        )
        .selectExpr(
            "upload_id",
            "record_no",
            "n_unnamed > 0 AS is_broken",
            f"IF({in_record_sql} AND NOT is_broken, struct(line_no, piece_no, piece), NULL) AS part",
            f"IF({in_record_sql}, '', translate(piece, {_WHITESPACE_SQL}, '')) AS gap",
        )
        .groupBy("upload_id", "record_no")
        .agg(
            expr("array_join(sort_array(collect_list(part)).piece, '') AS text"),
            expr("bool_or(is_broken) AS is_broken"),
            expr("sum(length(gap)) AS gap_length"),
            expr("bool_or(gap = ',') AS has_comma"),
            expr("bool_or(endswith(gap, ']')) AS has_end"),
        )
    )
    return with_is_object(records)


def _detect_multiline_layouts(records: DataFrame) -> DataFrame:
    """Return ``layout`` and ``n_records`` for files whose records and gaps form valid JSON.

    In an array, the gaps may contain only the enclosing brackets and one comma between records.
    """
    file_stats = records.groupBy("upload_id").agg(
        expr("max(record_no) AS n_records"),
        expr("count_if(is_object AND NOT is_broken) AS n_objects"),
        expr("sum(gap_length) AS n_marks"),
        expr("bool_or(record_no = 0 AND gap_length > 0) AS opened"),
        expr("count_if(record_no > 0 AND has_comma AND NOT has_end) AS n_commas"),
        expr("max_by(has_end, record_no) AS closed"),
    )
    layout_sql = """CASE
        WHEN n_objects < n_records THEN NULL
        WHEN n_records = 1 AND n_marks = 0 THEN 'document'
        WHEN opened AND closed AND n_commas = greatest(n_records - 1, 0) AND n_marks = n_commas + 2
            THEN 'array'
    END AS layout"""
    return file_stats.selectExpr("upload_id", "n_records", layout_sql).where(
        "layout IS NOT NULL"
    )
