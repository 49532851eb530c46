r"""CSV line parsing for files whose column count is not known in advance.

``from_csv`` requires one schema for all rows, but each input file has its own. These expressions
follow the defaults of Spark's CSV reader: one record per line, no whitespace trimming, and
``\"`` and ``\\`` as the escape sequences inside quoted cells.

Unquoting a whole array requires a higher-order function, which does not support whole-stage code
generation. Queries that explode the cells should therefore unquote them after the explode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

# Detectable separators as regular expressions, in tie-breaking order.
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": r"\t", "bar": r"\|"}

# Delimiter for packed cells. This byte never occurs in valid UTF-8.
PACKED_CELL_DELIMITER = b"\xff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"\\]++|\\.?+)*+'


def _split_quoted_line(line: str, delimiter: str) -> str:
    cell_pattern = rf'(?s){delimiter}((?:"{_QUOTED_TEXT})?+[^{delimiter}]*+)'
    return rf"regexp_extract_all(concat('{delimiter}', {line}), r'{cell_pattern}')"


def _unquote(cell: str) -> str:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+\z'
    return rf"""IF(
        startswith({cell}, '"') AND {cell} RLIKE r'{pattern}',
        regexp_replace(regexp_extract({cell}, r'{pattern}'), r'\\(["\\])', '$1'),
        {cell})"""


def split_cells(line: str, separator: str = "comma") -> Column:
    """Split a line into raw cells, preserving quotes."""
    delimiter = SEPARATORS[separator]
    cells = _split_quoted_line(line, delimiter)
    return expr(
        f"""IF(contains({line}, '"'), {cells}, split({line}, r'{delimiter}'))"""
    )


def split_cells_by(line: str, separator: str) -> Column:
    """Like :func:`split_cells`, but read the separator name from a column."""
    separator_col = col(separator)
    return coalesce(
        *(when(separator_col == name, split_cells(line, name)) for name in SEPARATORS)
    )


def likely_separator(header: str) -> Column:
    """Return the name of the most frequent separator in a header line."""
    counts = ", ".join(
        f"regexp_count({header}, r'{delimiter}')" for delimiter in SEPARATORS.values()
    )
    names = ", ".join(f"'{name}'" for name in SEPARATORS)
    argmax = f"array_position(array({counts}), greatest({counts}))"
    return expr(f"element_at(array({names}), CAST({argmax} AS INT))")


def parse_cell(cell: str) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty."""
    return expr(f"""IF({cell} IN ('', '"', '""'), NULL, {_unquote(cell)})""")


def parse_cells(cells: str) -> Column:
    """Unquote and unescape an array of raw cells. Empty cells remain ``''``."""
    return expr(f"transform({cells}, cell -> {_unquote('cell')})")


def parse_line(line: str) -> Column:
    """Split on commas and unquote as in :func:`parse_cells`, with a fast path for unquoted lines."""
    parsed_cells = (
        f"transform({_split_quoted_line(line, ',')}, cell -> {_unquote('cell')})"
    )
    return expr(f"""IF(contains({line}, '"'), {parsed_cells}, split({line}, ','))""")


def parse_line_packed(line: str) -> Column:
    """Like :func:`parse_line`, but return one binary value for much faster transfer to Python."""
    delimiter = f"CAST(X'{PACKED_CELL_DELIMITER.hex()}' AS STRING)"
    parsed_cells = (
        f"transform({_split_quoted_line(line, ',')}, cell -> {_unquote('cell')})"
    )
    quoted = f"array_join({parsed_cells}, {delimiter})"
    unquoted = f"replace({line}, ',', {delimiter})"
    return expr(f"""IF(contains({line}, '"'), {quoted}, {unquoted})""").cast("binary")


def cell_at(cells: str, ordinal: str) -> Column:
    """Parse the cell at a zero-based index, returning null if it is empty or out of bounds."""
    return parse_cell(f"get({cells}, {ordinal})")


def has_unclosed_quote(line: str) -> Column:
    """Check whether a line ends inside a quoted cell."""
    closed_cell = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
    pattern = rf'(?s)\A(?:{closed_cell})*+"{_QUOTED_TEXT}\z'
    return expr(f"""contains({line}, '"') AND {line} RLIKE r'{pattern}'""")


def lowercase_names(names: str) -> Column:
    """Lowercase each name in an array."""
    return expr(f"transform({names}, name -> lower(name))")


def column_names(header: str, header_lower: str) -> Column:
    """Derive column names from the header cells and their lowercase equivalents.

    Empty cells are named ``_c`` plus their index. Duplicate names (case-insensitive) have their
    index appended.
    """
    return expr(f"""transform({header}, (name, i) -> CASE
            WHEN name = '' THEN concat('_c', i)
            WHEN size(array_remove({header_lower}, {header_lower}[i])) < size({header_lower}) - 1
                THEN concat(name, i)
            ELSE name
        END)""")
