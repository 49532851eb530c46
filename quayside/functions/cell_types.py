"""Type inference and casting for CSV cells.

A cell's compatible types are encoded as a bitmask. A column's type is the first one remaining
after ``bit_and`` over its cells, so inference is a regular aggregate with a tiny buffer, and
partial results from file splits or multiple files can be merged the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_micros

from quayside.functions.times import epoch_micros

# The inferred types, in order of preference.
TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean", "string")

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = rf"{_DATE}(?:[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?)?"
_BOOLEAN = r"(?i:true|false)"

# Common formats that are valid for a type without further checks. The None key means no value.
_FAST_PATH_DATE = (
    r"[12][0-9]{3}-(?:02-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30)|(?:0[13578]|1[02])-31)"
)
FAST_PATH_PATTERNS = {
    None: "",
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "decimal": r"-?[0-9]{1,38}+",
    "double": r"-?[0-9]++\.?+[0-9]*+",
    "date": _FAST_PATH_DATE,
    "timestamp": rf"{_FAST_PATH_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}}+)?+Z?+",
    "boolean": _BOOLEAN,
    "string": r'[^,"]*+',
}


def _types_to_mask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)


def _matches(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{pattern}\z'"


def _has_max_digits(cell: str, max_digits: int) -> str:
    return _matches(cell, f"[+-]?0*+[0-9]{{0,{max_digits}}}")


def _has_offset(cell: str) -> str:
    return f"(octet_length({cell}) >= 25 AND substr({cell}, -6, 1) IN ('+', '-'))"


def _parse_utc_timestamp(cell: str) -> str:
    offset = f"try_cast(substr({cell}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"""IF(
        {_has_offset(cell)},
        try_cast(substr({cell}, 1, length({cell}) - 6) AS TIMESTAMP_NTZ) - {offset},
        try_cast({cell} AS TIMESTAMP_NTZ))"""


def compatible_type_mask(cell: str) -> Column:
    """Return the bitmask of a cell's compatible types, excluding string, or null if it is null."""
    as_bigint = f"try_cast({cell} AS BIGINT)"
    # Numbers and dates sort before letters, so one comparison short-circuits most text values.
    return expr(f"""CASE
            WHEN {cell} IS NULL THEN NULL
            WHEN {cell} >= 'A' THEN IF(
                octet_length({cell}) <= 5 AND {_matches(cell, _BOOLEAN)}, {_types_to_mask("boolean")}, 0)
            WHEN NOT contains({cell}, '.') AND {_matches(cell, _INTEGER)} THEN CASE
                WHEN octet_length({cell}) <= 9 THEN {_types_to_mask(*TYPES[:4])}
                WHEN {_has_max_digits(cell, 19)} AND {as_bigint} IS NOT NULL THEN IF(
                    shiftright({as_bigint}, 31) IN (0, -1),
                    {_types_to_mask(*TYPES[:4])},
                    {_types_to_mask("bigint", "decimal", "double")})
                WHEN {_has_max_digits(cell, 38)} THEN {_types_to_mask("decimal", "double")}
                ELSE {_types_to_mask("double")}
            END
            WHEN {_matches(cell, _NUMBER)} THEN {_types_to_mask("double")}
            WHEN {_matches(cell, _TIMESTAMP)}
                AND try_cast(substr({cell}, 1, 10) AS DATE) IS NOT NULL THEN IF(
                octet_length({cell}) = 10, {_types_to_mask("date", "timestamp")}, {_types_to_mask("timestamp")})
            ELSE 0
        END""")


def includes_type(mask: str, data_type: str) -> Column:
    """Check whether a mask from :func:`compatible_type_mask` includes ``data_type``."""
    return expr(f"({mask} & {_types_to_mask(data_type)}) != 0")


def preferred_type_col(mask: str) -> Column:
    """Return the name of a mask's preferred type, or ``string`` if the mask is zero or null."""
    branches = " ".join(
        f"WHEN ({mask} & {_types_to_mask(name)}) != 0 THEN '{name}'"
        for name in TYPES[:-1]
    )
    return expr(f"CASE {branches} ELSE 'string' END")


def preferred_type(mask: int | None) -> str | None:
    """Like :func:`preferred_type_col`, for a Python int. Return None for a column with no values."""
    if mask is None:
        return None
    return next((name for name in TYPES if mask & _types_to_mask(name)), "string")


def try_cast_cell(cell: str, data_type: str) -> Column:
    """Cast a cell to ``data_type``, or return null if invalid. Timestamps are converted to UTC."""
    if data_type == "string":
        return expr(cell)
    cast_rules = {
        "int": (_INTEGER, f"try_cast({cell} AS INT)"),
        "bigint": (_INTEGER, f"try_cast({cell} AS BIGINT)"),
        "decimal": (_INTEGER, f"try_cast({cell} AS DECIMAL(38, 0))"),
        "double": (_NUMBER, f"try_cast({cell} AS DOUBLE)"),
        "date": (_DATE, f"try_cast({cell} AS DATE)"),
        "timestamp": (_TIMESTAMP, _parse_utc_timestamp(cell)),
        "boolean": (_BOOLEAN, f"try_cast({cell} AS BOOLEAN)"),
    }
    if data_type not in cast_rules:
        raise ValueError(f"Unknown type {data_type!r}; choose from {', '.join(TYPES)}")
    pattern, cast_expr = cast_rules[data_type]
    return expr(f"IF({_matches(cell, pattern)}, {cast_expr}, NULL)")


def cast_valid_cell(cell: str, data_type: str) -> Column:
    """Cast a cell known to be a valid ``data_type`` to its storage type. Timestamps are instants."""
    if data_type != "timestamp":
        return col(cell).cast("decimal(38, 0)" if data_type == "decimal" else data_type)
    return timestamp_micros(epoch_micros(_parse_utc_timestamp(cell)))


def has_leading_zeros(cell: str) -> Column:
    """Check whether a numeric string has redundant leading zeros."""
    return expr(rf"{cell} < '1' AND {cell} RLIKE r'\A[+-]?0[0-9]'")


def has_zone_offset(cell: str) -> Column:
    """Check whether a timestamp string has a non-zero UTC offset."""
    return expr(f"{_has_offset(cell)} AND NOT endswith({cell}, '00:00')")
