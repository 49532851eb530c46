"""Strict JSON record parsing that preserves the original formatting of values read as strings."""

from __future__ import annotations

import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, from_json, try_parse_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.barriers import evaluate_once
from quayside.functions.json_text import ARRAY_ELEMENT, Path, make_record_rewriter
from quayside.operators.fields import quoted
from quayside.operators.json_schema import type_names

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Cheap prefilter that skips parsing for most text that is not a JSON object.
_IN_BRACES = r"""(startswith(text, '{') AND endswith(text, '}')
    OR contains(text, '}') AND text RLIKE r'(?s)\A\s*+\{.*\}\s*+\z')"""

# ``from_json`` ignores trailing content after the first value. To detect it, wrap the text in an
# array followed by a random sentinel: the text is exactly one value if the sentinel comes second.
_SENTINEL_FIELD = f"end_{uuid.uuid4().hex[:16]}"
_PARSE_SUCCEEDED = (
    f"(_parsed.error IS NULL AND get(_parsed.pair, 1).{_SENTINEL_FIELD} IS NOT NULL)"
)

# Match the start of a value that Spark may reformat: an object, an array of anything but plain
# strings, a number with a decimal point or exponent, a very long number, or negative zero.
_PLAIN_STRING = r'"[^"\\\x{10000}-\x{10FFFF}]*+"'
_LOSSY_VALUE = (
    rf"\{{|\[(?!(?:[\s,]|{_PLAIN_STRING})*+\])|-?[0-9]++[.eE]|-?[0-9]{{39}}|-0"
)
_ESCAPED_NAME = r"""contains(text, '\\') AND text RLIKE r'\\[^"\\]*+"{1,2}\s*+:'"""


def with_is_object(df: DataFrame) -> DataFrame:
    """Add an ``is_object`` column, true if ``text`` is exactly one strictly valid JSON object."""
    parsed = df.withColumn("_parsed", _parse(StructType(), _IN_BRACES))
    return parsed.selectExpr("* EXCEPT (_parsed)", f"{_PARSE_SUCCEEDED} AS is_object")


def with_record(
    df: DataFrame, schema: StructType | str, as_text: Collection[Path] = ()
) -> DataFrame:
    """Parse ``text`` into a ``record`` column, which is null if the text is not a JSON object.

    String fields accept any value and preserve it verbatim, so ``1.50`` stays ``1.50``. The same
    applies to ``as_text`` paths inside a variant. Other fields are null if their value cannot be
    cast. For duplicate keys, the last value is used.

    Most rows are parsed with ``from_json``, but it reformats numbers and rejects a whole array if
    one element has the wrong type. Only the affected rows use a slower fallback through a Python
    UDF and a variant.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    text_paths = {
        *as_text,
        *(path for path, type_name in type_names(schema) if type_name == "string"),
    }
    fields_sql = ", ".join(
        f"_parsed.pair[0].{name} AS {name}" for name in map(quoted, schema.names)
    )
    fallback_text = expr(f"IF(NOT {_PARSE_SUCCEEDED} AND {_IN_BRACES}, text, NULL)")
    fallback_record = try_parse_json(_rewrite_json(fallback_text, text_paths)).try_cast(
        schema
    )
    record = coalesce(
        expr(f"IF({_PARSE_SUCCEEDED}, struct({fields_sql}), NULL)"), fallback_record
    )
    return (
        df.withColumn(
            "_parsed",
            _parse(schema, f"{_IN_BRACES} AND NOT ({_may_parse_lossily(text_paths)})"),
        )
        .withColumn("record", evaluate_once(record))
        .drop("_parsed")
    )


def _parse(schema: StructType, condition: str) -> Column:
    element_schema = StructType([*schema, StructField(_SENTINEL_FIELD, BooleanType())])
    wrapper_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("error", StringType())
    )
    wrapped = f"""concat('{{"pair":[', text, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    return from_json(
        expr(f"IF({condition}, {wrapped}, NULL)"), wrapper_schema, _STRICT_JSON_OPTIONS
    )


def _may_parse_lossily(paths: Collection[Path]) -> str:
    """Build a SQL predicate for rows where Spark may reformat a value at one of ``paths``."""
    if not paths:
        return "false"
    leaf_names = sorted(
        {
            [segment for segment in path if segment is not ARRAY_ELEMENT][-1]
            for path in paths
        }
    )
    name_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in name) for name in leaf_names
    )
    # Most colons are followed by a string, so run the field name lookbehind last.
    pattern = rf':(?!")(?=\s*+(?:{_LOSSY_VALUE}))(?<="(?:{name_pattern})":|\s:)'
    return f"text RLIKE r'{pattern}' OR {_ESCAPED_NAME}"


def _rewrite_json(text: Column, as_text: Collection[Path]) -> Column:
    @arrow_udf(StringType())
    def rewrite(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            map(make_record_rewriter(as_text), texts.to_pylist()), pa.string()
        )

    return rewrite(text)
