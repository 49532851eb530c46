"""Expressions that derive file names, formats and output paths from object keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring_index, when

# Output naming: the directory suffix appended to the input file's stem, and the success marker.
OUTPUT_SUFFIX = "_processed/"
SUCCESS_MARKER = "_SUCCESS"

# Maximum file name length on local file systems and HDFS.
_MAX_NAME_BYTES = 255


def base_name(key: str) -> Column:
    """Return the part of the key after the last ``/``."""
    return substring_index(key, "/", -1)


def feed(key: str) -> Column:
    """Return the prefix before the first ``/``, or ``''`` for a key at the landing area's root."""
    return expr(f"substr({key}, 1, instr({key}, '/') - 1)")


def top_folder(key: str) -> Column:
    """Return the prefix up to and including the first ``/``, or null if the key has none."""
    return expr(f"nullif(substr({key}, 1, instr({key}, '/')), '')")


def has_extension(key: str, extension: str) -> Column:
    """Check whether the key ends with ``extension``, ignoring case."""
    return expr(rf"{key} RLIKE r'(?i){re.escape(extension)}\z'")


def file_format(key: str) -> Column:
    """Infer the file format from the extension: ``csv`` or ``parquet``, defaulting to ``json``."""
    return (
        when(has_extension(key, ".csv"), "csv")
        .when(has_extension(key, ".parquet"), "parquet")
        .otherwise("json")
    )


def stem(key: str) -> Column:
    """Return the base name without its last extension. Leading dots do not start an extension."""
    name = f"substring_index({key}, '/', -1)"
    return expr(rf"regexp_replace({name}, r'(?s)\A(\.*+[^.].*)\.[^.]*\z', '$1')")


def output_dir(key: str, root: str = "") -> Column:
    """Return the output directory for a key, under ``root`` if given."""
    prefix = f"{root.rstrip('/')}/" if root else ""
    return concat(lit(prefix), stem(key), lit(OUTPUT_SUFFIX))


def storage_dir_name(dir_name: str) -> Column:
    """Return the directory name used in storage, replacing the middle with a hash if too long."""
    digest = f"left(sha2({dir_name}, 256), 32)"
    short_name = (
        f"concat_ws('~', left({dir_name}, 25), {digest}, right({dir_name}, 25))"
    )
    return expr(
        f"IF(octet_length({dir_name}) <= {_MAX_NAME_BYTES} + 1, {dir_name}, {short_name})"
    )


def decode_key(encoded: str) -> Column:
    """Decode a form-encoded key once. Keys with malformed escapes or invalid UTF-8 are unchanged."""
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask any existing U+FFFD before checking.
    masked = rf"regexp_replace({encoded}, r'(?i)%EF%BF%BD|\uFFFD', 'x')"
    return expr(rf"""CASE
            WHEN NOT contains({encoded}, '%') THEN replace({encoded}, '+', ' ')
            WHEN {encoded} RLIKE '%(?![0-9A-Fa-f][0-9A-Fa-f])' THEN {encoded}
            WHEN contains(try_url_decode({masked}), '\uFFFD') THEN {encoded}
            ELSE try_url_decode({encoded})
        END""")


def decode_uri(uri: str) -> Column:
    """Decode a percent-encoded URI from Spark's file metadata, treating ``+`` as a literal."""
    return expr(f"url_decode(replace({uri}, '+', '%2B'))")
