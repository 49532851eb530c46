"""Per-file licence detection from a file's own notice or the nearest ancestor licence file.

Tasks match the full text of every file against the templates, across line breaks (see
:mod:`license_matching`). Inheritance is resolved by joining each directory's ancestors to the
directories that contain a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8, max_by

from quayside.llm.batches import Batches
from quayside.llm.inputs import deduplicate_by_id
from quayside.llm.license_matching import TemplateMatcher
from quayside.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from quayside.llm.scratch import materialize, self_cleaning

UNRECOGNIZED = "NOASSERTION"

# Matches common licence file names.
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"


@self_cleaning
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Detect the licence of each file (``path``, ``text``) using (licence, text) ``templates``.

    Returns ``path``, ``license``, its ``cosine`` similarity, the file it was ``found_in`` and the
    ``origin``: ``notice`` (matched anywhere in the file's own text), ``license_file`` (the file is
    itself a licence file), ``inherited`` or ``none`` (the three match columns are null).

    A licence file that matches no template at ``min_cosine``, including an empty or null file, is
    ``NOASSERTION`` and overrides licence files in ancestor directories. A licence grant takes
    precedence over "all rights reserved"; ties are broken by highest cosine, then by licence and
    path. Rows with a null path are dropped, and the rest are deduplicated by path, keeping the
    maximum text.
    """
    files = deduplicate_by_id(
        files.selectExpr("path", "STRING(text) AS text"), "path", "text"
    )
    files = files.withColumn("is_license_file", col("path").rlike(_LICENSE_FILE))
    matches = materialize(
        _match_license_notices(files, TemplateMatcher(templates, min_cosine))
    )
    best_matches = _select_best_match(
        matches.withColumn("found_in", col("path")), "path"
    )
    file_licenses = materialize(
        files.join(best_matches, "path", "left").selectExpr(
            "path",
            "is_license_file",
            "left(path, length(path) - length(substring_index(path, '/', -1))) AS directory",
            f"""IF(finding IS NULL AND is_license_file,
                   struct('{UNRECOGNIZED}' AS license, 0D AS cosine, path AS found_in),
                   finding) AS own""",
        )
    )
    return (
        file_licenses.join(
            materialize(_resolve_inherited_licenses(file_licenses)), "directory", "left"
        )
        .selectExpr(
            "path",
            "coalesce(own, inherited) AS finding",
            """CASE WHEN is_license_file THEN 'license_file'
                    WHEN own IS NOT NULL THEN 'notice'
                    WHEN inherited IS NOT NULL THEN 'inherited'
                    ELSE 'none' END AS origin""",
        )
        .select("path", "finding.*", "origin")
    )


def _match_license_notices(files: DataFrame, matcher: TemplateMatcher) -> DataFrame:
    """Return ``path``, ``license`` and ``cosine`` for files that contain a licence notice."""

    def match_texts(batches: Batches) -> Batches:
        for batch in batches:
            matches = [
                (path.as_py(), *match)
                for path, text in zip(*batch.columns)
                if (match := matcher.match(text.as_py()))
            ]
            if matches:
                yield pa.record_batch(
                    list(zip(*matches)), ["path", "license", "cosine"]
                )

    texts = files.select("path", "text").where("text IS NOT NULL")
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        match_texts, "path string, license string, cosine double"
    )


def _select_best_match(matches: DataFrame, key: str) -> DataFrame:
    low_priority_flags = f"license = '{UNRECOGNIZED}', license = '{RIGHTS_RESERVED}'"
    sort_key = f"struct({low_priority_flags}, -cosine, license, found_in)"
    return matches.groupBy(key).agg(
        expr(f"min_by(struct(license, cosine, found_in), {sort_key}) AS finding")
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """For each directory with files, return the nearest licence file match in it or an ancestor."""
    license_files = file_licenses.where("is_license_file").selectExpr(
        "directory AS ancestor", "own.*"
    )
    ancestor_expr = "IF(depth = 0, '', substring_index(directory, '/', depth) || '/')"
    ancestors = (
        file_licenses.select("directory")
        .distinct()
        .withColumn("depth", expr("explode(sequence(0, regexp_count(directory, '/')))"))
        .withColumn("ancestor", expr(ancestor_expr))
    )
    return (
        ancestors.join(
            materialize(_select_best_match(license_files, "ancestor")), "ancestor"
        )
        .groupBy("directory")
        .agg(max_by("finding", "depth").alias("inherited"))
    )
