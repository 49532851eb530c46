"""Test column expressions on hand-picked values and thousands of random inputs."""

import math
import posixpath
import random
import re
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quayside.functions import csv_cells, paths, times
from quayside.functions.cell_types import (
    FAST_PATH_PATTERNS,
    TYPES,
    preferred_type_col,
    compatible_type_mask,
    try_cast_cell,
)
from quayside.functions.digests import multiset_digest, row_digest
from quayside.sources.csv_scan import CsvScan
from quayside.sources.files import read_csv
from tests.brute_force import parsing
from tests.helpers import make_landing, write_files, settings


def evaluate(spark, values, *expressions):
    """Evaluate the expressions with the values as column ``v`` and return (value, result) pairs."""
    rows = (
        spark.createDataFrame(pa.table({"v": values}))
        .select("v", *expressions)
        .collect()
    )
    return [
        (row[0], row[1] if len(expressions) == 1 else tuple(row[1:])) for row in rows
    ]


def random_strings(tokens, max_tokens, count=4000):
    rng = random.Random(1)
    lengths = [rng.randint(1, max_tokens) for _ in range(count)]
    return sorted({"".join(rng.choices(tokens, k=length)) for length in lengths})


def random_cells():
    numerals = random_strings(
        ["0", "1", "9", "99999", "2147483648", "+", "-", ".", "e", "E", " "], 6
    )
    dates = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "1999-12-31",
        "2024-13-01",
        "2024-1-01",
    ]
    time_parts = [
        "",
        "T",
        "T23:59:59",
        " 00:00:00",
        "T24:00:00",
        "T10:00",
        "T10:00:60",
        "t10:00:00",
    ]
    fractions = ["", ".", ".5", ".123456", ".1234567"]
    zones = ["", "Z", "z", "-05:30", "+0530"]
    timestamps = [
        d + t + f + z
        for d in dates
        for t in time_parts
        for f in fractions
        for z in zones
    ]
    int_bounds = [
        str(s * 2**bits + d) for s in (1, -1) for bits in (31, 63) for d in (-1, 0, 1)
    ]
    literals = ["true", "FALSE", "truer", "NaN", "Infinity", "1d", "0x1", "٣", "1\n"]
    return [*numerals, *timestamps, *int_bounds, "9" * 38, "9" * 39, *literals]


def test_file_format_uses_case_insensitive_extension_and_defaults_to_json(spark):
    expected = {
        "test.json": "json",
        "test.csv": "csv",
        "test.parquet": "parquet",
        "test.txt": "json",
        "TEST.JSON": "json",
        "TEST.CSV": "csv",
        "hdfs://cluster/input/data.csv": "csv",
        "a.csv.gz": "json",
        "a.csv ": "json",
        "a.csv\n": "json",
        "a.csv/b": "json",
    }
    assert dict(evaluate(spark, list(expected), paths.file_format("v"))) == expected


def test_stem_matches_posixpath(spark):
    keys = random_strings(["a", ".", "/", "é", "\n", "$1"], 7)
    for key, stem in evaluate(spark, keys, paths.stem("v")):
        assert stem == posixpath.splitext(posixpath.basename(key))[0], key


@pytest.mark.parametrize("root", ["out", "out/"])
def test_output_dir_joins_root_with_single_slash(spark, root):
    assert (
        evaluate(spark, ["x/a.b.csv"], paths.output_dir("v", root))[0][1]
        == "out/a.b_processed/"
    )


def test_key_is_url_decoded_at_most_once(spark):
    keys = random_strings(
        ["a", "+", "%", "%2", "%25", "%2B", "%C3", "%a9", "%EF%BF%BD", "é", "�"], 5
    )
    for key, decoded in evaluate(spark, keys, paths.decode_key("v")):
        assert decoded == parsing.decode_key(key), key


@pytest.mark.parametrize("name, mark", [("comma", ","), ("tab", "\t"), ("bar", "|")])
def test_split_cells_matches_reference_parser(spark, name, mark):
    lines = random_strings([mark, mark, '"', '"', "\\", "a", " ", "𠮷", "\r", "$"], 10)
    cells_df = spark.createDataFrame(pa.table({"v": lines})).withColumn(
        "cells", csv_cells.split_cells("v", name)
    )
    parsed_df = cells_df.select(
        "*", csv_cells.parse_cells("cells"), csv_cells.cell_at("cells", "1")
    )
    for line, _, texts, second_cell in parsed_df.collect():
        expected = parsing.split_line(line, mark)[0]
        assert [text or None for text in texts] == expected, line
        assert second_cell == [*expected, None][1], line


def test_detects_unclosed_quote(spark):
    lines = random_strings([",", '"', "\\", "a"], 9)
    for line, is_unclosed in evaluate(spark, lines, csv_cells.has_unclosed_quote("v")):
        assert is_unclosed == parsing.split_line(line)[1], line


def test_infers_first_compatible_cell_type(spark):
    cells_df = spark.createDataFrame(pa.table({"v": random_cells()}))
    typed_df = cells_df.withColumn("types", compatible_type_mask("v")).select(
        "v", preferred_type_col("types")
    )
    for cell, data_type in typed_df.collect():
        assert data_type == parsing.infer_type([cell]), cell


def test_try_cast_cell_returns_value_or_null(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = evaluate(
            spark, random_cells(), *(try_cast_cell("v", name) for name in TYPES)
        )
    for cell, values in actual:
        assert values == tuple(parsing.value_of(cell, name) for name in TYPES), cell


def test_try_cast_cell_rejects_unknown_type(spark):
    with pytest.raises(ValueError, match="Unknown type 'float'"):
        try_cast_cell("v", "float")


@pytest.mark.parametrize("data_type", TYPES)
def test_fast_path_patterns_match_only_valid_values(data_type):
    dates = [f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    cells = [*random_cells(), *dates, *(f"{date} 10:00:00" for date in dates)]
    matched = [
        cell
        for cell in cells
        if re.fullmatch(FAST_PATH_PATTERNS[data_type], cell, re.ASCII)
    ]
    assert matched and all(
        parsing.value_of(cell, data_type) is not None for cell in matched
    )


def test_csv_scan_matches_spark_csv_reader(spark, tmp_path):
    text = (
        "k,K,,x y,p.q,day,time,flag,empty\n"
        '1,3000000000,12345678901234567890,1.50,"a,b",2024-01-31,2024-01-31T10:00:00,true,\n'
        "\n"
        '00501,2,3,4,"say \\"hi\\"",,2024-02-01 00:00:00.5,FALSE,,surplus\n'
        '7,,,, padded \n8,,,,"a""b"\n9,,,,"open'
    )
    native_df = read_csv(
        spark, f"{write_files(tmp_path / 'in', {'a.csv': text})}/a.csv"
    )
    scan = CsvScan(make_landing(spark, tmp_path, [("a.csv", text)]))
    columns = [
        (name, data_type.partition("(")[0]) for name, data_type in native_df.dtypes
    ]
    assert [tuple(column) for column in scan.schemas().first().columns] == columns
    cells_df = scan.records().orderBy("line_no").select(csv_cells.cell_at("cells", "4"))
    assert [row[0] for row in cells_df.collect()] == [
        row["p.q"] for row in native_df.collect()
    ]


def test_time_arithmetic_ignores_session_time_zone(spark):
    # This time falls in New York's daylight saving gap (02:00 to 03:00).
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 7)
    aware_ts = naive_ts.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=9))
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.createDataFrame([(naive_ts,)], "v timestamp_ntz")
        actual = df.select(
            times.hour_start("v"), times.epoch_micros("v"), times.utc_literal(aware_ts)
        )
        actual = tuple(actual.first())
    micros = (naive_ts - parsing.EPOCH) // parsing.MICROSECOND
    assert actual == (datetime(2024, 3, 10, 2), micros, naive_ts)


def test_digest_distinguishes_multisets_and_ignores_row_order(spark):
    multisets = {
        "plain": [("a", "b"), ("c", None)],
        "reordered": [("c", None), ("a", "b")],
        "emptied": [("a", "b"), ("c", "")],
        "swapped": [("a", "b"), (None, "c")],
        "shifted": [("ab", ""), ("c", None)],
        "tripled": [("a", "b")] * 3 + [("c", None)],
    }
    rows = [(name, *row) for name, multiset in multisets.items() for row in multiset]
    digests = dict(
        spark.createDataFrame(rows, "name string, x string, y string")
        .withColumn("digest", row_digest(["x", "y"]))
        .groupBy(col("name"))
        .agg(multiset_digest("digest"))
        .collect()
    )
    assert digests["plain"] == digests.pop("reordered")
    assert len(set(digests.values())) == len(digests)
