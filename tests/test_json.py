"""Test JSON record parsing, schema inference and record extraction from any file layout."""

import json
import random

import pyarrow as pa
import pytest

from quayside.operators.json_records import with_is_object, with_record
from quayside.operators.json_schema import infer_schema, to_storage_type
from quayside.operators.lineage import PINNED_RUN
from quayside.plans.mixed_job import convert_landing
from quayside.reports.json_files import read_json_records
from quayside.sources.json_scan import JsonScan
from quayside.sources.landing import BLOCK_LINES
from tests.brute_force import parsing
from tests.helpers import assert_same_rows, make_landing, read_stored_rows

NAMES = ['"a"', '"a"', '"b"', '"A"', '"\\u0061"', '"c d"']
SCALARS = [
    *[
        "1",
        "0",
        "-0",
        "1.0",
        "1.50",
        "2e3",
        "-1E-400",
        "1e400",
        "9" * 19,
        "9" * 40,
        "true",
        "null",
    ],
    *['""', '"7"', '"{\\"b\\":1}"', '"[1]"', '"}{"', '"\\u00e9\\n\\/"', '"𠮷"'],
    *['"a\\\\"', '": 1.0"'],
]


def random_json(rng, depth=0, spaces=("", "", " ", "\t")):
    def pad(text):
        return rng.choice(spaces) + text + rng.choice(spaces)

    json_type = (
        "object"
        if depth == 0
        else rng.choice(["object", "array"] + ["scalar"] * depth**2)
    )
    if json_type == "scalar":
        return pad(rng.choice(SCALARS))
    items = [random_json(rng, depth + 1, spaces) for _ in range(rng.randrange(4))]
    if json_type == "array":
        return pad(f"[{','.join(items)}]")
    return pad("{%s}" % ",".join(f"{pad(rng.choice(NAMES))}:{item}" for item in items))


def corrupt_text(rng, text):
    """Apply at most one random single-character edit. The result may still be valid JSON."""
    pos = rng.randrange(len(text) + 1)
    return text[:pos] + rng.choice(["", *"{}[],\"'x0"]) + text[pos + rng.randrange(2) :]


def make_lines_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": texts}))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    valid_texts = [random_json(rng) for _ in range(3000)]
    return valid_texts + [corrupt_text(rng, text) for text in valid_texts]


def test_record_must_be_single_strict_json_object(spark, texts):
    for text, is_object in with_is_object(make_lines_df(spark, texts)).collect():
        assert is_object == isinstance(parsing.parse_json(text), dict), text


def test_parsed_values_preserve_source_text(spark, texts):
    records = with_record(
        make_lines_df(spark, texts), "a string, b struct<`c d`: string>"
    )
    values = records.selectExpr(
        "text", "record IS NOT NULL", "record.a", "record.b.`c d`"
    )
    for text, *actual in values.collect():
        value = parsing.parse_json(text)
        nested = parsing.get_text_at_path(value, "b", "c d")
        assert actual == [
            isinstance(value, dict),
            parsing.get_text_at_path(value, "a"),
            nested,
        ], text


def test_type_mismatch_becomes_null_without_affecting_other_values(spark):
    lines = make_lines_df(
        spark, ['{"a": [1, {"x": 2}, "{\\"x\\": 3}"], "b": {"x": 1}}']
    )
    record = (
        with_record(lines, "a array<struct<x: string>>, b array<string>").first().record
    )
    assert record.asDict(recursive=True) == {"a": [None, {"x": "2"}, None], "b": None}


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "null"], "bigint"),
        (["1", "1.5"], "double"),
        (["1", "9" * 19], "double"),
        (["1", '"x"', "true"], "string"),
        (["null"], "string"),
        (['{"y": 1}', '{"x": [true]}'], "struct<x:array<boolean>,y:bigint>"),
        (['[{"d": 7}]', '[{"d": "at-large"}]', "[]"], "array<struct<d:string>>"),
        (['{"x": 1}', '"x"'], "string"),
        (['{"x": 1, "X": 2}'], "struct<X:bigint,x_:bigint>"),
        (["{}"], "string"),
        (['[{"x": 1}]', '[{"x": 1}, {"X": 2}]'], "array<struct<X:bigint,x_:bigint>>"),
        (['{"x": 1}} {"y": {', '{"x": 2}'], "struct<x:bigint>"),
    ],
)
def test_conflicting_types_widen(spark, values, expected):
    lines = make_lines_df(
        spark, [f'{{"v": {value}, "other": 1}}' for value in values] + ["not json"]
    )
    assert (
        to_storage_type(infer_schema(lines, ["v", "absent"])).simpleString()
        == f"struct<v:{expected}>"
    )


@pytest.mark.parametrize("n_names", [1900, 2100])
def test_field_types_are_inferred_independently(spark, n_names):
    nested = json.loads('{"d":' * 20 + "7" + "}" * 20)
    lines = make_lines_df(
        spark, [json.dumps({"t": [nested], "v": {f"k{n}": n}}) for n in range(n_names)]
    )
    schema = infer_schema(lines, ["t", "v"])
    assert (
        schema["t"].dataType.simpleString()
        == f"array<{'struct<d:' * 20}bigint{'>' * 21}"
    )
    assert len(schema["v"].dataType) == n_names
    assert (
        infer_schema(lines, ["v"], as_variant=[("v",)]).simpleString()
        == "struct<v:variant>"
    )


def test_malformed_json_lines_are_rejected_before_record_assembly(spark, tmp_path):
    # The first brace is intentionally left open, and an extra brace closes it at the end.
    text = "\n".join(['{"id": 0,', *['{"id": 1}'] * 40_000, "}"])
    scan = JsonScan(make_landing(spark, tmp_path, [("a.json", text)]))
    assert scan.files.first().layout is None and scan._assembled.isEmpty()


@pytest.mark.parametrize("n_records", [50, BLOCK_LINES + 50])
def test_malformed_array_is_rejected_without_assembling_records(
    spark, tmp_path, n_records
):
    # The first record is intentionally truncated, and extra braces close it at the end.
    corruptions = [('{"id": 0,', "}"), ('{"bio": {"a": 1,', "}}"), ('{"terms": [', "}")]
    valid_records = ",\n".join(
        ['{"id": "[", "bio": {}, "terms": [{"a": {}}, {}]}'] * n_records
    )
    files = [
        (f"{n}.json", f"[\n{prefix}\n{valid_records}\n{suffix}]")
        for n, (prefix, suffix) in enumerate(corruptions)
    ]
    scan = JsonScan(
        make_landing(spark, tmp_path, [*files, ("sound.json", f"[\n{valid_records}]")])
    )
    expected = [("array", n_records), *[(None, None)] * len(corruptions)]
    assert_same_rows(scan.files.select("layout", "n_records"), expected)
    assert scan._assembled.where("length(text) > 100").isEmpty()


def test_extracts_records_regardless_of_line_breaks(spark, tmp_path):
    rng, spaces, contents = random.Random(5), ("", "", " ", "\n", "\n\n "), []
    for _ in range(150):
        records = [random_json(rng, spaces=spaces) for _ in range(rng.randrange(4))]
        for text in (f"[{','.join(records)}]", "\n".join(records)):
            contents += [text, corrupt_text(rng, text), corrupt_text(rng, text)]
    landing = make_landing(
        spark, tmp_path, [(f"{n}", text) for n, text in enumerate(contents)]
    )

    def get_expected_rows(text):
        parsed_lines = [
            parsing.parse_json(line) for line in text.split("\n") if line.strip(" ")
        ]
        document = parsing.parse_json(text)
        for layout, candidates in [
            ("lines", parsed_lines),
            ("document", [document]),
            ("array", document),
        ]:
            if isinstance(candidates, list) and all(
                isinstance(record, dict) for record in candidates
            ):
                return [
                    (n, layout, parsing.get_text_at_path(r, "a"))
                    for n, r in enumerate(candidates, 1)
                ]
        return [(0, "unreadable", None)]

    records_df = read_json_records(landing, ["a"]).join(landing.uploads, "upload_id")
    assert_same_rows(
        records_df.select("object_key", "record_no", "layout", "a"),
        [
            (f"{n}", *row)
            for n, text in enumerate(contents)
            for row in get_expected_rows(text)
        ],
    )


def test_conversion_preserves_values_of_readable_files(spark, tmp_path):
    rng = random.Random(7)
    contents = [[random_json(rng) for _ in range(rng.randrange(4))] for _ in range(400)]
    files = [(f"{n}.json", "\n".join(records)) for n, records in enumerate(contents)]
    convert_landing(make_landing(spark, tmp_path, files), f"{tmp_path}/out", PINNED_RUN)

    def values_match(expected, actual):
        if isinstance(actual, dict):
            actual = {name.removesuffix("_"): item for name, item in actual.items()}
            return all(
                values_match(expected.get(name), actual[name])
                for name in {*actual, *expected}
            )
        if isinstance(actual, list):
            return len(expected) == len(actual) and all(
                map(values_match, expected, actual)
            )
        if isinstance(expected, parsing.Numeral) and not isinstance(actual, str):
            return type(actual)(expected.text) == actual
        return actual == (
            parsing.get_text_at_path(expected) if isinstance(actual, str) else expected
        )

    for n, texts in enumerate(contents):
        values = [parsing.parse_json(text).get("b") for text in texts]
        if any(value is not None for value in values):
            stored = [
                row[0] for row in read_stored_rows(tmp_path / f"out/{n}_processed", "b")
            ]
            assert len(stored) == len(values)
            assert all(map(values_match, values, stored)), texts
