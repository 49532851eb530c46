"""Test the path-based jobs end to end on files on disk. All personal data is synthetic."""

import gzip
import json
import logging
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.operators.lineage import Run
from quayside.plans.json_job import run_json_job
from quayside.plans.mixed_job import run_mixed_job
from quayside.sources.files import read_parquet
from tests.awkward import BOM, parquet_bytes
from tests.helpers import (
    assert_same_rows,
    write_files,
    snapshot_mtimes,
    read_stored_rows,
)

PROCESSED_AT = datetime(2025, 3, 4, 5, 6, 7)
RUN = Run("nightly", PROCESSED_AT)

STAFF_CSV = (
    "name,age,city,department\n"
    "Mira Holt,30,Port Ellis,Engineering\n"
    "Tomas Reyl,25,New Carrow,Marketing\n"
    "Ines Dorn,35,Halden,Sales"
)
STAFF_ROWS = [
    ("Mira Holt", 30, "Port Ellis", "Engineering"),
    ("Tomas Reyl", 25, "New Carrow", "Marketing"),
    ("Ines Dorn", 35, "Halden", "Sales"),
]
STAFF_SCHEMA = "name:string,age:int,city:string,department:string"
CONTACT = {
    "id": 1,
    "name": "Mira Holt",
    "age": 30,
    "timestamp": "2025-01-01T09:30:00.5",
}


def test_mixed_job_converts_all_formats_and_reports_every_file(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {"test_data.csv": STAFF_CSV, "kept.csv": STAFF_CSV},
        modified=1e9,
    )
    # The last two files are intentionally truncated.
    files = {
        "_SUCCESS": "",
        "_packed.csv.gz": gzip.compress(STAFF_CSV.encode()),
        "test_data.json": json.dumps(CONTACT, indent=2),
        "lines.txt": '{"v": 1, "o": {"t": ["a"]}}\n{"v": "x", "f": 1.5}\n{"v": 2.50, "f": 2}',
        "ARRAY.JSON": json.dumps([{"n": 1}, {"n": None}], indent=1),
        "stored.parquet": parquet_bytes(n=[1, 2], Source_File=["x", "y"]),
        "kept.json": '{"id": ',
        "cut.parquet": parquet_bytes(n=[1])[:-1],
    }
    report = run_mixed_job(
        spark,
        "any",
        write_files(tmp_path / "in", files),
        f"{tmp_path}/out",
        PROCESSED_AT,
    )
    assert_same_rows(
        report.select("object_key", "status", "rows_read", "rows_written"),
        [
            ("test_data.csv", "superseded", 3, 0),
            ("_SUCCESS", "skipped", None, 0),
            ("_packed.csv.gz", "written", 3, 3),
            ("test_data.json", "written", 1, 1),
            ("lines.txt", "written", 3, 3),
            ("ARRAY.JSON", "written", 2, 2),
            ("stored.parquet", "written", 2, 2),
            ("kept.csv", "written", 3, 3),
            ("kept.json", "failed", None, 0),
            ("cut.parquet", "failed", None, 0),
        ],
    )
    output_dir = tmp_path / "out"
    assert read_stored_rows(output_dir / "test_data_processed", *CONTACT) == [
        tuple(CONTACT.values())
    ]
    assert read_stored_rows(output_dir / "stored_processed")[0] == (
        1,
        PROCESSED_AT,
        "stored.parquet",
        "any",
    )
    assert_same_rows(
        read_parquet(spark, f"{output_dir}/lines_processed").selectExpr(
            "v", "f", "o.t[0]"
        ),
        [("1", None, "a"), ("x", 1.5, None), ("2.50", 2.0, None)],
    )
    assert not (output_dir / "cut_processed").exists()


@pytest.mark.parametrize(
    "name, content",
    [
        ("a.csv", "n\n1"),
        ("a.PARQUET", parquet_bytes(n=[1])),
        ("a.json", '{\n"n": 1\n}'),
    ],
    ids=["csv", "parquet", "json"],
)
def test_mixed_job_converts_single_file_of_any_format(spark, tmp_path, name, content):
    write_files(tmp_path, {name: content, "other.json": '{"n": 2}'})
    report = run_mixed_job(
        spark, "any", f"{tmp_path}/{name}", str(tmp_path), PROCESSED_AT
    )
    assert_same_rows(
        report.drop("schema_text", "truncated_columns"),
        [(name, "a_processed/", "written", 1, 1)],
    )
    assert read_stored_rows(tmp_path / "a_processed") == [
        (1, PROCESSED_AT, name, "any")
    ]


def test_mixed_job_raises_when_single_file_input_is_unreadable(spark, tmp_path):
    write_files(tmp_path, {"a.json": "{\n}\n{\n}"})
    with pytest.raises(ValueError, match="not whole Parquet, JSON Lines"):
        run_mixed_job(spark, "any", f"{tmp_path}/a.json", f"{tmp_path}/out")


def test_json_job_skips_field_missing_from_all_records(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"persons.json": f'{BOM}{{"name": "Mira", "id": 1}}\r\n'}
    )
    result = run_json_job(spark, "persons", source, f"{tmp_path}/out")
    assert (
        result.schema.simpleString()
        == "struct<id:string,name:string,processed_at:timestamp_ntz>"
    )


def test_json_job_accepts_schema_and_partition_keys(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"rooms": '{"floor": 1, "size": 2}\n{"floor": "2"}'}
    )
    options = {
        "fields": ["size", "floor"],
        "schema": "floor int, size double",
        "partition_by": ["floor"],
    }
    run_json_job(
        spark, "rooms", source, f"{tmp_path}/out", PROCESSED_AT, "rooms", **options
    )
    assert read_stored_rows(tmp_path / "out/floor=1") == [(2.0, PROCESSED_AT)]
    assert read_stored_rows(tmp_path / "out/floor=2") == [(None, PROCESSED_AT)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that ingests one JSON record and reads the dataset back as plain Parquet."""

    def ingest_and_read(text, **options):
        source = write_files(tmp_path / "in", {"persons.json": text})
        run_json_job(spark, "persons", source, f"{tmp_path}/out", **options)
        return read_parquet(spark, f"{tmp_path}/out")

    return ingest_and_read


def test_appends_empty_and_new_fields_without_rewriting_existing_files(
    deliver, tmp_path
):
    deliver('{"id": -0, "bio": {"height": 1.5}, "terms": [{"district": "at-large"}]}')
    mtimes_before = {
        item
        for item in snapshot_mtimes(tmp_path / "out").items()
        if item[0].endswith(".parquet")
    }
    deliver('{"id": null, "bio": null, "terms": []}')
    deliver('{"id": "x2", "bio": {}, "terms": [{"district": 7}]}')
    persons = deliver('{"id": 3, "bio": {"height": 2, "Height": true, "age": 30}}')
    assert mtimes_before < snapshot_mtimes(tmp_path / "out").items()
    assert_same_rows(
        persons.selectExpr(
            "id", "bio.height", "bio.Height_", "bio.age", "get(terms, 0).district"
        ),
        [
            ("-0", 1.5, None, None, "at-large"),
            (None, None, None, None, None),
            ("x2", None, None, None, "7"),
            ("3", 2.0, True, 30, None),
        ],
    )


def test_types_widen_across_runs_including_fields_added_later(deliver):
    deliver('{"id": 1, "bio": {}, "terms": null}')
    deliver('{"id": 2, "bio": {"size": 7, "home": {"zip": 1}}, "terms": [{"seat": 4}]}')
    assert (
        dict(deliver('{"id": 3, "bio": {"size": 7.5}}').select("bio.*").dtypes)["size"]
        == "double"
    )
    persons = deliver('{"id": 4, "bio": {"size": "L", "home": "none"}}')
    assert_same_rows(
        persons.selectExpr("id", "bio.size", "bio.home", "terms[0].seat"),
        [
            ("1", None, None, None),
            ("2", "7", '{"zip":1}', 4),
            ("3", "7.5", None, None),
            ("4", "L", "none", None),
        ],
    )


def test_types_widen_in_partitioned_dataset(deliver):
    for text in ('{"id": "007", "bio": {"n": 1}}', '{"id": "x", "bio": {"n": "two"}}'):
        persons = deliver(text, partition_by=["id"])
    assert_same_rows(persons.select("id", "bio.n"), [("007", "1"), ("x", "two")])


def test_field_with_dynamic_keys_can_be_stored_as_variant(deliver):
    deliver('{"bio": {"k1": 1}}')
    persons = deliver('{"bio": {"k2": [2]}}', as_variant=[("bio",)])
    assert_same_rows(
        persons.selectExpr("to_json(bio)"), [('{"k1":1}',), ('{"k2":[2]}',)]
    )


def test_json_job_preserves_arbitrary_field_names(spark, tmp_path):
    bio = {"": 1, "a.b": "x", "`it's`": [1.5], "error": {"größe": True}, "\\d{": "y"}
    source = write_files(tmp_path / "in", {"persons.json": json.dumps({"bio": bio})})
    run_json_job(spark, "persons", source, f"{tmp_path}/out")
    assert read_stored_rows(tmp_path / "out", "bio") == [(bio,)]


def test_json_job_raises_when_dataset_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="persons.json"):
        run_json_job(
            spark, "persons", write_files(tmp_path / "in", {}), f"{tmp_path}/out"
        )
