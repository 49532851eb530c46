"""Edge-case test data for a small landing area.

All names and corrupt files are synthetic.
"""

import gzip
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.landing import BLOCK_LINES
from quayside.sources.tables import SCHEMAS

# Just before the DST gap in New York, to expose any dependence on the session time zone.
START = datetime(2024, 3, 10, 1, 50)
BOM = "\N{BOM}"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

STAFF = "name,age,city,department"
CSV_FILES = [
    ("staff/a.csv", f"{STAFF}\nAda,30,Oslo,R&D\nAda,30,Oslo,R&D\nBo,,,\n,,,"),
    (
        "staff/a.csv",
        f'{BOM}{STAFF}\r\nAda,30,Oslo,R&D\r\n\r\n  \nCy,n/a,"X, Y",Legal\r\r\n\t',
    ),
    (
        "staff/old/a.CSV",
        "department,AGE,name,city,extra\nLegal,+07,Di,Rom,1\nLegal,3000000000,E,F,2",
    ),
    (
        "staff/b [1]+%20.csv",
        f'{STAFF}\nshort,1\nlong,1,2,3,4,,5\n"open,1\n"a"b,"c""d",e"f,"g\\"\\\\\\n"',
    ),
    (
        "staff/_c.csv",
        'name,Name,,"",age,city,department,name0\na,b,c,d, 1,e,f,g\n"",,,,"2",,,',
    ),
    ("staff/.csv", "\n \nname, age,city,department\nGu,4,x,y"),
    ("staff/lineage.csv", "Source_File,n,PROCESSED_AT\nx.csv,1,2024-01-01"),
    ("staff/only_lineage.csv", "processing_job\nold"),
    ("staff/header_only.csv", STAFF),
    ("staff/emptied.csv", f"{STAFF}\nHa,5,x,y"),
    ("staff/emptied.csv", None),
    ("staff/blank.csv", f"{BOM}\n  \r\n"),
    ("staff/semi.csv", 'name;age\n"a;b";1\nc,d;2;3'),
    ("staff/tab.csv", 'name\tage|x\n"a\tb"\t1'),
    ("staff/bar.csv", "name|age|x,y\na|1|2"),
    ("staff/größe 表 𠮷.csv", "İD,Größe,𠮷\n١٢,ü,𠮷\n１,ﬁ,x"),
    ("top.csv", "a\n1"),
    ("/rooted.csv", "a,b\n2.5,\n"),
    ("x.y/..csv", f"a\n{'x' * 40_000}\n" + '"' + '\\",' * 20_000 + '"'),
    (
        "types/numbers.csv",
        "int,big,dec,dbl,wide,zeros,odd\n"
        f"-2147483648,2147483648,9223372036854775808,1.,{'9' * 39},{'0' * 45}7,1e\n"
        f"+2147483647,-9223372036854775808,-{'9' * 38},+.5E-3,1,-0,NaN\n"
        "007,-2147483649,+0012,00.0000005,0.5,00,0x1F",
    ),
    (
        "types/times.csv",
        "day,time,flag,no_day,no_time,mixed\n"
        "2024-02-29,2024-03-10 02:30:00,TRUE,2023-02-29,2024-01-01T25:00:00,1\n"
        "0999-12-31,2024-01-01,false,2024-1-1,2024-01-01T00:00:00.1234567,true\n"
        ",2024-01-01T00:00:00.5-00:30,tRuE,,2024-01-01T00:00,2024-01-01\n"
        "1582-10-10,1969-12-31T23:59:59.999999Z,,,,\n"
        ",2024-06-01T12:00:00+00:00,,,,\n"
        ",2024-06-01T12:00:00+23:59,,,,",
    ),
    ("types/more.csv", "INT,day,flag,int.x\n1.5,2024-01-01 10:00:00,,dotted"),
    (
        "types/outliers.csv",
        "n,t,b\n" + "1,2024-01-01,true\n" * 9 + '" 1",2024-02-30,yes\n,,no',
    ),
    (
        "meters/m.csv",
        "meter_id,read_at,kwh,valid,postcode,note\n1,2024-03-10T02:30:00+05:30,1e2,TRUE,00501,\n"
        "x,2024-02-30,Infinity,t, 7,\n,,,,,\n9223372036854775808,2024-03-10 02:30:00Z,1d,1,,",
    ),
    ("meters/m.csv", "KWH,kwh,read_at\n1.5,2.5,2024-01-01"),
    (
        "tickets/t.csv",
        f'{BOM}\n"ticket\nid",opened_at,priority,body\r\n1,2024-01-01,low,"a\r\n\n  \n""b"",\\"\n\n'
        '2,x,,""\n3,2024-01-01T10:00:00+01:00,"hi"gh,b\n4,,lo"w,c\nd"\n5\n6,,,"""",extra\n'
        '7,,"a\nb","c\nd"e\n8,,"a\n","\n"\n9,,,"never\nclosed\n10,,,x',
    ),
    ("tickets/open_header.csv", '"a\n1,,,x'),
    ("copies/one.csv", "a\nb\n\nc"),
    ("copies/two.csv", "a\nb\n\nc"),
    ("copies/sub/one.txt", "a\nb\n\nc"),
    ("copies/order.csv", "a\nc\n\nb"),
    ("copies/return.csv", "a\r\nb\n\nc"),
]

RECORDS = [
    '{"id": 1, "name": "Ada", "bio": {"birthday": "1950-01-02", "gender": "F"}, "terms": []}',
    '{"id": "1", "name": null, "terms": [{"start": "1990", "district": 7}, {"start": 1.50}]}',
    '{"id": 0, "name": " Bo\\u00e9\\/\\ud842\\udfb7 ", "bio": {"birthday": 1950}, "age": 1E3}',
    '{"id": -0, "name": {"z": 1.0, "a": ["𠮷", true, null], "z": 2e0}, "city": "{not json"}',
    '{"id": 1.50, "id": 12345678901234567890, "bio": {"birthday": 19.50, "x": {}}, "tags": [ ]}',
    '{"ID": 5, "terms": [1, null, "{\\"kind\\": \\"x\\"}", {"kind": ["a"], "start": "s"}]}',
    '{"id": "", "terms": "[1, 2]", "bio": null, "tags": ["a\\nb", "\\"", {"k": -0.0}]}',
    '{"id": true, "terms": {"start": "x"}, "a.b": 1, "a": {"b": 2.5}, "": [[1], []]}',
    '\t{"id": null, "name": "}{", "timestamp": "2024-01-01T00:00:00", "pair": 1, "error": 2} ',
    "{}",
]
INVALID_RECORDS = [
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}],"x":[{"id": 2}',
    "{'id': 1}",
    '{"id": NaN}',
    '{"id": 01}',
    '{"id": 1,}',
    '{"other": "a\tb"}',
    '{"other": "\\x"}',
    '{"terms": [{"start": tru}]}',
    '[{"id": 1}]',
    "7",
    "null",
    "\t",
]
JSON_FILES = [
    ("contacts/lines.json", BOM + "\r\n\n".join(RECORDS)),
    (
        "contacts/array.json",
        "[\n" + ",\n".join(RECORDS).replace(", ", ",\n  ", 1) + "\n]",
    ),
    ("contacts/one_line.txt", "[" + " , ".join(RECORDS) + "]"),
    ("contacts/document", '{\n "id": 7,\n "city": {\n  "name": "a}\\"{"\n }\n}\n'),
    (
        "contacts/plain.json",
        '{"id": 1, "age": 2.5, "tags": ["a"], "city": {"zip": 1}}\n{"age": 3}',
    ),
    ("contacts/tabbed.json", '{"id": 1}\n\t'),
    ("contacts/leading_commas.json", '[{"id": 1}\n,{"id": 2}\n,\n{"id":\n3}]'),
    ("contacts/no_fields.json", "{}\n{}"),
    ("contacts/lineage.json", '{"Source_File": "x", "n": 1, "N": 2}'),
    ("contacts/none.json", "[\n ]"),
    ("contacts/empty.json", None),
    ("contacts/a.json", '{"id": 1}'),
    ("contacts/top.json", '{"id":'),
    *(
        (f"broken/line{i}.json", f'{{"id": 0}}\n{text}')
        for i, text in enumerate(INVALID_RECORDS)
    ),
    *(
        (f"broken/whole{i}.json", text)
        for i, text in enumerate(
            [
                '{\n"a": 1\n}\n{\n"a": 2\n}',
                '{"a": "x\ny"}',
                '{"a": 1\n2}',
                "[{},]",
                "[,{}]",
                "[{} {}]",
                "[,{} {}]",
                "[{},,{} {}]",
                "[{}]{}]",
                "[{}]{},",
                "[]{}",
                "[{}, 1]",
                "[[{}]]",
                "[{}",
                "{}]]",
                "{},{}]",
                "[}{]",
                "[[",
                "[]]",
                "[1]",
                "][",
                "\t",
            ]
        )
    ),
]


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def _build_binary_files():
    contacts = parquet_bytes(
        id=[1, 1, None],
        name=["Ada", "Ada", None],
        age=pa.array([30, 30, None], pa.int8()),
        timestamp=pa.array([START] * 3, pa.timestamp("ns")),
        tags=[["a", None], [], None],
    )
    mismatched_types = parquet_bytes(
        age=["+7", " 7", "9223372036854775808"],
        city=pa.array(["x", "y", "x"]).dictionary_encode(),
        id=["1", "2", "3"],
        Name=["a", "b", "c"],
        timestamp=pa.array([START] * 3, pa.timestamp("ms", "Asia/Tokyo")),
        tags=["a", "b", "c"],
    )
    other_types = parquet_bytes(
        a=[1.5],
        b=[Decimal("1.5")],
        c=[True],
        d=[date(2024, 1, 1)],
        e=[{"x": 1}],
        f=[b"x"],
    )
    archive = gzip.compress(f'{BOM}n,Source_File\r\n1,"a\rb"\n\n2,\x0b\n'.encode())
    return [
        ("contacts/p.parquet", mismatched_types),
        ("contacts/p.parquet", contacts),
        ("contacts/q.PARQUET", mismatched_types),
        ("contacts/others.parquet", other_types),
        ("contacts/no_rows.parquet", parquet_bytes(age=pa.array([], pa.int64()))),
        ("contacts/cut.parquet", contacts[:-9]),
        ("contacts/headless.parquet", b"XXXX" + contacts[4:]),
        ("contacts/holed.parquet", contacts[:4] + bytes(60) + contacts[64:]),
        ("contacts/garbled.parquet", contacts.replace(b"name", b"n\xffme")),
        ("contacts/text.parquet", "a,b"),
        ("contacts/nothing.parquet", b""),
        ("contacts/binary", contacts),
        ("staff/binary.csv", b"\x00\x01"),
        ("archive/z.csv.gz", gzip.compress(b"a\n1")),
        ("archive/z.csv.GZ", archive),
        ("archive/z.csv.gz", archive[:-3]),
        ("archive/two.csv.gz", gzip.compress(b"a,b\n1,") + gzip.compress(b"2\n3,4")),
        ("archive/empty.csv.gz", gzip.compress(b"")),
        ("archive/checksum.csv.gz", archive[:-8] + bytes(8)),
        ("archive/nothing.csv.gz", b""),
        ("archive/missing.csv.gz", "a\n1"),
    ]


def write_table(tables_dir: Path, name: str, rows, part: str = "part-0") -> None:
    """Write ``rows`` (tuples in schema order) as a Parquet part file of the named table."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (tables_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, tables_dir / f"{name}.parquet" / f"{part}.parquet")


def build_landing_rows(files) -> dict[str, list]:
    """Build landing table rows from ``(key, text or bytes or None)`` pairs given in upload order.

    Two files are uploaded per minute, and every second file has large gaps in its line numbers.
    """
    tables = {"uploads": [], "upload_lines": [], "upload_blobs": []}
    for i, (key, content) in enumerate(files):
        upload_id = 1000 - i // 2 * 2 + i % 2
        size = None if i % 7 == 6 else len(content or "")
        tables["uploads"].append(
            (upload_id, key, START + timedelta(minutes=i // 2), size, None)
        )
        if isinstance(content, bytes):
            tables["upload_blobs"].append((upload_id, content))
        elif content is not None:
            step = BLOCK_LINES * 3 // 7 if i % 2 else 1
            lines = enumerate(content.split("\n"))
            tables["upload_lines"] += [
                (upload_id, 1 + n * step, line) for n, line in lines
            ]
    return tables


def _build_person_lines():
    lines = [BOM + RECORDS[0] + "\r", "", "  \r", *RECORDS, *INVALID_RECORDS]
    files = {
        "persons.json": (datetime(2024, 7, 1), lines[:5]),
        "persons.json/a/b.txt": (datetime(2024, 7, 1), lines),
        "persons.json/early.json": (
            START,
            [*RECORDS, '{"id": "early", "terms": [{}]}'],
        ),
        "persons.json.bak/c.json": (START, ['{"id": "elsewhere"}']),
        "drafts/persons.json/d.json": (START, ['{"id": "elsewhere"}']),
    }
    return [
        (path, line_no, delivered_at, text)
        for path, (delivered_at, texts) in files.items()
        for line_no, text in enumerate(texts, 1)
    ]


def _build_loaded_staff_rows():
    departments = [
        None,
        "",
        " ",
        "007",
        "7",
        "R&D",
        "r&d",
        "a/b=c%41",
        "Qualité 𠮷",
        "_x",
        "null",
    ]
    staff_rows = [("Ada", 30, "Oslo", department) for department in departments]
    loads = [
        ("a.csv", 0, "ingest", staff_rows),
        ("emptied.csv", 0, "ingest", staff_rows[:2]),
        ("A.csv", 0, "ingest", staff_rows + staff_rows[:1]),
        ("A.csv", 0, "rerun", staff_rows[::-1] + staff_rows[:1]),
        ("A.csv", 1, "ingest", staff_rows + staff_rows[1:2]),
        ("n.csv", 0, "ingest", [("a", None, None, None)]),
        ("n.csv", 150, "ingest", [(None, None, "a", None)]),
        ("n.csv", 200, "ingest", [(None, None, "a", None)]),
        ("n.csv", 200, "rerun", [(None, None, "a", None)] * 3),
    ]
    return [
        (*values, START + timedelta(days=days, minutes=30), source_file, job)
        for source_file, days, job, rows in loads
        for values in rows
    ]


def _generate_pipeline_history(uploads, rng: random.Random):
    """Generate notifications, runs and output objects with coarse timestamps to make ties common."""

    def add_jitter(timestamp, *minute_offsets):
        shifted = timestamp + timedelta(minutes=rng.choice(minute_offsets))
        return shifted + timedelta(microseconds=rng.choice([0, 0, 1]))

    input_files = [
        (i, quote_plus(key, "/"), key, uploaded_at)
        for i, key, uploaded_at, _, _ in uploads
    ]
    input_files += [
        (None, f"gone/{n % 4}/g{n % 9}.csv", f"g{n % 9}.csv", START) for n in range(12)
    ]
    edge_case_keys = [
        "bad+%zz.csv",
        "bad+%FF.csv",
        "bad%+1.csv",
        "ok%EF%BF%BD+.csv",
        "",
        None,
    ]
    input_files += [(5, key, key, START) for key in edge_case_keys]
    states = ["SUCCEEDED"] * 5 + [
        "FAILED",
        "ERROR",
        "TIMEOUT",
        "STOPPED",
        "RUNNING",
        "failed",
    ]
    messages = [None, "", "B: x", "B", "a: b: c", " B", ":x"]
    events, runs = [], []
    for upload_id, encoded_key, key, uploaded_at in input_files:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            name = rng.choice(["created"] * 6 + ["removed", "Created", "test"])
            name = "removed" if upload_id is None and rng.random() < 0.6 else name
            size = rng.choice([None, 0, 9])
            received_at = add_jitter(uploaded_at, 0, 10, 5_000)
            event = (
                len(events),
                name,
                upload_id,
                encoded_key,
                size,
                uploaded_at,
                received_at,
            )
            redelivery = (
                event[0],
                "created",
                upload_id,
                "x.csv",
                1,
                uploaded_at,
                add_jitter(received_at, 1, 9_000),
            )
            events += [event, *rng.choice([[], [], [event], [redelivery]])]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            start = add_jitter(uploaded_at, -1, 0, 0, 1, 5, 12)
            end = rng.choice([None, *[add_jitter(start, -3, 0, 1, 5, 10)] * 6])
            previous_run_id = rng.choice([None] * 3 + [rng.randrange(len(runs) + 3)])
            job = rng.choice(["ingest", "persons", "Persons"])
            state = rng.choice(states)
            runs.append(
                (
                    len(runs),
                    job,
                    key,
                    previous_run_id,
                    state,
                    start,
                    end,
                    rng.choice(messages),
                )
            )
    for n in range(70):
        start = START + timedelta(days=1, seconds=n)
        runs.append(
            (9_000 - n, "ingest", None, 9_001 - n, "FAILED", start, start, None)
        )

    object_names = [
        "_SUCCESS",
        "a.parquet",
        "b.parquet",
        "_temporary/0/c.parquet",
        "x/_SUCCESS",
        "",
    ]
    objects = {"loose.parquet": (1, START), "/odd.parquet": (1, START)}
    objects |= {f"persons/{n}.parquet": (5, START) for n in range(11)}
    objects |= {f"large/{n}.parquet": (16 << 20, START) for n in range(11)}
    for _, _, key, uploaded_at in input_files:
        for name in rng.sample(object_names, rng.randrange(6)):
            output_dir = f"{Path(key or 'x').stem}_processed/"
            objects[output_dir + name] = (
                rng.choice([0, 3, 5, 8]),
                add_jitter(uploaded_at, -1, 0, 1),
            )
    return events, runs, [(key, *values) for key, values in objects.items()]


def build_tables(tables_dir: Path, seed: int = 7) -> None:
    """Write each test table as three part files, with rows in random order."""
    rng = random.Random(seed)
    tables = build_landing_rows([*CSV_FILES, *JSON_FILES, *_build_binary_files()])
    tables["upload_lines"] += [(1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, "c")]
    tables["upload_blobs"] += [(2, b"PAR1")]
    tables["person_lines"], tables["staff_loaded"] = (
        _build_person_lines(),
        _build_loaded_staff_rows(),
    )
    history = _generate_pipeline_history(tables["uploads"], rng)
    tables.update(zip(["upload_events", "job_runs", "output_objects"], history))
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(tables_dir, name, rows[part::3], f"part-{part}")
