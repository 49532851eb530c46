"""In-memory model of the input tables, with lazy parsing of each upload's content."""

import posixpath
from collections import defaultdict
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import parsing

PINNED_TIMESTAMP = datetime(2025, 1, 1)
LINEAGE_COLUMNS = ("processed_at", "source_file", "processing_job")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_latest_uploads(uploads, attribute):
    return [
        group[-1]
        for group in group_by(uploads, lambda u: getattr(u, attribute)).values()
    ]


def get_feed(key):
    return key.split("/")[0] if "/" in key else ""


def get_output_dir(key):
    return posixpath.splitext(posixpath.basename(key))[0] + "_processed/"


class Csv:
    def __init__(self, lines, separator=","):
        self.header = parsing.split_line(lines[0].text, separator)[0] if lines else []
        self.names = parsing.normalize_header_names(self.header)
        self.lines = lines[1:]
        self.cells = [
            parsing.split_line(line.text, separator)[0] for line in self.lines
        ]
        n_columns = len(self.names)
        self.rows = [(cells + [None] * n_columns)[:n_columns] for cells in self.cells]
        self.columns = [[row[i] for row in self.rows] for i in range(n_columns)]
        self.types = [parsing.infer_type(column) for column in self.columns]
        self.kept = [
            i
            for i, name in enumerate(self.names)
            if name.lower() not in LINEAGE_COLUMNS
        ]
        self.by_lower_name = {}
        for i, name in enumerate(self.names):
            self.by_lower_name.setdefault(name.lower(), i)

    def schema_text(self, without_lineage=False):
        ordinals = self.kept if without_lineage else range(len(self.names))
        return ",".join(f"{self.names[i]}:{self.types[i]}" for i in ordinals)

    def position(self, name):
        return next(
            (i for i, c in enumerate(self.header) if c and c.lower() == name), None
        )

    def declared(self, **schema):
        fields = [
            (self.position(name), data_type) for name, data_type in schema.items()
        ]
        return [
            tuple(None if i is None else parsing.value_of(row[i], t) for i, t in fields)
            for row in self.rows
        ]


class Upload:
    def __init__(self, row, lines, blob):
        self.id = row.upload_id
        self.key = row.object_key
        self.at = row.uploaded_at
        self.size, self.blob = row.size_bytes, blob
        self.name, self.feed = posixpath.basename(self.key), get_feed(self.key)
        self.output_dir = get_output_dir(self.key)
        formats = (
            name for name in ("csv", "parquet") if self.key.lower().endswith(f".{name}")
        )
        self.format = next(formats, "json")
        self.all_lines = sorted(lines, key=lambda line: line.line_no)
        self.lines = [line for line in self.all_lines if line.text.strip(" ")]

    @cached_property
    def csv(self):
        return Csv(self.lines)

    @cached_property
    def json(self):
        """The JSON ``(layout, records)`` pair, or None if the upload is unreadable."""
        per_line = [parsing.parse_json(line.text) for line in self.lines]
        document = parsing.parse_json("\n".join(line.text for line in self.all_lines))
        for layout, records in [
            ("lines", per_line),
            ("document", [document]),
            ("array", document),
        ]:
            if isinstance(records, list) and all(
                isinstance(record, dict) for record in records
            ):
                return None if self.blob is not None else (layout, records)
        return None

    @cached_property
    def footer(self):
        if not (self.blob or b"").startswith(b"PAR1"):
            return None
        try:
            return pq.ParquetFile(pa.BufferReader(self.blob))
        except (pa.ArrowException, OSError, UnicodeDecodeError):
            return None

    @cached_property
    def parquet(self):
        try:
            return self.footer and self.footer.read()
        except (pa.ArrowException, OSError):
            return None

    @property
    def n_stated(self):
        """The record count, taken from the footer metadata for Parquet files."""
        if self.format == "parquet":
            return self.footer and self.footer.metadata.num_rows
        return self.n_records

    @property
    def n_records(self):
        if self.format == "csv":
            return len(self.csv.rows)
        if self.format == "json":
            return self.json and len(self.json[1])
        return None if self.parquet is None else self.parquet.num_rows


class Tables:
    def __init__(self, folder):
        self.folder = folder
        lines = group_by(self._lines("upload_lines"), lambda line: line.upload_id)
        blobs = {row.upload_id: row.content for row in self._rows("upload_blobs")}
        self.uploads = [
            Upload(row, lines[row.upload_id], blobs.get(row.upload_id))
            for row in sorted(
                self._rows("uploads"), key=lambda r: (r.uploaded_at, r.upload_id)
            )
        ]
        self.staff, self.runs = self._rows("staff_loaded"), self._rows("job_runs")
        self.deliveries = sorted(
            self._rows("upload_events"), key=lambda row: row.received_at
        )
        self.events = [
            rows[0] for rows in group_by(self.deliveries, lambda r: r.event_id).values()
        ]
        for event in self.events:
            event.key = parsing.decode_key(event.encoded_key)
        self.objects = group_by(
            (row for row in self._rows("output_objects") if "/" in row.object_key),
            lambda row: row.object_key.split("/")[0] + "/",
        )
        self.person_lines = [
            line
            for line in self._lines("person_lines")
            if line.file_path.split("/")[0] == "persons.json" and line.text.strip(" ")
        ]
        for line in self.person_lines:
            line.record = parsing.parse_json(line.text)
        self.persons = [
            line for line in self.person_lines if isinstance(line.record, dict)
        ]

    def select(self, file_format=None, feed=None, current=False):
        """Return matching uploads, oldest first, or the latest per key if ``current`` is set."""
        uploads = [u for u in self.uploads if file_format in (None, u.format)]
        uploads = [u for u in uploads if feed in (None, u.feed)]
        return get_latest_uploads(uploads, "key") if current else uploads

    def data_files(self, folder):
        return [
            row
            for row in self.objects.get(folder, [])
            if row.object_key.endswith(".parquet") and row.object_key.count("/") == 1
        ]

    def marker(self, folder):
        markers = (
            r
            for r in self.objects.get(folder, [])
            if r.object_key == f"{folder}_SUCCESS"
        )
        return next(markers, None)

    def csv_events(self):
        created = (event for event in self.events if event.event_name == "created")
        return [
            event for event in created if (event.key or "").lower().endswith(".csv")
        ]

    def _rows(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def _lines(self, name):
        lines = self._rows(name)
        for line in lines:
            line.text = parsing.strip_bom_and_cr(line.line_no, line.line_text)
        return lines
