"""Reference implementations of the batch and streaming jobs. Each produces the expected rows."""

import gzip
import zlib
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force.parsing import (
    Numeral,
    strip_bom_and_cr,
    infer_type,
    format_value,
    split_rfc_record,
    get_text_at_path,
    type_family,
    value_of,
)
from tests.brute_force.tables import (
    LINEAGE_COLUMNS,
    PINNED_TIMESTAMP,
    Csv,
    get_feed,
    group_by,
    get_latest_uploads,
    get_output_dir,
)

STAFF_SCHEMA = {
    "name": "string",
    "age": "int",
    "city": "string",
    "department": "string",
}
TEN_MINUTES = timedelta(minutes=10)


def csv_to_parquet(tables):
    for u in get_latest_uploads(tables.select("csv"), "output_dir"):
        for row in u.csv.rows:
            text = "|".join(
                format_value(value_of(row[i], u.csv.types[i])) for i in u.csv.kept
            )
            yield u.output_dir, u.csv.schema_text(
                True
            ), text, PINNED_TIMESTAMP, u.name, "ingest"


def ingest_mixed_formats(tables):
    latest_uploads = get_latest_uploads(
        [u for u in tables.uploads if u.n_records is not None], "output_dir"
    )
    for u in tables.uploads:
        status = (
            "written"
            if u in latest_uploads
            else "failed" if u.n_records is None else "superseded"
        )
        rows_written = u.n_records if u in latest_uploads else 0
        yield u.id, u.name, u.format, u.output_dir, status, u.n_records, rows_written


def _infer_json_type(values, numeric_types):
    """Infer the common type of JSON values, trying ``numeric_types`` in order for numbers."""
    python_types = {type(value) for value in values if value is not None}
    if python_types == {Numeral}:
        texts = [value.text for value in values if value is not None]
        return next(
            t
            for t in numeric_types
            if all(value_of(text, t) is not None for text in texts)
        )
    type_names = {dict: "struct", list: "array", bool: "boolean"}
    return (
        type_names.get(python_types.pop(), "string")
        if len(python_types) == 1
        else "string"
    )


def _infer_json_path_types(values, numeric_types, string_paths=(), path=()):
    """Recursively infer the type at each JSON path. A None path segment denotes array elements."""
    data_type = _infer_json_type(
        values, ["string"] if path in string_paths else numeric_types
    )
    types, values = {path: data_type}, [value for value in values if value is not None]
    if data_type == "array":
        types |= _infer_json_path_types(
            [v for items in values for v in items],
            numeric_types,
            string_paths,
            (*path, None),
        )
    for name in (
        {name for value in values for name in value} if data_type == "struct" else ()
    ):
        types |= _infer_json_path_types(
            [v.get(name) for v in values], numeric_types, string_paths, (*path, name)
        )
    return types


def json_job_schema(tables):
    selected_fields = ("id", "name", "bio", "terms")
    records = [
        {n: v for n, v in p.record.items() if n in selected_fields}
        for p in tables.persons
    ]
    string_paths = [
        ("id",),
        ("name",),
        ("bio", "birthday"),
        ("bio", "gender"),
        ("terms", None, "start"),
    ]
    yield "processed_at", "timestamp"
    types = _infer_json_path_types(records, ["bigint", "double"], string_paths)
    for path, data_type in types.items():
        if data_type == "struct" and not any(other[:-1] == path for other in types):
            data_type = "string"
        if path:
            yield "".join(
                "[]" if segment is None else f".{segment}" for segment in path
            )[1:], data_type


def _parquet_types(fields, path=()):
    types = {}
    for name, arrow_type in fields:
        types[(*path, name)] = family = type_family(arrow_type)
        if family == "array":
            types |= _parquet_types([(None, arrow_type.value_type)], (*path, name))
        elif family == "struct":
            types |= _parquet_types(
                [(f.name, f.type) for f in arrow_type], (*path, name)
            )
    return types


def _format_values(value, types, path=(), display_path=""):
    data_type = types.get(path, "struct")
    if value is None:
        return
    if data_type == "struct":
        for name, item in value.items():
            yield from _format_values(
                item, types, (*path, name), f"{display_path}.{name}" if path else name
            )
        return
    if data_type == "array":
        for i, item in enumerate(value):
            yield from _format_values(
                item, types, (*path, None), f"{display_path}[{i}]"
            )
        value = len(value)
    elif data_type == "string" or isinstance(value, Numeral):
        value = value_of(get_text_at_path(value), data_type)
    elif data_type == "timestamp" and value.tzinfo:
        value = value.replace(tzinfo=None) - value.utcoffset()
    yield f"{display_path}:{data_type}={'' if data_type == 'other' else format_value(value)}"


def mixed_formats_rows(tables):
    for u in get_latest_uploads(
        [u for u in tables.uploads if u.n_records is not None], "output_dir"
    ):
        if u.format == "json":
            records = u.json[1]
            types = _infer_json_path_types(u.json[1], ["bigint", "decimal", "double"])
        elif u.format == "parquet":
            records = u.parquet.to_pylist()
            types = _parquet_types([(f.name, f.type) for f in u.parquet.schema])
        else:
            continue
        for record in records:
            data_fields = {
                name: value
                for name, value in record.items()
                if name.lower() not in LINEAGE_COLUMNS
            }
            yield u.output_dir, "|".join(
                sorted(_format_values(data_fields, types))
            ), PINNED_TIMESTAMP, u.name, "ingest"


def csv_gzip_to_parquet(tables):
    csv_by_upload = {}
    for u in tables.uploads:
        if not u.key.lower().endswith(".csv.gz"):
            continue
        try:
            lines = gzip.decompress(u.blob or b"missing").decode().split("\n")
        except (OSError, EOFError, zlib.error):
            yield u.id, u.output_dir, "failed", None, None
            continue
        texts = (
            strip_bom_and_cr(line_no, line) for line_no, line in enumerate(lines, 1)
        )
        csv_by_upload[u] = Csv(
            [SimpleNamespace(text=text) for text in texts if text.strip(" ")]
        )
    for u, csv in csv_by_upload.items():
        status = (
            "written"
            if u in get_latest_uploads(csv_by_upload, "output_dir")
            else "superseded"
        )
        yield u.id, u.output_dir, status, csv.schema_text(), len(csv.rows)


def csv_multiline_to_parquet(tables):
    types = ["bigint", "timestamp", "string", "string"]
    for u in tables.select("csv", "tickets", current=True):
        records, lines = [], []
        for line in u.all_lines:
            if lines or line.text.strip(" "):
                lines.append(line)
                text = "\n".join(part.text for part in lines)
                if text.count('"') % 2 == 0:
                    records.append((lines[0].line_no, split_rfc_record(text)))
                    lines = []
        for line_no, cells in records[1:]:
            if cells is not None:
                yield u.id, line_no, *map(value_of, cells + [None] * 4, types), u.name


def backfill_outputs(tables):
    for u in get_latest_uploads(tables.select("csv"), "output_dir"):
        marker = tables.marker(u.output_dir)
        if not tables.data_files(u.output_dir):
            yield u.output_dir, u.id, u.name, "missing", u.n_records
        elif not marker or marker.modified_at < u.at:
            yield u.output_dir, u.id, u.name, (
                "stale" if marker else "unfinished"
            ), u.n_records


def _staff_rows(uploads):
    return [
        (*row, PINNED_TIMESTAMP, u.name, "ingest")
        for u in uploads
        for row in u.csv.declared(**STAFF_SCHEMA)
    ]


def feed_to_parquet(tables):
    return _staff_rows(tables.select("csv", "staff", current=True))


def feed_quarantine(tables):
    for u in tables.select("csv", "staff", current=True):
        for line, cells in zip(u.csv.lines, u.csv.cells):
            if any(u.csv.position(name) is None for name in STAFF_SCHEMA):
                reason = "header"
            elif len(cells) != len(u.csv.header):
                reason = "short" if len(cells) < len(u.csv.header) else "long"
            elif (age := cells[u.csv.position("age")]) and value_of(age, "int") is None:
                reason = "age"
            else:
                continue
            yield u.id, line.line_no, u.name, reason, line.line_text


def feed_merge_by_source_file(tables):
    incoming_uploads = get_latest_uploads(tables.select("csv", "staff"), "name")
    incoming_files = {u.name for u in incoming_uploads}
    unchanged_rows = [
        tuple(vars(row).values())
        for row in tables.staff
        if row.source_file not in incoming_files
    ]
    return unchanged_rows + _staff_rows(incoming_uploads)


def feed_columns(uploads):
    """Map each lowercase column name to its values, with one list per upload that has the column."""
    columns = {}
    for u in uploads:
        for name, i in u.csv.by_lower_name.items():
            columns.setdefault(name, []).append(u.csv.columns[i])
    return columns


def feed_union_to_parquet(tables):
    for feed, uploads in group_by(
        tables.select("csv", current=True), lambda u: u.feed
    ).items():
        types = {
            name: infer_type(sum(value_lists, []))
            for name, value_lists in feed_columns(uploads).items()
        }
        for u in uploads:
            for row in u.csv.rows:
                pairs = (
                    f"{name}={format_value(value_of(row[i], types[name]))}"
                    for name, i in sorted(u.csv.by_lower_name.items())
                    if row[i] is not None and name not in LINEAGE_COLUMNS
                )
                yield feed, u.name, "|".join(pairs)


def _terms(line):
    terms = line.record.get("terms")
    return terms if isinstance(terms, list) else None


def _summarize_person(line):
    record, terms = line.record, _terms(line)
    texts = (
        get_text_at_path(record, "id"),
        get_text_at_path(record, "name"),
        get_text_at_path(record, "bio", "birthday"),
    )
    return *texts, None if terms is None else len(terms)


def json_to_parquet(tables):
    for line in tables.persons:
        *texts, n_terms = _summarize_person(line)
        start = get_text_at_path(_terms(line)[-1], "start") if n_terms else None
        yield *texts, get_text_at_path(
            line.record, "bio", "gender"
        ), n_terms, start, PINNED_TIMESTAMP


def flatten_terms(tables):
    fields = ("kind", "start", "end", "province", "district", "party")
    for line in tables.persons:
        for term_no, term in list(enumerate(_terms(line) or [], 1)) or [(0, None)]:
            values = (get_text_at_path(term, field) for field in fields)
            yield line.file_path, line.line_no, term_no, *_summarize_person(line)[
                :2
            ], *values


def persons_upsert(tables):
    rows = [
        (*_summarize_person(p), p.delivered_at, p.file_path, p.line_no)
        for p in tables.persons
    ]
    rows_by_id = group_by(
        (row for row in rows if row[0] is not None), lambda row: row[0]
    )
    return [max(versions, key=lambda row: row[-3:]) for versions in rows_by_id.values()]


def parquet_append(tables):
    for row in tables.staff:
        yield tuple({**vars(row), "department": row.department or None}.values())


def parquet_overwrite(tables):
    for rows in group_by(tables.staff, lambda row: row.source_file).values():
        max_processed_at = max(row.processed_at for row in rows)
        yield from (
            tuple(vars(row).values())
            for row in rows
            if row.processed_at == max_processed_at
        )


def compact_dataset(tables):
    for month, rows in group_by(
        tables.staff, lambda row: f"{row.processed_at:%Y-%m}"
    ).items():
        yield month, len(rows), len({row.source_file for row in rows}), 1


def cleanup_outputs(tables):
    change_events = (e for e in tables.events if e.event_name in ("created", "removed"))
    events_by_key = group_by(
        (e for e in change_events if e.key is not None), lambda e: e.key
    )
    latest_events = [
        max(events, key=lambda e: (e.event_time, e.event_id))
        for events in events_by_key.values()
    ]
    active_dirs = {u.output_dir for u in tables.uploads}
    for output_dir, events in group_by(
        latest_events, lambda e: get_output_dir(e.key)
    ).items():
        if output_dir not in active_dirs and all(
            e.event_name == "removed" for e in events
        ):
            for row in tables.objects.get(output_dir, []):
                yield row.object_key, output_dir, row.size_bytes, max(
                    e.event_time for e in events
                )


def _raw_records(tables, get_lineage_value):
    for u in tables.select("csv", current=True):
        yield from (
            (u.key, line.line_no, line.text, get_lineage_value(u))
            for line in u.csv.lines
        )


def stamp_processed_at(tables):
    return _raw_records(tables, lambda u: PINNED_TIMESTAMP)


def stamp_source_file(tables):
    return _raw_records(tables, lambda u: u.name)


def stamp_processing_job(tables):
    return _raw_records(tables, lambda u: "ingest")


def count_output(tables):
    n_records = sum(u.n_records for u in tables.select("csv", current=True))
    yield n_records, n_records


def ingest_on_arrival(tables):
    created_upload_ids = {
        row.upload_id for row in tables.deliveries if row.event_name == "created"
    }
    for u in get_latest_uploads(
        [u for u in tables.select("csv") if u.id in created_upload_ids], "output_dir"
    ):
        yield u.output_dir, u.id, u.name, u.csv.schema_text(True), u.n_records


def trigger_runs_stream(tables):
    for event in tables.csv_events():
        yield event.event_id, "ingest", event.key, get_output_dir(
            event.key
        ), event.received_at


def arrival_counts_stream(tables):
    def get_feed_and_hour(event):
        return get_feed(event.key), event.event_time.replace(
            minute=0, second=0, microsecond=0
        )

    created_events = (
        e for e in tables.events if e.event_name == "created" and e.key is not None
    )
    for (feed, hour), events in group_by(created_events, get_feed_and_hour).items():
        n_late = sum(e.received_at - e.event_time > TEN_MINUTES for e in events)
        yield feed, hour, len(events), sum(e.size_bytes or 0 for e in events), n_late


def feed_append_stream(tables):
    for u in tables.select("csv", "meters"):
        rows = u.csv.declared(
            meter_id="bigint",
            read_at="timestamp",
            kwh="double",
            valid="boolean",
            postcode="string",
        )
        yield from (
            (u.id, line.line_no, *row, u.name) for line, row in zip(u.csv.lines, rows)
        )


def persons_append_stream(tables):
    return [
        (line.file_path, line.line_no, *_summarize_person(line))
        for line in tables.persons
    ]


def events_with_successful_runs(tables):
    """Yield each CSV event with its file's finished, successful runs that started at or after it."""
    successful_runs = (
        run for run in tables.runs if run.state == "SUCCEEDED" and run.ended_at
    )
    runs_by_path = group_by(successful_runs, lambda run: run.input_path)
    for event in tables.csv_events():
        yield event, [
            run for run in runs_by_path[event.key] if run.started_at >= event.event_time
        ]


def unprocessed_alerts_stream(tables):
    for event, runs in events_with_successful_runs(tables):
        deadline = event.event_time + TEN_MINUTES
        if not any(run.ended_at <= deadline for run in runs):
            yield event.event_id, event.key, event.event_time, deadline
