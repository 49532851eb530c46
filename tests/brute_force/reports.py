"""Reference implementations of the reports. Each function yields the expected rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from tests.brute_force.jobs import TEN_MINUTES, feed_columns
from tests.brute_force.parsing import (
    MICROSECOND,
    Numeral,
    infer_type,
    split_line,
    get_text_at_path,
    type_family,
    value_of,
)
from tests.brute_force.tables import Csv, group_by, get_latest_uploads

FAILED = ("FAILED", "ERROR", "TIMEOUT")


def detect_formats(tables):
    return [(u.id, u.name, u.format) for u in tables.uploads]


def route_outputs(tables):
    for folder, uploads in group_by(tables.uploads, lambda u: u.output_dir).items():
        n_keys = len({u.key for u in uploads})
        for u in uploads:
            yield u.id, f"output/{folder}", n_keys, n_keys > 1, u is uploads[-1]


def count_input(tables):
    for key, uploads in group_by(
        tables.select(current=True), lambda u: (u.feed, u.format)
    ).items():
        counts = [u.n_stated for u in uploads]
        yield *key, len(counts), counts.count(None), sum(filter(None, counts))


def content_format_check(tables):
    for u in tables.uploads:
        if u.blob is not None:
            magic_bytes = {b"PAR1": "parquet", b"\x1f\x8b": "gzip", b"": "binary"}
            detected = next(
                fmt for prefix, fmt in magic_bytes.items() if u.blob.startswith(prefix)
            )
        elif u.lines:
            detected = (
                "json"
                if u.lines[0].text.lstrip(" \t").startswith(("{", "["))
                else "csv"
            )
        else:
            detected = "empty"
        yield u.id, u.format, detected, detected not in ("empty", u.format)


def duplicate_uploads(tables):
    def get_content(u):
        return (
            tuple(line.line_text for line in u.all_lines) if u.blob is None else u.blob
        )

    non_empty = (u for u in tables.uploads if get_content(u) != ())
    for original, *copies in group_by(non_empty, get_content).values():
        yield from (
            (u.id, u.key, original.id, u.output_dir == original.output_dir)
            for u in copies
        )


def schema_report(tables):
    for u in tables.select("csv"):
        yield from (
            (u.id, i, name, u.csv.types[i]) for i, name in enumerate(u.csv.names)
        )


def current_csv_by_feed(tables):
    return group_by(tables.select("csv", current=True), lambda u: u.feed).items()


def feed_schema_merge(tables):
    for feed, uploads in current_csv_by_feed(tables):
        n_records = sum(u.n_records for u in uploads)
        for name, columns in feed_columns(uploads).items():
            cells = [cell for column in columns for cell in column if cell is not None]
            yield feed, name, infer_type(cells), len(columns), len(cells), len(
                cells
            ) < n_records


def csv_header_check(tables):
    for feed, uploads in current_csv_by_feed(tables):
        with_header = (u for u in uploads if u.lines)
        groups = group_by(
            with_header, lambda u: tuple(name.lower() for name in u.csv.names)
        )
        ranked = sorted(
            groups, key=lambda s: (-len(groups[s]), min(u.id for u in groups[s]))
        )
        for signature in ranked:
            missing = set(ranked[0]) - set(signature)
            extra = set(signature) - set(ranked[0])
            status = "different" if missing or extra else "reordered"
            status = "same" if signature == ranked[0] else status
            for u in groups[signature]:
                yield u.id, feed, status, ",".join(sorted(missing)), ",".join(
                    sorted(extra)
                )


def csv_scan_separators(tables):
    separators = {",": "comma", ";": "semicolon", "\t": "tab", "|": "bar"}
    for u in tables.select("csv", current=True):
        if u.lines:
            sep = max(separators, key=u.lines[0].text.count)
            csv = Csv(u.lines, sep)
            n_ragged = sum(len(cells) != len(csv.header) for cells in csv.cells)
            yield u.id, separators[sep], csv.schema_text(), len(csv.rows), n_ragged


def preview_rows(tables):
    for u in tables.select("csv", current=True):
        for line, row in zip(u.csv.lines[:5], u.csv.rows):
            for i, cell in enumerate(row):
                yield u.id, line.line_no, i, u.csv.names[i], cell, u.name, "ingest"


def csv_misread_report(tables):
    for u in tables.select("csv"):
        if n_columns := len(u.csv.header):
            yield (
                u.id,
                n_columns,
                u.n_records,
                sum(len(cells) < n_columns for cells in u.csv.cells),
                sum(len(cells) > n_columns for cells in u.csv.cells),
                sum(
                    cell is not None
                    for cells in u.csv.cells
                    for cell in cells[n_columns:]
                ),
                sum(split_line(line.text)[1] for line in u.csv.lines),
                n_columns == 1
                and any(sep in (u.csv.header[0] or "") for sep in ";\t|"),
            )


def _iter_non_null_cells_by_column(tables):
    for u in tables.select("csv", current=True):
        for i, column in enumerate(u.csv.columns):
            yield u, i, [
                (line.line_no, c)
                for line, c in zip(u.csv.lines, column)
                if c is not None
            ]


def csv_inference_loss(tables):
    losses = dict.fromkeys(
        ["int", "bigint", "decimal", "double"], ("leading_zeros", r"^[+-]?0\d")
    )
    losses["timestamp"] = ("zone_offset", r"[+-](?!00:00)\d\d:\d\d$")
    for u, i, cells in _iter_non_null_cells_by_column(tables):
        if u.csv.types[i] in losses:
            loss, pattern = losses[u.csv.types[i]]
            if matches := [
                (line_no, cell) for line_no, cell in cells if re.search(pattern, cell)
            ]:
                yield u.id, i, u.csv.names[i], u.csv.types[i], loss, len(
                    matches
                ), *matches[0]


def csv_type_outliers(tables):
    for u, i, cells in _iter_non_null_cells_by_column(tables):
        for dtype in ("double", "timestamp", "boolean"):
            outliers = [
                (line_no, c) for line_no, c in cells if value_of(c, dtype) is None
            ]
            if 10 * len(outliers) <= len(cells):
                yield from (
                    (u.id, line_no, i, u.csv.names[i], dtype, c)
                    for line_no, c in outliers
                )


def _iter_overwrite_pairs(tables):
    for uploads in group_by(tables.select("csv"), lambda u: u.output_dir).values():
        yield from pairwise(uploads)


def schema_drift(tables):
    for old, new in _iter_overwrite_pairs(tables):
        for name in old.csv.by_lower_name | new.csv.by_lower_name:
            i = old.csv.by_lower_name.get(name)
            j = new.csv.by_lower_name.get(name)
            before = None if i is None else old.csv.types[i]
            after = None if j is None else new.csv.types[j]
            changes = {
                "added": not before,
                "removed": not after,
                "retyped": before != after,
            }
            change = next(
                (label for label, applies in changes.items() if applies), "moved"
            )
            if (i, before) != (j, after):
                yield new.id, name, new.output_dir, old.id, change, before, after


def overwrite_changes(tables):
    for old, new in _iter_overwrite_pairs(tables):
        before, after = (Counter(line.text for line in u.csv.lines) for u in (old, new))
        counts = (
            multiset.total()
            for multiset in (before & after, after - before, before - after)
        )
        yield new.id, new.output_dir, old.id, old.key == new.key, *counts


def json_scan_document(tables):
    fields = ("id", "name", "age", "city", "timestamp")
    for u in tables.select("json"):
        layout, records = u.json or ("unreadable", [{}])
        for record_no, record in enumerate(records, 1 if u.json else 0):
            yield u.id, record_no, layout, *(
                get_text_at_path(record, field) for field in fields
            )


def select_fields(tables):
    for u in tables.select("json", current=True):
        records = u.json[1] if u.json else []
        fields = [
            f
            for f in ("id", "name", "city", "tags", "terms")
            if any(f in r for r in records)
        ]
        for record_no, record in enumerate(records, 1):
            yield from (
                (u.id, record_no, f, i, get_text_at_path(record, f))
                for i, f in enumerate(fields)
            )


def json_scan_recursive(tables):
    for line in tables.person_lines:
        if isinstance(record := line.record, dict):
            values = (
                False,
                get_text_at_path(record, "id"),
                get_text_at_path(record, "name"),
                len(record),
                None,
            )
        else:
            values = True, None, None, None, line.line_text
        yield line.file_path, line.line_no, *values


def unify_records(tables):
    types_by_path = defaultdict(list)

    def collect_types(path, value):
        if isinstance(value, Numeral):
            types_by_path[path].append(
                "double" if value_of(value.text, "bigint") is None else "bigint"
            )
            return
        type_names = {str: "string", bool: "boolean", dict: "struct", list: "array"}
        types_by_path[path].append(type_names.get(type(value)))
        if isinstance(value, dict):
            for name, item in value.items():
                collect_types(f"{path}.{name}", item)
        elif isinstance(value, list):
            for item in value:
                collect_types(f"{path}[]", item)

    for line in tables.persons:
        for name, value in line.record.items():
            collect_types(name, value)
    for path, observed_types in types_by_path.items():
        distinct_types = sorted(set(observed_types) - {None})
        widened_type = "double" if distinct_types == ["bigint", "double"] else "string"
        n_nulls = observed_types.count(None)
        data_type = distinct_types[0] if len(distinct_types) == 1 else widened_type
        yield path, data_type, ",".join(distinct_types), len(
            observed_types
        ) - n_nulls, n_nulls


def parquet_scan(tables):
    for u in tables.select("parquet", current=True):
        for row in [] if u.parquet is None else u.parquet.to_pylist():
            typed = {(name, type(value)): value for name, value in row.items()}
            age = typed.get(("age", int), value_of(typed.get(("age", str)), "bigint"))
            timestamp = (
                row["timestamp"] if isinstance(row.get("timestamp"), datetime) else None
            )
            if timestamp and timestamp.tzinfo:
                timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
            n_tags = len(row["tags"]) if ("tags", list) in typed else None
            name, city = typed.get(("name", str)), typed.get(("city", str))
            yield u.id, u.name, typed.get(
                ("id", int)
            ), name, age, city, timestamp, n_tags


def parquet_schema_conflicts(tables):
    by_column = defaultdict(lambda: defaultdict(list))
    for u in tables.select("parquet", current=True):
        for field in [] if u.footer is None else u.footer.schema_arrow:
            by_column[u.feed, field.name][type_family(field.type)].append(u)
    for column, by_type in by_column.items():
        for family, uploads in by_type.items():
            n_rows = sum(u.n_stated for u in uploads)
            first_id = min(u.id for u in uploads)
            yield *column, family, len(uploads), n_rows, first_id, len(by_type) > 1


def audit_outputs(tables):
    for u in tables.select(current=True):
        mtimes = [row.modified_at for row in tables.objects.get(u.output_dir, [])]
        latest = max(mtimes, default=None)
        yield u.key, u.output_dir, len(mtimes), bool(mtimes), latest, bool(
            mtimes
        ) and u.at > latest


def output_folder_health(tables):
    for folder, rows in tables.objects.items():
        sizes = [row.size_bytes for row in tables.data_files(folder)]
        n_temp_files = sum(
            row.object_key.startswith(f"{folder}_temporary/") for row in rows
        )
        has_marker = tables.marker(folder) is not None
        unfinished = n_temp_files or (folder.endswith("_processed/") and not has_marker)
        problems = {
            "no_data": not sizes,
            "damaged": 0 in sizes,
            "unfinished": unfinished,
        }
        status = next((label for label, applies in problems.items() if applies), "ok")
        fragmented = len(sizes) > 10 and sum(sizes) / len(sizes) < 16_777_216
        yield folder, len(sizes), sum(
            sizes
        ), n_temp_files, has_marker, status, fragmented


def storage_savings(tables):
    converted = [
        u
        for u in get_latest_uploads(tables.uploads, "output_dir")
        if (u.size or 0) > 0
        and any(f.modified_at >= u.at for f in tables.data_files(u.output_dir))
    ]
    for key, uploads in group_by(converted, lambda u: (u.feed, u.format)).items():
        input_bytes = sum(u.size for u in uploads)
        output_bytes = sum(
            f.size_bytes for u in uploads for f in tables.data_files(u.output_dir)
        )
        yield *key, len(uploads), input_bytes, output_bytes, output_bytes / input_bytes


def load_lineage(tables):
    for name, rows in group_by(tables.staff, lambda row: row.source_file).items():
        loads, previous = (
            group_by(rows, lambda row: (row.processed_at, row.processing_job)),
            None,
        )
        for load_no, load in enumerate(sorted(loads), 1):
            multiset = Counter(
                (row.name, row.age, row.city, row.department) for row in loads[load]
            )
            yield name, *load, load_no, multiset.total(), multiset == previous
            previous = multiset


def end_to_end_check(tables):
    ended = (
        run
        for run in tables.runs
        if run.ended_at and run.state in ("SUCCEEDED", *FAILED)
    )
    by_path = group_by(ended, lambda run: run.input_path)
    for u in tables.select(current=True):
        candidates = [
            (run.ended_at, run.run_id, run.state)
            for run in by_path[u.key]
            if run.started_at >= u.at and run.ended_at <= u.at + TEN_MINUTES
        ]
        _, run_id, state = min(candidates, default=(None, None, None))
        if state == "SUCCEEDED":
            status = "passed" if u.output_dir in tables.objects else "no_output"
        else:
            status = "job_failed" if state else "not_completed"
        yield u.id, u.key, run_id, state, status


def trigger_gaps(tables):
    deliveries = Counter(
        row.upload_id for row in tables.deliveries if row.event_name == "created"
    )
    by_key = group_by(tables.uploads, lambda u: u.key)
    run_counts = Counter()
    for run in tables.runs:
        if run.previous_run_id is None:
            run_counts.update(
                [u.id for u in by_key[run.input_path] if u.at <= run.started_at][-1:]
            )
    for u in tables.select("csv"):
        if run_counts[u.id] != 1:
            no_run_reason = "no_run" if deliveries[u.id] else "no_notification"
            problem = "repeated_run" if run_counts[u.id] else no_run_reason
            yield u.id, u.key, deliveries[u.id], run_counts[u.id], problem


def job_run_metrics(tables):
    for key, runs in group_by(
        tables.runs, lambda r: (r.job_name, r.started_at.date())
    ).items():
        ended = (run for run in runs if run.ended_at and run.ended_at >= run.started_at)
        durations = [(run.ended_at - run.started_at).total_seconds() for run in ended]
        messages = [run.error_message for run in runs if run.state in FAILED]
        error_counts = Counter(
            text.split(":")[0] for text in messages if text is not None
        )
        yield (
            *key,
            len(runs),
            sum(run.state == "SUCCEEDED" for run in runs),
            len(messages),
            sum(durations) / len(durations) if durations else None,
            max(durations, default=None),
            max(sorted(error_counts), key=error_counts.get, default=None),
        )


def run_concurrency(tables):
    for job, runs in group_by(tables.runs, lambda run: run.job_name).items():
        intervals = [
            (r.started_at, r.ended_at or r.started_at + timedelta(hours=1))
            for r in runs
        ]
        events = sorted(
            event for a, b in intervals if b > a for event in ((a, 1), (b, -1))
        )
        micros, concurrency = Counter(), 0
        for (time, delta), (next_time, _) in pairwise(events):
            concurrency += delta
            micros[concurrency] += (next_time - time) // MICROSECOND
        for concurrency, total in micros.items():
            if concurrency > 0 and total > 0:
                yield job, concurrency, total, concurrency >= (
                    1 if job == "persons" else 3
                )


def retry_chains(tables):
    by_id = {run.run_id: run for run in tables.runs}

    def find_root_run_id(run):
        while (
            parent := by_id.get(run.previous_run_id)
        ) and parent.started_at < run.started_at:
            run = parent
        return run.run_id

    for run_id, runs in group_by(tables.runs, find_root_run_id).items():
        if by_id[run_id].state in FAILED:
            last = max(runs, key=lambda run: (run.started_at, run.run_id))
            recovered = any(run.state == "SUCCEEDED" for run in runs)
            yield run_id, by_id[run_id].input_path, len(
                runs
            ), last.run_id, last.state, recovered
