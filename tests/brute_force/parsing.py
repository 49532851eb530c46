"""Pure-Python reference parsers for CSV, JSON and object keys."""

import json
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from urllib.parse import unquote_plus

TYPES = ["int", "bigint", "decimal", "double", "date", "timestamp", "boolean", "string"]
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def strip_bom_and_cr(line_no, line_text):
    return (
        line_text.removeprefix("\N{BOM}") if line_no == 1 else line_text
    ).removesuffix("\r")


def split_line(line, separator=","):
    """Return the cells of a CSV line and whether it has an unterminated quote."""
    cells, pos = [], 0
    while True:
        start, text = pos, None
        if line[pos : pos + 1] == '"':
            pos, text = pos + 1, ""
            while pos < len(line) and line[pos] != '"':
                if line[pos : pos + 2] in ('\\"', "\\\\"):
                    pos += 1
                text, pos = text + line[pos], pos + 1
            if pos == len(line):
                return [*cells, text or None], True
            pos += 1
        end = (line + separator).index(separator, pos)
        cells.append(
            (text if text is not None and end == pos else line[start:end]) or None
        )
        if end == len(line):
            return cells, False
        pos = end + 1


def split_rfc_record(text):
    """Return the cells of an RFC 4180 record, or None if its quoting is malformed."""
    cells, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            cells[-1], state = cells[-1] + char, "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            cells[-1], state = cells[-1] + char, "plain"
    return None if state == "quoted" else [cell or None for cell in cells]


def normalize_header_names(header):
    lowered = [(cell or "").lower() for cell in header]
    return [
        (
            f"_c{i}"
            if cell is None
            else f"{cell}{i}" if lowered.count(cell.lower()) > 1 else cell
        )
        for i, cell in enumerate(header)
    ]


def value_of(cell, data_type):
    """Cast a cell to ``data_type``, returning None if the cast fails."""
    if cell is None or data_type == "string":
        return cell
    if data_type == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    if data_type == "double":
        match = re.fullmatch(
            r"[+-]?(\d+|\d+\.\d*|\.\d+)([eE][+-]?\d+)?", cell, re.ASCII
        )
        return float(cell) if match else None
    if data_type in ("date", "timestamp"):
        time_re = r"([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?" * (
            data_type != "date"
        )
        if not re.fullmatch(rf"\d{{4}}-\d\d-\d\d{time_re}", cell, re.ASCII):
            return None
        try:
            timestamp = datetime.fromisoformat(cell)
        except ValueError:
            return None
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        return timestamp.date() if data_type == "date" else timestamp
    ranges = {
        "int": range(-(2**31), 2**31),
        "bigint": range(-(2**63), 2**63),
        "decimal": range(1 - 10**38, 10**38),
    }
    is_valid = (
        re.fullmatch(r"[+-]?\d+", cell, re.ASCII) and int(cell) in ranges[data_type]
    )
    return int(cell) if is_valid else None


def infer_type(cells):
    non_null = [cell for cell in cells if cell is not None]
    if not non_null:
        return "string"
    return next(
        t for t in TYPES if all(value_of(cell, t) is not None for cell in non_null)
    )


def format_value(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return f"{value:.6f}"
    if isinstance(value, datetime):
        return str((value - EPOCH) // MICROSECOND)
    return (
        value.isoformat()
        if isinstance(value, date)
        else "" if value is None else str(value)
    )


def type_family(arrow_type):
    families = {
        "u?int64": "bigint",
        "u?int": "int",
        "float|double": "double",
        "decimal": "decimal",
        "(large_|dictionary<values=)?string": "string",
        "bool": "boolean",
        "date": "date",
        "timestamp": "timestamp",
        "(large_)?list": "array",
        "struct": "struct",
        "": "other",
    }
    return next(
        family for regex, family in families.items() if re.match(regex, str(arrow_type))
    )


@dataclass(frozen=True)
class Numeral:
    text: str


def parse_json(text):
    """Parse text as a single strict JSON value, returning None if it is invalid."""
    try:
        return json.loads(
            text, parse_int=Numeral, parse_float=Numeral, parse_constant=int
        )
    except ValueError:
        return None


def as_json(value):
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{as_json(key)}:{as_json(item)}" for key, item in value.items()
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(as_json, value))
    return (
        value.text
        if isinstance(value, Numeral)
        else json.dumps(value, ensure_ascii=False)
    )


def get_text_at_path(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if value is None or isinstance(value, str) else as_json(value)


def decode_key(encoded):
    if encoded is None or re.search("%(?![0-9a-fA-F]{2})", encoded):
        return encoded
    try:
        return unquote_plus(encoded, errors="strict")
    except UnicodeDecodeError:
        return encoded
