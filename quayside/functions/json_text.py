"""Exact decoding of JSON records, for cases that Spark's JSON functions cannot handle.

Those functions reformat numbers, reorder or reject duplicate keys, and cannot traverse arbitrarily
nested values.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import reduce
from itertools import chain

# A path is a tuple of field names, where ARRAY_ELEMENT matches every element of an array.
Path = tuple[str | None, ...]
ARRAY_ELEMENT = None

_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


class RawInteger(str):
    """The source text of a number with no decimal point or exponent."""

    __slots__ = ()


class RawFloat(str):
    """The source text of a number with a decimal point or exponent."""

    __slots__ = ()


# Maps each decoded Python type to its kind (Spark type name). Null has no kind.
_KINDS = {
    RawInteger: "bigint",
    RawFloat: "double",
    bool: "boolean",
    str: "string",
    dict: "struct",
    list: "array",
    type(None): None,
}


def make_record_decoder() -> Callable[[str], dict | None]:
    """Build a decoder that parses a single JSON object and returns None for any other text."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        parse_int=RawInteger, parse_float=RawFloat, parse_constant=reject_constant
    )

    def decode(text: str) -> dict | None:
        try:
            value = decoder.decode(text)
            if "\\u" in text and _SURROGATE_ESCAPE.search(text):
                # Unpaired surrogates are invalid in UTF-8, so replace them with "?" as Spark does.
                value = decoder.decode(
                    _to_compact_json(value).encode(errors="replace").decode()
                )
        except (ValueError, RecursionError):
            return None
        return value if isinstance(value, dict) else None

    return decode


def make_record_rewriter(
    string_paths: Iterable[Path],
) -> Callable[[str | None], str | None]:
    """Build a function that normalizes a JSON object so that all parsers read it consistently.

    Duplicate keys keep their last value, and values at ``string_paths`` are converted to strings.
    The function returns None if its input is not a JSON object.
    """
    decode = make_record_decoder()
    paths = sorted(string_paths, key=len)

    def rewrite(text: str | None) -> str | None:
        record = None if text is None else decode(text)
        return (
            None
            if record is None
            else _to_compact_json(reduce(spelled_out, paths, record))
        )

    return rewrite


def _to_compact_json(value) -> str:
    """Serialize a decoded value to JSON without optional whitespace or unnecessary escapes."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_to_compact_json(k)}:{_to_compact_json(v)}"
                    for k, v in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_to_compact_json(item) for item in value]) + "]"
    if isinstance(value, (RawInteger, RawFloat)):
        return value
    return json.dumps(value, ensure_ascii=False)


def spelled_out(value, path: Path = ()):
    """Return ``value`` with the values at ``path`` converted to strings, preserving nulls."""
    if not path:
        return (
            value
            if value is None
            else str(value if isinstance(value, str) else _to_compact_json(value))
        )
    key, subpath = path[0], path[1:]
    if key is ARRAY_ELEMENT and isinstance(value, list):
        return [spelled_out(item, subpath) for item in value]
    if isinstance(value, dict) and key in value:
        return {**value, key: spelled_out(value[key], subpath)}
    return value


def count_kinds(
    records: list[dict],
    fields: Collection[str] | None = None,
    opaque_paths: Collection[Path] = (),
) -> Iterator[tuple[Path, str | None, int]]:
    """Yield ``(path, kind, count)`` for decoded records, processing each path's values as a batch.

    Integers that overflow 64 bits count as ``decimal`` up to 38 digits and ``double`` beyond that.
    """
    columns = _group_values_by_field(records).items()
    stack = [
        ((name,), values)
        for name, values in columns
        if fields is None or name in fields
    ]
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))

        def filter_by_type(target_type: type) -> list:
            return (
                values
                if len(type_counts) == 1
                else [v for v in values if type(v) is target_type]
            )

        for value_type, count in type_counts.items():
            if (
                value_type is RawInteger
                and max(map(len, filter_by_type(RawInteger))) > 18
            ):
                yield from (
                    (path, _integer_kind(text), 1)
                    for text in filter_by_type(RawInteger)
                )
            else:
                yield path, _KINDS[value_type], count
        if dict in type_counts and path not in opaque_paths:
            stack += [
                ((*path, name), children)
                for name, children in _group_values_by_field(
                    filter_by_type(dict)
                ).items()
            ]
        if list in type_counts and path not in opaque_paths:
            stack.append(
                (
                    (*path, ARRAY_ELEMENT),
                    list(chain.from_iterable(filter_by_type(list))),
                )
            )


def _group_values_by_field(objects: list[dict]) -> dict[str, list]:
    columns = defaultdict(list)
    for name, value in chain.from_iterable(map(dict.items, objects)):
        columns[name].append(value)
    return columns


def _integer_kind(text: str) -> str:
    if len(text.lstrip("-")) > 38:
        return "double"
    return "bigint" if -(2**63) <= int(text) < 2**63 else "decimal"
