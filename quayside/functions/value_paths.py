"""Vectorized flattening of rows with any schema into ``path:type=value`` strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.functions.arrow_columns import as_text, input_name, type_family


def format_value_paths(
    columns: Iterable[tuple[str, pa.Array]], n_rows: int
) -> pa.Array:
    """Format each row's non-null values as ``a.b:array=1|a.b[0]:bigint=7``, in sorted order.

    Arrays get an entry with their length. Structs only get entries for their fields.
    """
    row_ids = pa.array(np.arange(n_rows))
    entry_tables = [pa.table({"row": row_ids[:0], "text": pa.array([], pa.string())})]
    for name, values in columns:
        entry_tables += _entries(values, row_ids, pa.repeat(name, n_rows))
    entries = pa.concat_tables(entry_tables).sort_by(
        [("row", "ascending"), ("text", "ascending")]
    )
    offsets = np.searchsorted(entries["row"], np.arange(n_rows + 1)).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, entries["text"].combine_chunks()), "|"
    )


def _entries(
    values: pa.Array, row_ids: pa.Array, paths: pa.Array
) -> Iterator[pa.Table]:
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    not_null = values.is_valid()
    family = type_family(values.type)
    values, row_ids, paths = (
        column.filter(not_null) for column in (values, row_ids, paths)
    )
    if not len(values):
        return
    if family == "struct":
        for field, child in zip(values.type, values.flatten()):
            yield from _entries(
                child, row_ids, _concat_strings(paths, f".{input_name(field)}")
            )
        return
    if family == "array":
        lengths = pc.list_value_length(values)
        parent_idx = np.repeat(np.arange(len(values)), lengths)
        element_idx = as_text(
            pa.array(
                np.arange(len(parent_idx)) - np.searchsorted(parent_idx, parent_idx)
            )
        )
        element_paths = _concat_strings(paths.take(parent_idx), "[", element_idx, "]")
        yield from _entries(values.flatten(), row_ids.take(parent_idx), element_paths)
        values = lengths
    text = _concat_strings(
        paths, f":{family}=", "" if family == "other" else as_text(values)
    )
    yield pa.table({"row": row_ids, "text": text})


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
