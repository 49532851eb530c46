"""Schema inference and evolution for JSON records.

An *inferred* type reflects only the observed data: a path with no values is void, and a path with
only empty objects is an empty struct. This allows later records to refine those types.
:func:`to_storage_type` converts an inferred type to one that Parquet supports.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.functions.json_text import (
    ARRAY_ELEMENT,
    Path,
    count_kinds,
    make_record_decoder,
)
from quayside.operators.fields import INPUT_NAME, disambiguate_names

_RECORDS_PER_BATCH = 256


def count_paths(
    records: DataFrame,
    keys: Sequence[str] = (),
    fields: Collection[str] | None = None,
    opaque: Collection[Path] = (),
) -> DataFrame:
    """Count the values in the JSON objects of column ``text`` by ``keys``, ``path`` and ``kind``.

    ``n`` holds partial counts per batch, which the caller must sum. ``fields`` restricts counting
    to the given top-level fields, and values nested under ``opaque`` paths are skipped.
    """
    schema = StructType([records.schema[key] for key in keys])
    schema.add("path", ArrayType(StringType())).add("kind", "string").add("n", "long")
    arrow_schema = to_arrow_schema(schema)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = make_record_decoder()
        for batch in batches:
            texts_by_key, counts = defaultdict(list), defaultdict(int)
            for *key, text in zip(
                *(column.to_numpy(False) for column in batch.columns)
            ):
                texts_by_key[tuple(key)].append(text)
            for key, texts in texts_by_key.items():
                for start in range(0, len(texts), _RECORDS_PER_BATCH):
                    objects = list(
                        filter(
                            None, map(decode, texts[start : start + _RECORDS_PER_BATCH])
                        )
                    )
                    for path, kind, n in count_kinds(objects, fields, opaque):
                        counts[(*key, path, kind)] += n
            rows = [dict(zip(schema.names, (*group, n))) for group, n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return records.select(*keys, "text").mapInArrow(count_per_batch, schema)


def find_paths(
    records: DataFrame,
    keys: Sequence[str] = (),
    fields: Collection[str] | None = None,
    opaque: Collection[Path] = (),
) -> DataFrame:
    """Return one row per distinct ``keys`` and ``path``, with the ``kinds`` of its values."""
    counts = count_paths(records, keys, fields, opaque)
    return counts.groupBy(*keys, "path").agg(expr("collect_set(kind) AS kinds"))


def schema_from_paths(
    paths: Iterable[Mapping],
    as_text: Collection[Path] = (),
    as_variant: Collection[Path] = (),
    overflow_type: DataType = DoubleType(),
) -> StructType:
    """Build an inferred schema from the rows of :func:`find_paths`, with fields sorted by name.

    Integers that overflow 64 bits use ``overflow_type``, other mixed numbers become double, and
    all other type conflicts fall back to string. Numbers and booleans at ``as_text`` paths are
    typed as strings to preserve their formatting. A path's values affect only its own type and
    those of its ancestors and descendants.
    """
    kinds_by_path, children = {}, defaultdict(list)
    for row in paths:
        path = tuple(row["path"])
        kinds_by_path[path] = set(row["kinds"])
        children[path[:-1]].append(path[-1])
    scalar_types = [
        ({"boolean"}, BooleanType()),
        ({"bigint"}, LongType()),
        ({"bigint", "decimal"}, overflow_type),
        ({"bigint", "decimal", "double"}, DoubleType()),
    ]

    def infer_type(path: Path) -> DataType:
        kinds = kinds_by_path.get(path)
        if path in as_variant:
            return VariantType()
        if not path or kinds == {"struct"}:
            return StructType(
                [
                    StructField(name, infer_type((*path, name)))
                    for name in sorted(children[path])
                ]
            )
        if kinds == {"array"}:
            return ArrayType(infer_type((*path, ARRAY_ELEMENT)))
        if not kinds:
            return NullType()
        compatible_types = (
            data_type
            for allowed, data_type in scalar_types
            if kinds <= allowed and path not in as_text
        )
        return next(compatible_types, StringType())

    return infer_type(())


def infer_schema(
    records: DataFrame,
    fields: Collection[str],
    as_text: Collection[Path] = (),
    as_variant: Collection[Path] = (),
) -> StructType:
    """Infer the schema of the given top-level fields from all JSON objects in column ``text``.

    Every key becomes a field, with no limit on count or depth. List the paths of objects with
    dynamic keys in ``as_variant`` to keep their contents without adding each key to the schema.
    """
    paths = find_paths(records, fields=fields, opaque=as_variant).collect()
    return schema_from_paths(paths, as_text, as_variant)


def widen_type(existing: DataType, incoming: DataType) -> DataType:
    """Return the common supertype of two inferred types, appending any new struct fields."""
    input_types = existing, incoming
    if existing == incoming or incoming == NullType() or existing == VariantType():
        return existing
    if existing == NullType() or incoming == VariantType():
        return incoming
    if all(isinstance(data_type, StructType) for data_type in input_types):
        field_types = {field.name: field.dataType for field in existing}
        for field in incoming:
            field_types[field.name] = widen_type(
                field_types.get(field.name, NullType()), field.dataType
            )
        return StructType([StructField(*field) for field in field_types.items()])
    if all(isinstance(data_type, ArrayType) for data_type in input_types):
        return ArrayType(widen_type(existing.elementType, incoming.elementType))
    if all(isinstance(data_type, IntegralType) for data_type in input_types):
        return LongType()
    is_numeric = all(isinstance(data_type, NumericType) for data_type in input_types)
    return DoubleType() if is_numeric else StringType()


def to_storage_type(
    inferred: DataType, empty_struct_type: DataType = StringType(), rename: bool = True
) -> DataType:
    """Return a type Spark can persist, mapping void to string and using :func:`disambiguate_names`.

    With ``rename=False``, return the type used to parse records before casting to the storage type.
    """
    if isinstance(inferred, ArrayType):
        return ArrayType(
            to_storage_type(inferred.elementType, empty_struct_type, rename)
        )
    if not isinstance(inferred, StructType):
        return StringType() if inferred == NullType() else inferred
    fields = []
    for field, name in zip(
        inferred, disambiguate_names(inferred.names) if rename else inferred.names
    ):
        metadata = None if name == field.name else {INPUT_NAME: field.name}
        storage_type = to_storage_type(field.dataType, empty_struct_type, rename)
        fields.append(StructField(name, storage_type, metadata=metadata))
    return StructType(fields) if fields else empty_struct_type


def convert_if_needed(
    value: Column, old_type: DataType, new_type: DataType
) -> Column | None:
    """Convert a stored value from its inferred type to a wider one from :func:`widen_type`.

    Returns None if the stored data can be read without conversion, e.g. if fields were only added.
    """
    if _is_read_compatible(to_storage_type(old_type), to_storage_type(new_type)):
        return None
    return _convert_value(value, old_type, new_type).cast(to_storage_type(new_type))


def type_names(data_type: DataType, path: Path = ()) -> Iterator[tuple[Path, str]]:
    """Yield each schema path, using original field names, and its type name (e.g. ``struct``)."""
    is_nested = isinstance(data_type, (StructType, ArrayType))
    yield path, data_type.typeName() if is_nested else data_type.simpleString()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from type_names(
                field.dataType, (*path, field.metadata.get(INPUT_NAME, field.name))
            )
    elif isinstance(data_type, ArrayType):
        yield from type_names(data_type.elementType, (*path, ARRAY_ELEMENT))


def _is_read_compatible(storage_type: DataType, read_type: DataType) -> bool:
    return set(type_names(storage_type)) <= set(type_names(read_type))


def _convert_value(value: Column, old_type: DataType, new_type: DataType) -> Column:
    if old_type == NullType():
        return lit(None).cast(to_storage_type(new_type))
    if to_storage_type(old_type) == to_storage_type(new_type):
        return value
    if isinstance(new_type, ArrayType):
        return transform(
            value,
            lambda item: _convert_value(
                item, old_type.elementType, new_type.elementType
            ),
        )
    if isinstance(new_type, StructType):
        old_field_types = [field.dataType for field in old_type] + [NullType()] * (
            len(new_type) - len(old_type)
        )
        fields = (
            _convert_value(value[name], old_field_type, field.dataType).alias(name)
            for name, old_field_type, field in zip(
                to_storage_type(new_type).names, old_field_types, new_type
            )
        )
        return when(value.isNotNull(), struct(*fields))
    is_nested = isinstance(to_storage_type(old_type), (StructType, ArrayType))
    if new_type == VariantType():
        return to_variant_object(value) if is_nested else value.cast(new_type)
    if old_type == DoubleType():
        # Strip ".0": whole numbers were most likely integers before the field widened to double.
        return regexp_replace(value.cast(new_type), r"\.0\z", "")
    return to_json(value) if is_nested else value.cast(new_type)
