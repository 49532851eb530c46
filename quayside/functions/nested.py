"""Safe access to nested columns whose inferred schema may differ from the expected one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    from_json,
    lit,
    regexp_replace,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_COMPACT = rf'\A(?:{_STRING}|[^"\s]++)*+\z'


@dataclass(frozen=True)
class NestedColumn:
    """A column and its data type. Access that the type does not support returns null, not an error.

    Nested access on a string parses it as compact JSON, which is how fields with conflicting types
    are stored.
    """

    value: Column
    data_type: DataType

    @classmethod
    def column(cls, df: DataFrame, name: str) -> NestedColumn:
        return (
            cls(df[name], df.schema[name].dataType)
            if name in df.columns
            else cls._null()
        )

    @classmethod
    def _null(cls) -> NestedColumn:
        return cls(lit(None), NullType())

    def field(self, name: str) -> NestedColumn:
        if isinstance(self.data_type, StringType):
            return self._parsed(StructType().add(name, "string"), "{").field(name)
        if isinstance(self.data_type, VariantType):
            return NestedColumn(
                try_variant_get(self.value, f"$['{name}']", "variant"), self.data_type
            )
        if isinstance(self.data_type, StructType) and name in self.data_type.names:
            return NestedColumn(self.value[name], self.data_type[name].dataType)
        return self._null()

    def last(self) -> NestedColumn:
        array = self._array()
        return NestedColumn(
            try_element_at(array.value, lit(-1)), array.data_type.elementType
        )

    def each(self, func: Callable[[NestedColumn], Column]) -> Column:
        """Apply ``func`` to each element and return the results as an array."""
        array = self._array()
        return transform(
            array.value,
            lambda item: func(NestedColumn(item, array.data_type.elementType)),
        )

    def length(self) -> Column:
        return array_size(self._array().value)

    def text(self) -> Column:
        is_nested = isinstance(self.data_type, (StructType, ArrayType))
        return to_json(self.value) if is_nested else self.value.cast("string")

    def _parsed(self, data_type: DataType, open_bracket: str) -> NestedColumn:
        """Parse one level of JSON, quoting numbers first to preserve their original formatting."""
        quoted_json = regexp_replace(self.value, _UP_TO_NUMBER, '$1"$2"')
        is_nested_json = self.value.startswith(open_bracket) & self.value.rlike(
            _COMPACT
        )
        return NestedColumn(
            from_json(when(is_nested_json, quoted_json), data_type), data_type
        )

    def _array(self) -> NestedColumn:
        if isinstance(self.data_type, StringType):
            return self._parsed(ArrayType(StringType()), "[")
        if isinstance(self.data_type, ArrayType):
            return self
        variant = self.value if isinstance(self.data_type, VariantType) else lit(None)
        elements = try_variant_get(variant.cast("variant"), "$", "array<variant>")
        return NestedColumn(elements, ArrayType(VariantType()))
