"""Digests for comparing rows and multisets of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of this size can be summed over a trillion rows without overflowing 64 bits.
_WORD_BITS = 24
_WORDS = 6


def row_digest(columns: Iterable[str]) -> Column:
    """Hash scalar columns with SHA-256. Length prefixes mark value boundaries and null vs. empty."""
    string_exprs = (f"CAST({column} AS STRING)" for column in columns)
    length_prefixed = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in string_exprs
    )
    return F.expr(f"sha2(concat_ws(':', {length_prefixed}), 256)")


def multiset_digest(digest: str) -> Column:
    """Aggregate :func:`row_digest` values into a digest that is equal for equal multisets of rows.

    Sums 144 bits derived from each row digest. The sums are order-independent and support partial
    aggregation, so groups of any size can be compared without shuffling their individual rows.
    """
    words = (
        f"shiftright(xxhash64({i}, {digest}), {64 - _WORD_BITS})" for i in range(_WORDS)
    )
    sums = ", ".join(f"sum({word})" for word in words)
    return F.expr(f"concat_ws(':', count(*), {sums})")
