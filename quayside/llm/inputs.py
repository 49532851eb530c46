"""Corpus table loading and the id handling shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quayside.storage import escape_glob


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``: ``documents``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{escape_glob(tables_dir)}/{name}.parquet")


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Deduplicate on ``id_column``, without shuffling full rows if the ids are already unique.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest values in
    ``order_columns`` is kept.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    id_counts = non_null_df.groupBy(id_column).agg(count("*").alias("n_rows"))
    if not id_counts.where("n_rows > 1").count():
        return non_null_df
    max_row = max_by(struct("*"), struct(*order_columns)).alias("chosen")
    return non_null_df.groupBy(id_column).agg(max_row).select("chosen.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return expr(f"coalesce(CAST({column} AS BINARY), X'')")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def hash_range_bucket(
    hash_column: str, n_rows: int, rows_per_range: int = 2048
) -> Column:
    """Bucket a 64-bit hash into contiguous ranges of about ``rows_per_range`` rows each."""
    return shiftright(hash_column, 64 - max(1, (n_rows // rows_per_range).bit_length()))
