"""Summarize the object listing of an output root by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.paths import SUCCESS_MARKER, storage_dir_name, top_folder
from quayside.operators.lookup import LookupTable, hash_salt


def with_output_dir(objects: DataFrame) -> DataFrame:
    """Add each object's top-level folder as ``output_dir``, dropping objects at the root."""
    nested_objects = objects.where("contains(object_key, '/')")
    return nested_objects.withColumn("output_dir", top_folder("object_key"))


def summarize_folders(objects: DataFrame) -> DataFrame:
    """Summarize the objects, data files, temporary files and success marker per ``output_dir``."""
    return (
        with_output_dir(objects)
        .selectExpr("*", "substr(object_key, instr(object_key, '/') + 1) AS name")
        .selectExpr(
            "*", "endswith(name, '.parquet') AND NOT contains(name, '/') AS is_data"
        )
        .groupBy("output_dir")
        .agg(
            expr("count(*) AS n_objects"),
            expr("max(modified_at) AS last_written_at"),
            expr("count_if(is_data) AS n_data_files"),
            expr("count_if(is_data AND size_bytes = 0) AS n_empty_data_files"),
            expr("sum(IF(is_data, size_bytes, 0)) AS data_bytes"),
            expr("max(IF(is_data, modified_at, NULL)) AS data_written_at"),
            expr("count_if(startswith(name, '_temporary/')) AS n_leftovers"),
            expr(f"max(IF(name = '{SUCCESS_MARKER}', modified_at, NULL)) AS marked_at"),
        )
    )


def with_folder_summary(
    files: DataFrame, objects: DataFrame, *columns: str
) -> DataFrame:
    """Left join folder summary ``columns`` onto each file; they are null if the folder is missing.

    A folder matches on either its full name or the shortened name used to store a long one.
    """
    join_key = storage_dir_name("output_dir").alias("stored_dir")
    folders = LookupTable(
        summarize_folders(objects).select(join_key, *columns), "stored_dir"
    )
    joined = folders.attach(
        files.select("*", join_key), hash_salt("object_key"), how="left"
    )
    return joined.drop("stored_dir")
