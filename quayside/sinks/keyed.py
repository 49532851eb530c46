"""A merge-on-read Parquet dataset that replaces rows by key, writing only the changes."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from quayside import storage
from quayside.operators.lookup import LookupTable, row_salt
from quayside.sinks.datasets import write_parquet

_DELTA, _BASE = "delta", "base"


class KeyedDataset:
    """A dataset stored as a numbered sequence of immutable commits.

    Each commit stores its rows in ``rows/commit=<n>`` and the keys whose earlier rows it supersedes
    in ``keys/commit=<n>``. It becomes visible only once its marker exists in ``_commits``, so an
    interrupted write has no effect. Reads filter out superseded rows; :meth:`compact` removes that
    overhead by writing a new base commit. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._key = key
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if storage.has_glob_match(
            spark, f"{storage.escape_glob(self._path)}/{{*.parquet,*=*}}"
        ):
            raise ValueError(
                f"{path} has no commits; append its rows to a new dataset first"
            )

    def is_new(self) -> bool:
        """Return whether the dataset has no commits."""
        return not self._commits()

    def read(self) -> DataFrame:
        return self._current().select(*self._schema.names)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self._commit(_BASE if self.is_new() else _DELTA, rows, rows.limit(0))

    def replace(self, keys: DataFrame, rows: DataFrame) -> tuple[int, int]:
        """Delete the rows matching ``keys`` and insert ``rows`` in a single commit.

        ``keys`` must be distinct. Returns the deleted and inserted row counts. Only the key column
        of the existing rows is read.
        """
        if self.is_new():
            return 0, self.append(rows)
        delete_keys = LookupTable(keys.select(self._key), self._key)
        n_deleted = delete_keys.attach(
            self._current(), col("_row_salt"), [], "left_semi"
        ).count()
        return n_deleted, self._commit(_DELTA, rows, delete_keys.table)

    def compact(self) -> int:
        """Write the current rows as a new base commit, so that reads skip all earlier commits."""
        return self._commit(_BASE, self.read().hint("rebalance"))

    def _commit(self, kind: str, rows: DataFrame, keys: DataFrame | None = None) -> int:
        number = max(self._commits(), default=0) + 1
        if kind == _DELTA:
            keys.select(self._key).write.parquet(
                self._folder("keys", number), mode="overwrite"
            )
        rows_written = write_parquet(rows, self._folder("rows", number), "overwrite")
        storage.touch(self._spark, f"{self._path}/_commits/{number:012d}.{kind}")
        return rows_written

    def _commits(self) -> list[int]:
        """Return the commit numbers of the latest base and all subsequent deltas."""
        numbers = []
        for marker in storage.glob_paths(
            self._spark, f"{storage.escape_glob(self._path)}/_commits/*"
        ):
            number, kind = posixpath.basename(marker).split(".")
            numbers = [*(numbers if kind == _DELTA else ()), int(number)]
        return numbers

    def _current(self) -> DataFrame:
        commits = self._commits()
        if not commits:
            return self._spark.createDataFrame([], self._schema).limit(0)
        rows = self._read("rows", self._schema, commits).withColumn(
            "_row_salt", row_salt()
        )
        if len(commits) == 1:
            return rows
        keys = self._read("keys", [self._schema[self._key]], commits[1:])
        latest_deletes = LookupTable(
            keys.groupBy(self._key).agg(F.max("commit").alias("_since")), self._key
        )
        return latest_deletes.attach(rows, col("_row_salt"), how="left").where(
            "(commit < _since) IS NOT TRUE"
        )

    def _read(self, subdir: str, fields, commits: list[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*fields]).add("commit", LongType())
        )
        df = reader.parquet(storage.escape_glob(f"{self._path}/{subdir}"))
        return df.where(col("commit").between(commits[0], commits[-1]))

    def _folder(self, subdir: str, number: int) -> str:
        return f"{self._path}/{subdir}/commit={number}"
