"""Stored tables that are updated bucket by bucket.

Rows are dealt into buckets by a hash of their key. A merge reads and rewrites
only the buckets that its rows fall into and then commits one log entry, which
says for every bucket where its current files lie. Readers always see a whole
version: files are never changed, and what a failed merge left counts for
nothing, as no entry names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
_ENTRY = "label string, live map<int, string>, version int"


class BucketedTable:
    """A table of ``schema`` under the folder ``root``, with all rows of one ``key`` value in one bucket.

    The number of buckets is fixed by the first merge; later ones have to pass the same.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/log")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # nothing merged yet
                return None
            raise

    def _latest(self) -> tuple[int, dict[int, str]]:
        """The current version and each bucket's folder (at most ``buckets`` of them)."""
        log = self._log()
        last = log.agg(F.max("version")).first()[0] if log is not None else None
        return (last, log.where(F.col("version") == last).first().live) if last else (0, {})

    def merged(self) -> set[str]:
        """The labels of all merges so far."""
        log = self._log()
        return {r.label for r in log.select("label").collect()} if log is not None else set()

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the given keys, at most ``buckets`` numbers."""
        return [r.bucket for r in keys.select(self._bucket().alias("bucket")).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or only of those given."""
        live = self._latest()[1]
        paths = [f"{self.root}/data/{live[b]}/bucket={b}" for b in sorted(live) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        placed = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType()), T.StructField("version", T.StringType())])
        return self.spark.read.schema(placed).option("basePath", f"{self.root}/data").parquet(*paths).select(*self.schema.names)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], label: str | None = None) -> bool:
        """Replace every bucket that ``changes`` touch by ``combine(its rows, changes)``.

        ``combine`` must keep each key's bucket filled. A ``label`` that was merged
        before changes nothing and gives False. Of two merges at once, the second
        to commit fails and leaves no trace.
        """
        if label is not None and label in self.merged():
            return False
        version, live = self._latest()
        changes = changes.select(*self.schema.names).persist()
        try:
            touched = self.buckets_of(changes)
            if touched:
                folder = f"version={version + 1}-{uuid.uuid4().hex[:12]}"
                rows = combine(self.read(touched), changes).select(*self.schema.names, self._bucket().alias("bucket"))
                # Few files for small buckets, several for large ones.
                rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
                live = {**live, **{b: folder for b in touched}}
            entry = self.spark.createDataFrame([(label, live)], "label string, live map<int, string>")
            entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/log/version={version + 1}")
        finally:
            changes.unpersist()
        return True
