"""Keyed upserts into partitioned Parquet tables, safe to rerun and to resume.

A keyed table is a Parquet folder partitioned by columns that its unique key
determines (the sales id contains the business date; the score key contains
year and month). A small table may have no partition columns; its rows then
live in ``data/`` and every load rewrites them. An upsert inserts new keys,
overwrites the rows (or named columns) of existing keys and keeps every
other row; nothing is deleted. Rows are cast to the table's declared types.

A load has two Spark writes:

1. **Stage.** The batch's keys are checked on a plan that reads only the key
   columns; a repeated or NULL key rejects the load. The partitions the batch
   touches are then merged with it and written below ``<table>/_staged/``,
   which leaves the table unchanged.
2. **Replace.** Spark's dynamic partition overwrite puts the staged partitions
   in place of the old ones. Other partitions are not rewritten.

Replacing twice from the same staged rows gives the same table. So a load
that stops in between is simply replaced again, by :meth:`KeyedTable.resume`
or by the next :meth:`KeyedTable.upsert`; until then reading the table raises
:class:`PendingLoadError`. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.keys import assert_unique

STAGED = "_staged"
LOADED = "_loaded"
# Folder holding the rows of a table without partition columns.
UNPARTITIONED = "data"


class PendingLoadError(RuntimeError):
    """The table has a load whose rows are staged but perhaps not all in place."""


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               update_cols: Sequence[str] | None = None,
               null_safe: bool = False, newest_by: str | None = None) -> DataFrame:
    """Rows of ``target`` after upserting ``batch`` on ``keys`` (no I/O).

    Without ``update_cols`` a batch row replaces the whole target row, NULLs
    included. With ``update_cols`` only those columns are set on matched
    keys and the other target columns are kept; a new key is inserted with
    all its batch values. With ``null_safe`` a NULL key part matches NULL.
    With ``newest_by`` a batch row is ignored if the target's row has a later
    value in that column; on a tie, or if either value is NULL, the batch wins.
    """
    keys = list(keys)
    columns = target.columns
    others = [c for c in columns if c not in keys]

    def match() -> Column:
        return reduce(Column.__and__, [
            F.col(k).eqNullSafe(F.col(f"_key_{k}")) if null_safe else F.col(k) == F.col(f"_key_{k}")
            for k in keys])

    if newest_by is not None:
        held = target.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                             F.col(newest_by).alias("_held"))
        batch = batch.join(held, match() & (F.col("_held") > F.col(newest_by)), "left_anti")
    renamed = batch.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                           *[F.col(c).alias(f"_new_{c}") for c in others],
                           F.lit(True).alias("_in_batch"))
    if update_cols is None or set(update_cols) >= set(others):
        kept = target.join(renamed, match(), "left_anti")
        return kept.unionByName(batch.select(*columns))
    joined = target.withColumn("_in_target", F.lit(True)).join(renamed, match(), "full")

    def value(c: str):
        if c in keys:
            return F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_key_{c}"))
        if c in update_cols:
            return F.when(F.col("_in_batch"), F.col(f"_new_{c}")).otherwise(F.col(c))
        return F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_new_{c}"))

    return joined.select(*[value(c).alias(c) for c in columns])


@dataclass
class LoadReport:
    load_id: str
    partitions: list[str]
    resumed: bool = False


class KeyedTable:
    """A partitioned Parquet table with a unique key and restartable upserts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], partition_by: Sequence[str],
                 update_cols: Sequence[str] | None = None, null_keys: str = "reject",
                 newest_by: str | None = None):
        if null_keys not in ("reject", "distinct", "equal"):
            raise ValueError("null_keys must be 'reject', 'distinct' or 'equal'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.update_cols = list(update_cols) if update_cols else None
        self.null_keys = null_keys
        self.newest_by = newest_by
        self._rows_path = self.path if self.partition_by else f"{self.path}/{UNPARTITIONED}"

    # reading

    def read(self) -> DataFrame:
        """The table's rows; raises while a load is not fully in place."""
        pending = self.pending_loads()
        if pending:
            raise PendingLoadError(
                f"{self.path} has unfinished loads {pending}; call resume() first")
        return self._scan()

    def pending_loads(self) -> list[str]:
        """Loads whose rows are staged, but not known to be in place."""
        complete = {p.split("/")[-3] for p in self._find(f"{STAGED}/*/*/_SUCCESS")}
        return sorted(load for load in complete if not self._find(f"{LOADED}/{load}"))

    def _scan(self) -> DataFrame:
        if not self._fs().exists(self._hadoop_path(self._rows_path)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._rows_path).select(
            *self.schema.fieldNames())

    # writing

    def create(self, rows: DataFrame) -> None:
        """Write a new table from ``rows`` (keys must be unique)."""
        if not self._scan().isEmpty():
            raise FileExistsError(f"{self.path} already holds a table")
        rows = self.conform(rows)
        assert_unique(rows, self.keys, f"initial rows of {self.path}",
                      allow_null_keys=self.null_keys != "reject")
        self.replace_partitions(self._clustered(rows))

    def upsert(self, batch: DataFrame, load_id: str | None = None) -> LoadReport:
        """Load ``batch``: insert new keys, overwrite existing ones, keep the rest.

        Any pending load is finished first. Passing the ``load_id`` of a load
        that stopped finishes it from its staged rows; a load id that is
        already in place is not loaded again (its batch is ignored), which
        makes replays, such as a streaming micro-batch run twice, harmless.
        """
        load_id = load_id or uuid.uuid4().hex
        resumed = load_id in self.resume()
        if resumed or self._find(f"{LOADED}/{load_id}"):
            return LoadReport(load_id, [], resumed=True)
        staged_path = self._stage(batch, load_id)
        staged = self._staged_rows(staged_path)
        self.replace_partitions(staged)
        partitions = self._partition_names(self._partition_values(staged))
        self._finish(load_id)
        # The staged copy was made by this very call and is no longer needed.
        self._fs().delete(self._hadoop_path(staged_path), True)
        return LoadReport(load_id, partitions)

    def resume(self) -> list[str]:
        """Put the rows of every pending load in place; returns the load ids."""
        pending = self.pending_loads()
        for load_id in pending:
            marker = self._find(f"{STAGED}/{load_id}/*/_SUCCESS")[0]
            self.replace_partitions(self._staged_rows(marker.rsplit("/", 1)[0]))
            self._finish(load_id)
        return pending

    def stage(self, batch: DataFrame, load_id: str) -> DataFrame:
        """Only the first step of :meth:`upsert`: the merged rows of all touched partitions.

        The load is pending afterwards, so its rows can be inspected before
        :meth:`resume` puts them in place.
        """
        return self._staged_rows(self._stage(batch, load_id))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` hold with exactly these rows."""
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by)
        writer.parquet(self._rows_path)

    # steps

    def conform(self, df: DataFrame) -> DataFrame:
        """The table's columns, in order, cast to the table's types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in self.schema.fields])

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows of one partition together, so that each gets few files.

        Adaptive execution splits a large partition over several tasks and
        joins small ones, from the sizes of the shuffle: nothing is sampled.
        """
        return df.hint("rebalance", *self.partition_by)

    def _stage(self, batch: DataFrame, load_id: str) -> str:
        batch = self.conform(batch)
        # Reads only the key columns: Catalyst prunes every other input, so
        # for the sales fact this is a scan of the check keys alone.
        assert_unique(batch, self.keys, f"batch for {self.path}",
                      allow_null_keys=self.null_keys != "reject")
        target = self._scan()
        if self.partition_by:
            target = target.where(_partition_in(self.partition_by, self._partition_values(batch)))
        merged = merge_rows(target, batch, self.keys, self.update_cols,
                            null_safe=self.null_keys == "equal", newest_by=self.newest_by)
        # Each attempt has a folder of its own; Spark's _SUCCESS file tells
        # which one is complete.
        staged = f"{self.path}/{STAGED}/{load_id}/{uuid.uuid4().hex[:12]}"
        self._clustered(merged).write.parquet(staged)
        return staged

    def _staged_rows(self, staged_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staged_path)

    def _partition_values(self, rows: DataFrame) -> list[tuple]:
        """The partitions of ``rows``: a short list, one entry per day or month."""
        if not self.partition_by:
            return []
        return [tuple(r) for r in rows.select(*self.partition_by).distinct().collect()]

    def _partition_names(self, values: list[tuple]) -> list[str]:
        return sorted("/".join(f"{c}={v}" for c, v in zip(self.partition_by, row)) for row in values)

    def _finish(self, load_id: str) -> None:
        self._fs().mkdirs(self._hadoop_path(f"{self.path}/{LOADED}/{load_id}"))

    # the cluster's file system

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration())

    def _find(self, pattern: str) -> list[str]:
        """Paths below the table's folder that match a glob pattern."""
        found = self._fs().globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return [status.getPath().toString() for status in found or []]


def _partition_in(columns: Sequence[str], values: list[tuple]) -> Column:
    """Predicate on partition columns only, so Spark prunes the other partitions.

    NULL partition values (Spark's default partition) match NULL.
    """
    complete = [v for v in values if None not in v]
    if len(columns) == 1:
        predicate = F.col(columns[0]).isin([v[0] for v in complete])
    else:
        predicate = F.struct(*[F.col(c) for c in columns]).isin(
            [F.struct(*[F.lit(x).alias(c) for c, x in zip(columns, v)]) for v in complete])
    for v in values:
        if None in v:
            predicate = predicate | reduce(Column.__and__, [
                F.col(c).eqNullSafe(F.lit(x)) for c, x in zip(columns, v)])
    return predicate
