"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.upsert import KeyedTable

EPOCH_DAY = "1970-01-01"
# Tasks that read a micro-batch, for each core of the cluster.
TASKS_PER_CORE = 3


def utc_instant(local: Column) -> Column:
    """The zoned timestamp whose UTC wall clock equals a timestamp_ntz value.

    Watermarks need zoned timestamps. The value is assembled from its
    fields with an explicit UTC zone, so the session time zone plays no
    part (arithmetic on timestamp_ntz would pass through it).
    """
    return F.make_timestamp(F.year(local), F.month(local), F.dayofmonth(local),
                            F.hour(local), F.minute(local),
                            F.date_part(F.lit("SECOND"), local), F.lit("UTC"))


def floor_to_minutes(local: Column, minutes: int) -> Column:
    """A timestamp_ntz truncated down to a multiple of ``minutes`` since the epoch.

    Computed on calendar fields (day, hour, minute) only, so it does not
    depend on the session time zone or its daylight-saving gaps. NULL stays
    NULL.
    """
    if 1440 % minutes == 0:
        # windows that divide a day never cross midnight
        minute_of_day = F.hour(local) * 60 + F.minute(local)
        start = (F.floor(minute_of_day / minutes) * minutes).cast("int")
        day = F.to_date(local)
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                    (start / 60).cast("int"), start % 60, F.lit(0))
    day_number = F.datediff(F.to_date(local), F.to_date(F.lit(EPOCH_DAY)))
    elapsed = day_number.cast("bigint") * 1440 + F.hour(local) * 60 + F.minute(local)
    start = F.floor(elapsed / minutes) * minutes
    start_day = F.date_add(F.to_date(F.lit(EPOCH_DAY)), F.floor(start / 1440).cast("int"))
    minute_of_day = (start - F.floor(start / 1440) * 1440).cast("int")
    return F.make_timestamp_ntz(F.year(start_day), F.month(start_day), F.dayofmonth(start_day),
                                (minute_of_day / 60).cast("int"), minute_of_day % 60, F.lit(0))


def start_upsert_stream(stream: DataFrame, table: KeyedTable, name: str,
                        checkpoint_path: str,
                        prepare: Callable[[DataFrame], DataFrame] | None = None,
                        output_mode: str = "update",
                        trigger: dict | None = None) -> StreamingQuery:
    """Run ``stream`` and upsert every micro-batch (after ``prepare``) into ``table``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    ``{"availableNow": True}`` processes what has landed and stops, which
    suits scheduled runs. Use ``{"processingTime": "1 minute"}`` to keep the
    query running.

    A load is named after the query's id, which its checkpoint keeps over
    restarts, and the batch. A new checkpoint therefore loads all its rows,
    also into a table that an earlier one filled.
    """
    started = Event()

    def load(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        rows = prepare(batch) if prepare is not None else batch
        # The load reads the rows several times (key check, touched
        # partitions, merge); keep them for the duration of this load.
        rows = rows.persist()
        # State has a partition for each shuffle partition, however few rows
        # changed. Every shuffle of the load would write a file from each of
        # them to each of the next, so a task takes several at once.
        tasks = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        try:
            report = table.upsert(rows.coalesce(tasks), load_id=f"{name}-{query.id}-{batch_id}")
            if report.resumed:
                # The rows had landed before a crash. Run the batch all the
                # same: a stateful query commits its state only that way.
                rows.write.format("noop").mode("overwrite").save()
        finally:
            rows.unpersist()

    query = (stream.writeStream.queryName(name).outputMode(output_mode)
             .foreachBatch(load).option("checkpointLocation", checkpoint_path)
             .trigger(**(trigger or {"availableNow": True})).start())
    started.set()
    return query
