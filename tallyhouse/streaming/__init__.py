"""Structured Streaming versions of the incremental loads.

Each job reads newly landed files as a stream, keeps what it must remember
(response ids already counted, running totals, latest employee records) in
Spark's checkpointed state, and writes the rows each micro-batch changed
into a :class:`~tallyhouse.operators.upsert.KeyedTable` through
``foreachBatch``. The load of micro-batch ``n`` always uses the load id
``<name>-<n>``, so a batch that Spark replays after a failure resumes or
repeats the same idempotent load, and a restarted query continues from the
checkpoint without counting anything twice.
"""

from tallyhouse.streaming.common import floor_to_minutes, start_upsert_stream, utc_instant

__all__ = ["floor_to_minutes", "start_upsert_stream", "utc_instant"]
