"""Tables that a job writes and reads again, in the folder all machines share."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import ensure_checkpoint_dir, new_run_folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    A session that runs on this machine alone may leave that setting out; it
    then gets a temporary folder. On a cluster the setting is required.
    """
    context = spark.sparkContext
    unset = not spark.conf.get("spark.checkpoint.dir", None) and not context.getCheckpointDir()
    if unset and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    ensure_checkpoint_dir(spark)
    return new_run_folder(spark, name)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back, which cuts its lineage.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
