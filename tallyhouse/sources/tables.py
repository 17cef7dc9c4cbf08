"""Scans of the raw tables with their declared schemas.

Every scan names its schema instead of inferring one, so a changed upstream
type fails loudly at read time and text codes can never turn into numbers.
Callers select the columns they need; Catalyst prunes the rest at the Parquet
reader and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table below a source folder (one Parquet dataset each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str,
                fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    The table is ``<source_dir>/<name>.parquet`` unless ``path`` names it
    (for example a folder of files, or a table kept elsewhere).
    """
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(path or table_path(source_dir, name))


class SourceTables:
    """The raw tables below one source folder, read on first use.

    ``paths`` maps table names to their own locations where they do not
    follow the ``<source_dir>/<name>.parquet`` layout; ``fmt`` is the file
    format of all of them.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 paths: dict[str, str] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.paths = dict(paths or {})
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name, self.fmt, self.paths.get(name))
