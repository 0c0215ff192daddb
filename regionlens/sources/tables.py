"""Catalog tables: whole replacement, date-partition maintenance, appends.

Rollup tables are Parquet tables partitioned by ``date`` (the session table
by ``dt``).  Spark stores partition columns last, so every reader here puts
columns back in the published order.  Date-range replacement uses dynamic
partition overwrite for the dates that have new rows and drops the other
partitions of the range, which is what a DELETE plus INSERT does on a
warehouse table, without rewriting untouched dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the table's namespace when absent."""
    if "." not in table:
        return
    namespace = table.rsplit(".", 1)[0]
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A table with columns in the given (published) order."""
    frame = spark.table(table)
    return frame.select(*columns) if columns else frame


def ensure_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Register ``table`` with the columns of ``df`` unless it already has them.

    Registering comes before any write, so a stopped run never leaves files
    without a table.  Files left in the table's folder without an entry, by
    whatever means, are taken over; the next replacement removes them.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    wanted = sorted((name.lower(), kind) for name, kind in df.dtypes)
    if spark.catalog.tableExists(table):
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        if sorted((n.lower(), k) for n, k in spark.table(table).dtypes) == wanted and parts == list(partition_by):
            return
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    try:
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{parts}")
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        namespace, _, name = table.rpartition(".")
        folder = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{parts} LOCATION '{folder}/{name.lower()}'")


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as ``table`` whole, creating the namespace; returns it read back."""
    spark = df.sparkSession
    ensure_table(df, table)
    with partition_overwrite(spark, "static"):
        df.select(*_physical_order(spark, table)).write.insertInto(table, overwrite=True)
    return read_table(spark, table, df.columns)


# Rows of a stored copy that a writer sorts, about; raw events with many parameters take a few kilobytes each.
WRITER_ROWS = 200_000


def layout(df: DataFrame, partition_by: str, cluster_by: list[str], split: bool = True, stored: bool = False) -> DataFrame:
    """Writer layout: rows dealt to writers by date and sorted by (date,
    cluster keys) so Parquet min/max statistics skip well.

    ``split``: adaptive execution sizes the writers by their bytes, so a large
    date is split over several tasks and none of them grows with the table.
    Without it each date goes whole to one of as many tasks as there are
    shuffle partitions, which suits tables with few rows per date.

    ``stored``: ``df`` reads files, so it is cheap to read twice.  A task that
    reads well compressed files may hold millions of rows of one date, and
    adaptive execution never splits what one task sent to a writer.  So rows
    are counted and dealt by ranges of the sort order instead.
    """
    if stored:
        writers = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // WRITER_ROWS))
        spread = df.repartitionByRange(writers, partition_by, *cluster_by)
    elif split:
        spread = df.hint("rebalance", partition_by)
    else:
        spread = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_by)
    return spread.sortWithinPartitions(partition_by, *cluster_by)


def replace_partitioned_table(
    df: DataFrame, table: str, cluster_by: list[str], partition_by: str = "date", split: bool = False, stored: bool = False
) -> DataFrame:
    """Replace ``table`` whole with ``df``, one folder per date, rows of a date
    sorted by ``cluster_by``.  ``split`` and ``stored`` split large dates (see ``layout``)."""
    spark = df.sparkSession
    ensure_table(df, table, [partition_by])
    laid_out = layout(df, partition_by, cluster_by, split, stored).select(*_physical_order(spark, table))
    with partition_overwrite(spark, "static"):
        laid_out.write.insertInto(table, overwrite=True)
    return read_table(spark, table, df.columns)


def partition_dates(spark: SparkSession, table: str) -> list[_dt.date]:
    """Dates of the table's partitions (catalog metadata, one entry per date)."""
    dates = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        _, value = row[0].split("=", 1)
        dates.append(_dt.date.fromisoformat(value))
    return sorted(dates)


def drop_partitions(spark: SparkSession, table: str, column: str, values: list[_dt.date] | list[str]) -> None:
    """Drop the partitions of the given dates or shards, in batches of one statement each."""
    batch = 200
    for i in range(0, len(values), batch):
        specs = ", ".join(f"PARTITION ({column}='{value}')" for value in values[i : i + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    if values:
        spark.catalog.refreshTable(table)


def delete_from_date(spark: SparkSession, table: str, start, column: str = "date") -> DataFrame:
    """Remove every row dated on or after ``start``, however far in the future."""
    start = _dt.date.fromisoformat(str(start))
    doomed = [d for d in partition_dates(spark, table) if d >= start]
    drop_partitions(spark, table, column, doomed)
    return spark.table(table)


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Overwrite the partitions present in the written data (``dynamic``) or all (``static``)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _physical_order(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def overwrite_partitions(
    df: DataFrame, table: str, cluster_by: list[str], partition_by: str = "date", split: bool = False, stored: bool = False
) -> None:
    """Replace the partitions of ``table`` for which ``df`` has rows; others stay."""
    spark = df.sparkSession
    order = _physical_order(spark, table)
    laid_out = layout(df, partition_by, cluster_by, split, stored).select(*order)
    with partition_overwrite(spark, "dynamic"):
        laid_out.write.insertInto(table, overwrite=True)


def replace_date_range(
    df: DataFrame, table: str, start, end, cluster_by: list[str], partition_by: str = "date",
    new_dates: list[_dt.date] | None = None, split: bool = False,
) -> None:
    """Make the table's rows dated in ``[start, end]`` (``end`` None: no upper
    bound) exactly ``df``: write its dates first, then drop the range's other
    partitions.  A rerun after a failure converges to the same table."""
    spark = df.sparkSession
    start = _dt.date.fromisoformat(str(start))
    end = None if end is None else _dt.date.fromisoformat(str(end))
    if new_dates is None:
        new_dates = [r[0] for r in df.select(partition_by).distinct().collect()]
    if new_dates:
        overwrite_partitions(df, table, cluster_by, partition_by, split)
    keep = set(new_dates)
    stale = [
        d for d in partition_dates(spark, table)
        if d >= start and (end is None or d <= end) and d not in keep
    ]
    drop_partitions(spark, table, partition_by, stale)


def append_rows(df: DataFrame, table: str, published: list[str]) -> DataFrame:
    """Append ``df`` to ``table`` matching columns by position.

    Positions refer to the table's published column order (``published``),
    whatever the input's own column names; nothing is de-duplicated.
    """
    spark = df.sparkSession
    if len(df.columns) != len(published):
        raise ValueError(f"expected {len(published)} columns, got {len(df.columns)}")
    positional = df.toDF(*published)
    positional.select(*_physical_order(spark, table)).write.insertInto(table)
    return read_table(spark, table, published)
