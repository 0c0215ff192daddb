"""Which raw events each stored date was last checked against.

The ledger has a row per event date and delivery shard: how many events there
were and a sum of their hashes, which no order changes.  Two ledgers that agree
on a date say that its events are the same, so its sessions need not be built
again to know that the stored rows are right.  A row also names the lookup that
labelled them.

Jobs that write dates without checking them against all their events strike
these from the ledger first.  A date that the ledger lacks only costs a check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.operators.events import flatten_events
from regionlens.sources import tables

SCHEMA = "date date, shard string, events bigint, sessioned bigint, digest decimal(38,0), lookup decimal(38,0)"


def _table(db: str) -> str:
    return f"{db}.event_ledger"


def _digest(columns: list[str]) -> F.Column:
    """Sum of row hashes; a hash skips nulls, so it also takes in where they are."""
    row = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    return F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)")


def lookup_version(lookup: DataFrame):
    """A number that changes with any row of the lookup."""
    return lookup.agg(_digest(lookup.columns)).first()[0]


def read_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """The ledger of ``events`` as they are now, from one scan of the fields that sessions are built from."""
    flat = flatten_events(events, shard=True)
    hashed = [name for name in flat.columns if name != "shard"]
    return flat.groupBy(F.col("dt").alias("date"), "shard").agg(
        F.count("*").alias("events"), F.count("sid").alias("sessioned"), _digest(hashed).alias("digest")
    ).withColumn("lookup", F.lit(lookup_version(lookup)).cast("decimal(38,0)"))


def stored(spark: SparkSession, db: str) -> DataFrame:
    """The ledger kept with the tables of ``db``; empty if they were never checked."""
    return spark.table(_table(db)) if spark.catalog.tableExists(_table(db)) else spark.createDataFrame([], SCHEMA)


def remember(ledger: DataFrame, db: str) -> None:
    """Keep ``ledger``, now that the tables of ``db`` are right for it."""
    tables.replace_table(ledger, _table(db))


def strike(spark: SparkSession, db: str, first: _dt.date | None = None, last: _dt.date | None = None) -> None:
    """Let the ledger vouch for no date, or for none from ``first`` to ``last``."""
    if not spark.catalog.tableExists(_table(db)):
        return
    if first is None:
        remember(spark.createDataFrame([], SCHEMA), db)
        return
    days = [(first + _dt.timedelta(days=n), None, None, None, None, None) for n in range((last - first).days + 1)]
    # A row that no events can have makes the date differ.
    spark.createDataFrame(days, SCHEMA).write.insertInto(_table(db))
