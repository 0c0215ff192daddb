"""Keep sessions and rollups current from event shards arriving as a stream.

Rows of one session can arrive in several shards, late ones of any age, and a
late event can change a session's place or first touch.  So the stream keeps
mergeable per-session partial aggregates in ``session_state``, partitioned by
query, run and ``dt``.  Each micro-batch:

1. aggregates its events to session partials and writes them as a run of its
   own, so a batch that is run again replaces only what it wrote;
2. merges the partials of exactly the dates it touched and rebuilds their
   classified sessions, both rollups and the user sketches.

Every ``FAN`` runs are merged into one of the next level, and ``FAN`` of those
into one of the level above, so their number grows with the logarithm of the
batches.  The batch number alone says which runs count, whatever else is
stored: a merge reads only batches that cannot run again, and what it replaced
is removed one batch later, when the merge cannot run again either.

No watermark drops late rows.  The query's checkpoint records which files each
batch read, so a restarted query resumes where it stopped.  A query with a new
checkpoint reads every file again and therefore starts from an empty state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlens import schemas
from regionlens.operators import reach
from regionlens.operators.events import flatten_events
from regionlens.operators.regions import join_region_map
from regionlens.operators.rollups import geo_channel_daily, geo_daily
from regionlens.operators.sessions import PARTIAL_COLUMNS, finish_sessions, merge_partials, session_partials
from regionlens.functions import channels
from regionlens.sources import tables

SESSION_CLUSTER = ["tv_region", "session_id"]
GEO_CLUSTER = ["tv_region", "city"]
CHANNEL_CLUSTER = ["tv_region", "channel"]
# Runs of one level that are merged into one of the next.
FAN = 8


def stream_tables(db: str) -> dict[str, str]:
    names = ["session_state", "sessions", "geo_daily", "geo_channel_daily", "user_sketches", "tv_region_map"]
    return {n: f"{db}.{n}" for n in names}


def _write(df: DataFrame, table: str, cluster: list[str], column: str, split: bool = False) -> None:
    tables.ensure_table(df, table, [column])
    tables.overwrite_partitions(df, table, cluster, column, split)


def current_query(spark: SparkSession) -> str:
    """Id of the streaming query that runs this batch; its checkpoint keeps it over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def runs_before(batch: int) -> list[tuple[int, int]]:
    """Level and first batch of the runs that hold all batches before this one."""
    runs, start, level = [], 0, 0
    while FAN ** (level + 1) <= batch:
        level += 1
    for level in range(level, -1, -1):
        while start + FAN**level <= batch:
            runs.append((level, start))
            start += FAN**level
    return runs


def _merged_at(batch: int) -> list[tuple[int, int]]:
    """Runs that this batch merges into one before it adds its own."""
    return sorted({*runs_before(batch - 1), (0, batch - 1)} - {*runs_before(batch)}) if batch else []


def _in_runs(query: str, runs: list[tuple[int, int]]) -> Column:
    listed = [(F.col("level") == level) & (F.col("batch") == first) for level, first in runs]
    return (F.col("query") == query) & reduce(Column.__or__, listed)


def _drop_partitions(spark: SparkSession, table: str, within: str = "", keep: str | None = None) -> None:
    """Remove the state's partitions within a partial specification, except those of the query ``keep``."""
    listed = [row[0] for row in spark.sql(f"SHOW PARTITIONS {table} {within}").collect()]
    specs = [
        "PARTITION (" + ", ".join("{}='{}'".format(*part.split("=", 1)) for part in name.split("/")) + ")"
        for name in listed if keep is None or not name.startswith(f"query={keep}/")
    ]
    for start in range(0, len(specs), 200):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[start : start + 200])}")


def _write_run(partials: DataFrame, table: str, query: str, run: tuple[int, int]) -> None:
    placed = partials.withColumns({"query": F.lit(query), "level": F.lit(run[0]), "batch": F.lit(run[1]).cast("bigint")})
    rows = placed.select(*[c for c in PARTIAL_COLUMNS if c != "dt"], "query", "level", "batch", "dt")
    tables.ensure_table(rows, table, ["query", "level", "batch", "dt"])
    with tables.partition_overwrite(partials.sparkSession, "dynamic"):
        tables.layout(rows, "dt", ["session_id"]).write.insertInto(table, overwrite=True)


def merge_runs(spark: SparkSession, db: str, batch: int) -> None:
    """Merge the runs that are due before ``batch``, and remove those merged before the last one."""
    table, query = stream_tables(db)["session_state"], current_query(spark)
    for level, first in _merged_at(batch - 1) if batch else []:
        _drop_partitions(spark, table, f"PARTITION (query='{query}', level={level}, batch={first})")
    if len(due := _merged_at(batch)) > 1:
        merged = merge_partials(spark.table(table).where(_in_runs(query, due)))
        _write_run(merged, table, query, runs_before(batch)[-1])


def add_to_state(batch: DataFrame, batch_id: int, db: str) -> list:
    """Write one batch of raw events as session partials; returns its dates."""
    spark = batch.sparkSession
    table, query = stream_tables(db)["session_state"], current_query(spark)
    if batch_id and spark.catalog.tableExists(table):
        merge_runs(spark, db, batch_id)
    _write_run(session_partials(flatten_events(batch)), table, query, (0, batch_id))
    if not batch_id:  # a new query starts from an empty state
        _drop_partitions(spark, table, keep=query)
    own = spark.table(table).where(_in_runs(query, [(0, batch_id)]))
    return sorted(row[0] for row in own.select("dt").distinct().collect())


def rebuild_dates(spark: SparkSession, db: str, dates: list, batch_id: int, sketches: bool = False) -> None:
    """Rewrite sessions, rollups (and user sketches) of ``dates`` from the state up to a batch."""
    names = stream_tables(db)
    own = _in_runs(current_query(spark), [*runs_before(batch_id), (0, batch_id)]) & F.col("dt").isin(dates)
    state = merge_partials(spark.table(names["session_state"]).where(own))
    sessions = join_region_map(finish_sessions(state), spark.table(names["tv_region_map"]))
    classified = sessions.withColumn("channel", channels.channel(F.col("ts"))).withColumn(
        "revenue", F.col("revenue").cast("double")
    ).select(*schemas.CLASSIFIED_COLUMNS)
    _write(classified, names["sessions"], SESSION_CLUSTER, "dt", split=True)
    written = spark.table(names["sessions"]).where(F.col("dt").isin(dates))
    _write(geo_daily(written), names["geo_daily"], GEO_CLUSTER, "date")
    _write(geo_channel_daily(written), names["geo_channel_daily"], CHANNEL_CLUSTER, "date")
    if sketches:
        _write(reach.daily_user_sketches(written), names["user_sketches"], ["tv_region"], "date")


def upsert_batch(batch: DataFrame, batch_id: int, db: str, sketches: bool = False) -> None:
    """The foreachBatch body: add the batch to the state, rebuild its dates."""
    dates = add_to_state(batch, batch_id, db)
    if dates:
        rebuild_dates(batch.sparkSession, db, dates, batch_id, sketches)


def start(
    spark: SparkSession,
    landing_path: str,
    db: str,
    checkpoint: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    sketches: bool = False,
) -> StreamingQuery:
    """Start maintaining ``db``'s tables from event files landing below
    ``landing_path`` (one folder per shard, in arrival order).

    The lookup table ``db.tv_region_map`` must exist (see ``jobs.build_region_map``).
    """
    events = (
        spark.readStream.schema(schemas.WEB_EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_path)
    )
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, db, sketches)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def approx_daily_users(spark: SparkSession, db: str) -> DataFrame:
    """Estimated distinct users per (date, TV region) from the maintained sketches."""
    sketches = spark.table(stream_tables(db)["user_sketches"])
    return sketches.select("date", "tv_region", F.hll_sketch_estimate("users_sketch").cast("bigint").alias("users_approx"))
