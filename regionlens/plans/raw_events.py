"""The stored raw events: landing deliveries and erasing devices.

``raw_events`` holds the events as delivered, one partition per daily shard.
Both jobs find out first which shards change and write only these.  A rerun
after a stop finishes the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from regionlens import schemas
from regionlens.context import stored_copy
from regionlens.functions.metrics import money_sum
from regionlens.plans import event_ledger, jobs
from regionlens.sources import tables

REQUIRED = ["event_date", "event_timestamp", "event_name"]
CLUSTER = ["event_date", "event_timestamp"]
DELIVERED = StructType([field for field in schemas.WEB_EVENTS if field.name != "shard"])


def raw_table(db: str) -> str:
    return f"{db}.raw_events"


def rejected_table(db: str) -> str:
    return f"{db}.rejected_lines"


def _fits(value: Column, kind: DataType) -> Column:
    """Whether a JSON value has the declared type, without converting it; nulls fit any."""
    found = F.schema_of_variant(value)
    if isinstance(kind, StructType):
        right = found.startswith("OBJECT<")
        for field in kind:
            right &= _fits(F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType)
    elif isinstance(kind, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        right = found.startswith("ARRAY<") & F.forall(items, lambda item: _fits(item, kind.elementType))
    elif isinstance(kind, (StringType, LongType)):
        right = found == F.lit("STRING" if isinstance(kind, StringType) else "BIGINT")
    else:
        right = found.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.coalesce(value.isNull() | (found == "VOID") | right, F.lit(False))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all deliveries below ``path``: ``shard``, ``line`` and the ``event`` it holds.

    A delivery is a folder named after its shard.  ``event`` is NULL unless the
    line is one JSON object whose fields have their declared types and which
    has a date, a time and a name.  Unknown fields are ignored.
    """
    shard = F.element_at(F.split("_metadata.file_path", "/"), -2)
    lines = spark.read.text(f"{path.rstrip('/')}/*").select(shard.alias("shard"), F.col("value").alias("line"))
    # Between brackets, anything after the object makes the line invalid.
    parsed = lines.withColumn("json", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))))
    only = F.try_variant_get("json", "$[0]", "variant")
    event = F.try_variant_get("json", "$[0]", DELIVERED.simpleString())
    whole = (F.size(F.try_variant_get("json", "$", "array<variant>")) == 1) & _fits(only, DELIVERED)
    for name in REQUIRED:
        whole &= event[name].isNotNull()
    return parsed.select("shard", "line", F.when(whole, event).alias("event"))


def _replace_shards(rows: DataFrame, table: str, shards: list[str], cluster: list[str]) -> None:
    """Make the table's rows of ``shards`` those of ``rows``, a stored copy."""
    if not shards:
        return
    held = {row[0] for row in rows.select("shard").distinct().collect()}
    if held:
        tables.overwrite_partitions(rows, table, cluster, "shard", stored=True)
    tables.drop_partitions(rows.sparkSession, table, "shard", [shard for shard in shards if shard not in held])


def _per_date(events: DataFrame) -> DataFrame:
    """Rows per shard and event date, and a sum of their hashes that no order changes."""
    text = F.to_json(F.struct(*DELIVERED.names), {"ignoreNullFields": "false"})
    digest = F.sum(F.xxhash64(text).cast("decimal(20,0)"))
    return events.groupBy("shard", "event_date").agg(F.count("*").alias("rows"), digest.alias("digest"))


def ingest_deliveries(spark: SparkSession, path: str, db: str) -> DataFrame:
    """Land the deliveries below ``path``, each of which restates its shard whole.

    Lines without a valid event go to ``rejected_lines`` as they are.  Returns
    ``rows_before`` and ``rows_after`` for each shard and event date whose rows
    changed; shards without a change aren't written.  A folder without any
    line is no delivery.
    """
    raw, rejected = raw_table(db), rejected_table(db)
    tables.ensure_table(spark.createDataFrame([], schemas.WEB_EVENTS), raw, ["shard"])
    tables.ensure_table(spark.createDataFrame([], "line string, shard string"), rejected, ["shard"])
    lines = stored_copy(read_deliveries(spark, path), "deliveries")
    shards = [row[0] for row in lines.select("shard").distinct().collect()]
    events = lines.where("event IS NOT NULL").select("event.*", "shard")

    after = _per_date(events).withColumnsRenamed({"rows": "rows_after", "digest": "new"})
    before = _per_date(spark.table(raw).where(F.col("shard").isin(shards))).withColumnsRenamed({"rows": "rows_before", "digest": "old"})
    both = before.join(after, ["shard", "event_date"], "full").where("NOT (rows_before <=> rows_after AND old <=> new)")
    changed = stored_copy(both.select("shard", "event_date", "rows_before", "rows_after").fillna(0), "changed")

    _replace_shards(lines.where("event IS NULL").select("line", "shard"), rejected, shards, ["line"])
    stale = [row[0] for row in changed.select("shard").distinct().collect()]
    _replace_shards(events.where(F.col("shard").isin(stale)), raw, stale, CLUSTER)
    return changed


def erase_devices(devices: DataFrame, db: str) -> DataFrame:
    """Erase all events of ``devices`` (``user_pseudo_id``) from the tables of ``db``.

    The raw events, the session table and what is derived from it end up as if
    the events had never arrived.  A session belongs to one device, so the
    other sessions of a date are kept and its rollups summed up again from
    them.  Returns the erased ``events``, ``sessions`` and ``revenue`` per
    ``dt``.  NULL, repeated and unknown ids have no effect.  Lines that
    ``ingest_deliveries`` rejected aren't searched.

    Raw events go last: as long as a device has some, a rerun finds its dates.
    """
    spark, raw = devices.sparkSession, raw_table(db)
    listed = stored_copy(devices.select("user_pseudo_id").where("user_pseudo_id IS NOT NULL").distinct(), "devices")
    theirs = lambda frame: frame.join(listed, "user_pseudo_id", "left_semi")
    others = lambda frame: frame.join(listed, "user_pseudo_id", "left_anti")

    dt = F.to_date("event_date", "yyyyMMdd").alias("dt")
    found = stored_copy(theirs(spark.table(raw)).groupBy(dt, "shard").agg(F.count("*").alias("events")), "erased-events")
    dates = [row[0] for row in found.select("dt").distinct().collect()]
    shards = [row[0] for row in found.select("shard").distinct().collect()]

    sessions = tables.read_table(spark, jobs.table_names(db)["sessions"], schemas.CLASSIFIED_COLUMNS).where(F.col("dt").isin(dates))
    gone = theirs(sessions).groupBy("dt").agg(F.count("*").alias("sessions"), money_sum("revenue").alias("revenue"))
    report = found.groupBy("dt").agg(F.sum("events").alias("events")).join(gone, "dt", "left").fillna(0)
    report = stored_copy(report.select("dt", "events", "sessions", "revenue"), "erased")
    if dates:
        event_ledger.strike(spark, db, min(dates), max(dates))
        jobs.rewrite_dates(stored_copy(others(sessions), "kept-sessions"), db, dates)
        jobs.forget_users(listed, db, dates)
        for table in (jobs.table_names(db)["event_quarantine"], raw):
            if spark.catalog.tableExists(table):
                kept = others(spark.table(table).where(F.col("shard").isin(shards)))
                _replace_shards(stored_copy(kept, "kept-events"), table, shards, CLUSTER)
    return report
