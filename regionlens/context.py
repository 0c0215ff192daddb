"""Session-level settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every entry point wants: exact UTC date handling and adaptive
# execution (runtime partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(app: str = "regionlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders made for applications whose session names no shared folder.
_FALLBACK_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs write their tables and lineage cuts beneath it.  Without that
    setting, the checkpoint folder already set on the SparkContext is used;
    failing both, a session whose executors run on this machine (a laptop or a
    test) gets one fresh folder per application, set as the checkpoint folder.
    On a cluster that is an error, since other machines would not see it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    context = _context(spark)
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"spark.checkpoint.dir must name a folder that all executors of {master or 'the cluster'} share")
    app = context.applicationId if context is not None else "session"
    if app not in _FALLBACK_DIRS:
        _FALLBACK_DIRS[app] = tempfile.mkdtemp(prefix="regionlens-")
        if context is not None:
            context.setCheckpointDir(_FALLBACK_DIRS[app])
    return _FALLBACK_DIRS[app]


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, never used path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored_copy(frame: DataFrame, label: str = "stored") -> DataFrame:
    """Write ``frame`` once below the shared folder and read it from there.

    What is derived from the copy several times does not run its source again,
    reads only the columns it needs, and allows the source to be overwritten.
    """
    path = fresh_location(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new namespace whose tables live below the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` write below the shared folder."""
    folder = shared_dir(spark)
    context = _context(spark)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder
