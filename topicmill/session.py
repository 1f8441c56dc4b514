"""Spark session setup and the shared folder where jobs store intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.settings import PART_MEGABYTES

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Applied by `build_session` at session startup.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run the same few dozen stages in every batch; a small codegen cache would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only where the deployment has not set its own value.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE coalesce a cached result's partitions to match its size, which reduces the number of output files.
    COALESCE_CACHED_SETTING: "true",
    # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Minimum initial number of shuffle partitions in `cached_in_parts`, before AQE coalesces them.
FINE_PARTITION_COUNT = 1024

# Cache of the sessions used by `forced_setting`, which are slow to create.
_AUXILIARY_SESSIONS = {}


def build_session(
    app_name: str = "topicmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. `settings` overrides any of them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _set_missing_settings(spark, PREFERRED_SETTINGS)
    return spark


def use_preferred_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply `PREFERRED_SETTINGS` to a session that was built elsewhere.

    Streams and caches created inside the block retain these settings.
    """
    return lent_settings(spark, PREFERRED_SETTINGS)


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping any that the deployment has already set."""
    applied_names = _set_missing_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_names:
            spark.conf.unset(name)


@contextmanager
def forced_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one setting for expressions built inside a `with` block, without modifying any existing session."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    if (cache_key := (spark.sparkContext, name, value)) not in _AUXILIARY_SESSIONS:
        auxiliary_session = spark._jsparkSession.newSession()
        auxiliary_session.conf().set(name, value)
        _AUXILIARY_SESSIONS[cache_key] = auxiliary_session
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(_AUXILIARY_SESSIONS[cache_key])
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_names:
        spark.conf.set(name, settings[name])
    return missing_names


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether a shared folder has been configured or created."""
    return bool(
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster never does, because
    files on one machine would be lost with it.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="topicmill-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return the folder for this application's intermediate results. It can be deleted once the application ends."""
    return f"{get_shared_folder(spark)}/run-{spark.sparkContext.applicationId}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the run folder."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing Parquet to the shared folder, which survives executor loss.

    Unlike a `checkpoint`, the table supports column pruning and gives the optimizer its true size. A
    checkpoint inherits its source plan's size estimate, which each iteration of a join loop would square.
    """
    path = new_work_folder(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block, so several outputs can be written from it."""
    with use_preferred_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_in_parts(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache shuffled `rows` like `cached`, but let the partition count, not the partition size, grow with the data.

    By default, Spark caps the count at the session's shuffle partitions and sizes partitions by their compressed
    shuffle bytes. Payloads take several times as much space in the cache, where each partition is a single block.
    """
    conf = rows.sparkSession.conf
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_settings = {
        initial_partitions_key: str(
            max(
                FINE_PARTITION_COUNT,
                int(
                    conf.get(initial_partitions_key, None)
                    or conf.get("spark.sql.shuffle.partitions")
                ),
            )
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{PART_MEGABYTES.of(rows.sparkSession)}m",
    }
    # Without coalescing, even a small batch would be written as one file per initial partition.
    can_coalesce = (
        conf.get(
            COALESCE_CACHED_SETTING, PREFERRED_SETTINGS[COALESCE_CACHED_SETTING]
        ).lower()
        == "true"
    )
    with ExitStack() as stack:
        # The cache retains the settings it was created with, while downstream writes use the session's own.
        with _override_settings(
            rows.sparkSession, partition_settings if can_coalesce else {}
        ):
            stack.enter_context(cached(rows))
        yield rows


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
