"""Tuning settings read from the Spark session. They affect query plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that a deployment can override with `--conf name=value`."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum average number of rows per slice of a hot key.
SLICE_ROWS = Setting("spark.topicmill.hotKeys.sliceRows", 20_000)

# Maximum number of slice boundaries across hot keys, which bounds the data collected to the driver.
# A slice holds at least 1/N of all rows, where N is this value.
MAX_SLICE_BOUNDARIES = Setting("spark.topicmill.hotKeys.maxCuts", 32_768)

# Maximum number of word updates sent inline to every task; a longer history is joined instead.
MAX_INLINE_WORD_UPDATES = Setting("spark.topicmill.words.inlineUpdates", 5_000)

# Maximum number of exporter rules compiled into one pass over the readings.
RULES_PER_PASS = Setting("spark.topicmill.exporter.rulesPerPass", 200)

# Number of change batches after which a keyed table writes a new snapshot.
BATCHES_PER_SNAPSHOT = Setting("spark.topicmill.tables.batchesPerSnapshot", 20)

# Maximum input size per micro-batch while a file stream catches up on a backlog.
BATCH_GIGABYTES = Setting("spark.topicmill.streams.batchGigabytes", 256)

# Target partition size for a topic's cached micro-batch, measured as compressed shuffle data.
PART_MEGABYTES = Setting("spark.topicmill.streams.partMegabytes", 16)
