"""Input tables and their declared schemas. Schemas are never inferred from data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from topicmill.settings import BATCH_GIGABYTES
from topicmill.sources import kafka
from topicmill.sources.compacted import Archive
from topicmill.sources.filesystem import Location
from topicmill.sources.tables import BATCH_COLUMN, resolve_current_folder

LOG_COLUMNS = "log_offset bigint, log_partition int, log_time timestamp"
# Identifies a record within its topic. Rows with the same position are duplicates.
POSITION_COLUMNS = ["log_partition", "log_offset"]
# The order in which updates to a key are applied.
LOG_ORDER = ["log_time", *POSITION_COLUMNS]

USER_ROW_TYPE = "struct<id:bigint, name:string, private_info:string>"


def file_stream_reader(
    spark: SparkSession, batch_limit: int | None = None
) -> DataStreamReader:
    """Return a stream reader whose micro-batches are limited to `batch_limit` files, or by size if it is not set.

    It accepts files of any age. By default, Spark skips a file copied in with a modification time over a week old.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batch_limit:
        return reader.option("maxFilesPerTrigger", batch_limit)
    return reader.option("maxBytesPerTrigger", BATCH_GIGABYTES.of(spark) * 1024**3)


@dataclass(frozen=True)
class Input:
    """An input dataset, stored in a Parquet file, a folder of Parquet files or a Kafka topic."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read all data currently at `location` as a batch."""
        if kafka.is_kafka_address(location):
            return kafka.load(spark.read, location, self.schema)
        archive = Archive(spark, location)
        if archive.generations().batches():
            return archive.records().select(*self.columns)
        return (
            spark.read.schema(self.schema)
            .parquet(resolve_current_folder(spark, location))
            .select(*self.columns)
        )

    def read_stream(
        self, spark: SparkSession, location: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Read `location` as a stream, starting from the earliest data.

        A micro-batch holds at most `batch_limit` files or Kafka records. By default, files are limited by size.
        """
        if kafka.is_kafka_address(location):
            return kafka.load(spark.readStream, location, self.schema, batch_limit)
        reader = file_stream_reader(spark, batch_limit).schema(
            f"{self.schema}, {BATCH_COLUMN} bigint"
        )
        # A file stream requires a folder or a glob, so a single file is passed as a glob.
        folder, separator, name = location.rpartition("/")
        path = (
            location
            if Location(spark, location).file_size() is None
            else f"{folder}{separator}{{{name}}}"
        )
        return reader.parquet(path).select(*self.columns)

    def path_in(self, data_dir: str) -> str:
        """Return this input's path under `data_dir`, the folder that holds all inputs."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this input from `data_dir` as a batch."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Read this input from `data_dir` as a stream."""
        return self.read_stream(spark, self.path_in(data_dir), batch_limit)


DIRECT_MESSAGES = Input(
    "direct_messages", f"{LOG_COLUMNS}, recipient string, payload string"
)
BLOCK_LIST_UPDATES = Input(
    "block_list_updates", f"{LOG_COLUMNS}, recipient string, payload string"
)
BLOCKED_WORD_UPDATES = Input(
    "blocked_word_updates", f"{LOG_COLUMNS}, word string, marker string"
)
TOPIC_RECORDS = Input(
    "topic_records", f"{LOG_COLUMNS}, topic string, record_key binary, payload binary"
)
CHAT_ARRIVALS = Input(
    "chat_arrivals",
    f"arrival_id bigint, arrived_at timestamp, topic string, {LOG_COLUMNS}, record_key string, payload string",
)
CHAT_LINES = Input("chat_lines", "line_id bigint, batch_no int, line_text string")
PRODUCT_FILES = Input(
    "product_files",
    "file_id bigint, file_path string, loaded_at timestamp, file_text string",
)
BAN_COMMANDS = Input(
    "ban_commands",
    "command_id bigint, issued_at timestamp, ban_names array<string>, unban_names array<string>",
)
SEARCH_REQUESTS = Input(
    "search_requests", "request_id bigint, requested_at timestamp, term string"
)
USER_CHANGES = Input(
    "user_changes",
    "change_id bigint, user_id bigint, op string, lsn bigint, tx_id bigint, changed_at timestamp, "
    f"before_row {USER_ROW_TYPE}, after_row {USER_ROW_TYPE}",
)
METRIC_SAMPLES = Input(
    "metric_samples",
    "metric_name string, label_map map<string,string>, sampled_at timestamp, sample_value double",
)
BEAN_READINGS = Input(
    "bean_readings",
    "reading_id bigint, instance_name string, read_at timestamp, object_name string, attribute_name string, "
    "number_value double, text_value string",
)
EXPORTER_RULES = Input(
    "exporter_rules",
    "rule_no bigint, rule_kind string, rule_pattern string, name_template string, "
    "label_templates array<struct<label_name:string, label_value:string>>, metric_type string, "
    "fixed_value double, value_factor double, snake_case boolean",
)


def to_topic_records(records_df: DataFrame, topic: str) -> DataFrame:
    """Convert one topic's records to the `TOPIC_RECORDS` schema. The last two columns must be the key and value."""
    key_value_columns = [
        F.col(column).cast("binary") for column in records_df.columns[-2:]
    ]
    topic_records_df = records_df.select(
        "log_offset", "log_partition", "log_time", F.lit(topic), *key_value_columns
    )
    return topic_records_df.toDF(*TOPIC_RECORDS.columns)
