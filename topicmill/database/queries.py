"""Run the database jobs on a directory of input tables, writing outputs to the session's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.database import capture, changes
from topicmill.session import new_work_folder
from topicmill.sources.inputs import USER_CHANGES
from topicmill.sources.tables import replace_table


def user_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records published for the snapshot and all subsequent changes and tombstones."""
    job = capture.ChangeCapture(spark, new_work_folder(spark, "change-capture"))
    job.take_snapshot(USER_CHANGES.load(spark, data_dir))
    return job.run(USER_CHANGES.stream(spark, data_dir)).rows()


def user_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the snapshot and return the resulting replica of the users table."""
    job = capture.TableReplica(spark, new_work_folder(spark, "user-replica"))
    job.take_snapshot(USER_CHANGES.load(spark, data_dir))
    return job.run(USER_CHANGES.stream(spark, data_dir)).users()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every user row."""
    history = changes.build_version_history(USER_CHANGES.load(spark, data_dir))
    return replace_table(history, new_work_folder(spark, "user-history"))


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the current users table and its initial snapshot."""
    return changes.diff_against_snapshot(USER_CHANGES.load(spark, data_dir))
