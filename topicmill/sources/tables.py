"""File-based output tables with idempotent writes and atomic commits.

Each write is staged in a hidden folder and then renamed to `batch=N`. Readers therefore see only complete
batches, and retrying a committed batch is a no-op. Like Spark's streaming checkpoints, this requires
a file system with atomic renames and a single writer per table. Nothing is ever deleted or
overwritten; `list_superseded_folders` lists the folders that a retention policy can safely remove.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicmill.operators.changelog import latest_per_key, reduce_per_key
from topicmill.operators.joins import semi_join_on_keys
from topicmill.session import empty_dataframe
from topicmill.settings import BATCHES_PER_SNAPSHOT
from topicmill.sources.filesystem import Location

BATCH_COLUMN = "batch"
# Empty marker file that tells other tools to read only the latest batch in a folder.
VERSIONED_MARKER_FILE = "_READ_NEWEST_BATCH_ONLY"

# Reduces any subset of a table's rows to one row per key. Must be associative.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

MERGE_SUM: MergeFunction = partial(reduce_per_key, aggregate=F.sum)
MERGE_MIN: MergeFunction = partial(reduce_per_key, aggregate=F.min)
MERGE_MAX: MergeFunction = partial(reduce_per_key, aggregate=F.max)


def keep_all(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `rows` unchanged. A no-op merge function for tables whose readers tolerate duplicate keys."""
    return rows


def merge_latest_by(*order: str) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by `order`, regardless of arrival order."""
    return partial(latest_per_key, order=order)


class BatchTable:
    """An append-only table whose folder any Spark batch or streaming reader can read.

    Partitioned tables are rebalanced on write, which coalesces each small partition into one file
    and splits large ones across tasks. Disable `rebalance` to control the file layout yourself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = partition_by
        self.rebalance = rebalance

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id in _list_batch_ids(self.spark, self.path)
            if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID that follows the latest committed batch."""
        return max(self.batches(), default=-1) + 1

    def folder_of(self, batch_id: int) -> str:
        """Return the path that a batch is committed to."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return Location(self.spark, self.folder_of(batch_id)).exists()

    def bytes_of(self, batch_id: int) -> int:
        """Return the size of a committed batch in bytes."""
        return Location(self.spark, self.folder_of(batch_id)).total_size()

    def note(self, batch_id: int, name: str) -> int | None:
        """Return the commit metadata value `name` for a batch, or None if it is not set."""
        files = Location(self.spark, self.folder_of(batch_id)).children()
        prefix = f"_{name}_"
        return next(
            (
                int(file.removeprefix(prefix))
                for file in files
                if file.startswith(prefix)
            ),
            None,
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        before_commit: Callable[[str], None] | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Commit `rows` as a batch, with `notes` as integer commit metadata. No-op if the batch already exists.

        `before_commit` is called with the staging path after the write. If it raises, the batch is not committed.
        """
        if self.has_batch(batch_id):
            return
        rows = rows.select(*self.schema.names)
        if self.partition_by and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        rows.write.format(self.file_format).partitionBy(*self.partition_by).save(
            staging_path
        )
        for name, value in (notes or {}).items():
            Location(self.spark, f"{staging_path}/_{name}_{value}").touch()
        if before_commit:
            before_commit(staging_path)
        Location(self.spark, staging_path).rename_to(self.folder_of(batch_id))

    def take_out(
        self, rows: DataFrame, condition: str, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Commit the `rows` that match `condition` as a batch and return the remaining rows.

        A retry reuses the committed split, even if the condition now matches different rows.
        """
        if self.has_batch(batch_id):
            return rows.join(self.read_batch(batch_id), list(keys), "left_anti")
        self.append(rows.filter(condition), batch_id)
        return rows.filter(f"({condition}) IS NOT TRUE")

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not yet in the table, so reruns are idempotent."""
        self.append(rows.join(self.read(), list(keys), "left_anti"), self.next_batch())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch."""
        return self.read_batches([batch_id]).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches, with the batch ID as the last column."""
        schema = self._schema_with_batch()
        folders = [self.folder_of(batch_id) for batch_id in batch_ids]
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            folders, self.file_format, schema, basePath=self.path
        ).select(*schema.names)

    def read_stream(self) -> DataFrame:
        """Read existing and future batches as a stream."""
        Location(self.spark, self.path).make_folder()
        return self.spark.readStream.load(
            self.path, self.file_format, self._schema_with_batch()
        ).drop(BATCH_COLUMN)

    def register(self, name: str) -> None:
        """Register the table in Spark's catalog unless `name` exists. Use `REFRESH TABLE` to see new batches in SQL."""
        folder = Location(self.spark, self.path)
        folder.make_folder()
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name,
                folder.qualified(),
                self.file_format,
                self.schema,
                recursiveFileLookup="true",
            )

    def _schema_with_batch(self) -> StructType:
        return StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])


class VersionedTable(BatchTable):
    """A table in which each batch is a full version that supersedes all earlier ones."""

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        before_commit: Callable[[str], None] | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Commit `rows` as version `batch_id`, unless that version already exists."""
        super().append(rows, batch_id, before_commit, notes)
        Location(self.spark, f"{self.path}/{VERSIONED_MARKER_FILE}").touch()

    def replace(
        self, rows: DataFrame, before_commit: Callable[[str], None] | None = None
    ) -> DataFrame:
        """Commit `rows` as the latest version and read it back."""
        self.append(rows, self.next_batch(), before_commit)
        return self.read()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one prior to batch `before`."""
        return self.read_batches(self.batches(before)[-1:]).drop(BATCH_COLUMN)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as the latest version of the table at `path` and read it back."""
    return VersionedTable(
        rows.sparkSession, path, rows.schema, partition_by=partition_by
    ).replace(rows)


class DailyTable(BatchTable):
    """A table in which each batch replaces a date range. The first partition column must be the date."""

    _RANGE_MARK = "_days"

    def replace_days(self, rows: DataFrame, first: date, last: date) -> None:
        """Replace the dates `first` to `last` (inclusive) with `rows`. Dates without rows become empty."""

        def write_range_marker(folder: str) -> None:
            Location(self.spark, f"{folder}/{self._RANGE_MARK}_{first}_{last}").touch()

        self.append(
            rows.filter(self._is_between(first, last)),
            self.next_batch(),
            write_range_marker,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read each date from the latest batch that covers it. Superseded partitions are pruned."""
        batch_ids = self.batches(before)
        when_clauses = " ".join(
            f"WHEN {self._is_covered_by(batch)} THEN {batch}"
            for batch in reversed(batch_ids)
        )
        rows = self.read_batches(batch_ids)
        return (
            rows.filter(f"{BATCH_COLUMN} = CASE {when_clauses} END")
            if batch_ids
            else rows
        ).drop(BATCH_COLUMN)

    def _is_covered_by(self, batch_id: int) -> str:
        names = Location(self.spark, self.folder_of(batch_id)).children()
        first, last = next(
            name for name in names if name.startswith(self._RANGE_MARK)
        ).split("_")[-2:]
        return self._is_between(date.fromisoformat(first), date.fromisoformat(last))

    def _is_between(self, first: date, last: date) -> str:
        return f"{self.partition_by[0]} BETWEEN DATE '{first}' AND DATE '{last}'"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows to `changes/`, which also serves as the change feed. Changes are
    periodically compacted into a snapshot, sorted by key so that filters on the first key can skip most data.
    Compaction is size-tiered: a new snapshot merges earlier ones only if they are not much larger, and otherwise
    references them as its base. Each row is therefore rewritten only a logarithmic number of times.

    Without a `merge` function, the row from the latest batch is kept, and keys must be unique within each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: MergeFunction | None = None,
    ):
        self.keys = keys
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", self.changes.schema)
        self._merge = merge

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge `rows` into the table. Idempotent for a given `batch_id`."""
        rows = rows.select(*self.changes.schema.names)
        self.changes.append(
            self._merge(rows, self.keys) if self._merge else rows, batch_id
        )
        snapshot_ids, change_ids = self._parts(before=batch_id + 1)
        if len(change_ids) >= BATCHES_PER_SNAPSHOT.of(self.changes.spark):
            ids_to_merge = []
            total_bytes = sum(map(self.changes.bytes_of, change_ids))
            while (
                snapshot_ids
                and (snapshot_bytes := self._snapshots.bytes_of(snapshot_ids[-1]))
                <= 2 * total_bytes
            ):
                ids_to_merge = [*ids_to_merge, snapshot_ids.pop()]
                total_bytes = total_bytes + snapshot_bytes
            merged_df = self._merged(ids_to_merge, change_ids).sortWithinPartitions(
                *self.keys
            )
            self._snapshots.append(
                merged_df,
                batch_id,
                notes={"base": snapshot_ids[-1]} if snapshot_ids else None,
            )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by one batch."""
        return self.changes.read_batch(batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        `among` is a semi-join filter with some or all of the key columns. Only matching rows are merged and returned.
        """
        return self._merged(*self._parts(before), among)

    def _merged(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        among: DataFrame | None = None,
    ) -> DataFrame:
        rows = self.changes.read_batches(change_ids)
        if snapshot_ids:
            rows = rows.unionByName(self._snapshots.read_batches(snapshot_ids))
        if among is not None:
            rows = semi_join_on_keys(rows, among, among.columns)
        if len(snapshot_ids) + len(change_ids) > 1:
            rows = (
                self._merge(rows.drop(BATCH_COLUMN), self.keys)
                if self._merge
                else latest_per_key(rows, self.keys, [BATCH_COLUMN])
            )
        return rows.select(*self.changes.schema.names)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot chain (oldest first, possibly empty) and of later change batches."""
        latest_id = max(self._snapshots.batches(before), default=None)
        change_ids = [
            batch_id
            for batch_id in self.changes.batches(before)
            if latest_id is None or batch_id > latest_id
        ]
        return _get_snapshot_chain(self._snapshots, latest_id), change_ids


def _get_snapshot_chain(table: BatchTable, snapshot_id: int | None) -> list[int]:
    return (
        []
        if snapshot_id is None
        else [*_get_snapshot_chain(table, table.note(snapshot_id, "base")), snapshot_id]
    )


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest version's folder if `path` is a versioned table, otherwise `path` itself."""
    if not Location(spark, f"{path}/{VERSIONED_MARKER_FILE}").exists():
        return path
    return f"{path}/{BATCH_COLUMN}={max(_list_batch_ids(spark, path), default=0)}"


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of a versioned or keyed table that are superseded by its last two versions or snapshots.

    The previous version or snapshot is retained for in-flight readers. Other table types return an empty list.
    """
    names = Location(spark, path).children()
    if VERSIONED_MARKER_FILE in names:
        return [
            f"{path}/{BATCH_COLUMN}={batch_id}"
            for batch_id in _list_batch_ids(spark, path)[:-2]
        ]
    table = BatchTable(spark, f"{path}/snapshots", StructType())
    snapshot_ids = table.batches()
    if len(snapshot_ids) < 2:
        return []
    retained_ids = _get_snapshot_chain(table, snapshot_ids[-2]) + _get_snapshot_chain(
        table, snapshot_ids[-1]
    )
    compacted_ids = [
        batch_id
        for batch_id in _list_batch_ids(spark, f"{path}/changes")
        if batch_id <= snapshot_ids[-2]
    ]
    superseded_snapshots = [
        table.folder_of(batch_id)
        for batch_id in snapshot_ids
        if batch_id not in retained_ids
    ]
    return superseded_snapshots + [
        f"{path}/changes/{BATCH_COLUMN}={batch_id}" for batch_id in compacted_ids
    ]


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    names = Location(spark, path).children()
    return sorted(
        int(name.removeprefix(f"{BATCH_COLUMN}="))
        for name in names
        if name.startswith(f"{BATCH_COLUMN}=")
    )
