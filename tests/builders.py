"""Builders for small test inputs. All data that the tests pass to them is synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.sources.inputs import Input

START = datetime(2026, 3, 2)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(schema: Input | str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.schema if isinstance(schema, Input) else schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: Input | str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def deliver(folder: Path, schema: Input | str, rows: Iterable[tuple] | pa.Table) -> str:
    """Write a Parquet file to `folder` with a later modification time than existing files, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    part_index = len(list(folder.glob("part-*")))
    temp_path = folder / f".{part_index}"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(schema, rows),
        temp_path,
    )
    os.utime(temp_path, (temp_path.stat().st_mtime + part_index,) * 2)
    temp_path.rename(folder / f"part-{part_index}.parquet")
    return str(folder)


def message(sender: str | None, text: str | None) -> str:
    """Build the JSON payload of a direct message."""
    return json.dumps({"message": text, "fromUser": sender})


def make_chat_line(
    sender: str | None, recipient: str | None, millis: int | None = 0
) -> str:
    """Build the JSON line for a chat event."""
    return json.dumps(
        {
            "user_id": sender,
            "recipient_id": recipient,
            "message": "hi",
            "timestamp": millis,
        }
    )


def product(name: str, category: str | None = None, **members: object) -> str:
    """Build the contents of a product file, in the multiline JSON format that shops produce."""
    return json.dumps(
        {"product_id": name, "name": name, "category": category, **members},
        indent=2,
        ensure_ascii=False,
    )


def make_tagged_payload(schema_id: int, json_text: str) -> bytes:
    """Build a payload prefixed with a zero magic byte and a four-byte schema id."""
    return b"\x00" + schema_id.to_bytes(4, "big") + json_text.encode()
