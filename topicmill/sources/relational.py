"""Relational sources for full-table reads."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

JDBC_FETCH_SIZE = 10_000

log = logging.getLogger(__name__)


class RelationalSource(Protocol):
    """A source whose tables can be read by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the current contents of the table."""


@dataclass(frozen=True)
class JdbcSource:
    """A database accessed over JDBC. `options` are passed to Spark's JDBC reader, for example the user.

    A table listed in `predicates` is read with one task per predicate; these SQL conditions must together match
    each row exactly once. Any other table is read in `connections` parallel ranges of an integer partition column:
    the one given in `split_columns`, or else its first. Without such a column, a single task reads the table and
    a warning is logged.
    """

    url: str
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict)
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the current contents of the table."""
        if table in self.predicates:
            properties = {"fetchsize": str(JDBC_FETCH_SIZE), **self.options}
            return spark.read.jdbc(
                self.url,
                table,
                predicates=list(self.predicates[table]),
                properties=properties,
            )
        unpartitioned_df = self._load(spark, dbtable=table)
        integer_columns = [
            column.name
            for column in unpartitioned_df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        partition_column = self.split_columns.get(table) or next(
            iter(integer_columns), None
        )
        if not partition_column:
            log.warning(
                "Reading %s in a single task: it has no integer column and no predicates",
                table,
            )
        bounds = partition_column and self._bounds(spark, table, partition_column)
        if not bounds:
            return unpartitioned_df
        return self._load(
            spark,
            dbtable=table,
            partitionColumn=partition_column,
            numPartitions=self.connections,
            **bounds,
        )

    def _bounds(
        self, spark: SparkSession, table: str, column: str
    ) -> dict[str, int] | None:
        """Query the database for the column's minimum and maximum. Return None for an empty table."""
        quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)
        low, high = self._load(
            spark,
            query=f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}",
        ).first()
        return None if low is None else {"lowerBound": low, "upperBound": high}

    def _load(self, spark: SparkSession, **read_options: str | int) -> DataFrame:
        options = {
            "url": self.url,
            "fetchsize": JDBC_FETCH_SIZE,
            **self.options,
            **read_options,
        }
        return spark.read.format("jdbc").options(**options).load()


@dataclass(frozen=True)
class CatalogSource:
    """Tables and views registered with Spark SQL, optionally scoped to one catalog or database."""

    namespace: str = ""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the current contents of the table."""
        qualified_name = f"{self.namespace}.{table}" if self.namespace else table
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)
