"""A keyed table in a SQL database, written and read by the executors over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.session import get_settings_by_prefix

# Session settings with this prefix become JDBC options, such as ``user`` and ``password``.
OPTION_PREFIX = "spark.gaugeline.jdbc."
# Cap concurrent database connections regardless of cluster size.
DEFAULT_OPTIONS = {"numPartitions": "16"}
MAX_KEY_LENGTH = 1024


class DatabaseTable:
    """A JDBC table that supports upserts by key.

    If the database replaces rows by key natively (``replaces_by_key``), rows are simply appended.
    Otherwise they are loaded into a staging table and merged in a single transaction. Writes are
    idempotent either way. String key columns should use an exact-match (binary) collation.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str],
        replaces_by_key: bool = False,
    ) -> None:
        self.spark = spark
        self.url = url
        self.table = table
        self.keys = tuple(keys)
        self.options = DEFAULT_OPTIONS | get_settings_by_prefix(spark, OPTION_PREFIX)
        self.replaces_by_key = replaces_by_key

    def create_if_missing(self, schema: str) -> None:
        """Create the table, without an index, if it does not exist."""
        self._write(
            self.spark.createDataFrame([], schema).limit(0), self.table, "ignore"
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys."""
        if self.replaces_by_key:
            self._write(df, self.table, "append")
            return
        table = self.table
        columns = ", ".join(map(self._quoted, df.columns))
        key_condition = " AND ".join(
            f"s.{key} = {table}.{key}" for key in map(self._quoted, self.keys)
        )
        with self._staged(df) as staging_table:
            self._execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {key_condition})",
                # Deduplicate, because a task retried after committing stages its rows twice.
                f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
            )

    def read(self, split_by: str) -> DataFrame:
        """Read the table, range-partitioned on the numeric or timestamp column ``split_by``."""
        column = self._quoted(split_by)
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table}) extent"
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.options
        )
        low, high = bounds_df.select(
            col("low").cast("string"), col("high").cast("string")
        ).first()
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": low,
            "upperBound": high,
        }
        options = self.options if low is None else self.options | partition_options
        return self.spark.read.jdbc(self.url, self.table, properties=options)

    def _quoted(self, identifier: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(identifier)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        self._write(df.limit(0), staging_table, "errorifexists")
        try:
            self._write(df, staging_table, "append")
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        # By default Spark maps string keys to CLOB/TEXT, which many databases cannot compare.
        string_keys = (
            name for name, dtype in df.dtypes if name in self.keys and dtype == "string"
        )
        column_types = ", ".join(
            f"{name} VARCHAR({MAX_KEY_LENGTH})" for name in string_keys
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        df.write.jdbc(self.url, table, mode=mode, properties=options | self.options)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
