"""JDBC sink for loading a table into a SQL database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.staging import fresh_folder, is_local, stage

SETTING_PREFIX = "spark.tillroll.database."

_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor. ``properties`` may include user and password.

    ``connections`` limits concurrent write tasks. By default, each partition opens a connection.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int | None = None

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Load ``df`` into a staging table in parallel, then swap it in for ``table``.

        A task retried after its commit inserts duplicate rows, so the load is retried on a row
        count mismatch. The existing table stays in place until a load succeeds.
        """
        if not (table.isascii() and table.isidentifier()):
            raise ValueError(f"Not a plain table name: {table!r}")
        # Materialize first so the connection limit does not also reduce upstream parallelism.
        spark, staged_df = df.sparkSession, stage(df)
        expected_count = staged_df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
            try:
                self._load(staged_df, staging_table)
                loaded_count = self.row_count(spark, staging_table).first()[0]
                if loaded_count == expected_count:
                    self._swap(spark, staging_table, table)
                    return
            finally:
                with self._transaction(spark) as connection:
                    _drop_table_if_exists(connection, staging_table)
        raise RuntimeError(
            f"Loaded {loaded_count} rows for {table}, expected {expected_count}"
        )

    def row_count(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the row count as a single-row DataFrame, pushing the count to the database."""
        query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        count_df = spark.read.jdbc(self.url, query, properties=dict(self.properties))
        return count_df.select(count_df[0].cast("long").alias("row_count"))

    def _load(self, df: DataFrame, table: str) -> None:
        coalesced_df = df.coalesce(self.connections) if self.connections else df
        writer = coalesced_df.write.options(batchsize=10_000)
        writer.jdbc(self.url, table, properties=dict(self.properties))

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        """Swap in the staging table. Some databases auto-commit DDL, so drop the old table last."""
        backup_table = f"{staging_table}_old"
        try:
            with self._transaction(spark) as connection:
                if _table_exists(connection, table):
                    self._rename(connection, table, backup_table)
                self._rename(connection, staging_table, table)
        except BaseException:
            with self._transaction(spark) as connection:
                if _table_exists(connection, backup_table):
                    self._rename(connection, backup_table, table)
            raise
        with self._transaction(spark) as connection:
            _drop_table_if_exists(connection, backup_table)

    def _rename(self, connection, old_name: str, new_name: str) -> None:
        is_derby_or_db2 = self.url.startswith(("jdbc:derby:", "jdbc:db2:"))
        prefix = (
            f"RENAME TABLE {old_name}"
            if is_derby_or_db2
            else f"ALTER TABLE {old_name} RENAME"
        )
        connection.createStatement().execute(f"{prefix} TO {new_name}")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_session_database(spark: SparkSession) -> Database:
    """Return the database set by ``spark.tillroll.database.url``, ``.user`` and ``.password``.

    ``.connections`` optionally limits concurrent writes. A local session without a URL gets a new
    embedded Derby database for testing. Only its own process can access that database, so a URL
    is required on a cluster.
    """
    settings = {
        name: value
        for name in ("url", "user", "password")
        if (value := spark.conf.get(SETTING_PREFIX + name, None))
    }
    connections = int(spark.conf.get(f"{SETTING_PREFIX}connections", "0")) or None
    if "url" in settings:
        return Database(settings.pop("url"), settings, connections)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    derby_dir = fresh_folder(spark, "database").removeprefix("file:")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{derby_dir}.log"
    )
    return Database(f"jdbc:derby:{derby_dir};create=true", connections=connections)


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    normalized_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    normalized_name = (
        table.lower() if metadata.storesLowerCaseIdentifiers() else normalized_name
    )
    result_set = metadata.getTables(None, connection.getSchema(), normalized_name, None)
    exists = False
    while result_set.next():
        exists = exists or result_set.getString("TABLE_NAME") == normalized_name
    return exists


def _drop_table_if_exists(connection, table: str) -> None:
    if _table_exists(connection, table):
        connection.createStatement().execute(f"DROP TABLE {table}")
