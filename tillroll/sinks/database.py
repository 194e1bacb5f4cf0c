"""Sinks for report tables: a JDBC database, or the Spark catalog as a fallback."""

import logging
import uuid
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local_mode

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillroll.jdbcUrl"
MAX_CONNECTIONS = 8


@dataclass(frozen=True)
class JdbcDatabase:
    """A database defined by a JDBC URL and connection properties such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def replace(self, table: str, df: DataFrame, column_types: str) -> None:
        """Overwrite a table with the distinct rows of ``df`` in one transaction, creating the table if needed.

        Tasks write to a dedicated staging table, so readers never see a partial report and rows inserted twice
        by a retried task are deduplicated. An existing table keeps its indexes and grants.
        """
        staging = f"{table}_{uuid.uuid4().hex[:8]}"
        options = {
            "createTableColumnTypes": column_types,
            "numPartitions": MAX_CONNECTIONS,
        }
        df.limit(0).write.options(**options).jdbc(
            self.url, table, "ignore", self.properties
        )
        df.limit(0).write.options(**options).jdbc(
            self.url, staging, "error", self.properties
        )
        spark = df.sparkSession
        try:
            df.write.options(**options).jdbc(
                self.url, staging, "append", self.properties
            )
            self._transact(
                spark,
                f"DELETE FROM {table}",
                f"INSERT INTO {table} SELECT DISTINCT * FROM {staging}",
            )
        finally:
            self._transact(spark, f"DROP TABLE {staging}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise


@dataclass(frozen=True)
class CatalogDatabase:
    """External tables in the session catalog, with their data files under ``folder``."""

    folder: str

    def replace(self, table: str, df: DataFrame, column_types: str) -> None:
        """Write ``df`` to a new location and point the table at it. ``column_types`` is ignored for Parquet."""
        location = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(location)
        spark = df.sparkSession
        if spark.catalog.tableExists(table):
            spark.sql(
                "ALTER TABLE IDENTIFIER({table}) SET LOCATION {location}",
                table=table,
                location=location,
            )
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, location, "parquet", df.schema)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(table)


Database = JdbcDatabase | CatalogDatabase


def open_database(spark: SparkSession, folder: str, url: str | None = None) -> Database:
    """Return the database at ``url``, which defaults to the ``spark.tillroll.jdbcUrl`` setting.

    If neither is set, local mode uses a new in-memory Derby database. Cluster executors cannot reach such a
    database, so on a cluster the tables are registered in the session catalog and stored under ``folder``.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        return JdbcDatabase(url)
    if not is_local_mode(spark):
        log.warning(
            "%s is not set, so tables go to Spark's catalog instead of a database",
            URL_SETTING,
        )
        return CatalogDatabase(folder)
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcDatabase(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
