"""Keyed tables in a relational database, accessed over JDBC.

Executors write changes to a staging table in parallel. A single database transaction then applies
them to the target table, so readers see each write atomically. The statements use
dialect-independent SQL; the database's JDBC driver jar must be on Spark's classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, struct, to_json
from pyspark.sql.types import StructType

from chalkhouse.session import is_local

DATABASE_URL_SETTING = "spark.chalkhouse.jdbcUrl"
MAX_CONNECTIONS = 8


class Database:
    """A JDBC ``url`` with connection ``properties`` such as ``user``."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def connect(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self.connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, name: str) -> bool:
        with self.connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def quoted(self, names: Sequence[str]) -> list[str]:
        with self.connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{name}{quote}" for name in names]


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database set in the session configuration, if any."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return Database(spark, url) if url else None


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database. A local session without one falls back to an in-memory Derby database."""
    if database := get_configured_database(spark):
        yield database
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:chalkhouse{uuid.uuid4().hex}"
    try:
        yield Database(spark, url, {"create": "true"})
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            Database(spark, url, {"drop": "true"}).connect()


class DatabaseTable:
    """A table with one row per key, created if it doesn't exist. Writes are idempotent.

    Rows are matched on ``row_key``, a hash of their key columns. This avoids differences between
    databases in case sensitivity, trailing-space handling and maximum index key length.
    """

    def __init__(
        self, database: Database, name: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._staging = f"{name}_staging"
        self._row_key, self._copy_id, *self._columns = database.quoted(
            ["row_key", "copy_id", *self.schema.names]
        )
        empty_df = self._staged(
            database.spark.createDataFrame([], self.schema).limit(0)
        )
        self._create(
            self.name, empty_df.drop("copy_id"), "row_key CHAR(64)", "UNIQUE INDEX"
        )
        self._create(
            self._staging, empty_df, "row_key CHAR(64), copy_id CHAR(36)", "INDEX"
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, using one connection per ``row_key`` range."""
        predicates = [
            f"{self._row_key} >= '{low}' AND {self._row_key} < '{high}'"
            for low, high in pairwise("02468aceg")
        ]
        database = self.database
        df = database.spark.read.jdbc(
            database.url,
            self.name,
            predicates=predicates,
            properties=database.properties,
        )
        return df.drop("row_key")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. ``version`` is ignored."""
        self._apply(
            df, f"{self._row_key} IN (SELECT {self._row_key} FROM {self._staging})"
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the whole table with ``df``. ``version`` is ignored."""
        self._apply(df, "1 = 1")

    def _apply(self, df: DataFrame, delete_condition: str) -> None:
        self.database.execute(f"TRUNCATE TABLE {self._staging}")
        writer = self._staged(df).write.option("numPartitions", MAX_CONNECTIONS)
        writer.jdbc(
            self.database.url, self._staging, "append", self.database.properties
        )
        columns = ", ".join([*self._columns, self._row_key])
        self.database.execute(
            f"DELETE FROM {self.name} WHERE {delete_condition}",
            f"""INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {self._staging} staged WHERE NOT EXISTS (
                SELECT 1 FROM {self._staging} twin
                WHERE twin.{self._row_key} = staged.{self._row_key} AND twin.{self._copy_id} < staged.{self._copy_id}
            )""",
        )

    def _staged(self, df: DataFrame) -> DataFrame:
        """Add ``row_key`` and a random ``copy_id``, used to deduplicate rows that a retried task stages twice."""
        return df.to(self.schema).withColumns(
            {
                "row_key": sha2(to_json(struct(*self.keys)), 256),
                "copy_id": expr("java_method('java.util.UUID', 'randomUUID')"),
            }
        )

    def _create(
        self, table: str, empty_df: DataFrame, column_types: str, index_type: str
    ) -> None:
        if not self.database.has_table(table):
            writer = empty_df.write.option("createTableColumnTypes", column_types)
            writer.jdbc(self.database.url, table, properties=self.database.properties)
            self.database.execute(
                f"CREATE {index_type} {table}_key ON {table} ({self._row_key})"
            )
