"""Read and write SQL database tables over JDBC. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import IntegralType, StructType

from cleanmart.checkpoints import measure
from cleanmart.operators.columns import ensure_columns
from cleanmart.sources.tables import literal_table

ROWS_PER_INSERT = 1000
URL_SETTING = "spark.cleanmart.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, connection properties and connection limit."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def execute(self, statement: str) -> None:
        """Run a statement that Spark's JDBC source cannot express, such as DDL with keys."""
        with self._connect() as connection:
            connection.createStatement().executeUpdate(statement)

    def has_table(self, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the current schema."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), identifier, None
            )
            return tables.next()

    def quote(self, column: str) -> str:
        """Quote a column name for this SQL dialect, so reserved words can be identifiers."""
        return self._dialect().quoteIdentifier(column)

    def first_row(self, query: str) -> Row:
        """Push a query down to the database and return its first row."""
        return self.reader().option("query", query).load().first()

    def reader(self) -> DataFrameReader:
        """Return a configured JDBC reader. The caller must set ``dbtable`` or ``query``."""
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        # Use Spark's connection factory, which also finds JDBC drivers added with --jars.
        jvm = self.spark._jvm
        properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(self.url, "unused", properties)
        connection_factory = self._dialect().createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            yield connection


@dataclass(frozen=True)
class DatabaseTable:
    """An append-only database table with the primary key ``key``."""

    database: Database
    name: str
    schema: StructType
    key: str

    def read(self) -> DataFrame:
        """Read the table, using a partitioned JDBC read if the key is an integer."""
        if not self.database.has_table(self.name):
            return literal_table(self.database.spark, [], self.schema)
        reader = self.database.reader().options(
            fetchsize=ROWS_PER_INSERT, **self._key_ranges()
        )
        df = reader.option("dbtable", self.name).load()
        return ensure_columns(df.toDF(*map(str.lower, df.columns)), self.schema)

    def append(self, df: DataFrame) -> int:
        """Insert rows in batches, one transaction per task, and return the number inserted."""
        # Materialise first: the input usually depends on the table's contents before the insert.
        materialized = measure(ensure_columns(df, self.schema))
        if materialized.rows:
            writer = materialized.df.write.options(
                batchsize=ROWS_PER_INSERT, numPartitions=self.database.connections
            )
            writer.jdbc(
                self.database.url, self.name, "append", dict(self.database.properties)
            )
        return materialized.rows

    def count(self) -> int:
        """Return the table's row count."""
        return self.database.first_row(
            f"SELECT COUNT(*) AS row_count FROM {self.name}"
        )[0]

    def _key_ranges(self) -> dict[str, str | int]:
        if not isinstance(self.schema[self.key].dataType, IntegralType):
            return {}
        key = self.database.quote(self.key)
        query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.name}"
        lower_bound, upper_bound = self.database.first_row(query)
        return {
            "partitionColumn": self.key,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.database.connections,
        }


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in ``spark.cleanmart.jdbc.url``.

    If the URL is unset, a local session gets a temporary in-memory Derby database for dry runs.
    Executors outside the driver JVM cannot reach it, so the URL is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )

    system = spark._jvm.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError), Database(spark, f"{url};drop=true")._connect():
            pass
