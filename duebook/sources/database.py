"""Parallel JDBC reads and writes of the declared tables in a relational database.

Tasks never write directly to a table that is being replaced or upserted. They load staging tables, whose row counts
are validated, and the database then updates all target tables from those in one transaction. So a failure at any
point preserves the previous state, and a table may be replaced by a query on itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from duebook.errors import ConstraintError
from duebook.operators.frames import conform_schema
from duebook.schemas import TABLES, topological_generations
from duebook.session import run_in_parallel, is_single_machine
from duebook.sources.scratch import materialized

ROWS_PER_ROUND_TRIP = "10000"
JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"

# The SQLSTATE that Derby reports after successfully dropping a database.
DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    `options` are Spark JDBC options, such as `user` and `password`.
    `table_names` maps declared names to physical table names, such as `loan_orders` to `public.orders`.
    `connections` is the maximum number of concurrent connections used to read or write one table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 4

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with its declared schema, partitioned by key range. Projections and filters are pushed down."""
        table = TABLES[name]
        reader = spark.read.format("jdbc").options(**self._options(name))
        min_key, max_key = self._key_range(spark, name)
        if min_key is not None:
            reader = reader.options(
                partitionColumn=table.key, lowerBound=min_key, upperBound=max_key
            )
        return conform_schema(reader.load(), table.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, preserving their ids and creating the table if needed."""
        df.write.format("jdbc").options(**self._options(name)).mode("append").save()

    def replace_tables(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        recreate: bool = False,
    ) -> None:
        """Overwrite the tables with the given rows, preserving all ids.

        Existing tables keep their constraints and indexes, unless `recreate` rebuilds them with a primary key.
        """
        names = [
            name
            for generation in topological_generations(tables)
            for name in generation
        ]
        with self._staged(spark, tables) as staging:
            existing = [name for name in reversed(names) if self._has(spark, name)]
            statements = [
                f"{'DROP TABLE' if recreate else 'DELETE FROM'} {self._table(name)}"
                for name in existing
            ]
            for name in names:
                is_new = recreate or name not in existing
                if is_new:
                    statements.append(self._definition(spark, name, with_key=recreate))
                columns = ", ".join((staging if is_new else self)._columns(spark, name))
                statements.append(
                    f"INSERT INTO {self._table(name)} ({columns}) SELECT * FROM {staging._table(name)}"
                )
            self._transact(spark, statements)

    def upsert_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Upsert rows into existing tables by primary key, parent tables first."""
        with self._staged(spark, tables) as staging:
            names = [
                name
                for generation in topological_generations(tables)
                for name in generation
            ]
            self._transact(spark, [self._merge(spark, name, staging) for name in names])

    def count(self, spark: SparkSession, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self._select(spark, name, "COUNT(*) AS row_count").first()[0])

    def _key_range(self, spark: SparkSession, name: str) -> Row:
        """Return the minimum and maximum key, computed in the database to avoid fetching all keys."""
        key = self._columns(spark, name)[0]
        return self._select(
            spark, name, f"MIN({key}) AS lowest, MAX({key}) AS highest"
        ).first()

    @contextmanager
    def _staged(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> Iterator[Database]:
        """Load the rows into staging tables, yield a `Database` that points to them, and drop them on exit."""
        suffix = uuid.uuid4().hex[:8]
        staging = replace(
            self,
            table_names={
                name: f"{self._table(name)}_staged_{suffix}" for name in tables
            },
        )

        def stage_table(name: str) -> None:
            df = materialized(conform_schema(tables[name], TABLES[name].schema))
            staging.append(name, df)
            # A task that is retried after its commit inserts its rows twice.
            if (staged_count := staging.count(spark, name)) != (
                expected_count := df.count()
            ):
                raise ConstraintError(
                    f"{name}: sent {expected_count} rows but the database staged {staged_count}; run the job again"
                )

        self._transact(spark, [staging._definition(spark, name) for name in tables])
        try:
            run_in_parallel(spark, *[partial(stage_table, name) for name in tables])
            yield staging
        finally:
            self._transact(
                spark, [f"DROP TABLE {staging._table(name)}" for name in tables]
            )

    def _definition(
        self, spark: SparkSession, name: str, with_key: bool = False
    ) -> str:
        dialect = self._dialect(spark)
        schema = spark._jsparkSession.parseDataType(TABLES[name].schema.json())
        get_jdbc_type = getattr(spark._jvm, f"{JDBC_PACKAGE}.JdbcUtils").getJdbcType
        key_ddl, *attribute_ddls = (
            f"{dialect.quoteIdentifier(column.name())} {get_jdbc_type(column.dataType(), dialect).databaseTypeDefinition()}"
            for column in schema.fields()
        )
        return f"CREATE TABLE {self._table(name)} ({key_ddl}{' NOT NULL PRIMARY KEY' * with_key}, {', '.join(attribute_ddls)})"

    def _merge(self, spark: SparkSession, name: str, staging: Database) -> str:
        columns = self._columns(spark, name)
        values = [f"staged.{column}" for column in staging._columns(spark, name)]
        merge_condition, *assignments = (
            f"{column} = {value}" for column, value in zip(columns, values)
        )
        return (
            f"MERGE INTO {self._table(name)} live USING {staging._table(name)} staged ON live.{merge_condition}"
            f" WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}"
            f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(values)})"
        )

    def _transact(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Execute the statements in a single database transaction."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _has(self, spark: SparkSession, name: str) -> bool:
        with closing(self._connect(spark)) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {self._table(name)} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                if not self._dialect(spark).isObjectNotFoundException(
                    error.java_exception
                ):
                    raise
                return False
        return True

    def _connect(self, spark: SparkSession) -> JavaObject:
        """Open a JDBC connection through Spark's connection factory, with the same settings and credentials."""
        options = spark._jvm.PythonUtils.toScalaMap(self._options("any_table"))
        jdbc_options = getattr(spark._jvm, f"{JDBC_PACKAGE}.JDBCOptions")(options)
        return self._dialect(spark).createConnectionFactory(jdbc_options).apply(-1)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _columns(self, spark: SparkSession, name: str) -> list[str]:
        """Return a table's declared columns as quoted identifiers, using the database's casing."""
        physical_names = {
            column.lower(): column for column in self._select(spark, name, "*").columns
        }
        return [
            self._dialect(spark).quoteIdentifier(physical_names[column])
            for column in TABLES[name].columns
        ]

    def _table(self, name: str) -> str:
        return self.table_names.get(name, name)

    def _select(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        options = self._options(name)
        return spark.read.load(
            format="jdbc",
            query=f"SELECT {columns} FROM {options.pop('dbtable')}",
            **options,
        )

    def _options(self, name: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self._table(name),
            "numPartitions": str(self.connections),
            "fetchsize": ROWS_PER_ROUND_TRIP,
            "batchsize": ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": "true",
            **self.options,
        }


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new process-local, in-memory Derby database and drop it on exit. No server is started."""
    if not is_single_machine(spark):
        raise RuntimeError(
            "Executors can't reach an embedded database; pass connection settings instead"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:duebook{uuid.uuid4().hex}"
    connect = getattr(spark._jvm, "java.sql.DriverManager").getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_DROPPED:
                raise
