"""JDBC access to a relational database. Executors read and write rows directly."""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, DecimalType, StructField, StructType

from meterlake.functions.column_names import internal
from meterlake.functions.values import column, is_floating, nan_to_null
from meterlake.runtime import load_java_class, new_scratch_path
from meterlake.sources.files import StorageFolder

# Session config key for the JDBC URL used by the built-in exports. Required on a cluster.
DATABASE_URL_CONF = "spark.meterlake.database.url"

MAX_DOUBLE = sys.float_info.max

# Object keys are at most 1,024 bytes long, and a key column needs a length to be indexed.
KEY_SQL_TYPE = "VARCHAR(1024)"

# SQLSTATE classes for data exceptions and integrity constraint violations.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")
# SQLSTATE classes for connection failures, transaction rollbacks and insufficient resources.
_TRANSIENT_SQLSTATE_CLASSES = ("08", "40", "53")

_JDBC_UTILS_CLASS = "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _resolve_catalog_name(connection, table: str) -> tuple[str | None, str]:
    """Return a table's schema and name in the identifier case used by the database catalog."""
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    schema_name, _, table_name = table.rpartition(".")
    return schema_name or connection.getSchema(), table_name


def _texts(result_set, column_name: str) -> Iterator[str]:
    while result_set.next():
        yield result_set.getString(column_name) or ""


def _clamp_to_finite(name: str) -> Column:
    clamped = F.greatest(F.lit(-MAX_DOUBLE), F.least(column(name), F.lit(MAX_DOUBLE)))
    return F.when(nan_to_null(column(name)).isNotNull(), clamped)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` are passed through; ``connections`` caps concurrent tasks.

    Disable ``has_infinity`` if the database does not support infinity: infinities are then stored
    as the largest double of the same sign, and NaN as null. The JDBC driver must be on Spark's
    classpath.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    has_infinity: bool = True

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Open a Derby database in a local folder. It is single-process, so needs local mode."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "Executors cannot reach an embedded database; give a JDBC URL."
            )
        db_folder = StorageFolder(spark, folder)
        db_folder.create()
        path = urlsplit(db_folder.path).path
        system = load_java_class(spark, "java.lang.System")
        system.setProperty("derby.stream.error.file", f"{path}/derby.log")
        # A long insert may lock the whole table; make other tasks wait instead of timing out.
        system.setProperty("derby.locks.waitTimeout", "-1")
        return cls(spark, f"jdbc:derby:{path}/data;create=true", has_infinity=False)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured on the session, or a new embedded one if none is set."""
        url = spark.conf.get(DATABASE_URL_CONF, None)
        return (
            cls(spark, url)
            if url
            else cls.embedded(spark, new_scratch_path(spark, "database"))
        )

    @contextmanager
    def _connection(self) -> Iterator:
        jdbc_properties = load_java_class(self.spark, "java.util.Properties")()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        driver_manager = load_java_class(self.spark, "java.sql.DriverManager")
        connection = driver_manager.getConnection(self.url, jdbc_properties)
        try:
            yield connection
        finally:
            connection.close()

    @cached_property
    def _quote_mark(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @cached_property
    def _dialect(self):
        return load_java_class(
            self.spark, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)

    def quoted(self, *names: str) -> list[str]:
        """Quote column names for this database, as Spark does when creating them."""
        quote = self._quote_mark
        return [f"{quote}{name.replace(quote, 2 * quote)}{quote}" for name in names]

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def first_text(self, sql: str) -> str | None:
        """Return a query's first value as a string, or None if empty. Triggers no Spark job."""
        with self._connection() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            result_set = statement.executeQuery(sql)
            return result_set.getString(1) if result_set.next() else None

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result. Intended for aggregates."""
        return self._reader().load(query=sql)

    def read(
        self, table: str, partition_column: str, where: str = "1 = 1"
    ) -> DataFrame:
        """Read a table in parallel, partitioned by an integer column modulo the connection count.

        This stays balanced where a few large outliers would leave all but one range partition empty.
        """
        (quoted_column,) = self.quoted(partition_column)
        bucket_expr = f"COALESCE(ABS(MOD({quoted_column}, {self.connections})), 0)"
        predicates = [
            f"({where}) AND {bucket_expr} = {bucket}"
            for bucket in range(self.connections)
        ]
        options = {**_READ_OPTIONS, **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def with_infinities(self, value: Column) -> Column:
        """Restore infinities that were clamped to the largest double on write."""
        if self.has_infinity:
            return value
        return F.when(F.abs(value) >= MAX_DOUBLE, value * math.inf).otherwise(value)

    def sql_type(self, data_type: DataType) -> str:
        """Return the SQL type that Spark maps the data type to in this database."""
        jdbc_utils = load_java_class(self.spark, _JDBC_UTILS_CLASS)
        jvm_type = self.spark._jsparkSession.parseDataType(data_type.json())
        return jdbc_utils.getJdbcType(jvm_type, self._dialect).databaseTypeDefinition()

    def has_type(self, data_type: DataType) -> bool:
        """Return whether the type is supported. Spark silently narrows oversized decimals."""
        if isinstance(data_type, DecimalType):
            return f"({data_type.precision},{data_type.scale})" in self.sql_type(
                data_type
            ).replace(" ", "")
        return isinstance(data_type, AtomicType)

    def definitions(self, fields: Iterable[StructField]) -> dict[str, str]:
        """Map each column name to its SQL type."""
        column_types = {field.name: field.dataType for field in fields}
        sql_types = {
            data_type: self.sql_type(data_type)
            for data_type in set(column_types.values())
        }
        return {
            name: (
                KEY_SQL_TYPE if name == "source_key" else sql_types[column_types[name]]
            )
            for name in column_types
        }

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            schema_name, table_name = _resolve_catalog_name(connection, table)
            # getTables treats the name as a LIKE pattern, so an underscore matches any character.
            matches = connection.getMetaData().getTables(
                connection.getCatalog(), schema_name, table_name, None
            )
            return table_name in _texts(matches, "TABLE_NAME")

    def schema_of(self, table: str) -> StructType:
        return self._reader().load(dbtable=table).schema

    def create_if_absent(self, table: str, definitions: Mapping[str, str]) -> None:
        if not self.has_table(table):
            columns = map(
                " ".join, zip(self.quoted(*definitions), definitions.values())
            )
            self.execute(f"CREATE TABLE {table} ({', '.join(columns)})")

    def add_column(self, table: str, new_field: StructField) -> None:
        sql_type = self.definitions([new_field])[new_field.name]
        self.execute(
            f"ALTER TABLE {table} ADD {self.quoted(new_field.name)[0]} {sql_type}"
        )

    def widen(self, table: str, name: str, data_type: DataType) -> bool:
        """Widen a column's type and return whether the database accepted the change.

        If the type cannot be altered in place, the values are copied to a new column that replaces
        the old one. This fallback is attempted only if the database supports transactional DDL,
        and is rejected if a view or constraint depends on the column.
        """
        sql_type, (old_column, new_column) = self.sql_type(data_type), self.quoted(
            name, internal("widened")
        )
        alter_statement = self._dialect.getUpdateColumnTypeQuery(table, name, sql_type)
        if self._is_accepted(alter_statement):
            return True
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if not metadata.supportsDataDefinitionAndDataManipulationTransactions():
                return False
            version = metadata.getDatabaseMajorVersion()
        copy_statements = (
            f"ALTER TABLE {table} ADD {new_column} {sql_type}",
            f"UPDATE {table} SET {new_column} = {old_column}",
            f"ALTER TABLE {table} DROP COLUMN {old_column} RESTRICT",
            (
                f"RENAME COLUMN {table}.{new_column} TO {old_column}"
                if self.url.startswith("jdbc:derby")
                else self._dialect.getRenameColumnQuery(
                    table, internal("widened"), name, version
                )
            ),
        )
        return self._is_accepted(*copy_statements)

    def make_unique(self, table: str, columns: Sequence[str]) -> None:
        """Create a unique index on the columns, unless the table's index already exists."""
        index_name = f"{table.rpartition('.')[2]}_once"
        with self._connection() as connection:
            schema_name, table_name = _resolve_catalog_name(connection, table)
            indexes = connection.getMetaData().getIndexInfo(
                None, schema_name, table_name, True, True
            )
            if index_name.lower() in map(str.lower, _texts(indexes, "INDEX_NAME")):
                return
        self.execute(
            f"CREATE UNIQUE INDEX {index_name} ON {table} ({', '.join(self.quoted(*columns))})"
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert in batches. Tasks commit independently, so a failure can leave a partial write."""
        if not self.has_infinity:
            float_columns = [
                field.name for field in df.schema if is_floating(field.dataType)
            ]
            df = df.withColumns(
                {name: _clamp_to_finite(name) for name in float_columns}
            )
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _complaint(
        self, error: Py4JJavaError, sqlstate_classes: tuple[str, ...]
    ) -> str | None:
        """Return the message of the first SQLException cause in these SQLSTATE classes, if any."""
        sql_exception = load_java_class(self.spark, "java.lang.Class").forName(
            "java.sql.SQLException"
        )
        cause = error.java_exception
        while cause is not None:
            if sql_exception.isInstance(cause) and (
                cause.getSQLState() or ""
            ).startswith(sqlstate_classes):
                return cause.getMessage()
            cause = cause.getCause()
        return None

    def rejection(self, error: Py4JJavaError) -> str | None:
        """Return the database's message for a data error or constraint violation, else None."""
        return self._complaint(error, _DATA_ERROR_SQLSTATE_CLASSES)

    def _is_accepted(self, *statements: str) -> bool:
        """Execute statements and return whether they succeed. Transient and non-SQL errors raise."""
        try:
            self.execute(*statements)
        except Py4JJavaError as error:
            if self._complaint(error, ("",)) is None or self._complaint(
                error, _TRANSIENT_SQLSTATE_CLASSES
            ):
                raise
            return False
        return True

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**_READ_OPTIONS)
        return reader.options(url=self.url, **self.properties)
