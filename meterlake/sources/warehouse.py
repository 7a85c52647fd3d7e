"""Manage the four typed gold tables in a warehouse database of the session's catalog."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.runtime import (
    run_concurrently,
    new_scratch_path,
    settings_unless_set,
    create_metadata_df,
)
from meterlake.schemas import BIGINT, GOLD_TABLES, STRING, GoldTable, build_schema
from meterlake.sources.files import (
    StorageFolder,
    append_table,
    unique_attempt_options,
    read_parquet_or_empty,
)

# Lineage of a loaded record. Data files may store these columns alongside the table's own.
_LINEAGE_SCHEMA = build_schema(
    {"batch_id": BIGINT, "file_name": STRING, "record_no": BIGINT}
)
_SHIPMENTS = "_shipments/finished"
_SHIPMENT_COLUMNS = build_schema({"batch_id": BIGINT})


@dataclass(frozen=True)
class Warehouse:
    """Gold tables stored under ``location``, so that a later session can register them again."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory, for trial loads."""
        return cls(
            spark, f"trial_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def _name(self, table: GoldTable) -> str:
        return f"`{self.database}`.{table.name}"

    def _create_database(self) -> StorageFolder:
        folder = StorageFolder(self.spark, self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{location}}",
            location=folder.path,
        )
        return folder

    def create_missing_tables(self) -> None:
        """Register tables missing from the catalog, keeping any existing data at their location."""
        folder = self._create_database()
        for table in GOLD_TABLES:
            if not self.spark.catalog.tableExists(self._name(table)):
                table_folder = StorageFolder(self.spark, folder.path_of(table.name))
                table_folder.create()
                schema = build_schema(table.headers)
                self.spark.catalog.createTable(
                    self._name(table), table_folder.path, "parquet", schema
                )

    def reset_tables(self) -> None:
        """Create or replace the four tables as empty tables with fixed, nullable schemas."""
        folder = self._create_database()

        def reset_table(table: GoldTable) -> None:
            writer = create_metadata_df(
                self.spark, [], build_schema(table.headers)
            ).write.mode("overwrite")
            writer.saveAsTable(
                self._name(table), "parquet", path=folder.path_of(table.name)
            )

        run_concurrently(self.spark, reset_table, GOLD_TABLES)

    def insert(
        self, tables: Mapping[GoldTable, DataFrame], replace: bool = False
    ) -> None:
        """Append to the tables concurrently, or overwrite them if ``replace`` is set."""

        def insert_into_table(table: GoldTable) -> None:
            df = tables[table].select(*table.columns)
            df.write.insertInto(self._name(table), overwrite=replace)

        with settings_unless_set(self.spark, unique_attempt_options()):
            run_concurrently(self.spark, insert_into_table, list(tables))

    def _path(self, table: GoldTable) -> str:
        return StorageFolder(self.spark, self.location).path_of(table.name)

    def insert_missing(
        self, table: GoldTable, records: DataFrame, batch_ids: range
    ) -> None:
        """Append the records not yet in the table. All records must belong to ``batch_ids``.

        Each row's lineage is stored in the data files but not exposed in the catalog. This makes
        retries idempotent whether an interrupted write left all, some or none of its files.
        Parquet statistics let the scan skip files from earlier batches.
        """
        existing = read_parquet_or_empty(self.spark, self._path(table), _LINEAGE_SCHEMA)
        existing = existing.filter(
            F.col("batch_id").between(batch_ids[0], batch_ids[-1])
        )
        if not existing.isEmpty():
            records = records.join(existing, _LINEAGE_SCHEMA.names, "left_anti")
        output_cols = (F.col(header.lower()).alias(header) for header in table.headers)
        append_table(
            records.select(*output_cols, *_LINEAGE_SCHEMA.names), self._path(table)
        )
        self.spark.catalog.refreshTable(self._name(table))

    def finished_shipments(self, table: GoldTable) -> DataFrame:
        """Return the ``batch_id`` of each batch recorded as fully loaded into the table.

        The log is stored inside the table's directory, so overwriting the table also clears it.
        """
        path = f"{self._path(table)}/{_SHIPMENTS}"
        return read_parquet_or_empty(self.spark, path, _SHIPMENT_COLUMNS)

    def note_finished(self, table: GoldTable, shipments: DataFrame) -> None:
        append_table(shipments.select("batch_id"), f"{self._path(table)}/{_SHIPMENTS}")

    def read(self, table: GoldTable) -> DataFrame:
        return self.spark.table(self._name(table)).toDF(*table.columns)
