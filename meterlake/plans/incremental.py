"""Incrementally update gold tables from new files without rereading processed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import dimensions, facts
from meterlake.runtime import checkpoint
from meterlake.schemas import MONTHLY_FACT
from meterlake.sources.stored_tables import VersionedTables


def merge_monthly_fact(batch_df: DataFrame, root: str) -> None:
    """Merge a batch of complete files into the monthly fact table stored under ``root``.

    Late-arriving trips update the months they belong to. The keys of the merged files are committed
    atomically with the fact table, so redelivered files are skipped and an interrupted run leaves
    either the old version or the new one.
    """
    store = VersionedTables(batch_df.sparkSession, root)
    file_totals = facts.aggregate_monthly_totals(batch_df, by=["source_key"])
    merged_files = store.read_or_empty("files", file_totals.select("source_key").schema)
    new_file_totals = checkpoint(
        file_totals.join(merged_files, "source_key", "left_anti")
    )
    is_initial_load = store.version is None
    if not is_initial_load and new_file_totals.isEmpty():
        return

    new_totals = new_file_totals.drop("source_key")
    existing_totals = store.read_or_empty("fact", new_totals.schema)
    is_new = F.col("is_new")
    merge_action = (
        F.when(F.bool_and(is_new), "inserted")
        .when(F.bool_or(is_new), "updated")
        .otherwise("unchanged")
    )
    fact_df = (
        existing_totals.withColumn("is_new", F.lit(False))
        .unionByName(new_totals.withColumn("is_new", F.lit(not is_initial_load)))
        .groupBy(*MONTHLY_FACT.key)
        .agg(*facts.merge_aggregates(), merge_action.alias("merge_action"))
    )
    store.commit(
        {
            "fact": fact_df,
            "files": merged_files.union(
                new_file_totals.select("source_key").distinct()
            ),
        }
    )


def read_merged_fact(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly fact table with each month's ``merge_action`` from the latest batch.

    After the initial load, every month is marked ``unchanged``.
    """
    totals = VersionedTables(spark, root).read("fact")
    return facts.with_averages(totals).select(*MONTHLY_FACT.columns, "merge_action")


def upsert_routes(trips: DataFrame, root: str) -> None:
    """Insert new routes into the dimension stored under ``root``, keeping existing IDs stable.

    The first call writes the same dimension as a full gold build. Later calls assign IDs above the
    current maximum and flag those routes ``is_new``. With no new routes, the table is unchanged.
    """
    store = VersionedTables(trips.sparkSession, root)
    if store.version is None:
        routes = dimensions.build_route_dimension(trips)
        store.commit({"routes": routes.withColumn("is_new", F.lit(False))})
        return
    existing_routes = store.read("routes").withColumn("is_new", F.lit(False))
    new_routes = checkpoint(
        dimensions.build_new_routes(existing_routes, trips).withColumn(
            "is_new", F.lit(True)
        )
    )
    if not new_routes.isEmpty():
        store.commit({"routes": existing_routes.unionByName(new_routes)})


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTables(spark, root).read("routes")
