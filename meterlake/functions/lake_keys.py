"""Object key conventions for the lake: landing paths, job input scope and target tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.values import as_column
from meterlake.schemas import GOLD_TABLES

# The published file name for a month of trips, and its partition folder in every layer.
FILE_NAME_FORMAT = "yellow_tripdata_%04d-%02d.parquet"
MONTH_FOLDER_FORMAT = "year=%04d/month=%02d/"

BRONZE_PREFIX = "bronze/"
SILVER_PREFIX = "silver/"
GOLD_PREFIX = "gold/"
PARQUET_SUFFIX = ".parquet"


def landing_key(year: int, month: int) -> str:
    """Return the key of a month's published file, relative to the bronze layer."""
    return MONTH_FOLDER_FORMAT % (year, month) + FILE_NAME_FORMAT % (year, month)


def is_in_year(
    year: int, key_col: str = "source_key", layer_prefix: str = ""
) -> Column:
    return F.col(key_col).startswith(f"{layer_prefix}year={year}/")


def is_in_scope(
    year: int, key_col: str = "source_key", layer_prefix: str = ""
) -> Column:
    """Check whether a file is an input for the year: Parquet, in one of its month partitions."""
    key = F.col(key_col)
    return (
        is_in_year(year, key_col, layer_prefix)
        & key.contains("month=")
        & key.endswith(PARQUET_SUFFIX)
    )


def is_key_in_scope(year: int, key: str) -> bool:
    """Apply the ``is_in_scope`` check to a key from a directory listing."""
    return (
        key.startswith(f"year={year}/")
        and "month=" in key
        and key.endswith(PARQUET_SUFFIX)
    )


def has_month_folder(key: Column | str) -> Column:
    return as_column(key).rlike(r"\Ayear=[0-9]{4}/month=[0-9]{2}/")


def month_folder(key: Column | str) -> Column:
    """Return the key's ``year=YYYY/month=MM/`` partition prefix, or null if it has none."""
    return F.when(
        has_month_folder(key), F.substring(key, 1, len(MONTH_FOLDER_FORMAT % (0, 0)))
    )


def folder_year(key: Column | str) -> Column:
    """Return the partition year as a four-digit string, or null without a partition prefix."""
    return F.substring(month_folder(key), len("year=") + 1, 4)


def folder_month(key: Column | str) -> Column:
    """Return the partition month as a two-digit string, or null without a partition prefix."""
    return F.substring(month_folder(key), len("year=YYYY/month=") + 1, 2)


def silver_key(bronze_key: Column | str) -> Column:
    """Map a bronze key to its silver key. Every occurrence of ``bronze/`` is replaced."""
    return F.replace(as_column(bronze_key), F.lit(BRONZE_PREFIX), F.lit(SILVER_PREFIX))


def target_table(file_name_col: str, ignore_case: bool = True) -> Column:
    """Return the first warehouse table, by precedence, whose token appears in the file name."""
    file_name = F.lower(file_name_col) if ignore_case else F.col(file_name_col)
    return F.coalesce(
        *(F.when(file_name.contains(table.token), table.name) for table in GOLD_TABLES)
    )
