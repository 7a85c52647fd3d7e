"""Skew-aware joins between a large table and a lookup whose size depends on the data."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from meterlake.functions.values import column
from meterlake.runtime import checkpoint

# Session config key for the broadcast threshold: the maximum lookup size in bytes.
BROADCAST_BYTES_CONF = "spark.meterlake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_ROW_BYTES = 16
_FIELD_BYTES = 8
_MAX_HOT_KEYS = 1_000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(0),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType | MapType):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + _FIELD_BYTES


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = sum(
        (_estimate_bytes(column(f.name), f.dataType) for f in lookup.schema),
        F.lit(_ROW_BYTES),
    )
    threshold = lookup.sparkSession.conf.get(
        BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= int(threshold)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup, using a broadcast or salted join to avoid skew from hot keys.

    The lookup is scanned to estimate its size, so pass one that is cheap to re-read, such as a
    checkpoint. A small lookup is broadcast, and ``df`` is not shuffled. Otherwise the hot keys are
    salted across all partitions. They are ranked by the lookup column named in ``frequency``, if
    given, or else by a sample of ``df``. Sampling affects only the partitioning, never the result.

    ``how`` is any join type that doesn't keep unmatched lookup rows.
    """
    join_keys = list(join_keys)
    conf = df.sparkSession.conf
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    if frequency is None:
        counts_df = (
            df.select(*join_keys)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*join_keys)
            .count()
        )
    else:
        counts_df = lookup.select(*join_keys, F.col(frequency).alias("count"))
    top_keys_df = counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    hot_keys_df = F.broadcast(
        checkpoint(top_keys_df.select(*join_keys, F.lit(True).alias("_hot")))
    )

    # The salt is a deterministic hash of the row, so a retried task sends it to the same partition.
    is_hot = F.col("_hot")
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant)", dtype)
    ]
    hash_bucket = F.pmod(
        F.xxhash64(*map(column, hashable_columns)), num_partitions
    ).cast("int")
    salt = F.coalesce(F.when(is_hot, hash_bucket), F.lit(0))
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    )
    salted_df = (
        df.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt).drop("_hot")
    )
    replicated_df = (
        lookup.join(hot_keys_df, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_hot")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
