"""Bin packing of documents into fixed-capacity shards, co-locating identical texts.

Spark computes the total size of each group of identical texts and ranks the groups by size. The bin
packer needs only a histogram of those sizes and returns rank ranges, which are joined back to the
groups. By default sizes are rounded up to 14 significant bits, which caps the histogram at 420,000
rows regardless of corpus size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.values import column
from meterlake.llm.bin_packing import Packing, best_fit_decreasing, pack_into_bins
from meterlake.llm.corpus import pack_with_row_key, row_key, stored, text_or_empty
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import with_row_number
from meterlake.runtime import checkpoint, create_metadata_df
from meterlake.schemas import BIGINT, build_schema
from meterlake.sources.files import literal_path

SIZE_BITS = 14

_RANKS_PER_CELL = 64
# Maximum number of duplicates of one row to number in a single task.
_REPEATS_PER_TASK = 256
_RUNS_SCHEMA = build_schema({"first": BIGINT, "last": BIGINT, "shard": BIGINT})


def _round_up_size(size: Column, bits: int | None) -> Column:
    if bits is None:
        return size
    dropped_bits = F.greatest(F.length(F.bin(size)) - bits, F.lit(0))
    step = F.pow(2, dropped_bits).cast("long")
    return size + F.pmod(-size, step)


def _assign_shards(groups_df: DataFrame, packing: Packing) -> DataFrame:
    """Assign each group the shard whose rank range contains it, using a bucketed range join."""

    def rank_bucket(rank_col: str) -> Column:
        return F.expr(f"{rank_col} div {_RANKS_PER_CELL}")

    ranges_df = create_metadata_df(groups_df.sparkSession, packing.runs, _RUNS_SCHEMA)
    buckets_df = ranges_df.withColumn(
        "cell", F.explode(F.sequence(rank_bucket("first"), rank_bucket("last")))
    )
    sortable_df = groups_df.withColumn("falling", -F.col("packed_size"))
    ranked_df = with_row_number(sortable_df, "rank", ["falling", "group"])
    return (
        join_lookup(
            ranked_df.withColumn("cell", rank_bucket("rank")), buckets_df, ["cell"]
        )
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("group", "rows", F.col("shard").cast("int"))
    )


def _explode_repeats(df: DataFrame) -> DataFrame:
    """Emit one row per ``repeat`` from 1 to ``repeats``, splitting large counts across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), "repeats", F.lit(_REPEATS_PER_TASK)))
    chunks_df = df.withColumn("first", chunk_starts).repartition("row_key", "first")
    chunk_end = F.least(F.col("first") + _REPEATS_PER_TASK - 1, "repeats")
    return chunks_df.withColumn(
        "repeat", F.explode(F.sequence("first", chunk_end))
    ).drop("first", "repeats")


def plan_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    size_bits: int | None = SIZE_BITS,
    seed: int = 0,
) -> DataFrame:
    """Return each input row's ``size``, ``shard`` and zero-based ``slot`` within that shard.

    Pass ``capacity`` in bytes to pack shards of that size using best-fit decreasing. Alternatively,
    pass ``shards`` to find the smallest capacity that fits the corpus into that many shards, which
    roughly balances them. A row's size is its text length in UTF-8 bytes plus one for the separator.
    With ``size_bits=None``, groups are packed by exact size; a corpus of n bytes has fewer than
    √(2n) distinct sizes.

    Row order within a shard is randomised by ``seed``. Duplicates are positioned independently so
    that a document's epochs don't appear consecutively during training.

    Identical texts always share a shard, so a group that exceeds the capacity (such as one very
    long text) gets its own shard, and some shards stay empty if there are too few groups. Null text
    is treated as empty. Ties in group size are broken by hash. Empty input returns an empty result.
    Other columns are ignored, regardless of their names.
    """
    limits = [limit for limit in (capacity, shards) if limit is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise ValueError("Give either a capacity or a number of shards, of at least 1.")
    text_bytes = text_or_empty().cast("binary")
    sizes_df = docs.select(
        row_key().alias("row_key"),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    distinct_df = sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("repeats"))
    rows_df = stored(distinct_df, "sizes").withColumn("group", F.col("row_key.content"))
    packed_size = _round_up_size(F.sum(F.col("size") * F.col("repeats")), size_bits)
    agg_exprs = packed_size.alias("packed_size"), F.count("*").alias("rows")
    groups_df = stored(rows_df.groupBy("group").agg(*agg_exprs), "groups")

    histogram = dict(groups_df.groupBy("packed_size").count().collect())
    packing = (
        pack_into_bins(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )

    lookup_df = stored(_assign_shards(groups_df, packing), "shards")
    assigned_df = join_lookup(rows_df, lookup_df, ["group"], frequency="rows")
    exploded_df = _explode_repeats(assigned_df.drop("rows", "group"))
    hashed_df = exploded_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "row_key", "repeat")
    )
    slot = (F.col("number") - 1).alias("slot")
    return with_row_number(
        hashed_df, "number", ["draw", "row_key", "repeat"], ["shard"]
    ).select("row_key.doc_id", "size", "text_crc32", "shard", slot, "row_key", "repeat")


def _place_unskewed_rows(packed_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Number each row's duplicates and assign their slots. The join reuses the window's shuffle."""
    capped_plan_df = plan_df.filter(F.col("repeat") <= _REPEATS_PER_TASK).repartition(
        "row_key"
    )
    slots = F.sort_array(F.collect_list("slot")).alias("slots")
    slots_df = capped_plan_df.groupBy("row_key", "shard").agg(slots)
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    joined_df = packed_df.withColumn("repeat", repeat).join(
        slots_df.hint("merge"), "row_key"
    )
    return joined_df.select(
        "document", "shard", F.get("slots", F.col("repeat") - 1).alias("slot")
    )


def _place_skewed_rows(packed_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Assign slots to heavily duplicated rows, distributing the numbering across tasks."""
    indexed_df = checkpoint(
        packed_df.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered_df = with_row_number(indexed_df, "repeat", ["serial"], ["row_key"])
    return numbered_df.join(plan_df, ["row_key", "repeat"]).select(
        "document", "shard", "slot"
    )


def shard_documents(docs: DataFrame, **options: int | None) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`plan_shards` to the input rows.

    ``options`` are forwarded to :func:`plan_shards`. Existing ``shard`` and ``slot`` columns are
    replaced. The texts are shuffled only once.
    """
    plan_df = stored(
        plan_shards(docs, **options).select("row_key", "repeat", "shard", "slot"),
        "plan",
    )
    # Join key types must match exactly, including nullability, or the texts are shuffled again.
    packed_df = pack_with_row_key(
        docs.drop("shard", "slot"), row_key().cast(plan_df.schema["row_key"].dataType)
    )
    overflow_df = plan_df.filter(F.col("repeat") > _REPEATS_PER_TASK)
    if overflow_df.isEmpty():
        assigned_df = _place_unskewed_rows(packed_df, plan_df)
    else:
        skewed_keys_df = stored(overflow_df.groupBy("row_key").count(), "crowded")
        unskewed_df, skewed_df = (
            join_lookup(packed_df, skewed_keys_df, ["row_key"], how, "count")
            for how in ("anti", "semi")
        )
        assigned_df = _place_unskewed_rows(unskewed_df, plan_df).unionByName(
            _place_skewed_rows(skewed_df, plan_df)
        )
    return assigned_df.select("document.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write each shard to a new ``shard=N`` Parquet partition and read the result back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        literal_path(path)
    )
    return written_df.select(*map(column, sharded_df.columns))
