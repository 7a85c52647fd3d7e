"""Group near-duplicate documents using MinHash with LSH banding.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a
signature band go into the same bucket. Candidates in a bucket are filtered by signature and
verified on their full shingle sets, and the resulting edges are merged into connected components.

Buckets are never capped or expanded into all pairs. Candidates are compared in tiles of bounded
size, which emit only the edges that merge components. The first pass assigns each node to a few
tiles and connects even a very large group of near duplicates in linear time. The second pass
compares nodes that share a bucket but are still in different components, so no match is missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import minhash
from meterlake.llm.components import find_connected_components
from meterlake.llm.corpus import (
    pack_with_row_key,
    anti_join_on_row_key,
    row_key,
    stored,
    text_or_empty,
)
from meterlake.llm.minhash import BYTES_PER_MINHASH, MinHashConfig
from meterlake.operators.joins import join_lookup

# When sizing blocks, a text counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 1024
# Above this many blocks, pruning a pool is cheaper than comparing all of its blocks.
_LARGE_POOL_BLOCKS = 4


def _compute_signatures(
    rows: DataFrame, passthrough_cols: list[str], settings: MinHashConfig
) -> DataFrame:
    schema = f"{rows.select(*passthrough_cols).schema.toDDL()}, n_shingles long, fingerprint binary"
    return rows.mapInArrow(
        partial(minhash.sketch, settings, passthrough_cols),
        f"{schema}, signature binary",
    )


def _get_bucket_members(nodes: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the members of each multi-node bucket, with its smallest node id as ``pivot``.

    Near duplicates share most bands, so many buckets have identical members and are deduplicated.
    """
    band_bytes = settings.band_rows * BYTES_PER_MINHASH
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(settings.bands)
    ]
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    bands = nodes.select(
        "node", weight, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    by_membership = buckets.filter(F.col("size") > 1).groupBy(
        "size", "pivot", "members"
    )
    lookup = stored(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("members"), "buckets"
    )
    return join_lookup(bands, lookup, ["bucket"], frequency="size").drop("size")


def _with_block_counts(pools: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Add the number of ``major_blocks`` and ``minor_blocks`` that each member's pool needs."""

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(
            F.ceil(total_weight / settings.block_rows), F.count_if(condition)
        )

    block_counts = pools.groupBy("pool").agg(
        count_blocks(F.col("is_major")).alias("major_blocks"),
        count_blocks(~F.col("is_major")).alias("minor_blocks"),
        F.count("*").alias("size"),
    )
    return join_lookup(
        pools, stored(block_counts, "blocks"), ["pool"], frequency="size"
    )


def _link(placed: DataFrame, texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Join texts to the tile assignments in ``placed`` and return the edges found in each tile."""
    member = F.struct("component", "block", "signature", "text")
    tiles = placed.join(texts, "node").groupBy("pool", "tile", "alone")
    tile_members = tiles.agg(F.collect_list(member).alias("members")).filter(
        F.size("members") > 1
    )
    return tile_members.mapInArrow(
        partial(minhash.link_tiles, settings), "low long, high long"
    )


def _build_initial_tiles(node_pivots: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Pool each node with its smallest pivot, and hash-partition the pools into blocks.

    Multi-block pools are partitioned twice, independently, so that overlapping blocks connect
    their members transitively.
    """
    own_pool = F.when(F.col("leads") & (F.col("pivot") != F.col("node")), F.col("node"))
    pools = node_pivots.select(
        "node",
        "weight",
        F.col("node").alias("component"),
        F.lit(False).alias("is_major"),
        F.explode(F.array_compact(F.array("pivot", own_pool))).alias("pool"),
    )
    num_blocks = F.col("minor_blocks")
    salts = F.explode(F.sequence(F.lit(1), F.least(num_blocks, F.lit(2))))
    salted = _with_block_counts(pools, settings).withColumn("cut", salts)
    block = F.pmod(F.xxhash64("node", "cut"), num_blocks).alias("block")
    tile = F.struct("cut", block).alias("tile")
    is_single_block = F.lit(True).alias("alone")
    return salted.select("pool", "node", "component", block, tile, is_single_block)


def _find_unresolved_pools(members: DataFrame, component_edges: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, pooled by each bucket's largest component.

    This merges the many buckets that overlap one duplicate group into a single pool.
    """
    labels = component_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    labelled = join_lookup(members, labels, ["node"], "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    buckets = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max(F.struct("count", "component"))["component"].alias("pool"),
        F.count("*").alias("components"),
        F.sum("count").alias("size"),
    )
    lookup = stored(buckets.filter(F.col("components") > 1), "buckets")
    pooled = join_lookup(labelled, lookup, ["bucket"], frequency="size")
    is_major = (F.col("component") == F.col("pool")).alias("is_major")
    return stored(
        pooled.select("pool", "node", "weight", "component", is_major).distinct(),
        "pools",
    )


def _filter_linkable_nodes(
    large_pools: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Filter out nodes that provably cannot match any other component in the large pools.

    Pools grow large when many different texts quote the same passage. A match requires at least the
    threshold fraction of a text's shingles to occur in the other text, and therefore in another
    component. Counting those shingles takes linear time and avoids an all-pairs comparison.

    The union of two texts also includes the unshared shingles of both. In any matching pair, the
    text with fewer unshared shingles would therefore still meet the threshold if they were doubled.
    Nodes that pass this test are marked ``is_central``. Pages that are 80% boilerplate fail it and
    never need to be compared with each other.
    """
    node_texts = texts.join(large_pools.select("node", "component").distinct(), "node")
    schema = "node long, component long, fingerprint binary, shingles array<long>"
    shingle_sets = node_texts.select(
        "node", "component", "fingerprint", "text"
    ).mapInArrow(partial(minhash.list_shingles, settings), schema)
    occurrences = stored(shingle_sets, "sets").select(
        "*", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = occurrences.groupBy("shingle").agg(
        F.count("*").alias("uses"),
        (F.min("component") != F.max("component")).alias("crossing"),
    )
    shared_shingles = stored(shared_shingles.filter("crossing"), "shingles")
    shared_occurrences = join_lookup(
        occurrences.drop("shingles"), shared_shingles, ["shingle"], frequency="uses"
    )
    shared_counts = shared_occurrences.groupBy("node", "fingerprint", "size").count()
    scaled_count = 100 * F.col("count")
    size = F.col("size")
    is_central = scaled_count >= settings.min_percent * (2 * size - F.col("count"))
    linkable = shared_counts.filter(
        scaled_count >= settings.min_percent * size
    ).groupBy("node")
    return stored(linkable.agg(F.bool_or(is_central).alias("is_central")), "able")


def _prune_large_pools(
    large_pools: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Keep linkable nodes and set ``is_major`` on those that need no comparison with each other.

    Either a pool's largest component or its non-central nodes can be marked. Each pool uses
    whichever option leaves fewer nodes unmarked.
    """
    linkable = join_lookup(
        large_pools, _filter_linkable_nodes(large_pools, texts, settings), ["node"]
    )
    is_major = F.col("is_major")
    is_central = F.col("is_central")
    strategies = linkable.groupBy("pool").agg(
        (F.count_if(is_central) < F.count_if(~is_major)).alias("by_centre"),
        F.count("*").alias("members"),
    )
    with_strategy = join_lookup(
        linkable, stored(strategies, "choices"), ["pool"], frequency="members"
    )
    updated_is_major = F.when(F.col("by_centre"), ~is_central).otherwise(is_major)
    return with_strategy.withColumn("is_major", updated_is_major)


def _build_remaining_tiles(
    pools: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Build a tile for every pair of blocks in a pool, unless both are marked ``is_major``."""
    num_minor = F.col("minor_blocks")
    num_major = F.col("major_blocks")
    is_major = F.col("is_major")
    sized_pools = _with_block_counts(pools, settings)
    is_large = num_minor > _LARGE_POOL_BLOCKS
    if not sized_pools.filter(is_large).isEmpty():
        pruned = _prune_large_pools(
            sized_pools.filter(is_large), texts, settings
        ).select(*pools.columns)
        remaining = sized_pools.filter(~is_large).select(*pools.columns).union(pruned)
        sized_pools = _with_block_counts(stored(remaining, "pools"), settings).filter(
            num_minor > 0
        )

    is_small = (num_minor == 1) & (num_major <= 1)
    node_hash = F.xxhash64("node")
    block = F.when(is_major, num_minor + F.pmod(node_hash, num_major)).otherwise(
        F.pmod(node_hash, num_minor)
    )
    num_paired_blocks = F.when(is_small | is_major, num_minor).otherwise(
        num_minor + num_major
    )
    assignments = sized_pools.withColumn("block", F.when(is_small, 0).otherwise(block))
    assignments = assignments.withColumn(
        "met", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    tile = F.struct(F.least("block", "met"), F.greatest("block", "met")).alias("tile")
    is_single_block = (F.col("block") == F.col("met")).alias("alone")
    return assignments.select(
        "pool", "node", "component", "block", tile, is_single_block
    )


def _link_nodes(
    nodes: DataFrame, all_texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return one star graph per component, in the format of :func:`find_connected_components`."""
    members = stored(_get_bucket_members(nodes, settings), "members")
    node_pivots = members.groupBy("node").agg(
        F.min("pivot").alias("pivot"),
        F.max(F.col("pivot") == F.col("node")).alias("leads"),
        F.max("weight").alias("weight"),
    )
    node_pivots = stored(node_pivots, "nearest")
    candidate_texts = join_lookup(
        all_texts, node_pivots.select("node"), ["node"], "left_semi"
    )
    texts = _compute_signatures(candidate_texts, ["node", "text"], settings).drop(
        "n_shingles"
    )
    texts = stored(texts.dropDuplicates(["node", "fingerprint"]), "texts")

    component_edges = find_connected_components(
        _link(_build_initial_tiles(node_pivots, settings), texts, settings)
    )
    remaining_tiles = _build_remaining_tiles(
        _find_unresolved_pools(members, component_edges), texts, settings
    )
    return find_connected_components(
        component_edges.unionByName(_link(remaining_tiles, texts, settings))
    )


def find_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per input row, with ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Two texts match if the Jaccard
    similarity of their shingle sets meets the threshold. Each connected component is identified by
    its smallest ``doc_id``, which is the document to keep.

    Text that is null or has no words matches nothing. A row with a null id is never matched: it is
    kept and has a null component. Duplicate rows get the same result. Different texts with the same
    id form one node, which matches if any of them does. Long texts are not truncated. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    rows = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    sketches = stored(_compute_signatures(rows, ["row_key"], settings), "sketches")
    doc_id = F.col("row_key.doc_id")
    linkable = sketches.filter((F.col("n_shingles") > 0) & doc_id.isNotNull())
    nodes = linkable.groupBy("fingerprint").agg(
        F.min(doc_id).alias("node"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"),
    )
    nodes = stored(nodes, "nodes")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    component_edges = _link_nodes(nodes, texts, settings).withColumnRenamed(
        "high", "node"
    )

    labelled = join_lookup(
        nodes.select("fingerprint", "node", "copies"), component_edges, ["node"], "left"
    )
    duplicate_groups = labelled.filter(
        (F.col("copies") > 1) | F.col("low").isNotNull()
    ).select("fingerprint", "copies", F.coalesce("low", "node").alias("component"))
    with_components = join_lookup(
        sketches.drop("signature"),
        stored(duplicate_groups, "groups"),
        ["fingerprint"],
        "left",
        "copies",
    )
    component = F.when(doc_id.isNotNull(), F.coalesce("component", doc_id))
    return with_components.select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        doc_id.eqNullSafe(component).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        find_duplicate_groups(docs, settings).groupBy("row_key", "kept").count()
    )
    duplicate_keys = stored(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "special"
    )
    rows = pack_with_row_key(docs, row_key())
    deduplicated = anti_join_on_row_key(rows, duplicate_keys, "count")
    if not (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        repeated_rows = join_lookup(
            rows, repeated_keys, ["row_key"], "left_semi", "count"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")
