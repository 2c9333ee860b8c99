"""Partition the candidate sets of the Jaccard join into tiles of bounded size.

Sets are joined on their prefix tokens. Near duplicates share most of those, so tokens are grouped by their
*anchor*, the first set that indexes them, and a set is shuffled once per anchor instead of once per token.
Most anchors have only a few sets, which form one tile. A skewed anchor is processed in two passes:

1. Its sets are hashed into blocks. Each block is compared with itself, its two neighbours and the anchor's
   *hubs*, the sets with the fewest rare tokens, such as the original of many copies. This connects a
   cluster of near duplicates in linear work.
2. All remaining pairs are compared, except those within the largest component and those in tiles that the
   length and positional filters prune entirely.

Candidates are never capped, and no pair is compared twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketlake.llm.shingles import SimilarityConfig
from marketlake.operators.joins import join_lookup
from marketlake.operators.ranking import top_n_per_group

TILE_KEYS = ["anchor", "lane", "low", "high"]
HUB_BLOCK = -1

# Anchors with at most this many blocks need only the first pass.
MAX_SINGLE_PASS_BLOCKS = 2

_HUBS = 16

# A tile's cost is quadratic in its number of sets, and the first pass gains nothing from large tiles.
_SETS_PER_FIRST_BLOCK = 64

# Fixed overhead added to each set's token count, which limits the number of rows per block.
_SET_WEIGHT = 1_000


def join_on_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, block_tokens: int
) -> DataFrame:
    """Return one row per ``anchor`` and set, with the prefix tokens assigned to that anchor in ``owned``.

    ``reach`` is the largest candidate size that the positional filter allows for that anchor. ``share`` is the
    fraction of a block that the set fills, stored as a decimal so that sums are deterministic across task retries.
    """
    length = (F.length("tokens") / 8).cast("bigint")
    block_share = (least(length + _SET_WEIGHT, lit(block_tokens)) / block_tokens).cast(
        "decimal(12, 11)"
    )
    set_stats = sets.withColumns({"length": length, "share": block_share}).drop(
        "tokens"
    )
    postings = set_stats.select("*", posexplode("prefix").alias("place", "token"))

    anchor = F.min(when(col("place") < col("indexed"), xxhash64("key")))
    token_stats = postings.groupBy("token").agg(
        anchor.alias("anchor"), count("*").alias("holders")
    )
    shared_tokens = token_stats.filter(
        col("anchor").isNotNull() & (col("holders") > 1)
    ).drop("holders")

    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_size = floor(
        F.max(col("length") - col("place")) * (numerator + denominator) / numerator
    ) - col("size")
    matched = join_lookup(postings, shared_tokens, ["token"]).groupBy(
        "anchor", "key", "size", "share"
    )
    return matched.agg(collect_list("token").alias("owned"), max_size.alias("reach"))


def assign_blocks(anchored: DataFrame) -> DataFrame:
    """Add each anchor's number of ``blocks`` and each set's ``block``. Anchors with large sets get fewer hubs."""
    hub_order = [desc(col("reach") / col("size")), desc("size"), "key"]
    hub_candidates = top_n_per_group(anchored, ["anchor"], hub_order, _HUBS)
    hubs = hub_candidates.filter(col("place") * col("share") <= 1).groupBy("anchor")
    required_blocks = greatest(
        ceil(F.sum("share")).cast("bigint"), ceil(count("*") / _SETS_PER_FIRST_BLOCK)
    )
    block_counts = anchored.groupBy("anchor").agg(required_blocks.alias("blocks"))
    plans = block_counts.join(
        hubs.agg(collect_list("key").alias("hubs")), "anchor"
    ).filter(col("blocks") > 1)

    n_blocks = coalesce("blocks", lit(1))
    block = when(array_contains("hubs", col("key")), HUB_BLOCK).otherwise(
        _hash_bucket(n_blocks)
    )
    return (
        join_lookup(anchored, plans, ["anchor"], "left")
        .withColumns({"blocks": n_blocks, "block": block})
        .drop("hubs")
    )


def assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to its first-pass tiles."""
    block = col("block")
    last_block = col("blocks") - 1
    partner = col("partner")
    neighbours = sequence(greatest(block - 1, lit(0)), least(block + 1, last_block))
    partners = when(block == HUB_BLOCK, sequence(lit(0), last_block)).otherwise(
        neighbours
    )
    own_block = when(block != HUB_BLOCK, block)
    return members.withColumn("partner", explode(partners)).withColumns(
        {
            "label": col("key"),
            "is_probe": lit(None).cast("boolean"),
            "lane": lit(False),
            "low": least(own_block, partner),
            "high": greatest(own_block, partner),
        }
    )


def assign_second_pass_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to its second-pass tiles. ``label`` identifies the set's current component.

    Indexed sets fill blocks in ascending order of size, and probes in descending order of maximum candidate
    size. A set's candidates therefore lie in the first few blocks of the other side, and often there are none.
    """
    join_sides = _assign_join_sides(members)
    is_probe = col("is_probe")
    lane_window = Window.partitionBy("anchor", "lane")
    levels = join_sides.groupBy("anchor", "lane", "level", "is_probe").agg(
        F.sum("share").alias("filled")
    )
    indexed_cumsum = F.sum(when(~is_probe, col("filled"))).over(
        lane_window.orderBy("level")
    )
    probe_cumsum = F.sum(when(is_probe, col("filled"))).over(
        lane_window.orderBy(desc("level"))
    )
    extents = levels.withColumns(
        {
            "own_end": when(is_probe, probe_cumsum).otherwise(indexed_cumsum),
            "partners": ceil(
                when(is_probe, indexed_cumsum).otherwise(probe_cumsum)
            ).cast("bigint"),
        }
    )

    joined = join_lookup(
        join_sides,
        extents.filter(col("partners") > 0),
        ["anchor", "lane", "level", "is_probe"],
    )
    position = col("own_end") - col("filled") * (_hash_bucket(lit(2**30)) / 2**30)
    block = least(floor(position), ceil("own_end").cast("bigint") - 1)
    partner = col("partner")
    tile_cols = {
        "low": when(is_probe, partner).otherwise(block),
        "high": when(is_probe, block).otherwise(partner),
    }
    return joined.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    ).withColumns(tile_cols)


def _assign_join_sides(members: DataFrame) -> DataFrame:
    """Assign each non-hub set to the probe side, and also to the indexed side if it can be the smaller of a pair.

    ``lane`` is true when the indexed sets belong to the anchor's largest component, which does not probe
    itself. ``level`` is an indexed set's size, or for a probe the largest size that it can match.
    """
    non_hubs = members.filter(col("block") != HUB_BLOCK)
    components = non_hubs.groupBy("anchor", "label").agg(F.sum("share").alias("share"))
    largest = components.groupBy("anchor").agg(
        F.max(struct("share", "label"))["label"].alias("largest")
    )
    is_in_largest = col("label") == col("largest")
    level = least("size", "reach").alias("level")

    def build_side(lane: Column | bool, is_probe: bool) -> Column:
        return struct(lit(lane).alias("lane"), lit(is_probe).alias("is_probe"))

    sides = array(
        when(col("reach") >= col("size"), build_side(is_in_largest, is_probe=False)),
        build_side(lane=False, is_probe=True),
        when(~is_in_largest, build_side(lane=True, is_probe=True)),
    )
    return join_lookup(non_hubs, largest, ["anchor"]).select(
        "*", level, inline(array_compact(sides))
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("anchor", "key"), n_buckets)
