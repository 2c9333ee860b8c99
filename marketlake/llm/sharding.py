"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key and the child's name to an exponential
variate whose rate is the child's weight, and the lowest score is selected. Selection probability is thus
proportional to weight. Changing one weight leaves all other scores unchanged, so rows move only into or
out of that subtree.

A region or rack with an explicit weight isolates the rest of the tree from changes inside it. One without
uses the minimum score of its children, an exponential variate whose rate is the sum of their weights. In
both cases, adding a shard moves rows only to the new shard.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from marketlake.functions.numbers import column
from marketlake.llm.expressions import bind
from marketlake.scratch import stored

_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, children: {}>>"
_REGIONS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    _NODES_SCHEMA_TEMPLATE.format("array<struct<name: int, weight: double>>")
)


@dataclass(frozen=True)
class Node:
    """A region, rack or shard in the placement tree. Shards are named by number and require a weight."""

    name: str | int
    weight: float | None = None
    children: Sequence["Node"] = ()

    def __post_init__(self):
        if not (self.children if self.weight is None else self.weight > 0):
            raise ValueError(
                f"{self.name} needs a positive weight or children to take one from"
            )


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 3
) -> list[Node]:
    """Assign equal-weight shards to racks round-robin. Regions have equal, fixed weights, so no row changes region."""
    n_racks = n_regions * racks_per_region

    def build_rack(index: int) -> Node:
        return Node(
            f"rack-{index}",
            None,
            [Node(shard, 1.0) for shard in range(index, n_shards, n_racks)],
        )

    def build_region(index: int) -> Node:
        return Node(
            f"region-{index}",
            1.0,
            list(map(build_rack, range(index, min(n_racks, n_shards), n_regions))),
        )

    return list(map(build_region, range(min(n_regions, n_shards))))


def compute_placement(key: Column | str, regions: Sequence[Node]) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key. Equal keys are co-located, as are all nulls."""
    racks = [rack for region in regions for rack in region.children]
    if not regions or not all(node.children for node in (*regions, *racks)):
        raise ValueError("every region needs a rack and every rack a shard")
    key = column(key).cast("string")

    def score_node(node: Column, level: str) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, lit(level), node["name"]), 12) + 0.5
        ) / 2**52
        return -log(uniform) / node["weight"]

    def score_shard(shard: Column) -> Column:
        return score_node(shard, "shard")

    def score_rack(rack: Column) -> Column:
        return coalesce(
            score_node(rack, "rack"),
            array_min(transform(rack["children"], score_shard)),
        )

    def score_region(region: Column) -> Column:
        return coalesce(
            score_node(region, "region"),
            array_min(transform(region["children"], score_rack)),
        )

    def place_in_region(region: Column) -> Column:
        def place_in_rack(rack: Column) -> Column:
            shard = _select_node(rack["children"], score_shard)["name"]
            return struct(
                region["name"].alias("region"),
                rack["name"].alias("rack"),
                shard.alias("shard"),
            )

        return bind(_select_node(region["children"], score_rack), place_in_rack)

    tree = from_json(lit(json.dumps(list(map(asdict, regions)))), _REGIONS_SCHEMA)
    return bind(_select_node(tree, score_region), place_in_region)


def assign_shards(
    df: DataFrame, regions: Sequence[Node], key: str = "doc_id", stripes: int = 1024
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any that already exist.

    ``slot`` is a zero-based row number within the shard, ordered by a hash of the whole row to randomize
    training order. Duplicate rows and null keys get slots too. Each shard is split into ``stripes`` hash
    ranges for numbering, so no task sorts an entire shard or a hot key. The input is evaluated twice.
    """
    hashed = df.select(
        struct("*").alias("row"), inline(array(compute_placement(key, regions)))
    )
    hashed = hashed.withColumn("order", xxhash64(col("row").cast("string")))
    striped = hashed.withColumn(
        "stripe", shiftright(shiftright("order", 32) * stripes, 32)
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    counts = striped.groupBy("shard", "stripe").count()
    stripe_offsets = stored(
        counts.select(
            "shard", "stripe", (running_total - col("count")).alias("first_slot")
        )
    )

    stripe_window = Window.partitionBy("shard", "stripe").orderBy("order")
    numbered = striped.withColumn("place", row_number().over(stripe_window)).join(
        stripe_offsets, ["shard", "stripe"]
    )
    row = col("row")
    for name in ("region", "rack", "shard"):
        row = row.withField(name, col(name))
    row = row.withField("slot", col("first_slot") + col("place") - 1)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard, with consecutive slots per file."""
    partition_cols = ["region", "rack", "shard"]
    sorted_df = sharded_df.repartitionByRange(
        *partition_cols, "slot"
    ).sortWithinPartitions(*partition_cols, "slot")
    sorted_df.write.partitionBy(*partition_cols).parquet(path)


def _select_node(nodes: Column, score_fn: Callable[[Column], Column]) -> Column:
    scores = transform(
        nodes,
        lambda node, index: struct(score_fn(node).alias("draw"), index.alias("at")),
    )
    return nodes[array_min(scores)["at"]]
