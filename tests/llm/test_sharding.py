import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from marketlake.llm.queries import shard_plan
from marketlake.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    compute_placement,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_colliding_columns,
)

NUM_KEYS = 48_000


def collect_placements(spark, regions) -> list:
    return [
        row.at
        for row in spark.range(NUM_KEYS)
        .select(compute_placement("id", regions).alias("at"))
        .collect()
    ]


def make_weighted_tree(
    east: float = 3, rack_a: float = 1, shard_0: float = 1
) -> list[Node]:
    racks = [
        Node("a", rack_a, [Node(0, shard_0), Node(1, 3)]),
        Node("b", 2, [Node(2, 1)]),
    ]
    return [
        Node("east", east, racks),
        Node("west", None, [Node("c", None, [Node(3, 0.25), Node(4, 0.75)])]),
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_matches_weights_at_every_level(spark):
    counts = Counter(
        placement.shard for placement in collect_placements(spark, make_weighted_tree())
    )
    assert [counts[shard] / NUM_KEYS for shard in range(5)] == pytest.approx(
        [1 / 16, 3 / 16, 1 / 2, 1 / 16, 3 / 16], rel=0.06
    )


@pytest.mark.parametrize(
    ("change", "sources", "targets"),
    [
        ({"shard_0": 2}, {1}, {0}),
        ({"rack_a": 2}, {2}, {0, 1}),
        ({"east": 1}, {0, 1, 2}, {3, 4}),
    ],
)
def test_weight_change_moves_rows_only_between_subtree_and_siblings(
    spark, change, sources, targets
):
    pairs = zip(
        collect_placements(spark, make_weighted_tree()),
        collect_placements(spark, make_weighted_tree(**change)),
    )
    moves = [(before.shard, after.shard) for before, after in pairs if before != after]
    assert tuple(map(set, zip(*moves))) == (sources, targets)


@pytest.mark.parametrize("shards", [1, 3, 24, 25])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark, shards):
    pairs = zip(
        collect_placements(spark, build_balanced_tree(shards)),
        collect_placements(spark, build_balanced_tree(shards + 1)),
    )
    targets = [after.shard for before, after in pairs if before != after]
    assert set(targets) == {shards} and len(targets) == pytest.approx(
        NUM_KEYS / (shards + 1), rel=0.12
    )


def test_slots_do_not_depend_on_partitions_or_stripes(spark):
    df = spark.range(3000).select((col("id") % 2900).alias("doc_id"), "id")
    rows = assign_shards(df, build_balanced_tree(5)).collect()
    assert_contiguous_slots(rows)
    assert sort_rows(rows) == sort_rows(
        assign_shards(df.repartition(3), build_balanced_tree(5), stripes=2)
    )


def test_rows_with_same_key_share_shard_and_get_unique_slots(spark):
    df = spark.range(600).withColumn(
        "source", when(col("id") % 3 == 0, "busy").otherwise(col("id").cast("string"))
    )
    assigned = assign_shards(df, build_balanced_tree(5), key="source").collect()
    assert len({row.shard for row in assigned if row.source == "busy"}) == 1
    assert_contiguous_slots(assigned)


def test_preserves_columns_and_assigns_slots_for_edge_case_rows(spark):
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assigned = assign_shards(
        docs.withColumn("shard", lit("old")), build_balanced_tree(3)
    )
    assert sort_rows(assigned.drop("region", "rack", "shard", "slot")) == sort_rows(
        docs
    )
    assert_contiguous_slots(assigned.collect())
    assert (
        assign_shards(make_documents_df(spark, []), build_balanced_tree(3)).collect()
        == []
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned = assign_shards(spark.range(200).toDF("doc_id"), build_balanced_tree(4))
    write_shards(assigned, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/region=*/rack=*/shard=*"))) == 4
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned.columns)
    ) == sort_rows(assigned)


def test_rejects_invalid_trees(spark):
    with pytest.raises(ValueError, match="positive weight"):
        Node(0, 0)
    with pytest.raises(ValueError, match="needs a rack"):
        compute_placement("id", [Node("east", 1)])


def test_shard_plan_on_generated_documents(spark, data_dir):
    rows = shard_plan(spark, f"{data_dir}/sf0.01").collect()
    texts = read_stored_rows(f"{data_dir}/sf0.01", "documents", "doc_id", "text")
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
