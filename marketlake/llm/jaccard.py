"""An exact Jaccard self-join on word shingles, using rarest-first prefix filtering.

Texts are lower-cased (A-Z) and split on ASCII whitespace. A text shorter than the shingle length
is a single shingle. A null or blank text has an empty set and matches nothing. Every row is a
document, even if its ``doc_id`` is null or duplicated, and columns other than ``doc_id`` and ``text``
are ignored for matching. Shingles are compared by 56 bits of their hash.

``shingles`` sorts each set rarest shingle first, ``jaccard_plan`` joins the sets on their prefixes, and
``jaccard_tile`` filters the candidate pairs and verifies each one once.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from marketlake.llm.expressions import row_key, text_key
from marketlake.llm.jaccard_plan import (
    MAX_SINGLE_PASS_BLOCKS,
    TILE_KEYS,
    assign_blocks,
    assign_first_pass_tiles,
    join_on_prefixes,
    assign_second_pass_tiles,
)
from marketlake.llm.jaccard_tile import EDGES_SCHEMA, Tile
from marketlake.llm.shingles import SimilarityConfig, build_ordered_sets
from marketlake.operators.components import find_component_roots
from marketlake.operators.joins import join_lookup
from marketlake.operators.ranking import top_n_per_group
from marketlake.scratch import staged, stored
from marketlake.session import SHUFFLE_CLEANUP_CONF, settings

BLOCK_TOKENS = 250_000

# Fixed overhead added to each text's byte size, which limits how many texts are shingled together.
_TEXT_WEIGHT = 100


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, null only if all its ids are null.
    """
    groups = _assign_groups(docs, similarity, block_tokens)
    component_id = col("first.doc_id").alias("component_id")
    return groups.select(
        "doc_id", col("size").alias("n_shingles"), component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each similarity group, with all its columns.

    Documents without words are all kept. Rows with the same id and text are deduplicated to the one whose
    other columns sort first as a string.
    """
    groups = _assign_groups(docs, similarity, block_tokens)
    is_representative = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("key") == col("first.key")
    )
    representatives = groups.filter(is_representative).select(
        row_key("key").alias("row_key")
    )
    keyed_docs = docs.select(
        row_key(text_key("text")).alias("row_key"), struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["row_key"], [col("row").dropFields("text").cast("string")], 1
    )
    return deduplicated.join(representatives.distinct(), "row_key").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    The first DataFrame has ``doc_id``, ``other_id`` and ``jaccard``, with each text represented by its minimum
    id. The second maps each ``doc_id`` to that ``representative_id``. A cluster of near duplicates produces
    quadratically many pairs, so use ``find_similarity_groups`` when only the groups are needed.
    """
    with _stage_prefix_join(docs, similarity, block_tokens) as (doc_keys, members):
        first_pass_edges = _compare(
            assign_first_pass_tiles(members), similarity, Tile.every_link
        )
        second_pass_tiles = assign_second_pass_tiles(
            _filter_skewed_anchors(members).withColumn("label", col("key"))
        )
        edges = stored(
            first_pass_edges.unionByName(
                _compare(second_pass_tiles, similarity, Tile.every_link)
            )
        )
        doc_keys = stored(doc_keys)
    texts = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("id"), F.min("size").alias("size")
    )
    other_texts = texts.toDF("other_key", "other", "other_size")
    sorted_ids = array_sort(array("id", "other"))
    jaccard = col("overlap") / (col("size") + col("other_size") - col("overlap"))
    pairs = join_lookup(
        join_lookup(edges, texts, ["key"]), other_texts, ["other_key"]
    ).select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        jaccard.alias("jaccard"),
    )
    return pairs, join_lookup(doc_keys, texts, ["key"]).select(
        "doc_id", col("id").alias("representative_id")
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_tokens: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``size``, ``component_size`` and group representative (``first``)."""
    with _stage_prefix_join(docs, similarity, block_tokens) as (doc_keys, members):
        roots = find_component_roots(
            _compare(assign_first_pass_tiles(members), similarity, Tile.merges).drop(
                "overlap"
            )
        )
        with (
            staged(
                _add_component_labels(_filter_skewed_anchors(members), roots)
            ) as skewed_members,
            staged(
                _compare(
                    assign_second_pass_tiles(skewed_members), similarity, Tile.merges
                )
            ) as merges,
        ):
            if not merges.isEmpty():
                roots = find_component_roots(roots.union(merges.drop("overlap")))

        doc_keys = _add_component_labels(doc_keys, roots)
        sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "key")
        components = doc_keys.groupBy("label").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
        is_empty = col("size") == 0
        first_doc = when(is_empty, sort_key).otherwise(col("first")).alias("first")
        n_docs = when(is_empty, 1).otherwise(col("rows")).alias("component_size")
        return stored(
            join_lookup(doc_keys, components, ["label"]).select(
                "doc_id", "key", "size", first_doc, n_docs
            )
        )


@contextmanager
def _stage_prefix_join(
    docs: DataFrame, similarity: SimilarityConfig, block_tokens: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each document's ``doc_id``, ``key`` and ``size``, and each anchor's sets assigned to blocks."""
    weight = coalesce(octet_length("text"), lit(0)) + _TEXT_WEIGHT
    projected = docs.select(
        "doc_id", text_key("text").alias("key"), weight.alias("bytes")
    )
    with (
        settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF),
        staged(projected) as doc_keys,
    ):
        total_bytes = doc_keys.agg(F.sum("bytes")).first()[0] or 0
        with (
            staged(build_ordered_sets(docs, similarity, total_bytes)) as sets,
            staged(join_on_prefixes(sets, similarity, block_tokens)) as anchored,
        ):
            doc_sizes = join_lookup(
                doc_keys.drop("bytes"), sets.select("key", "size"), ["key"]
            )
            yield doc_sizes, assign_blocks(anchored).join(
                sets.select("key", "tokens"), "key"
            )


def _filter_skewed_anchors(members: DataFrame) -> DataFrame:
    return members.filter(col("blocks") > MAX_SINGLE_PASS_BLOCKS)


def _add_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(df, roots.toDF("key", "label"), ["key"], "left")
    return joined.withColumn("label", coalesce("label", "key"))


def _compare(
    tiles: DataFrame, similarity: SimilarityConfig, report: Callable[[Tile], pa.Table]
) -> DataFrame:
    def compare_tile(table: pa.Table) -> pa.Table:
        return report(Tile(table, similarity))

    projected = tiles.select(
        *TILE_KEYS, "block", "is_probe", "key", "label", "size", "tokens", "owned"
    )
    return projected.groupBy(TILE_KEYS).applyInArrow(compare_tile, EDGES_SCHEMA)
