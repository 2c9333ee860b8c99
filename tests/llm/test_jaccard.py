import random

import pytest

from marketlake.llm import jaccard, jaccard_plan
from marketlake.llm import shingles as shingle_sets
from marketlake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from marketlake.llm.queries import jaccard_groups
from marketlake.llm.queries_sql import SHINGLE_COMPONENTS_SQL
from marketlake.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_similar_pairs,
    sort_rows,
    find_connected_components,
    make_documents_df,
    generate_text,
    shingles,
    sql_rows,
    read_stored_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Generate texts by mutating earlier ones, so many pairs lie near any threshold. Half the seed texts share a passage."""
    rng = random.Random(3)
    passage = generate_text(99, 45).split()
    texts = [
        generate_text(seed, rng.randint(5, 70)).split() + passage * (seed % 2)
        for seed in range(8)
    ]
    for i in range(150):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [
                f"edit{rng.randrange(i + 1)}"
            ] * rng.randint(0, 1)
        texts.append(words)
    return dict(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.fixture
def two_hubs(monkeypatch):
    """Limit the hub count to two so most shingle sets go through block comparison, even in small clusters."""
    monkeypatch.setattr(jaccard_plan, "_HUBS", 2)


def make_near_duplicates(num_docs: int) -> dict[int, str]:
    """Return an original text and copies with two to four words changed. Copies with up to three changes match it."""
    rng = random.Random(7)
    texts = {0: generate_text(1, 150)}
    for doc_id in range(1, num_docs):
        words = texts[0].split()
        for pos in rng.sample(range(5, 145, 5), 2 + doc_id % 3):
            words[pos] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    return texts


def expected_groups(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    component_ids = find_connected_components(
        texts, brute_force_similar_pairs(texts, shingle_size, threshold_percent)
    )
    sizes = {
        root: list(component_ids.values()).count(root)
        for root in component_ids.values()
    }
    return sort_rows(
        (doc_id, len(shingles(texts[doc_id], shingle_size)), root, sizes[root])
        for doc_id, root in component_ids.items()
    )


@pytest.mark.parametrize(
    ("length", "percent", "block_tokens"),
    [(5, 80, 250_000), (4, 85, 4_000), (1, 50, 9_000)],
)
def test_groups_match_brute_force(
    spark, families, two_hubs, length, percent, block_tokens
):
    groups = find_similarity_groups(
        make_documents_df(spark, families.items()),
        SimilarityConfig(length, percent / 100),
        block_tokens,
    )
    assert sort_rows(groups) == expected_groups(families, length, percent)


def test_each_similar_pair_of_distinct_texts_is_reported_once(
    spark, families, two_hubs, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 2_000)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(families.items(), reverse=True)
    }
    pairs, members = find_similar_pairs(
        make_documents_df(spark, families.items()), block_tokens=4_000
    )
    expected_pairs = brute_force_similar_pairs(
        {doc_id: text for text, doc_id in min_id_by_text.items()}, 5, 80
    )
    assert sort_rows(pairs) == sort_rows(
        (*pair, similarity) for pair, similarity in expected_pairs.items()
    )
    assert sort_rows(members) == sort_rows(
        (doc_id, min_id_by_text[text]) for doc_id, text in families.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 23).split()
    second = generate_text(2, 23).split()
    texts = map(
        " ".join,
        [
            first,
            first[:20],
            second,
            second[:19],
            ["Two", "WORDS"],
            ["two\twords\n"],
            ["two"],
        ],
    )
    groups = find_similarity_groups(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(4, 0.85)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_near_duplicate_cluster_forms_one_group(spark):
    rows = [
        (doc_id, f"{generate_text(1, 60)} tail{doc_id % 1500}")
        for doc_id in range(3000)
    ] + [(3000, generate_text(2))]
    sizes = (
        find_similarity_groups(make_documents_df(spark, rows))
        .groupBy("component_id")
        .count()
    )
    assert sort_rows(sizes) == [(0, 3000), (3000, 1)]


def test_tile_rows_scale_linearly_for_cluster_with_many_outliers(spark, monkeypatch):
    original_compare = jaccard._compare
    tile_row_counts = []

    def compare_spy(tiles, *args):
        tile_row_counts[-1] += tiles.count()
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    for num_docs in (400, 1600):
        tile_row_counts.append(0)
        groups = find_similarity_groups(
            make_documents_df(spark, make_near_duplicates(num_docs).items()),
            block_tokens=50_000,
        )
        expected = [
            (doc_id, doc_id if doc_id % 3 == 2 else 0) for doc_id in range(num_docs)
        ]
        assert sort_rows(groups.select("doc_id", "component_id")) == sort_rows(expected)
    assert tile_row_counts[1] < 6 * tile_row_counts[0]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, generate_text(6).upper())]
    assert sort_rows(
        find_similarity_groups(with_colliding_columns(make_documents_df(spark, rows)))
    ) == sort_rows(
        [
            *[
                (1, 0, 1, 1),
                (2, 0, 2, 1),
                (3, 0, 3, 1),
                (4, 1, 4, 1),
                (5, 76, 5, 2),
                (5, 76, 5, 2),
            ],
            *[(6, 76, 6, 2), (None, 76, 6, 2), (6, 76, 6, 1), (None, 76, None, 1)],
            *[(7, 4, 7, 1), (8, 149_996, 8, 1), (9, 1, 9, 1)],
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_colliding_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, generate_text(6).upper()),
                (20, generate_text(7) + " more"),
            ],
        )
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert sort_rows(deduplicated_docs) == sort_rows(
        with_colliding_columns(make_documents_df(spark, set(EDGE_CASE_ROWS)))
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("words", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_config(words, threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(words, threshold)


def test_matches_brute_force_and_sql_on_generated_documents(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    expected = expected_groups(
        dict(read_stored_rows(dataset_dir, "documents", "doc_id", "text")), 4, 85
    )
    assert (
        sort_rows(jaccard_groups(spark, dataset_dir))
        == expected
        == sql_rows(SHINGLE_COMPONENTS_SQL, dataset_dir)
    )
