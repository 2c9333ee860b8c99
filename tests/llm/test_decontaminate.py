import random
import re
from collections import defaultdict

import pytest

from marketlake.llm.decontaminate import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from marketlake.llm.queries import benchmark_overlap
from marketlake.llm.queries_sql import SHARED_WINDOWS_SQL
from marketlake.llm.words import WHITE_SPACE, Words, build_word_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    generate_text,
    sha256,
    sql_rows,
    read_stored_rows,
    table,
    with_colliding_columns,
)


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_window_matches(rows, items, window_size: int = 10):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_finds_every_window(
    spark, rows, items, winnowing: WinnowingConfig = WinnowingConfig()
):
    contamination = find_contamination(
        with_colliding_columns(make_documents_df(spark, rows)),
        with_colliding_columns(table(spark, "benchmark", items)),
        winnowing,
    )
    result = [
        (row, [pos for span in row.spans for pos in range(*span)])
        for row in contamination.collect()
    ]
    assert all(row.n_hit == len(hit_positions) for row, hit_positions in result)
    actual = sort_rows(
        (row.doc_id, row.n_words, hit_positions, row.item_ids)
        for row, hit_positions in result
    )
    assert actual == sort_rows(
        brute_force_window_matches(rows, items, winnowing.window)
    )


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(7, bitmap_bits=6)],
    ids=["default", "full_bitmap"],
)
def test_handles_ties_and_overlaps_in_two_word_vocabulary(spark, winnowing):
    rng = random.Random(4)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é1"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(5, 16))) for item_id in range(30)] + [
        (30, "Rare"),
        (31, "a rare"),
    ]
    rows = [
        (doc_id, make_text(rng.randint(0, 60)) + "rare" * (doc_id % 9 == 0))
        for doc_id in range(150)
    ]
    assert_finds_every_window(spark, rows, items, winnowing)


def test_drops_ten_word_overlaps_and_keeps_nine_word_overlaps(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        (start, f"before {' '.join(item_words[start : start + 10 - start % 2])} after")
        for start in range(21)
    ]
    docs = with_colliding_columns(
        make_documents_df(
            spark, [*rows, *EDGE_CASE_ROWS, (None, rows[0][1]), (6, rows[0][1])]
        )
    )
    clean_docs = drop_contaminated(
        docs, table(spark, "benchmark", [(1, " ".join(item_words))])
    )
    assert sort_rows(clean_docs) == sort_rows(
        with_colliding_columns(make_documents_df(spark, [*rows[1::2], *EDGE_CASE_ROWS]))
    )


def test_fingerprint_density_is_about_one_third():
    words = Words.of(
        [generate_text(1, 6000).encode()],
        build_word_table(WHITE_SPACE, lower_case=False),
    )
    assert len(winnow(words, 10)) == pytest.approx(2000, rel=0.05)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, generate_text(6)),
        (3, generate_text(5)),
        (3, generate_text(5)),
        (4, generate_text(9, 500)),
        (5, "ONE"),
    ]
    assert_finds_every_window(spark, EDGE_CASE_ROWS, items)


def test_handles_empty_tables(spark):
    assert_finds_every_window(spark, [(1, "some words")], [])
    assert_finds_every_window(spark, [], [(1, "some words")])


def test_matches_brute_force_and_sql_on_generated_documents(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    rows = read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    items = read_stored_rows(dataset_dir, "benchmark", "item_id", "text")
    expected = sort_rows(
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(matched_ids),
            sha256(",".join(sorted(map(str, matched_ids)))),
            bool(hit_positions),
        )
        for doc_id, num_words, hit_positions, matched_ids in brute_force_window_matches(
            rows, items
        )
    )
    assert any(row[-1] for row in expected)
    assert (
        sort_rows(benchmark_overlap(spark, dataset_dir))
        == expected
        == sql_rows(SHARED_WINDOWS_SQL, dataset_dir)
    )
