"""All insults and obfuscated spellings in this module are synthetic test data."""

import math
import zlib

import pytest

from marketlake.llm.folding import fold_texts, build_folding_table
from marketlake.llm.queries import toxicity_scores
from marketlake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    make_document_rows,
    generate_text,
    read_stored_rows,
    table,
    with_colliding_columns,
    write_tables,
)

LEXICON = Lexicon(
    {"idiot": 5.0, "trash": 3.0, "scum": 3.0, "loser": 3.0, "go away": 1.0, "sass": 1.0}
)


def score_texts(spark, texts: list[str], lexicon: Lexicon = LEXICON) -> list:
    return sorted(
        score_toxicity(
            make_documents_df(spark, enumerate(texts)).coalesce(1), lexicon
        ).collect()
    )


def test_folding_preserves_text_boundaries_and_numbers():
    texts = ["", "\n", "Room 455,\nnow!", "\u200b", "5p4m$$$ Ünï"]
    assert fold_texts([text.encode() for text in texts], build_folding_table()) == [
        " ",
        " ",
        " room 455 now ",
        " ",
        " spam uni ",
    ]


def test_matches_obfuscated_terms_but_not_partial_words(spark):
    expected = {
        "you 1d10t!": ["idiot"],
        "іdіоt": ["idiot"],
        "ＩＤＩＯＴ": ["idiot"],
        "𝐢𝐝𝐢𝐨𝐭": ["idiot"],
        "i\u200bdi\u0301ot": ["idiot"],
        "tr@sh $cum 1o5er": ["loser", "scum", "trash"],
        "idiot$$$": ["idiot"],
        "GO,\n  away": ["go away"],
        "idiotic scumble closer 5455": [],
    }
    assert [row.terms for row in score_texts(spark, list(expected))] == list(
        expected.values()
    )


def test_exception_phrase_suppresses_only_matches_within_it(spark):
    texts = [
        "an idiot-proof trash can",
        "take out the trash can",
        "pond scum, you scum",
    ]
    rows = score_texts(spark, texts)
    assert [row.terms for row in rows] == [[], [], ["scum"]]
    assert rows[2].score == pytest.approx(1 / (1 + math.exp(4 - 3)))


def test_match_counts_are_normalized_per_hundred_words(spark):
    texts = [
        "idiot",
        f"idiot {generate_text(1, 99)}",
        f"idiot {generate_text(1, 499)}",
        "idiot " * 5 + generate_text(1, 495),
    ]
    expected = [
        1 / (1 + math.exp(4 - normalized_weight)) for normalized_weight in (5, 5, 1, 5)
    ]
    assert [row.score for row in score_texts(spark, texts)] == pytest.approx(expected)


def test_edge_case_rows_get_bias_only_score(spark):
    result = score_toxicity(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS)), LEXICON
    ).collect()
    assert sort_rows((row.doc_id,) for row in result) == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert [row.score for row in result] == pytest.approx(
        [1 / (1 + math.exp(4))] * len(EDGE_CASE_ROWS)
    )
    assert score_texts(spark, []) == []


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1, 0)], [(5, 1, 1), (5, 1, 1), (None, 1, 0), (6, 1, None), (1, 1, 0)]],
)
def test_insufficient_labels_produce_empty_lexicon(spark, labels):
    lexicon = learn_lexicon(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        table(spark, "labels", labels),
    )
    assert (
        lexicon.weights == {}
        and score_texts(spark, ["anything"], lexicon)[0].score < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def make_text(doc_id: int) -> str:
        return generate_text(doc_id) + (
            " blorf blorf" if doc_id % 4 == 0 else " snerk snerk" * is_held_out(doc_id)
        )

    corrupted_labels = [
        (doc_id, 1, int((doc_id % 4 == 0) != is_held_out(doc_id)))
        for doc_id in range(200)
    ]
    dataset_dir = write_tables(
        tmp_path,
        documents=make_document_rows(
            (doc_id, make_text(doc_id)) for doc_id in range(200)
        ),
        labels=corrupted_labels,
    )
    expected = [
        (doc_id, is_held_out(doc_id), int(doc_id % 4 == 0)) for doc_id in range(200)
    ]
    assert sort_rows(toxicity_scores(spark, dataset_dir).drop("score")) == sort_rows(
        expected
    )


def test_held_out_recall_and_precision_on_generated_documents(spark, data_dir):
    toxicity_labels = dict(
        read_stored_rows(f"{data_dir}/sf0.1", "labels", "doc_id", "toxic")
    )
    rows = toxicity_scores(spark, f"{data_dir}/sf0.1").filter("held_out").collect()
    outcomes = [
        (toxicity_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in toxicity_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
