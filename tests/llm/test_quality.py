"""The junk texts in this module are deliberately corrupted test data."""

import math
import random
import re
from collections import Counter

import pytest

from marketlake.llm.quality import (
    RiskConfig,
    binomial_cdf,
    fit_thresholds,
    evaluate_quality,
    filter_by_quality,
)
from marketlake.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    table,
    with_colliding_columns,
)


def expected_base_metrics(doc_id, text: str | None) -> tuple:
    """Return the document ID, five base counts and base-rule failure flag, computed in pure Python."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = len(words), len("".join(words)), num_symbols, len(lines) - len(set(lines))
    return (
        doc_id,
        *counts,
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def exact_tail(max_successes: int, trials: int, p: float) -> float:
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(max_successes + 1)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels in which symbols indicate low quality.

    About 20% of the good ``code`` documents have more symbols than the junk, and ``rare`` has very few labels.
    """
    rng, rows, labels = random.Random(6), [], []
    for lang, count in {"en": 1500, None: 300, "code": 400, "rare": 20}.items():
        for _ in range(count):
            doc_id = len(rows)
            is_good = lang == "code" or rng.random() < 0.5
            num_symbols = (
                30 * (lang == "code" and rng.random() < 0.2)
                if is_good
                else rng.randint(10, 20)
            )
            rows.append(
                (doc_id, generate_text(doc_id) + "#" * num_symbols, lang, "web", 0)
            )
            labels.append((doc_id, int(is_good), 0))
    return table(spark, "documents", rows), table(spark, "labels", labels)


def test_base_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(10)
    fragments = [
        "a",
        "A",
        "b",
        "é😀",
        "#|",
        "\x00",
        "\u00a0",
        "\x1f",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "longer_than_8",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 400))))
        for doc_id in range(10, 200)
    ] + EDGE_CASE_ROWS
    result = evaluate_quality(
        with_colliding_columns(make_documents_df(spark, rows)),
        table(spark, "labels", []),
    )
    expected = [expected_base_metrics(*row) for row in rows]
    assert sort_rows(result.drop("n_capitals", "n_digits")) == sort_rows(
        (*row, not row[-1]) for row in expected
    )


@pytest.mark.parametrize(("trials", "chance"), [(1, 0.05), (59, 0.05), (900, 0.02)])
def test_binomial_cdf_matches_exact_formula(trials, chance):
    cdf = binomial_cdf(trials, chance).tolist()
    assert cdf == pytest.approx(
        [exact_tail(k, trials, chance) for k in range(len(cdf))]
    )


def test_each_stratum_gets_cutoff_certified_on_its_holdout(corpus):
    thresholds = fit_thresholds(*corpus)
    strata = {row.stratum: row for row in thresholds.strata.collect()}
    assert list(thresholds.cutoffs) == ["symbols"]
    assert (
        strata["en"].step == strata[""].step == 0
        and strata["code"].step > 0
        and strata["rare"].step is None
    )
    for row in (strata["en"], strata[""], strata["code"]):
        assert row.p_value == pytest.approx(
            exact_tail(row.n_rejected, row.n_good, 0.05)
        )
        assert row.p_value <= 0.05 / len(strata)


def test_false_rejection_rate_is_within_limit_in_every_stratum(corpus):
    docs, labels = corpus
    rows = (
        evaluate_quality(docs, labels)
        .join(docs, "doc_id")
        .join(labels, "doc_id")
        .collect()
    )

    def rejection_rate(lang, quality: int) -> float:
        rejected_flags = [
            not row.kept for row in rows if (row.lang, row.quality) == (lang, quality)
        ]
        return sum(rejected_flags) / len(rejected_flags)

    assert [rejection_rate(lang, 0) for lang in ("en", None, "rare")] == [1, 1, 0]
    assert [rejection_rate(lang, 1) for lang in ("en", None, "rare")] == [0, 0, 0]
    assert rejection_rate("code", 1) <= 0.05


def test_no_cutoff_is_certified_with_too_few_labels_for_risk_limit(corpus):
    assert {
        row.step
        for row in fit_thresholds(
            *corpus, RiskConfig(false_rejection=0.001)
        ).strata.collect()
    } == {None}


def test_filter_preserves_columns_with_conflicting_and_null_labels(spark):
    labels = table(
        spark, "labels", [(5, 1, 0), (5, 0, 0), (None, 0, 0), (6, None, 0), (1, 1, 0)]
    )
    filtered_docs = filter_by_quality(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        with_colliding_columns(labels),
    )
    assert get_executed_plan(filtered_docs).count("ArrowEvalPython") == 1
    assert sort_rows(filtered_docs) == sort_rows(
        with_colliding_columns(
            make_documents_df(
                spark,
                [row for row in EDGE_CASE_ROWS if not expected_base_metrics(*row)[-1]],
            )
        )
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, []), table(spark, "labels", [(1, 1, 0)])
        ).collect()
        == []
    )


def test_error_rates_are_within_one_percent_on_generated_documents(spark, data_dir):
    quality_labels = dict(
        read_stored_rows(f"{data_dir}/sf0.1", "labels", "doc_id", "quality")
    )
    rows = (
        quality_verdicts(spark, f"{data_dir}/sf0.1").filter("NOT base_failed").collect()
    )
    outcomes = Counter(
        (quality_labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in quality_labels
    )
    assert (
        outcomes[0, True] <= 0.01 * outcomes[0, False]
        and outcomes[1, False] <= 0.01 * outcomes[1, True]
    )
