"""Score text toxicity with a weighted lexicon, either supplied or learned from labels.

Texts and terms get the same normalisation of case, accents, homoglyphs and leetspeak. A single
Aho-Corasick pass finds all whole-word matches, and matches inside an exception phrase are ignored.
The score is the sigmoid of a bias plus the weighted sum of matches per hundred words.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from marketlake.llm.batches import Chunks, apply_text_kernel, to_struct_array
from marketlake.llm.folding import fold_texts, build_folding_table
from marketlake.scratch import staged

# Harmless phrases that contain a word which is otherwise abusive.
EXCLUDED_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Term rates are matches per this many words. Shorter texts are treated as having this length,
# so that a single match cannot dominate the score.
TERM_RATE_SCALE = 100

# Candidate term thresholds: minimum toxic document count and minimum toxic-to-clean rate ratio.
_FEWEST_TEXTS, _LEAST_RATIO = 3, 20
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A weight is the log-odds that one match per hundred words adds to ``bias``."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCLUDED_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``terms``.

    The score depends only on the text, and null or empty text is scored on the bias alone. Rows are
    scored independently, without a shuffle, regardless of their ids and other columns.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    folding_table = build_folding_table()

    def score_chunks(chunks: Chunks) -> Iterator[pa.Array]:
        matcher = _build_matcher(terms, lexicon.exceptions, folding_table)
        for texts in chunks:
            doc_rates = [matcher(text) for text in fold_texts(texts, folding_table)]
            weighted_sums = np.array(
                [
                    sum(weights[term_id] * rate for term_id, rate in rates.items())
                    for rates in doc_rates
                ]
            )
            matched_terms = pa.array(
                [sorted(terms[term_id] for term_id in rates) for rates in doc_rates],
                pa.list_(pa.string()),
            )
            yield to_struct_array(
                score=_sigmoid(lexicon.bias + weighted_sums), terms=matched_terms
            )

    scored = apply_text_kernel(
        score_chunks, "score double, terms array<string>", "text"
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    max_terms: int = 5_000,
    exceptions: Sequence[str] = EXCLUDED_PHRASES,
) -> Lexicon:
    """Learn terms and weights from ``labels`` (``doc_id``, ``toxic`` as 0 or 1), ignoring other label values.

    Samples at most ``rows_per_class`` labels per class by id hash, then deduplicates the texts within
    each class. Up to ``max_terms`` words most associated with toxic texts are selected and weighted by
    logistic regression. If either class is missing, returns an empty lexicon that flags nothing as toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna().distinct()
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    clean, toxic = (
        valid_labels.filter(col("toxic") == label).sort(sort_keys).limit(rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(broadcast(clean.union(toxic)), "doc_id")
    with staged(
        texts.select("toxic", _normalise_text("text").alias("text")).distinct()
    ) as sample:
        terms = _select_candidate_terms(sample, max_terms)
        if not terms:
            return Lexicon({}, exceptions=exceptions)
        train = sample.select(
            "toxic", _term_rates(terms, exceptions).alias("rates")
        ).toArrow()
    bias, weights = _fit_weights(
        train["rates"].combine_chunks(), train["toxic"].to_numpy(), len(terms)
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def _build_matcher(
    terms: Sequence[str], exceptions: Sequence[str], folding_table: np.ndarray
) -> Callable[[str], dict]:
    """Build a function that maps normalised text to matches per hundred words, keyed by term index."""
    automaton = ahocorasick.Automaton()
    for index, phrase in enumerate(
        fold_texts([phrase.encode() for phrase in (*terms, *exceptions)], folding_table)
    ):
        if phrase.strip():
            automaton.add_word(
                phrase, (len(phrase), index if index < len(terms) else None)
            )
    automaton.make_automaton()

    def compute_rates(text: str) -> dict[int, float]:
        matches = automaton.iter(text) if len(automaton) else ()
        term_counts, exception_end = Counter(), -1
        for _, neg_end, term_id in sorted(
            (end - length, -end, term_id) for end, (length, term_id) in matches
        ):
            if term_id is None:
                exception_end = max(exception_end, -neg_end)
            elif -neg_end > exception_end:
                term_counts[term_id] += 1
        scale = TERM_RATE_SCALE / max(text.count(" ") - 1, TERM_RATE_SCALE)
        return {term_id: count * scale for term_id, count in term_counts.items()}

    return compute_rates


def _normalise_text(text: str) -> Column:
    folding_table = build_folding_table()

    def normalise_chunks(chunks: Chunks) -> Iterator[pa.Array]:
        return (pa.array(fold_texts(texts, folding_table)) for texts in chunks)

    return apply_text_kernel(normalise_chunks, "string", text)


def _term_rates(terms: Sequence[str], exceptions: Sequence[str]) -> Column:
    folding_table = build_folding_table()
    rates_type = pa.list_(pa.struct([("term", pa.int32()), ("rate", pa.float64())]))

    def match_chunks(chunks: Chunks) -> Iterator[pa.Array]:
        matcher = _build_matcher(terms, exceptions, folding_table)
        for texts in chunks:
            yield pa.array(
                [list(matcher(text.decode()).items()) for text in texts], rates_type
            )

    return apply_text_kernel(
        match_chunks, "array<struct<term int, rate double>>", "text"
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select words that occur in several toxic texts, at a much higher rate than in clean texts."""
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return []
    words = sample.select("toxic", split(trim("text"), " ").alias("words"))
    weight = (
        (TERM_RATE_SCALE / greatest(size("words"), lit(TERM_RATE_SCALE)))
        .cast("decimal(8,7)")
        .alias("weight")
    )
    distinct_words = words.select(
        "toxic", weight, array_distinct("words").alias("words")
    )
    is_toxic = col("toxic") == 1
    word_stats = (
        distinct_words.select("toxic", "weight", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("texts"),
            (F.sum(when(is_toxic, col("weight"))) / class_counts[1]).alias("in_toxic"),
            (F.sum(when(is_toxic, 0).otherwise(col("weight"))) / class_counts[0]).alias(
                "in_clean"
            ),
        )
    )
    margin = col("in_toxic") - _LEAST_RATIO * col("in_clean")
    candidates = word_stats.filter(
        (col("texts") >= _FEWEST_TEXTS) & (margin > 0) & (col("word") != "")
    )
    return [
        row.word
        for row in candidates.orderBy(margin.desc(), "word").limit(max_terms).collect()
    ]


def _fit_weights(
    rates: pa.ListArray, labels: np.ndarray, n_terms: int
) -> tuple[float, list]:
    """Fit ridge logistic regression with non-negative weights by accelerated projected gradient descent."""
    entries = rates.flatten()
    rows, cols, values = rates.value_parent_indices().to_numpy(), *map(
        np.asarray, entries.flatten()
    )

    # Model the bias as an extra feature that is always 1. Step sizes come from a bound on the curvature.
    rows = np.append(rows, np.arange(len(labels)))
    cols = np.append(cols, np.full(len(labels), n_terms))
    values = np.append(values, np.ones(len(labels)))
    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    step_sizes = 1 / (
        np.bincount(cols, values * np.bincount(rows, values)[rows]) / 4 + _L2_PENALTY
    )

    weights = np.zeros(n_terms + 1)
    lookahead = np.zeros(n_terms + 1)
    momentum_steps = 0
    while True:
        errors = _sigmoid(np.bincount(rows, values * lookahead[cols])) - labels
        updated = np.maximum(
            lookahead
            - step_sizes
            * (np.bincount(cols, values * errors[rows]) + _L2_PENALTY * lookahead),
            lower_bounds,
        )
        if np.abs((lookahead - updated) / step_sizes).max() < 1e-2:
            return round(float(updated[-1]), 4), updated[:-1].round(4).tolist()
        momentum_steps = (
            0
            if ((lookahead - updated) / step_sizes) @ (updated - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
