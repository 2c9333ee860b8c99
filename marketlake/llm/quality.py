"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two base rules always apply: a text fails if it has fewer than 50 words or over half of its words are
repeats. Additional cutoffs are fitted in two stages on disjoint sets of labelled texts (Angelopoulos et
al., "Learn then Test", 2021):

1. A 25% training split is used to *propose* cutoffs, one rule at a time, that separate bad from good texts.
2. The remaining holdout is used to *certify* them per stratum. The cutoffs are relaxed together in steps,
   and an exact binomial test selects the strictest step whose false rejection rate is within the limit.

The steps are nested, so fixed-sequence testing needs no correction; a Bonferroni correction is applied
across strata. The limit therefore holds in all strata simultaneously at the stated confidence, for good
texts that pass the base rules and follow the same distribution as the labelled data. Strata with too few
labels use only the base rules.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketlake.llm.expressions import null_to_empty, text_key
from marketlake.llm.text_counts import text_counts
from marketlake.operators.joins import join_lookup
from marketlake.scratch import staged, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule is a (numerator, denominator) pair of counts and rejects texts whose ratio is too high.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_STEPS_PER_DOUBLING = 16

# The penalty per good text rejected (each bad text gains 1), and the minimum net gain to propose a cutoff.
_COST_OF_GOOD, _LEAST_GAIN = 5, 3


@dataclass(frozen=True)
class RiskConfig:
    """The maximum ``false_rejection`` rate in any ``stratum``, and the ``confidence`` of that bound."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"


@dataclass(frozen=True)
class Thresholds:
    """The proposed ``cutoffs`` per rule and their certification results on the holdout.

    ``strata`` has one row per ``stratum``: the number of good texts (``n_good``), the ``step`` that scales
    the cutoffs by 2 ** (step / 16) (null if none is certified), and that step's ``n_rejected`` and ``p_value``.
    """

    cutoffs: dict[str, float]
    strata: DataFrame


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, and ``base_failed`` and ``kept`` flags.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored). Null text
    has no words and fails. Null and empty strata are merged. Rows with null or duplicate ids are preserved.
    """
    metrics = stored(_compute_text_metrics(docs, risk))
    evaluated = _apply_thresholds(metrics, _fit(metrics, labels, risk))
    return evaluated.select(
        "doc_id", "counts.*", _fails_base_rules().alias("base_failed"), "kept"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Text metrics are recomputed, which is cheaper than shuffling the texts to join them to the results.
    """
    rows = docs.select(
        struct("*").alias("row"), _stratum(risk), text_counts("text").alias("counts")
    )
    return (
        _apply_thresholds(rows, fit_thresholds(docs, labels, risk))
        .where("kept")
        .select("row.*")
    )


def fit_thresholds(
    docs: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> Thresholds:
    """Propose and certify cutoffs on deduplicated labelled texts. A text is good if any copy is labelled good."""
    return _fit(_compute_text_metrics(docs, risk), labels, risk)


def binomial_cdf(trials: int, probability: float) -> np.ndarray:
    """Return the exact probability of at most k successes, for each k up to the expected value."""
    counts = np.arange(int(trials * probability))
    log_ratios = np.log(
        (trials - counts) / (counts + 1) * probability / (1 - probability)
    )
    return np.exp(
        np.logaddexp.accumulate(
            np.cumsum(np.append(trials * math.log1p(-probability), log_ratios))
        )
    )


def _stratum(risk: RiskConfig) -> Column:
    return null_to_empty(col(risk.stratum).cast("string")).alias("stratum")


def _compute_text_metrics(docs: DataFrame, risk: RiskConfig) -> DataFrame:
    return docs.select(
        "doc_id",
        text_key("text").alias("key"),
        _stratum(risk),
        text_counts("text").alias("counts"),
    )


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    n_repeated = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col("counts")[numerator] / greatest(col("counts")[denominator], lit(1))


def _steps_to_pass(cutoffs: dict[str, float]) -> Column:
    """Return the number of relaxation steps needed for a text to pass all cutoffs."""
    excess = array_max(
        array(
            lit(1.0), *(_rule_ratio(rule) / cutoff for rule, cutoff in cutoffs.items())
        )
    )
    return ceil(_STEPS_PER_DOUBLING * log2(excess))


def _apply_thresholds(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    joined = join_lookup(
        metrics, thresholds.strata.select("stratum", "step"), ["stratum"], "left"
    )
    is_rejected = _fails_base_rules() | (
        _steps_to_pass(thresholds.cutoffs) > col("step")
    )
    return joined.withColumn("kept", ~is_rejected.eqNullSafe(True))


def _fit(metrics: DataFrame, labels: DataFrame, risk: RiskConfig) -> Thresholds:
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    by_text = join_lookup(metrics, valid_labels, ["doc_id"]).groupBy(
        "key", "stratum", "counts"
    )
    with staged(by_text.agg((F.max("quality") == 1).alias("is_good"))) as texts:
        eligible = texts.where(~_fails_base_rules())
        is_train = pmod(xxhash64("key"), lit(4)) == 0
        cutoffs = _propose_cutoffs(eligible.where(is_train))
        strata = _certify_cutoffs(
            eligible.where(~is_train & col("is_good")), cutoffs, risk
        )
        return Thresholds(cutoffs, stored(strata))


def _propose_cutoffs(texts: DataFrame) -> dict[str, float]:
    """Greedily select the highest-gain cutoffs on texts not yet rejected. Low-gain rules stay disabled."""
    cutoffs = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        ratios = create_map(
            *(
                part
                for rule in remaining_rules
                for part in (lit(rule), _rule_ratio(rule))
            )
        )
        values = texts.where(_steps_to_pass(cutoffs) == 0).select(
            "is_good", explode(ratios)
        )
        bin_index = floor(_STEPS_PER_DOUBLING * log2(1 + 1000 * col("value")))
        gain = F.sum(when(col("is_good"), -_COST_OF_GOOD).otherwise(1)).alias("gain")
        bins = values.groupBy("key", bin_index).agg(
            gain, F.min("value").alias("low"), F.max("value").alias("high")
        )
        histogram = pd.DataFrame(bins.collect(), columns=bins.columns).sort_values(
            "low", ascending=False
        )
        candidates = {
            rule: _find_best_cutoff(histogram[histogram.key == rule])
            for rule in remaining_rules
        }
        best_rule = max(candidates, key=lambda rule: candidates[rule][0])
        if candidates[best_rule][0] < _LEAST_GAIN:
            break
        cutoffs[best_rule] = candidates[best_rule][1]
    return cutoffs


def _find_best_cutoff(descending_bins: pd.DataFrame) -> tuple[int, float]:
    """Return the maximum gain from rejecting the top bins, and the cutoff midway between them and the rest."""
    gains = descending_bins.gain.cumsum().to_numpy()[:-1]
    if not len(gains):
        return 0, math.inf
    best_index = gains.argmax()
    return (
        gains[best_index],
        float(
            descending_bins.low.iloc[best_index]
            + descending_bins.high.iloc[best_index + 1]
        )
        / 2,
    )


def _certify_cutoffs(
    good_texts: DataFrame, cutoffs: dict[str, float], risk: RiskConfig
) -> DataFrame:
    histogram = good_texts.groupBy(
        "stratum", _steps_to_pass(cutoffs).alias("needs")
    ).count()
    alpha = (1 - risk.confidence) / max(
        good_texts.select("stratum").distinct().count(), 1
    )

    def certify_stratum(bins: pd.DataFrame) -> pd.DataFrame:
        n_good = bins["count"].sum()
        certified = (None, None, None)
        p_values = binomial_cdf(n_good, risk.false_rejection)
        for step in sorted({0, *bins.needs}, reverse=True):
            n_rejected = bins["count"][bins.needs > step].sum()
            if n_rejected >= len(p_values) or p_values[n_rejected] > alpha:
                break
            certified = step, n_rejected, p_values[n_rejected]
        return pd.DataFrame([(bins.stratum.iloc[0], n_good, *certified)])

    schema = (
        "stratum string, n_good bigint, step bigint, n_rejected bigint, p_value double"
    )
    return histogram.groupBy("stratum").applyInPandas(certify_stratum, schema)
