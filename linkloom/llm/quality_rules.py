"""Rule-based quality filters with a statistical guarantee on the false rejection rate.

Each rule is a ratio, such as symbols per character, that is higher in low-quality text. One split of the
labelled documents is used to propose a cutoff per rule. Scaling all cutoffs by a common factor gives a series
of increasingly permissive filters, and the holdout split is used to test each scale in each stratum with an
exact binomial bound. The filters are nested, so fixed-sequence testing needs no multiple-testing correction;
the significance level is divided equally across strata (Bonferroni).
This is "Learn then Test" (Angelopoulos et al., 2021).
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, map_texts
from linkloom.llm.ragged import RaggedArray, row_sums
from linkloom.llm.tables import clean_labels
from linkloom.llm.words import (
    hash_windows,
    hash_words,
    is_uppercase,
    mix64,
    split_words,
)
from linkloom.operators.skew import lookup_join, salted_join
from linkloom.runtime.scratch import materialize, snapshot

# Maps each rule to the (numerator, denominator) columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echoes", "n_words"),
}
_COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_punctuation n_capitals n_echoes".split()
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_WINDOW_WORDS = 8
_CUTOFF_STEPS = 200
# Candidate scale factors, from 0.25x to 16x the proposed cutoffs.
_SCALES = 2.0 ** (np.arange(-16, 33) / 8)


def _count_repeated_words(hashes: RaggedArray) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    windows = hash_windows(hashes, _WINDOW_WORDS)
    text_idx = windows.owners
    duplicate_idx = np.flatnonzero(
        pd.Index(windows.values + mix64(text_idx)).duplicated(keep=False)
    )
    text_idx = text_idx[duplicate_idx]
    newly_covered = np.minimum(
        np.diff(duplicate_idx + text_idx * _WINDOW_WORDS, prepend=-_WINDOW_WORDS),
        _WINDOW_WORDS,
    )
    return np.bincount(text_idx, newly_covered, len(hashes)).astype(np.int64)


def _compute_text_counts(texts: RaggedArray) -> Columns:
    words, text_offsets = split_words(texts)
    word_bytes = words.values
    byte_offsets = words.offsets[text_offsets]
    hashes = RaggedArray(hash_words(words), text_offsets)
    salted_hashes = hashes.values + mix64(hashes.owners)
    lines_per_text = [
        [line for line in text.tobytes().split(b"\n") if line.strip()] for text in texts
    ]
    return (
        hashes.lengths,
        row_sums(word_bytes & 0xC0 != 0x80, byte_offsets),
        row_sums(_IS_SYMBOL.take(word_bytes), byte_offsets),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(hashes),
        [len(lines) for lines in lines_per_text],
        row_sums(_IS_PUNCTUATION.take(word_bytes), byte_offsets),
        row_sums(is_uppercase(word_bytes), byte_offsets),
        row_sums(np.diff(salted_hashes, prepend=~salted_hashes[:1]) == 0, text_offsets),
    )


def compute_text_metrics(
    docs: DataFrame, passthrough_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Compute the counts used by the quality rules and the ``base_failed`` flag.

    A document fails the base rules if it has fewer than 20 words or more than 30% of its words are in repeated
    8-grams. Blank lines are ignored, and ``n_echoes`` counts words identical to the preceding word.
    """
    counts = map_texts(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        passthrough_cols,
    )
    n_words = F.col("n_words")
    return counts.withColumn(
        "base_failed", (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the cutoff with the fewest classification errors for each rule, taking the middle one on ties.

    A rule is omitted if no cutoff rejects more bad documents than good ones.
    """
    buckets = F.array(*(F.ceil(_rule_ratio(rule) * _CUTOFF_STEPS) for rule in RULES))
    grouped = labelled.select(F.posexplode(buckets), "label").groupBy("pos", "col")
    gains = np.zeros((len(RULES), _CUTOFF_STEPS))
    for rule, bucket, gain in grouped.agg(
        F.sum(F.when(F.col("label"), -1).otherwise(1))
    ).collect():
        gains[rule, :bucket] += gain
    cutoffs = {}
    for rule, gain in zip(RULES, gains[:, 1:]):
        if gain.max() > 0:
            best_steps = np.flatnonzero(gain == gain.max()) + 1
            cutoffs[rule] = float(best_steps[len(best_steps) // 2] / _CUTOFF_STEPS)
    return cutoffs


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, rate)``. Requires ``rate >= successes / trials``."""
    # Truncate the sum: terms further below ``successes`` are lost to floating-point rounding.
    k = np.arange(successes, max(successes - 40 * math.isqrt(successes + 1), 0), -1)
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    last_term = math.exp(
        log_binom_coeff
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )
    return last_term * (
        1 + np.cumprod(k * (1 - rate) / ((trials - k + 1) * rate)).sum()
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on a binomial rate at significance level ``alpha``."""
    if successes >= trials:
        return 1.0
    low, high = successes / trials, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(successes, trials, middle) > alpha
            else (low, middle)
        )
    return high


def certify_scales(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select the certified ``scale`` with the fewest holdout errors per ``stratum``, or null if none is certified.

    A document is rejected if its ``severity`` exceeds the scale. ``risk_bound`` is the upper confidence
    bound on the false rejection rate, computed from ``n_good`` and ``n_good_rejected``.
    """
    n_exceeded = F.size(
        F.filter(F.lit(_SCALES.tolist()), lambda scale: F.col("severity") > scale)
    )
    counts = materialize(
        holdout.groupBy("stratum", "label", n_exceeded.alias("passed")).count()
    )
    alpha = (1 - confidence) / max(counts.select("stratum").distinct().count(), 1)

    def select_scale(group: pd.DataFrame) -> pd.DataFrame:
        rejected = group["passed"].to_numpy() > np.arange(len(_SCALES))[:, None]
        good_counts, bad_counts = (
            (group["count"] * (group["label"] == label)).to_numpy()
            for label in (True, False)
        )
        good_rejected = rejected @ good_counts
        bad_rejected = rejected @ bad_counts
        n_good = int(good_counts.sum())
        risk_bounds = {}
        for i in reversed(range(len(_SCALES))):
            bound = clopper_pearson_upper_bound(int(good_rejected[i]), n_good, alpha)
            if bound > max_false_rejection:
                break
            risk_bounds[i] = bound
        best_idx = min(
            risk_bounds,
            key=lambda i: (
                good_rejected[i] - bad_rejected[i],
                abs(math.log(_SCALES[i])),
            ),
            default=None,
        )
        selected = (
            (None, 0, 0.0)
            if best_idx is None
            else (_SCALES[best_idx], good_rejected[best_idx], risk_bounds[best_idx])
        )
        return pd.DataFrame([(group["stratum"].iloc[0], n_good, *selected)])

    schema = "stratum string, n_good long, scale double, n_good_rejected long, risk_bound double"
    return counts.groupBy("stratum").applyInPandas(select_scale, schema)


def _severity(cutoffs: Mapping[str, float]) -> Column:
    """Return the document's maximum ``ratio / cutoff`` across the rules in ``cutoffs``."""
    return F.array_max(
        F.array(
            F.lit(0.0),
            *(_rule_ratio(rule) / cutoff for rule, cutoff in cutoffs.items()),
        )
    )


@dataclass(frozen=True)
class ScreeningResult:
    """Per-document ``verdicts``, and per-stratum ``thresholds`` with their calibration statistics."""

    verdicts: DataFrame
    thresholds: DataFrame


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    strata: tuple[str, ...] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> ScreeningResult:
    """Calibrate the quality rules on all of ``labels`` and apply them to every document.

    ``labels`` is ``(doc_id, label)``, with 1 for good. If the labelled documents are a random sample, then with
    the given ``confidence`` the false rejection rate among good documents that pass the base rules is at most
    ``max_false_rejection`` in all strata simultaneously. A stratum with too few labels to certify this falls
    back to the base rules. Verdicts contain the columns of :func:`compute_text_metrics`, plus ``kept``,
    ``stratum`` (the ``strata`` columns as JSON), ``severity`` and ``scale``.

    Null or empty text has no words and fails the base rules; long texts are not truncated. Null is a valid
    stratum value. Null and conflicting labels are ignored, and a severity equal to the scale passes.
    Duplicate rows each get a verdict. Empty input returns no rows.
    """
    stratified = docs.select(
        "doc_id", "text", F.to_json(F.struct(*strata)).alias("stratum")
    )
    text_metrics = snapshot(compute_text_metrics(stratified, ("doc_id", "stratum")))
    labelled = materialize(
        salted_join(text_metrics, clean_labels(labels), ["doc_id"]).distinct()
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    cutoffs = propose_cutoffs(labelled.where(is_train))
    holdout = labelled.where(~is_train & ~F.col("base_failed")).withColumn(
        "severity", _severity(cutoffs)
    )
    scales = snapshot(certify_scales(holdout, max_false_rejection, confidence))

    with_scales = lookup_join(
        text_metrics.df,
        scales.df.select("stratum", "scale"),
        scales.rows,
        ["stratum"],
        "left",
    )
    passes_rules = ~F.col("base_failed") & F.coalesce(
        F.col("severity") <= F.col("scale"), F.lit(True)
    )
    verdicts = with_scales.withColumn("severity", _severity(cutoffs)).withColumn(
        "kept", passes_rules
    )
    scaled_cutoffs = {
        f"max_{rule}": F.col("scale") * F.lit(cutoffs.get(rule)) for rule in RULES
    }
    columns = [
        "doc_id",
        *_COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        *_COUNT_COLUMNS[5:],
        "stratum",
        "severity",
        "scale",
    ]
    return ScreeningResult(
        verdicts.select(*columns), scales.df.withColumns(scaled_cutoffs)
    )
