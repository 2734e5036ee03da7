"""Quality filtering by weak supervision (Dawid and Skene 1979; Ratner et al. 2016).

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-maximization
(EM) estimates each rule's accuracy on good and on bad documents from the agreement between rules.
Documents are filtered on their posterior probability of being good, so a single unreliable rule
cannot veto a document.

Documents with the same votes are equivalent to the model. Spark therefore aggregates the corpus
into vote pattern counts (at most 3**R patterns for R rules), and the model is fitted to those.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.corpus import text_or_empty
from sluiceway.llm.text_measures import TEXT_METRICS, compute_text_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_RULES = 12

_GOOD, _ABSTAIN, _BAD = 1, 0, -1
# Priors for the model parameters, and their strength as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.98
_PRIOR_RIGHT_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that votes on the ratio of two metrics, ``part / whole``.

    It abstains when the ratio is between the two thresholds, or when ``whole`` is below the minimum
    sample size ``needs``.
    """

    name: str
    part: str
    whole: str
    good_up_to: float
    bad_from: float
    needs: int = 10

    def vote(self, metrics: Column) -> Column:
        numerator = metrics[self.part]
        denominator = metrics[self.whole]
        return (
            F.when(denominator < self.needs, _ABSTAIN)
            .when(numerator <= self.good_up_to * denominator, _GOOD)
            .when(numerator >= self.bad_from * denominator, _BAD)
            .otherwise(_ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.05, 0.2),
    QualityRule("few_letters", "n_non_letters", "word_chars", 0.1, 0.25),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.1, 0.3),
    QualityRule("shouting", "n_upper_words", "n_words", 0.2, 0.5),
    QualityRule("punctuation_runs", "n_noisy_words", "n_words", 0.05, 0.25),
    QualityRule("stutter", "n_echo_words", "n_words", 0.12, 0.3),
    QualityRule("dominant_word", "n_top_word", "n_words", 0.15, 0.3),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", 0.1, 0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4, needs=4),
    QualityRule("unfinished_lines", "n_open_lines", "n_lines", 0.5, 0.9, needs=4),
    QualityRule("long_words", "word_chars", "n_words", 10, 15),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[QualityRule]
    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def probability_good(self, metrics: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for rule, (good_weight, bad_weight) in zip(
            self.rules, self.vote_weights().T.tolist()
        ):
            weights = F.array(F.lit(bad_weight), F.lit(0.0), F.lit(good_weight))
            log_odds += F.get(weights, rule.vote(metrics) - _BAD)
        return 1 / (1 + F.exp(-log_odds))

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> np.ndarray:
        """Return each rule's log-odds contribution for a good vote (row 0) and a bad vote (row 1)."""
        good_accuracy = np.array(self.right_on_good)
        bad_accuracy = np.array(self.right_on_bad)
        return np.log(
            [good_accuracy / (1 - bad_accuracy), (1 - good_accuracy) / bad_accuracy]
        )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules. All are 0 for a null or blank text."""
    metrics = compute_text_metrics(text_or_empty())
    return docs.withColumns({name: metrics[name] for name in TEXT_METRICS})


def score_quality(
    metrics_df: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``quality`` to documents that have metric columns.

    ``quality`` is the probability that the document is good. If no model is given, one is fitted to
    the input. A document is kept if ``quality >= threshold``, unless it fails the base test by being
    too short (including null and empty texts) or too repetitive. Duplicate rows are each counted,
    ids are ignored, other columns pass through, and empty input produces no rows.
    """
    metrics = F.struct(*TEXT_METRICS)
    quality = (model or fit_label_model(metrics_df)).probability_good(metrics)
    base_failed = _fails_base_test(metrics)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
            "quality": quality,
        }
    )


def filter_by_quality(
    docs: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged.

    Metrics are recomputed here, which is cheaper than shuffling texts to join them to their scores.
    """
    model = model or fit_label_model(add_quality_metrics(docs))
    metrics = compute_text_metrics(text_or_empty())
    return docs.filter(
        ~_fails_base_test(metrics) & (model.probability_good(metrics) >= threshold)
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in ``metrics_df``."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} rules could have too many vote patterns"
        )
    votes = F.array(*[rule.vote(F.struct(*TEXT_METRICS)) for rule in rules])
    patterns = sorted(metrics_df.groupBy(votes.alias("votes")).count().collect())
    return estimate_accuracies(
        rules,
        np.array([row["votes"] for row in patterns]).reshape(-1, len(rules)),
        np.array([row["count"] for row in patterns]),
    )


def estimate_accuracies(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model by EM over vote patterns, weighted by their document ``counts``.

    Each rule is constrained to be no worse than chance, which prevents label switching.
    """
    voted_good = votes == _GOOD
    voted_bad = votes == _BAD
    voted = votes != _ABSTAIN

    def smoothed_ratio(numerator, denominator, prior: float):
        return (numerator + prior * _PRIOR_DOCUMENTS) / (denominator + _PRIOR_DOCUMENTS)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        good_accuracy = smoothed_ratio(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_RIGHT_ON_GOOD
        )
        bad_accuracy = np.maximum(
            smoothed_ratio(
                bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_RIGHT_ON_BAD
            ),
            1 - good_accuracy,
        )
        good_share = smoothed_ratio(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        )
        return LabelModel(
            rules, float(good_share), good_accuracy.tolist(), bad_accuracy.tolist()
        )

    posterior = np.zeros(len(counts))
    model = m_step(posterior, posterior)
    for _ in range(_MAX_ITERATIONS):
        good_weights, bad_weights = model.vote_weights()
        log_odds = (
            model.prior_log_odds() + voted_good @ good_weights + voted_bad @ bad_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        model = m_step(counts * posterior, counts * (1 - posterior))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def _fails_base_test(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
