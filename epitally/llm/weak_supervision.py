"""Estimate the accuracy of labeling rules without ground truth (Dawid and Skene, 1979).

Each rule votes good, votes bad or abstains. Rules have a separate accuracy for each class and are
assumed conditionally independent. Expectation-maximization (EM) estimates the accuracies from the
agreement between rules, and Bayes' rule converts a row's votes into the probability that it is good.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

from epitally.llm.optimiser import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1
# Only distinct vote patterns are collected to the driver: at most 1.6 million for 13 rules.
MAX_RULES = 13
# Pseudo-counts of correct and total votes for each rule's accuracy prior.
PRIOR_RIGHT, PRIOR_VOTES = 1.6, 2.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    @classmethod
    def fit(cls, votes_df: DataFrame) -> "LabelModel":
        """Fit the model on all rows of a DataFrame with one vote column per rule."""
        rules = votes_df.columns
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
        pattern_counts = sorted(votes_df.groupBy(array(rules)).count().collect())
        patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(rules)
        )
        prior, acc_good, acc_bad = _estimate_parameters(
            patterns, np.array([count for _, count in pattern_counts])
        )
        return cls(
            prior,
            dict(zip(rules, acc_good.tolist())),
            dict(zip(rules, acc_bad.tolist())),
        )

    def probability(self, votes: dict[str, Column]) -> Column:
        """Return the posterior probability that a row is good given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, vote in votes.items():
            good_weight, bad_weight = _vote_log_odds(
                self.accuracy_on_good[rule], self.accuracy_on_bad[rule]
            )
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def _estimate_parameters(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    voted = patterns != ABSTAIN
    # Majority vote would be a poor initialization: a defect fails a few rules and passes the rest.
    posterior = sigmoid(4.0 - 3.0 * voted_bad.sum(axis=1))
    for _ in range(MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        prior = float((good_counts.sum() + 1) / (counts.sum() + 2))
        acc_good = (good_counts @ voted_good + PRIOR_RIGHT) / (
            good_counts @ voted + PRIOR_VOTES
        )
        acc_bad = (bad_counts @ voted_bad + PRIOR_RIGHT) / (
            bad_counts @ voted + PRIOR_VOTES
        )
        good_weights, bad_weights = _vote_log_odds(acc_good, acc_bad)
        log_odds = (
            math.log(prior / (1 - prior))
            + voted_good @ good_weights
            + voted_bad @ bad_weights
        )
        prev_posterior = posterior
        posterior = sigmoid(log_odds)
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return prior, acc_good, acc_bad


def _vote_log_odds(acc_good: np.ndarray | float, acc_bad: np.ndarray | float) -> tuple:
    """Return the log-likelihood ratios (good versus bad) of a good vote and a bad vote."""
    return np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)
