"""Estimate the accuracy of heuristic labelling functions without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate

# Fitting needs only the count of each vote pattern, and there are at most 3 ** 12 patterns.
MAX_LABELLERS = 12

EM_STEPS = 200
TOLERANCE = 1e-9

# Pseudo-counts of documents, and of correct and incorrect votes per labeller and class, to smooth small corpora.
PRIOR_GOOD, PRIOR_BAD = 3.0, 1.0
PRIOR_RIGHT, PRIOR_WRONG = 2.0, 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes bad if the SQL condition `objects` is true, else good. Abstains unless `applies` is true."""

    name: str
    objects: str
    applies: str = "true"

    @property
    def vote(self) -> str:
        return f"CASE WHEN ({self.applies}) IS NOT TRUE THEN 0Y WHEN {self.objects} THEN -1Y ELSE 1Y END"


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and each labeller's accuracy on good and bad rows."""

    labellers: tuple[LabellingFunction, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, labellers: Sequence[LabellingFunction]) -> LabelModel:
        """Fit by expectation-maximisation over all rows, initially treating any row with a negative vote as likely bad."""
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"It takes from 1 to {MAX_LABELLERS} labellers.")
        votes_df = df.selectExpr(
            f"array({', '.join(labeller.vote for labeller in labellers)}) AS votes"
        )
        patterns = (
            aggregate(votes_df, ["votes"], rows="count(*)").orderBy("votes").toArrow()
        )
        votes = (
            patterns["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )
        counts = patterns["rows"].to_numpy()
        good_votes = 1.0 * (votes > 0)
        bad_votes = 1.0 * (votes < 0)

        def estimate_accuracy(
            weights: np.ndarray, correct_votes: np.ndarray
        ) -> np.ndarray:
            return (weights @ correct_votes + PRIOR_RIGHT) / (
                weights @ (good_votes + bad_votes) + PRIOR_RIGHT + PRIOR_WRONG
            )

        p_good = np.where(bad_votes.any(axis=1), 0.1, 1.0)
        for _ in range(EM_STEPS):
            good_share = (counts @ p_good + PRIOR_GOOD) / (
                counts.sum() + PRIOR_GOOD + PRIOR_BAD
            )
            sensitivity = estimate_accuracy(counts * p_good, good_votes)
            specificity = estimate_accuracy(counts * (1 - p_good), bad_votes)
            model = cls(
                tuple(labellers),
                float(good_share),
                tuple(sensitivity.tolist()),
                tuple(specificity.tolist()),
            )
            prior_log_odds, good_weights, bad_weights = model._log_odds()
            prev_p_good = p_good
            p_good = 1 / (
                1
                + np.exp(
                    -(
                        prior_log_odds
                        + good_votes @ good_weights
                        + bad_votes @ bad_weights
                    )
                )
            )
            if np.allclose(p_good, prev_p_good, rtol=0, atol=TOLERANCE):
                break
        return model

    @property
    def posterior(self) -> str:
        """SQL for the probability that a row is good, given its votes."""
        prior_log_odds, good_weights, bad_weights = self._log_odds()
        vote_terms = [
            f"CASE {labeller.vote} WHEN 1 THEN {good_weight}D WHEN -1 THEN {bad_weight}D ELSE 0D END"
            for labeller, good_weight, bad_weight in zip(
                self.labellers, good_weights, bad_weights
            )
        ]
        return f"1 / (1 + exp(-({prior_log_odds}D + {' + '.join(vote_terms)})))"

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good row and each labeller's log-likelihood ratios for good and bad votes."""
        sensitivity = np.array(self.accuracy_on_good)
        specificity = np.array(self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return (
            prior_log_odds,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )
