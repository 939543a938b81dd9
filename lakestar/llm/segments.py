"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from typing import NamedTuple

import numpy as np

# A segment is significant if its E-value is below this threshold. The E-value is the number of segments expected to
# score at least as high by chance in a text of the same length.
SIGNIFICANT_E_VALUE = 0.05

# Gaussian prior on the (intercept, slope) of the logistic curve that maps evidence to probability.
# The prior mean assigns a probability of 0.5 to the level of evidence reached by 1 in 250 clean texts.
PRIOR_MEAN = (-5.5, 1.0)
PRIOR_PRECISION = (0.1, 2.0)

# Assumed fraction of incorrect labels. Prevents a single mislabelled example from skewing the fit.
LABEL_NOISE_RATE = 0.01


class Segment(NamedTuple):
    """A half-open token range ``[start, stop)`` and the sum of its token scores."""

    start: int
    stop: int
    score: float


class NullDistribution(NamedTuple):
    """Karlin-Altschul extreme-value distribution of segment scores under the null hypothesis.

    Among ``n`` tokens, ``rate * n * exp(-decay * (s - floor))`` segments are expected to score ``s`` or more.
    """

    rate: float
    decay: float
    floor: float

    def surprise(self, scores: np.ndarray, n_tokens: int) -> np.ndarray:
        """Return the negative log of the E-value (the expected segment count) for each score."""
        return self.decay * (np.asarray(scores, float) - self.floor) - np.log(
            self.rate * max(n_tokens, 1)
        )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments by position: the best segment and, recursively, those on either side.

    Uses the linear-time Ruzzo-Tompa algorithm. Each candidate stores the cumulative scores at its endpoints and the
    index of the nearest earlier candidate that starts lower. The two are merged if the later one also ends higher.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, lower_idx = i, len(candidates) - 1
        while lower_idx >= 0 and candidates[lower_idx].low >= low:
            lower_idx = candidates[lower_idx].lower
        while lower_idx >= 0 and candidates[lower_idx].high < high:
            previous = candidates[lower_idx]
            del candidates[lower_idx:]
            start = previous.start
            low = previous.low
            lower_idx = previous.lower
        candidates.append(_Candidate(start, i + 1, low, high, lower_idx))
    return [
        Segment(candidate.start, candidate.stop, candidate.high - candidate.low)
        for candidate in candidates
    ]


def is_significant(neg_log_e_values: np.ndarray) -> np.ndarray:
    """Return a mask of the segments whose E-value is below ``SIGNIFICANT_E_VALUE``."""
    return neg_log_e_values > -np.log(SIGNIFICANT_E_VALUE)


def combine_evidence(neg_log_e_values: np.ndarray) -> float:
    """Combine a text's segments into one evidence score, their negative log-probability. Return 0 if there are none.

    Sums the top ``r`` values, subtracts ``log(r!)`` to account for their possible orderings, and maximizes over
    ``r``. Several moderate segments can therefore contribute as much as one strong segment.
    """
    if not len(neg_log_e_values):
        return 0.0
    joint_scores = np.cumsum(
        np.sort(neg_log_e_values)[::-1]
        - np.log(np.arange(1, len(neg_log_e_values) + 1))
    )
    return float(np.logaddexp(0, joint_scores.max()))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_curve(
    levels: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to an evidence histogram and return the maximum a posteriori intercept and slope.

    Uses grid search because modelling label noise makes the likelihood multimodal.
    """
    intercepts, slopes = (
        axis.ravel()
        for axis in np.meshgrid(np.arange(-20, 0, 0.1), np.arange(0.05, 3, 0.05))
    )
    probs = LABEL_NOISE_RATE + (1 - 2 * LABEL_NOISE_RATE) * logistic(
        intercepts[:, None] + slopes[:, None] * levels
    )
    log_posterior = np.log(probs) @ positives + np.log1p(-probs) @ (totals - positives)
    for values, prior_mean, precision in zip(
        (intercepts, slopes), PRIOR_MEAN, PRIOR_PRECISION
    ):
        log_posterior -= precision * (values - prior_mean) ** 2 / 2
    return float(intercepts[log_posterior.argmax()]), float(
        slopes[log_posterior.argmax()]
    )


class _Candidate(NamedTuple):
    start: int
    stop: int
    low: float
    high: float
    lower: int
