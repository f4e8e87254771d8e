"""Fit compression ratio thresholds as smooth functions of text length.

Spark aggregates the trusted texts into a fine 2D histogram of log length and log ratio, whose size
is bounded regardless of corpus size. Local linear regression on the histogram estimates the mean
ratio and its spread. Residuals standardized by the spread are comparable across lengths, so the
thresholds are two quantiles of the pooled residuals.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Bands = tuple[tuple[int, float, float], ...]

TAIL_FRACTION = 0.002
BAND_MARGIN = 0.04

_LENGTH_STEPS, _RATIO_STEPS = 16, 500
# Half-width of the triangular kernel, in units of log2 length.
_KERNEL_BANDWIDTH = 1.5
# Weight of the prior thresholds, as a pseudo-count of texts at the evaluated length.
_PRIOR_WEIGHT = 2.0


def _kernel_weights(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.abs(lengths - points[:, None]) / _KERNEL_BANDWIDTH, 0)


def _fit_local_linear(
    points: np.ndarray, lengths: np.ndarray, values: np.ndarray, counts: np.ndarray
):
    """Evaluate a local linear fit at ``points``, shrinking the slope where data is sparse."""
    lengths, length_idx = np.unique(lengths, return_inverse=True)
    counts, totals = np.bincount(length_idx, counts), np.bincount(
        length_idx, counts * values
    )
    weights = _kernel_weights(points, lengths)
    x_mean = weights @ (counts * lengths) / (weights @ counts)
    y_mean = weights @ totals / (weights @ counts)
    x_centered = lengths - x_mean[:, None]
    covariance = (weights * x_centered) @ totals
    return y_mean + (points - x_mean) * covariance / (
        (weights * x_centered**2) @ counts + 0.1
    )


def fit_bands(
    ratios_df: DataFrame,
    prior: Bands,
    tail_fraction: float = TAIL_FRACTION,
    margin: float = BAND_MARGIN,
) -> Bands:
    """Fit thresholds on ``n_bytes`` and ``ratio``, at steps of 0.5 in log2 length.

    The thresholds exclude ``tail_fraction`` of the rows on each side, then widen by the relative
    ``margin``. They shrink toward ``prior`` where data is sparse and equal it where there is none.
    No single row changes the result abruptly, and it is independent of partitioning.
    """
    bin_exprs = F.round(F.log2("n_bytes") * _LENGTH_STEPS), F.round(
        F.log("ratio") * _RATIO_STEPS
    )
    histogram = (
        ratios_df.groupBy(*bin_exprs).count().toDF("length", "ratio", "count").toArrow()
    )
    if not histogram.num_rows:
        return prior
    histogram = histogram.sort_by([("length", "ascending"), ("ratio", "ascending")])
    log_lengths = histogram["length"].to_numpy() / _LENGTH_STEPS
    counts = histogram["count"].to_numpy()
    log_ratios = histogram["ratio"].to_numpy() / _RATIO_STEPS

    def estimate_spread(points: np.ndarray) -> np.ndarray:
        return np.maximum(
            _fit_local_linear(points, log_lengths, np.abs(residuals), counts),
            1 / _RATIO_STEPS,
        )

    length_bins, bin_idx = np.unique(log_lengths, return_inverse=True)
    residuals = (
        log_ratios
        - _fit_local_linear(length_bins, log_lengths, log_ratios, counts)[bin_idx]
    )
    scores = residuals / estimate_spread(length_bins)[bin_idx]
    quantiles = np.quantile(
        scores,
        [tail_fraction, 1 - tail_fraction],
        weights=counts,
        method="inverted_cdf",
    )

    prior_sizes, *prior_bounds = np.array(prior).T
    grid_sizes = np.round(
        2
        ** np.arange(
            np.log2(prior_sizes[0]), length_bins[-1] + _KERNEL_BANDWIDTH + 0.5, 0.5
        )
    )
    knots = np.union1d(prior_sizes, grid_sizes)
    log_knots = np.log2(knots)
    bounds = np.stack(
        [np.interp(log_knots, np.log2(prior_sizes), bound) for bound in prior_bounds],
        axis=1,
    )
    weighted_counts = _kernel_weights(log_knots, length_bins) @ np.bincount(
        bin_idx, counts
    )
    has_data = weighted_counts > 0
    mean = _fit_local_linear(log_knots[has_data], log_lengths, log_ratios, counts)
    spread = estimate_spread(log_knots[has_data])
    fitted_bounds = np.exp(mean[:, None] + spread[:, None] * quantiles) * [
        1 - margin,
        1 + margin,
    ]
    data_weight = (weighted_counts / (weighted_counts + _PRIOR_WEIGHT))[has_data, None]
    bounds[has_data] += data_weight * (fitted_bounds - bounds[has_data])
    return tuple(
        (int(size), low, high) for size, (low, high) in zip(knots, bounds.tolist())
    )
