"""Gaussian mixture model fitted to amounts by expectation-maximisation (EM).

Each iteration (Dempster, Laird and Rubin, 1977) is one Spark aggregation over the distinct amounts.
EM needs hundreds of iterations from a poor initialisation, so the initial parameters are fitted to
a coarse histogram of bounded size. Only a few passes over the full data are then needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import normal_log_density
from ledgerflow.operators.ledger.distribution import Distribution
from ledgerflow.sources.tables import create_small_dataframe

# This lower bound prevents a component from collapsing onto a single frequent amount.
MIN_SIGMA = 1.0
# EM stops when the mean log density improves by less than this value.
CONVERGENCE_TOLERANCE = 1e-6
# The coarse histogram uses logarithmic bins. The full decimal(18,2) range needs fewer than 5,000.
BINS_PER_LOG_UNIT = 64

_SCHEMA = "component int, n bigint, weight double, mu double, sigma double, mean_log_density double"


@dataclass(frozen=True, eq=False)
class Mixture:
    """The weight, mean and standard deviation of each component."""

    weight: np.ndarray
    mu: np.ndarray
    sigma: np.ndarray

    def refitted(
        self, mass: np.ndarray, moment1: np.ndarray, moment2: np.ndarray
    ) -> "Mixture":
        """Run the M-step from each component's total responsibility and its moments about `mu`."""
        mass = np.maximum(mass, np.finfo(float).eps)
        shift = moment1 / mass
        variance = np.maximum(moment2 / mass - shift**2, MIN_SIGMA**2)
        return Mixture(mass / mass.sum(), self.mu + shift, np.sqrt(variance))


def fit_mixture(amounts: Distribution, num_components: int = 3) -> DataFrame:
    """Fit a Gaussian mixture and return one row per component, in ascending order of mean.

    The result is empty if there are fewer distinct amounts than components.
    """
    counts = amounts.counts
    spark = amounts.rows.sparkSession
    # Safe to collect: the data type's range bounds the number of bins. See BINS_PER_LOG_UNIT.
    bins = _build_coarse_histogram(counts).collect()
    if sum(row.amounts for row in bins) < num_components:
        return create_small_dataframe(spark, [], _SCHEMA)

    initial = _initialize_mixture(
        np.array([(row.mean, row.n, row.variance) for row in bins]), num_components
    )
    fitted, log_density = _run_em(
        initial, lambda mixture: _run_em_step(counts, mixture)
    )
    n = sum(row.n for row in bins)
    sorted_params = sorted(
        zip(fitted.mu.tolist(), fitted.weight.tolist(), fitted.sigma.tolist())
    )
    rows = [
        (component_id, n, weight, mu, sigma, log_density)
        for component_id, (mu, weight, sigma) in enumerate(sorted_params, start=1)
    ]
    return create_small_dataframe(spark, rows, _SCHEMA)


def _run_em(
    mixture: Mixture, em_step: Callable[[Mixture], tuple[float, Mixture]]
) -> tuple[Mixture, float]:
    """Iterate to a local optimum and return that mixture with its own mean log density."""
    prev_log_density = -np.inf
    while True:
        log_density, updated = em_step(mixture)
        if not log_density - prev_log_density >= CONVERGENCE_TOLERANCE:
            return mixture, log_density
        mixture, prev_log_density = updated, log_density


def _run_em_step(counts: DataFrame, mixture: Mixture) -> tuple[float, Mixture]:
    """Run one EM pass and return the mean log density of `mixture` and the updated mixture."""
    x = F.col("amount").cast("double")
    freq = F.col("copies")
    parameters = zip(
        np.log(mixture.weight).tolist(), mixture.mu.tolist(), mixture.sigma.tolist()
    )
    log_terms = {
        f"term_{index}": log_weight + normal_log_density(x, mu, sigma)
        for index, (log_weight, mu, sigma) in enumerate(parameters)
    }
    # Log-sum-exp: factor out the largest term so densities of extreme outliers do not underflow.
    with_max = counts.withColumns(log_terms).withColumn(
        "peak", F.array_max(F.array(*log_terms))
    )
    terms = with_max.withColumns(
        {name: F.exp(F.col(name) - F.col("peak")) for name in log_terms}
    )
    total = reduce(add, map(F.col, log_terms))

    def moment(power: int) -> Column:
        pairs = zip(log_terms, mixture.mu.tolist())
        return F.array(
            *(F.sum(freq * F.col(t) / total * (x - mu) ** power) for t, mu in pairs)
        )

    mean_log_density = F.sum(freq * (F.col("peak") + F.log(total))) / F.sum(freq)
    log_density, *moments = terms.agg(mean_log_density, *map(moment, range(3))).first()
    return log_density, mixture.refitted(*map(np.array, moments))


def _build_coarse_histogram(counts: DataFrame) -> DataFrame:
    """Bin amounts by log distance from the approximate median, so outliers need few bins."""
    median = counts.agg(
        F.percentile_approx(F.col("amount").cast("double"), 0.5, 100)
    ).scalar()
    distances = counts.withColumn("distance", F.col("amount") - median)
    distance = F.col("distance")
    freq = F.col("copies")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * freq) / F.sum(freq)

    bin_index = F.floor(
        F.signum(distance) * F.log1p(F.abs(distance)) * BINS_PER_LOG_UNIT
    )
    return distances.groupBy(bin_index).agg(
        weighted_mean(F.col("amount")).alias("mean"),
        F.sum(freq).alias("n"),
        F.greatest(
            weighted_mean(distance**2) - weighted_mean(distance) ** 2, F.lit(0)
        ).alias("variance"),
        F.count("*").alias("amounts"),
    )


def _initialize_mixture(bins: np.ndarray, num_components: int) -> Mixture:
    """Return the best histogram fit over several starts that vary in upper-tail emphasis."""
    mean, n, variance = (
        column[:, np.newaxis] for column in bins[bins[:, 0].argsort()].T
    )

    def em_step(mixture: Mixture) -> tuple[float, Mixture]:
        distance = mean - mixture.mu
        sq_distance = distance**2 + variance
        log_terms = np.log(mixture.weight / mixture.sigma) - sq_distance / (
            2 * mixture.sigma**2
        )
        log_total = np.logaddexp.reduce(log_terms, axis=1, keepdims=True)
        mass = n * np.exp(log_terms - log_total)
        moments = mass.sum(0), (mass * distance).sum(0), (mass * sq_distance).sum(0)
        return np.average(log_total, weights=n), mixture.refitted(*moments)

    stddev = (
        np.average((mean - np.average(mean, weights=n)) ** 2 + variance, weights=n)
        ** 0.5
    )
    quantiles = (np.arange(num_components) + 0.5) / num_components

    def initial_guess(skew: float) -> Mixture:
        mu = np.interp(1 - (1 - quantiles) ** skew, n.cumsum() / n.sum(), mean.ravel())
        sigma = np.maximum(stddev * quantiles, MIN_SIGMA)
        return Mixture(np.full(num_components, 1 / num_components), mu, sigma)

    fits = [_run_em(initial_guess(skew), em_step) for skew in (0.5, 1, 2, 4)]
    return max(fits, key=lambda fit: fit[1])[0]
