"""Distribution statistics for amounts: moments, exact quartiles, a histogram and a normal fit.

Rank-based statistics use a frequency table with one row per distinct amount. Amounts repeat often,
so this table is much smaller than the ledger and frequent values cannot cause data skew. Moments
and histograms reuse it if it has been computed, and otherwise aggregate the input rows directly.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from ledgerflow.concurrency import run_concurrently
from ledgerflow.functions.numeric import (
    MONEY_TYPE,
    decimal_lit,
    normal_log_density,
    divide_round_half_up,
    standard_normal_cdf,
    integer_divide,
)
from ledgerflow.operators.joins import collect_as_literals, with_scalar_columns
from ledgerflow.operators.ranks import with_count_below
from ledgerflow.scratch import checkpoint_reliably

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Quartiles interpolate between two amounts in steps of 0.25, so four decimal places are exact.
_QUARTILE_TYPE = "decimal(20,4)"


class Distribution:
    """The distribution of a monetary or integer column, with statistics shared across reports.

    Arithmetic is exact in cents, so types that cannot be represented in cents are rejected. Each
    statistic is computed lazily and cached as literal columns.
    """

    def __init__(self, rows: DataFrame, column: str = "amount"):
        data_type = rows.schema[column].dataType
        is_money = isinstance(data_type, DecimalType) and data_type.scale <= 2
        if not (is_money or isinstance(data_type, IntegralType)):
            raise TypeError(
                f"'{column}' is {data_type.simpleString()}; scale or cast it to {MONEY_TYPE}"
            )
        self.rows = rows
        self.amount = F.col(column).cast(MONEY_TYPE)
        self.tallies = rows.select(
            self.amount.alias("amount"), F.lit(1).alias("copies")
        )

    @cached_property
    def counts(self) -> DataFrame:
        """Return the frequency (`copies`) of each non-null `amount`. Also aggregates `tallies`."""
        self.tallies = count_by_amount(self.rows.select(self.amount.alias("amount")))
        return self.tallies.filter(F.isnotnull("amount"))

    @cached_property
    def moments(self) -> DataFrame:
        return self.as_row(collect_as_literals(moments(self.tallies)))

    @cached_property
    def quartiles(self) -> dict[str, Column]:
        return collect_as_literals(quartiles(self.counts).drop("n"))

    @cached_property
    def summary(self) -> DataFrame:
        """Return the moments and quartiles in a single row. Both reuse the frequency table."""
        moments_df, quartile_cols = run_concurrently(
            self.counts.sparkSession, lambda: self.moments, lambda: self.quartiles
        )
        return moments_df.withColumns(quartile_cols)

    def as_row(self, literals: dict[str, Column]) -> DataFrame:
        """Build a single-row DataFrame from literal columns."""
        return self.rows.sparkSession.sql("VALUES (1)").select().withColumns(literals)


def count_by_amount(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a checkpointed frequency table with the count (`copies`) per group and `amount`."""
    return checkpoint_reliably(
        txns.groupBy(*by, "amount").agg(F.count("*").alias("copies"))
    )


def quartiles(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the non-null count `n` and the exact `q1`, `median` and `q3` for each group.

    The p-quantile is linearly interpolated at position p * (n - 1) of the sorted amounts. Spark's
    `percentile` would collect all of a group's values in one task, whereas this sorts only the few
    value ranges that contain a quartile.
    """
    non_null = counts.filter(F.isnotnull("amount"))
    ranked = with_count_below(
        non_null, "amount", by, "copies", wanted=_overlaps_quartile
    )
    first, total = F.col("below"), F.col("total")
    last = first + F.col("copies") - 1

    def amount_at(position: Column) -> Column:
        return F.max(F.when(position.between(first, last), F.col("amount")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (total - 1)
        lower = amount_at(F.floor(position))
        upper = amount_at(F.ceil(position))
        fraction = F.max(position % 1).cast("decimal(2,2)")
        return (lower + (upper - lower) * fraction).cast(_QUARTILE_TYPE)

    quartile_cols = [
        interpolate_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return ranked.groupBy(*by).agg(F.max(total).alias("n"), *quartile_cols)


def moments(counts: DataFrame) -> DataFrame:
    """Return one row with counts, min, max, mean and bias-corrected higher moments.

    Power sums use each amount's deviation from the rounded mean, in whole cents. This keeps them
    numerically stable even when the amounts are large relative to their spread.
    """
    amount = F.col("amount")
    frequency = F.col("copies")
    non_null_count = F.coalesce(F.sum(F.when(amount.isNotNull(), frequency)), F.lit(0))
    mean_df = counts.agg(
        divide_round_half_up(F.sum(amount * frequency), non_null_count).alias("centre")
    )
    deviations = with_scalar_columns(counts, mean_df).withColumn(
        "cents", ((amount - F.col("centre")) * 100).cast("double")
    )
    power_sums = deviations.agg(
        F.coalesce(F.sum(frequency), F.lit(0)).alias("rows"),
        non_null_count.alias("n"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.max("centre").alias("rounded_mean"),
        *(
            F.sum(F.pow("cents", power) * frequency).alias(f"s{power}")
            for power in (1, 2, 3, 4)
        ),
    )

    n = F.col("n").cast("double")
    s1, s2, s3, s4 = (F.col(f"s{power}") for power in (1, 2, 3, 4))
    shift = F.try_divide(s1, n)
    central_sums = power_sums.withColumns(
        {
            "m2": s2 - shift * s1,
            "m3": s3 - 3 * shift * s2 + 2 * shift**2 * s1,
            "m4": s4 - 4 * shift * s3 + 6 * shift**2 * s2 - 3 * shift**3 * s1,
        }
    )

    m2, m3, m4 = F.col("m2"), F.col("m3"), F.col("m4")
    skewness = n * F.sqrt(n - 1) / (n - 2) * m3 / m2**1.5
    kurtosis = ((n + 1) * (n * m4 / m2**2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return central_sums.select(
        "rows",
        "n",
        "min_amount",
        "max_amount",
        "rounded_mean",
        (F.col("rounded_mean") + shift / 100).alias("mean"),
        F.when(n > 1, m2 / (n - 1) / 100**2).alias("variance"),
        F.when(n > 1, F.sqrt(m2 / (n - 1)) / 100).alias("std"),
        F.when(n > 2, F.when(m2 > 0, skewness).otherwise(0.0)).alias("skewness"),
        F.when(n > 3, F.when(m2 > 0, kurtosis).otherwise(0.0)).alias("kurtosis"),
    )


def describe_amounts(distribution: Distribution) -> DataFrame:
    """Return the unrounded count, mean, sample standard deviation, min, exact quartiles and max."""
    quartile_cols = [F.col(name).cast("double") for name in QUARTILES]
    return distribution.summary.select(
        "n", "mean", "std", "min_amount", *quartile_cols, "max_amount"
    )


def distribution_stats(distribution: Distribution) -> DataFrame:
    """Return the report's twelve statistics, one per row. 'Count' includes null amounts."""
    # Report labels, in display order.
    statistics = {
        "Count": F.col("rows"),
        "Mean": F.col("rounded_mean"),
        "Std Dev": F.round("std", 2),
        "Min": F.col("min_amount"),
        "25th Percentile (Q1)": F.round("q1", 2),
        "Median (50th Percentile)": F.round("median", 2),
        "75th Percentile (Q3)": F.round("q3", 2),
        "Max": F.col("max_amount"),
        "Skewness": F.round("skewness", 4),
        "Kurtosis": F.round("kurtosis", 4),
        "IQR": F.round(F.col("q3") - F.col("q1"), 2),
        "Variance": F.round("variance", 2),
    }
    rows = [
        F.struct(F.lit(label).alias("statistic"), value.cast("double").alias("value"))
        for label, value in statistics.items()
    ]
    return distribution.summary.select(F.inline(F.array(*rows)))


def density_histogram(distribution: Distribution, bins: int = 25) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum amount, including empty bins.

    Every bin but the last excludes its upper edge. If all amounts are equal, the range is that
    value +/- 0.5.
    """
    counts = distribution.tallies.filter(F.isnotnull("amount"))
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    margin = F.when(min_amount == max_amount, decimal_lit(0.5)).otherwise(0)
    range_stats = counts.agg(
        (min_amount - margin).alias("start"),
        (max_amount - min_amount + 2 * margin).alias("length"),
        F.sum("copies").alias("total"),
    )
    range_stats = collect_as_literals(range_stats)
    start = F.col("start")
    length = F.col("length")
    total = F.col("total")

    bin_index = F.least(
        integer_divide((F.col("amount") - start) * bins, length), F.lit(bins - 1)
    )
    binned = counts.withColumns(range_stats).select(
        bin_index.cast("int").alias("bin"), "copies"
    )
    bin_counts = binned.groupBy("bin").agg(F.sum("copies").alias("n"))

    def bin_edge(index: Column) -> Column:
        return (start * bins + length * index).cast("double") / bins

    all_bins = (
        distribution.as_row(range_stats)
        .filter(total > 0)
        .withColumn("bin", _explode_range(bins))
    )
    n = F.coalesce("n", F.lit(0))
    # `bin_counts` has at most `bins` rows, so it is safe to broadcast.
    return all_bins.join(F.broadcast(bin_counts), "bin", "left").select(
        "bin",
        bin_edge(F.col("bin")).alias("lo"),
        bin_edge(F.col("bin") + 1).alias("hi"),
        n.alias("n"),
        (n / (length.cast("double") / bins * total)).alias("density"),
    )


def normal_fit(
    distribution: Distribution, points: int = 200, margin: float = 500
) -> DataFrame:
    """Evaluate the fitted normal PDF on a uniform grid from min - `margin` to max + `margin`."""
    fit_params = distribution.moments.withColumnsRenamed({"mean": "mu", "std": "sigma"})
    start = (F.col("min_amount") - decimal_lit(margin)).cast("double")
    stop = (F.col("max_amount") + decimal_lit(margin)).cast("double")
    grid = fit_params.filter(F.col("n") > 0).withColumn("i", _explode_range(points))
    grid = grid.withColumn("x", start + (stop - start) * F.col("i") / (points - 1))
    x = F.col("x")
    mu = F.col("mu")
    sigma = F.col("sigma")
    density = F.when(sigma > 0, F.exp(normal_log_density(x, mu, sigma)))
    sigma_band = (mu - sigma).alias("band_lo"), (mu + sigma).alias("band_hi")
    return grid.select("i", x, density.alias("density"), mu, sigma, *sigma_band)


def compute_ks_distances(distribution: Distribution) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov distances to the fitted normal and uniform distributions."""
    ranked = with_count_below(distribution.counts, "amount", weight="copies")
    fit_params = distribution.moments.filter(F.col("std") > 0)
    amount = F.col("amount")
    min_amount = F.col("min_amount")
    cdfs = with_scalar_columns(ranked, fit_params).select(
        "copies",
        (F.col("below") / F.col("total")).alias("share_below"),
        ((F.col("below") + F.col("copies")) / F.col("total")).alias("share_up_to"),
        ((amount - F.col("mean")) / F.col("std")).alias("z"),
        (
            (amount - min_amount).cast("double") / (F.col("max_amount") - min_amount)
        ).alias("uniform"),
    )

    def ks_distance(cdf_col: str) -> Column:
        deviation = F.greatest(
            F.col(cdf_col) - F.col("share_below"), F.col("share_up_to") - F.col(cdf_col)
        )
        return F.max(deviation).alias(f"{cdf_col}_distance")

    return cdfs.withColumn("normal", standard_normal_cdf(F.col("z"))).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("n"),
        ks_distance("normal"),
        ks_distance("uniform"),
    )


def _overlaps_quartile(first: Column, last: Column, total: Column) -> Column:
    """Return whether positions `first` to `last` include one needed to interpolate a quartile."""
    positions = [probability * (total - 1) for probability in QUARTILES.values()]
    return reduce(
        or_, [(first - 1 < position) & (position < last + 1) for position in positions]
    )


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))
