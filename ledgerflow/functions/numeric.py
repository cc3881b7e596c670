"""Money types, exact rounding and normal distribution functions."""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Coefficients, highest power first, of the rational approximation of the normal tail in
# Hart et al., "Computer Approximations" (1968). Its absolute error is below 1e-14.
_TAIL_NUMERATOR_COEFFS = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR_COEFFS = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# At this many standard deviations, the tail probability underflows a double.
_TAIL_CUTOFF = 40.0


def decimal_lit(number: float) -> Column:
    """Create a decimal literal from the string form of `number`, so 0.9 times 10 is exactly 9."""
    return F.lit(Decimal(str(number)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of two integers or decimals, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_round_half_up(total: Column, count: Column) -> Column:
    """Round `total / count` to two decimals, ties away from zero; null unless `count` is positive.

    Uses integer arithmetic to avoid double rounding. Spark's decimal division first rounds to its
    own scale, which would turn 0.0049999996 into 0.01.
    """
    total = total.cast(MONEY_TOTAL_TYPE)
    cents = integer_divide(F.abs(total) * 200 + count, count * 2)
    signed_cents = F.when(total < 0, -cents).otherwise(cents)
    return F.when(count > 0, (signed_cents * decimal_lit(0.01)).cast(MONEY_TYPE))


def normal_log_density(x: Column, mu: Column | float, sigma: Column | float) -> Column:
    """Return the natural logarithm of the normal density at `x`."""
    z = (x - mu) / sigma
    return -z * z / 2 - F.log(F.lit(sigma) * math.sqrt(2 * math.pi))


def standard_normal_cdf(z: Column) -> Column:
    """Return the probability that a standard normal variable is at most `z`."""
    abs_z = F.least(F.abs(z), F.lit(_TAIL_CUTOFF))

    def eval_polynomial(coefficients: tuple[float, ...]) -> Column:
        return reduce(lambda acc, coefficient: acc * abs_z + coefficient, coefficients)

    ratio = eval_polynomial(_TAIL_NUMERATOR_COEFFS) / eval_polynomial(
        _TAIL_DENOMINATOR_COEFFS
    )
    tail = F.exp(-abs_z * abs_z / 2) * ratio
    return 0.5 + F.signum(z) * (0.5 - tail)
