"""Expressions for error metrics, standard deviation and correlation."""

from __future__ import annotations

COMPARISON_DECIMALS = 6


def round_for_comparison(number: str) -> str:
    """Round a number for comparison, so that floating-point summation order cannot break ties."""
    return f"round({number}, {COMPARISON_DECIMALS})"


def rmse(error: str) -> str:
    return f"sqrt(avg(({error}) * ({error})))"


def mae(error: str) -> str:
    return f"avg(abs({error}))"


def stddev_from_sums(count: str, total: str, sum_squares: str, max_value: str) -> str:
    """Compute the sample standard deviation from aggregated sums, or null for a single value.

    If the maximum equals the mean, all values are equal. That case returns exactly 0, because the
    square root would amplify floating-point error from the subtraction.
    """
    mean = f"({total} / {count})"
    sum_sq_deviations = f"IF({max_value} - {mean} < 1e-9, 0D, greatest(0D, {sum_squares} - {total} * {mean}))"
    return f"sqrt(try_divide({sum_sq_deviations}, {count} - 1))"


def correlation(x: str, y: str) -> str:
    """Compute Pearson correlation over non-null pairs, or null if either input is constant.

    Spark's ``corr`` divides by zero on a constant input, and reports a spurious correlation from
    floating-point noise in means that are mathematically equal.
    """
    x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    non_constant_checks = [
        f"{round_for_comparison(f'min({expr})')} < {round_for_comparison(f'max({expr})')}"
        for expr in (x, y)
    ]
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({' AND '.join(non_constant_checks)}, {pearson}, NULL)"
