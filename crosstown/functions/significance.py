"""SQL expressions for chi-squared statistics."""


def corrected_chi_square(
    joint_count: str, count_a: str, count_b: str, total: str
) -> str:
    """Compute the chi-squared statistic of a 2x2 contingency table with Yates's (1934) continuity correction.

    Out of `total` observations, `count_a` and `count_b` are the marginal counts of two events and
    `joint_count` is their co-occurrence count. Negative association also scores high. The result is
    null if either marginal count is 0 or `total`. Arithmetic uses doubles because the products
    overflow 64-bit integers at a few hundred thousand observations.
    """
    n, a, b, t = (
        f"double({count})" for count in (joint_count, count_a, count_b, total)
    )
    corrected_diff = f"abs({n} * {t} - {a} * {b}) - {t} / 2"
    return f"try_divide({t} * power({corrected_diff}, 2), ({a} * ({t} - {a})) * ({b} * ({t} - {b})))"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the upper-tail p-value using the Commons Math library bundled with Spark."""
    gamma = "'org.apache.commons.math3.special.Gamma', 'regularizedGammaQ'"
    return (
        f"if({dof} = 0, 1D, double(java_method({gamma}, {dof} / 2D, {statistic} / 2D)))"
    )
