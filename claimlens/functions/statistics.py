"""SQL expressions for statistical distances, test statistics and p-values.

Every function takes SQL expressions and returns one. Spark has no error or gamma function, so tail
probabilities are computed from series expansions (Abramowitz and Stegun, chapters 7 and 26).
"""

MIN_P_VALUE = 1e-9
# Lower bound on the standard deviation used to normalize a Wasserstein distance.
MIN_SPREAD = 0.001

_ERFC_TERMS = 60
_KOLMOGOROV_TERMS = 40
_FIXED_POINT_SCALE = "pow(2, 62)"


def fixed_point_sum(term: str) -> str:
    """Sum non-negative terms that total at most 1, with a bit-identical result in any order.

    A floating-point sum varies with partitioning, so a model could outscore an identical copy.
    The terms are added as 62-bit fixed-point integers instead.
    """
    total = f"sum(bigint(rint(({term}) * {_FIXED_POINT_SCALE}))) / {_FIXED_POINT_SCALE}"
    return f"IF({total} > 1, 1D, {total})"


def jensen_shannon_term(p: str, q: str) -> str:
    """Return the Jensen-Shannon divergence term for a value with probabilities ``p`` and ``q``."""

    def kl_term(prob: str) -> str:
        return f"IF({prob} = 0, 0D, ({prob}) * ln(try_divide({prob}, (({p}) + ({q})) / 2)))"

    return f"({kl_term(p)} + {kl_term(q)}) / 2"


def clip_at_zero(value: str) -> str:
    """Clip negative values caused by rounding error to zero, preserving nulls."""
    return f"IF({value} < 0, 0D, {value})"


def binary_jensen_shannon_distance(p: str, q: str) -> str:
    """Return the Jensen-Shannon distance between Bernoulli(``p``) and Bernoulli(``q``)."""
    pos_term = jensen_shannon_term(p, q)
    neg_term = jensen_shannon_term(f"1 - ({p})", f"1 - ({q})")
    return f"sqrt({clip_at_zero(f'{pos_term} + {neg_term}')})"


def two_proportion_z(successes_a: str, n_a: str, successes_b: str, n_b: str) -> str:
    """Return the pooled z statistic: 0 if the variance is zero, null if either sample is empty."""
    pooled = f"({successes_a} + {successes_b}) / ({n_a} + {n_b})"
    std_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / {n_a} + 1 / {n_b}))"
    statistic = f"coalesce(try_divide({successes_a} / {n_a} - {successes_b} / {n_b}, {std_error}), 0D)"
    return f"IF({n_a} > 0 AND {n_b} > 0, {statistic}, NULL)"


def normal_p_value(z: str) -> str:
    """Return the two-sided p-value under the standard normal distribution."""
    return _clip_p_value(_erfc(f"abs({z}) / sqrt(2)"))


def kolmogorov_p_value(x: str) -> str:
    """Return the asymptotic Kolmogorov upper-tail p-value; within 1e-12 of 1 for ``x`` < 0.2."""
    add_term = "(_sum, _k) -> _sum - 2 * pow(-1, _k) * exp(-2 * pow(_k * _x, 2))"
    series = f"aggregate(sequence(1, {_KOLMOGOROV_TERMS}), 0D, {add_term})"
    return _clip_p_value(_let("_x", x, f"IF(_x < 0.2D, 1D, {series})"))


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the chi-square upper-tail p-value, or 1 for zero degrees of freedom.

    The tail has a closed form for one or two degrees of freedom, and every two further degrees add
    one term. Terms are computed in log space to avoid underflow when ``dof`` is large.
    """
    is_odd = f"({dof}) % 2 = 1"
    closed_form = f"IF({is_odd}, {_erfc('sqrt(_x)')}, exp(-_x))"
    log_term = f"_so_far.log_term + ln(_x / (_k - IF({is_odd}, 0.5D, 0D)))"
    tail = f"""CASE
        WHEN _x IS NULL THEN NULL
        WHEN _x = 0 OR {dof} < 1 THEN 1D
        WHEN {dof} <= 2 THEN {closed_form}
        ELSE aggregate(
            sequence(1L, ({dof} - 1) DIV 2),
            struct({closed_form} AS tail, -_x - IF({is_odd}, ln(pi() * _x) / 2, 0D) AS log_term),
            (_so_far, _k) -> struct(_so_far.tail + exp({log_term}) AS tail, {log_term} AS log_term)
        ).tail END"""
    return _clip_p_value(_let("_x", f"({statistic}) / 2", tail))


def _erfc(z: str) -> str:
    """Compute erfc(z) for z >= 0, using a series near 0 and a continued fraction elsewhere."""
    reversed_indices = f"sequence({_ERFC_TERMS}, 1)"
    scale = "exp(-_z * _z) / sqrt(pi())"
    series = f"aggregate({reversed_indices}, 1D, (_rest, _i) -> 1 + _rest * 2 * _z * _z / (2 * _i + 1))"
    fraction = f"aggregate({reversed_indices}, _z, (_rest, _i) -> _z + _i / 2 / _rest)"
    return _let(
        "_z", z, f"IF(_z < 2, 1 - 2 * _z * {scale} * {series}, {scale} / {fraction})"
    )


def _clip_p_value(p_value: str) -> str:
    floor = MIN_P_VALUE
    return _let(
        "_p",
        p_value,
        f"CASE WHEN _p < {floor} THEN {floor} WHEN _p > 1 THEN 1D ELSE _p END",
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
