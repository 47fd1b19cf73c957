"""Tail probabilities of the F, chi-square and Student's t distributions.

A test statistic is computed on Spark; its p-value is one number, evaluated here from the
regularized incomplete beta and gamma functions (continued-fraction and series forms, as in
standard numerical texts).
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def _stirling_rest(x: float) -> float:
    """What Stirling's formula leaves out of log gamma(x), for x of 10 and more."""
    y = 1.0 / (x * x)
    return (1 / 12 - y * (1 / 360 - y * (1 / 1260 - y * (1 / 1680 - y * (1 / 1188 - y * 691 / 360360))))) / x


def log_beta(a: float, b: float) -> float:
    """Logarithm of B(a, b), exact also where one argument is huge: no large logarithms are subtracted."""
    a, b = min(a, b), max(a, b)
    if b < 10:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return (math.lgamma(a) - (b - 0.5) * math.log1p(a / b) - a * math.log(a + b) + a
            + _stirling_rest(b) - _stirling_rest(a + b))


# From this many degrees of freedom on, the continued fraction loses digits in the tail.
_MANY = 1_000
_NODES, _WEIGHTS = np.polynomial.laguerre.laggauss(64)


def f_survival(f: float | None, d1: float, d2: float) -> float | None:
    """P(F > f) for an F(d1, d2) variable.

    With very many degrees of freedom the tail is integrated over its distance from ``f``, where it
    falls off exponentially, so that its digits don't depend on the number of rows.
    """
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    a, b = d2 / 2.0, d1 / 2.0
    if d2 < _MANY:
        return regularized_beta(a, b, d2 / (d2 + d1 * f))
    y = d1 * f / (d2 + d1 * f)
    front = a * math.log1p(-y) - log_beta(a, b)
    if y < (b + 1.0) / (a + b + 2.0):
        return 1.0 - math.exp(front + b * math.log(y)) * _beta_continued_fraction(b, a, y) / b
    beyond = y - (1.0 - y) * np.expm1(-_NODES / a)
    return math.exp(front + (b - 1.0) * math.log(y)) * float(_WEIGHTS @ (beyond / y) ** (b - 1.0)) / a


def t_two_sided(t: float | None, df: float) -> float | None:
    """P(|T| > |t|) for a Student's t variable with ``df`` degrees of freedom."""
    return None if t is None else f_survival(t * t, 1.0, df)


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_survival(x: float | None, df: float) -> float | None:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    if x is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    return regularized_gamma_upper(df / 2.0, x / 2.0)
