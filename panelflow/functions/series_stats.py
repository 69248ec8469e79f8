"""Per-series statistics in NumPy, run inside Spark tasks on one series at a time.

These are the small numerical kernels of the diagnostics jobs: sample
autocorrelation, Durbin-Levinson partial autocorrelation, the augmented
Dickey-Fuller regression with MacKinnon's p-value, and the one-sided
periodogram. Spark groups and ships the series; each kernel sees one series
of bounded length.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) approximate p-value of the Dickey-Fuller t statistic, model
# with a constant and one series: polynomial coefficients (lowest order first)
# of the normal quantile for small and large statistics, the switch point and
# the statistic bounds beyond which p is 0 or 1.
MACKINNON_SMALL_P = (2.1659, 1.4412, 0.038269)
MACKINNON_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
MACKINNON_STAR = -1.61
MACKINNON_MIN = -18.83
MACKINNON_MAX = 2.74

Z95 = 1.96


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF t statistic (constant, no trend)."""
    if stat > MACKINNON_MAX:
        return 1.0
    if stat < MACKINNON_MIN:
        return 0.0
    coef = MACKINNON_SMALL_P if stat <= MACKINNON_STAR else MACKINNON_LARGE_P
    return normal_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def acf(y: np.ndarray, nlags: int) -> np.ndarray | None:
    """Sample autocorrelation at lags 0..nlags; None for a constant series."""
    d = np.asarray(y, dtype=float) - np.mean(y)
    denom = float(np.dot(d, d))
    if denom == 0.0:
        return None
    n = len(d)
    return np.array([np.dot(d[h:], d[: n - h]) / denom for h in range(nlags + 1)])


def acf_band(r: np.ndarray, n: int) -> np.ndarray:
    """95% band of each lag: 1.96 sqrt((1 + 2 sum_{0<j<h} r_j^2) / n); 0 at lag 0."""
    band = np.zeros(len(r))
    if len(r) > 1:
        cum = np.concatenate([[0.0], np.cumsum(r[1:-1] ** 2)])
        band[1:] = Z95 * np.sqrt((1.0 + 2.0 * cum) / n)
    return band


def pacf_from_acf(r: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelation by the Durbin-Levinson recursion on ``r``."""
    out = np.zeros(nlags + 1)
    out[0] = 1.0
    if nlags == 0:
        return out
    phi = np.array([r[1]])
    out[1] = r[1]
    for h in range(2, nlags + 1):
        num = r[h] - np.dot(phi, r[h - 1 : 0 : -1])
        den = 1.0 - np.dot(phi, r[1:h])
        if den == 0.0:
            out[h:] = np.nan
            break
        k = num / den
        phi = np.concatenate([phi - k * phi[::-1], [k]])
        out[h] = k
    return out


def _ols(yv: np.ndarray, x: np.ndarray):
    """Least squares fit; returns (coef, rss, inverse of X'X) or None if singular."""
    xtx = x.T @ x
    if np.linalg.matrix_rank(xtx) < x.shape[1]:
        return None
    inv = np.linalg.inv(xtx)
    coef = inv @ (x.T @ yv)
    resid = yv - x @ coef
    return coef, float(resid @ resid), inv


def adf(y: np.ndarray, max_lag: int | None = None):
    """Augmented Dickey-Fuller test with a constant; lag order by AIC.

    Returns (statistic, p-value, used lag, observations) or None when the
    series is too short or the regression is singular.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if max_lag < 0 or n < 4:
        return None
    dy = np.diff(y)

    def design(p: int, start: int):
        # Rows t = start..n-1 (0-based on y): dy[t-1] on y[t-1], dy[t-2..t-1-p], constant.
        rows = np.arange(start, n)
        cols = [y[rows - 1]] + [dy[rows - 1 - k] for k in range(1, p + 1)] + [np.ones(len(rows))]
        return dy[rows - 1], np.column_stack(cols)

    best = None
    common = max_lag + 1
    for p in range(max_lag + 1):
        yv, x = design(p, common)
        if len(yv) <= x.shape[1]:
            continue
        fit = _ols(yv, x)
        if fit is None:
            continue
        m = len(yv)
        if fit[1] <= 0.0:
            continue
        aic = m * math.log(fit[1] / m) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    yv, x = design(p, p + 1)
    fit = _ols(yv, x)
    if fit is None or len(yv) <= x.shape[1]:
        return None
    coef, rss, inv = fit
    sigma2 = rss / (len(yv) - x.shape[1])
    se = math.sqrt(sigma2 * inv[0, 0]) if sigma2 > 0 else 0.0
    if se == 0.0:
        return None
    stat = float(coef[0] / se)
    return stat, mackinnon_p(stat), p, len(yv)


def periodogram(x: np.ndarray):
    """One-sided power density at frequencies j/n, j = 1..n/2 (fs = 1, mean removed).

    Returns (j, period n/j, power) arrays; power is 2|X_j|^2/n, and |X_j|^2/n
    at the Nyquist frequency of an even-length series.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 2:
        return np.array([], dtype=int), np.array([]), np.array([])
    spec = np.abs(np.fft.rfft(x - x.mean())) ** 2 / n
    j = np.arange(1, n // 2 + 1)
    power = 2.0 * spec[j]
    if n % 2 == 0:
        power[-1] = spec[n // 2]
    return j, n / j, power
