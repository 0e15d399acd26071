"""Per-series maximum a posteriori solve, run inside grouped ``applyInPandas`` tasks.

One call fits one series (one group of at most the training length in rows).
The target is ``y - floor`` divided by its largest magnitude; the posterior
is, up to constants::

    sum r^2 / (2 sigma^2) + n log sigma + sigma^2 / (2 * 0.5^2)
      + (k^2 + m^2) / (2 * 5^2) + sum |delta| / 0.05 + sum beta^2 / (2 * 10^2)

with ``r`` the residual of the scaled model, ``delta`` the trend changes,
``beta`` the Fourier and holiday terms. The posterior has many local optima, so
a number of starts are followed side by side, in stacked matrices. The
model is linear in ``beta``, whose best values follow from the trend; that
leaves ``k``, ``m`` and ``delta`` to damped Gauss-Newton steps (Levenberg-Marquardt),
with ``sigma`` solved in closed form in between. The Laplace term is smoothed, widely at
first so that trend changes can still move, and the smoothing is shrunk in
stages; starts that have met are continued once. A step is kept only when the
posterior improves. Fourier terms, holiday effects and sigma are returned in the
units of ``y``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

PRIOR_SD_TREND = 5.0
LAPLACE_SCALE = 0.05
PRIOR_SD_TERMS = 10.0
SIGMA_SCALE = 0.5
SIGMA_FLOOR = 1e-6
# Laplace smoothing per stage: wide first, so trend changes can move before they are made sparse
SMOOTHING_STAGES = (1.0, 3e-2, 1e-3, 1e-5, 1e-9)
# steps of a stage at most, and the relative gain at which a start rests: coarse until the last stage
STAGE_STEPS, STAGE_GAIN = 30, 1e-5
LAST_STEPS, LAST_GAIN = 80, 1e-10
# starts drawn at random besides those from the data, the same ones for every series
RANDOM_STARTS = 24
EPOCH = dt.date(1970, 1, 1)


def changepoint_grid(t: np.ndarray, n_changepoints: int, fraction: float) -> np.ndarray:
    """Changepoint positions at evenly spaced observed weeks of the first ``fraction``."""
    hist = int(np.floor(len(t) * fraction))
    count = min(n_changepoints, max(hist - 1, 0))
    if count == 0:
        return np.empty(0)
    idx = np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]
    return t[idx]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    """Logistic function, written with tanh so that it never overflows."""
    return 0.5 * (1.0 + np.tanh(0.5 * z))


class SeriesProblem:
    """The scaled regression problem of one series.

    A full parameter vector is ``k, m, delta, beta``. The solver works on rows of
    ``k, m, delta`` (trends), one row for each start.
    """

    def __init__(self, t, ys, C, A, X, laplace_scale=LAPLACE_SCALE):
        self.t, self.ys, self.C, self.A, self.X = t, ys, C, A, X
        self.laplace_scale = laplace_scale
        self.n = len(ys)
        self.J = A.shape[1]
        # X = U diag(scales) Vt turns the best linear terms into products
        self.U, self.scales, self.Vt = np.linalg.svd(X, full_matrices=False)

    def residual(self, p):
        """What a full parameter vector leaves of the scaled series."""
        return self._trend_residual(p[None, : 2 + self.J])[0][0] - self.X @ p[2 + self.J :]

    def objective(self, p, sigma, eps):
        """Negative log posterior of a full parameter vector, up to a constant."""
        trend, beta = p[: 2 + self.J], p[2 + self.J :]
        r = self.residual(p)
        return np.dot(r, r) / (2 * sigma**2) + np.dot(beta, beta) / (2 * PRIOR_SD_TERMS**2) + self._others(trend[None], sigma, eps)[0]

    def best_sigma(self, p):
        r = self.residual(p)
        return float(self._sigma_of(np.dot(r, r)))

    def _trend_residual(self, trends):
        """What the trends leave of the series, and their logistic curves."""
        curve = _sigmoid(trends[:, :1] * (self.t - trends[:, 1:2]) + trends[:, 2:] @ self.A.T)
        return self.ys - self.C * curve, curve

    def _others(self, trends, sigma, eps):
        """The terms of the posterior that neither residuals nor linear terms enter."""
        smooth = np.sqrt(trends[:, 2:] ** 2 + eps * eps).sum(1) / self.laplace_scale
        return self.n * np.log(sigma) + sigma**2 / (2 * SIGMA_SCALE**2) + (trends[:, :2] ** 2).sum(1) / (2 * PRIOR_SD_TREND**2) + smooth

    def _explained(self, sigma):
        """Share of each direction of ``U`` that the linear terms take up, given their prior."""
        return self.scales**2 / (self.scales**2 + (sigma**2)[:, None] / PRIOR_SD_TERMS**2)

    def _misfit(self, r, sigma):
        """Squared residuals and prior of the best linear terms for trend residuals ``r``."""
        return ((r * r).sum(1) - (self._explained(sigma) * (r @ self.U) ** 2).sum(1)) / (2 * sigma**2)

    def _sigma_of(self, sse):
        # d/dsigma = 0  <=>  sigma^4 / 0.5^2 + n sigma^2 - sse = 0
        a = 1.0 / SIGMA_SCALE**2
        s2 = (-self.n + np.sqrt(self.n**2 + 4 * a * sse)) / (2 * a)
        return np.maximum(np.sqrt(np.maximum(s2, 0.0)), SIGMA_FLOOR)

    def _next_sigma(self, r, sigma):
        for _ in range(2):
            rest = r - (self._explained(sigma) * (r @ self.U)) @ self.U.T
            sigma = self._sigma_of((rest * rest).sum(1))
        return sigma

    def linear_terms(self, trend, sigma):
        """The best Fourier and holiday terms for one trend."""
        r = self._trend_residual(trend[None])[0][0]
        return (r @ self.U * self.scales / (self.scales**2 + sigma**2 / PRIOR_SD_TERMS**2)) @ self.Vt

    def _gradient(self, trends, r, curve, sigma, eps):
        """Gradient and Gauss-Newton matrix of every trend, its diagonal apart."""
        slope = self.C * curve * (1.0 - curve)
        jacobian = np.empty((len(trends), self.n, 2 + self.J))
        jacobian[:, :, 0] = slope * (self.t - trends[:, 1:2])
        jacobian[:, :, 1] = -trends[:, :1] * slope
        jacobian[:, :, 2:] = slope[:, :, None] * self.A
        turned, explained = self.U.T @ jacobian, self._explained(sigma)[:, :, None]
        precision = np.full(trends.shape, 1.0 / PRIOR_SD_TREND**2)
        precision[:, 2:] = 1.0 / (self.laplace_scale * np.sqrt(trends[:, 2:] ** 2 + eps * eps))
        inverse = 1.0 / sigma[:, None] ** 2
        fit = jacobian.transpose(0, 2, 1) @ r[:, :, None] - turned.transpose(0, 2, 1) @ (explained * (r @ self.U)[:, :, None])
        matrix = (jacobian.transpose(0, 2, 1) @ jacobian - turned.transpose(0, 2, 1) @ (explained * turned)) * inverse[:, :, None]
        return precision * trends - fit[:, :, 0] * inverse, matrix, np.einsum("ijj->ij", matrix) + precision

    def solve(self, trends, sigma, eps, steps, gain, final=False):
        """Improve every trend until it gains no more than ``gain``; returns trends, sigmas and objectives.

        With ``final``, a trend also rests once its latest gain, repeated in all steps left, wouldn't bring it to the best one.
        """
        trends, sigma = trends.copy(), sigma.copy()
        r, curve = self._trend_residual(trends)
        value = self._misfit(r, sigma) + self._others(trends, sigma, eps)
        damping, moving, diagonal = np.full(len(trends), 1e-3), np.arange(len(trends)), np.arange(2 + self.J)
        for step in range(1, steps + 1):
            if not len(moving):
                break
            own_sigma = sigma[moving]
            gradient, matrix, scale = self._gradient(trends[moving], r[moving], curve[moving], own_sigma, eps)
            improved, left = np.zeros(len(moving), bool), np.arange(len(moving))
            for _ in range(12):
                damped, rows = matrix[left], moving[left]
                damped[:, diagonal, diagonal] = scale[left] * (1.0 + damping[rows, None])
                tried = trends[rows] - np.linalg.solve(damped, gradient[left, :, None])[:, :, 0]
                new_r, new_curve = self._trend_residual(tried)
                better = self._misfit(new_r, own_sigma[left]) + self._others(tried, own_sigma[left], eps) < value[rows]
                taken = rows[better]
                trends[taken], r[taken], curve[taken] = tried[better], new_r[better], new_curve[better]
                damping[taken] = np.maximum(damping[taken] / 5.0, 1e-9)
                improved[left[better]] = True
                left = left[~better]
                if not len(left):
                    break
                damping[moving[left]] *= 8.0
            sigma[moving] = self._next_sigma(r[moving], own_sigma)
            before = value[moving]
            value[moving] = self._misfit(r[moving], sigma[moving]) + self._others(trends[moving], sigma[moving], eps)
            gained = before - value[moving]
            going = improved & (gained > gain * np.maximum(1.0, np.abs(before)))
            if final:
                going &= value[moving] - gained * (steps - step) <= value.min()
            moving = moving[going]
        return trends, sigma, value


def _start_trends(prob: SeriesProblem) -> np.ndarray:
    """Trends to start from: fitted to the series' logit with more and less bending, flat, rising, falling, and random ones."""
    q = np.clip(prob.ys / prob.C, 0.01, 0.99) if prob.C != 0 else np.full(prob.n, 0.5)
    lines = np.column_stack([prob.t, np.ones(prob.n), prob.A])
    starts = []
    for bending in (1e6, 3.0, 0.1):
        ridge = np.diag([1e-3, 1e-3] + [bending] * prob.J)
        slope, intercept, *deltas = np.linalg.solve(lines.T @ lines + ridge, lines.T @ np.log(q / (1 - q)))
        slope = slope if abs(slope) > 1e-3 else 1e-3
        starts.append([slope, np.clip(-intercept / slope, -8.0, 8.0), *deltas])
    starts += [[k, m] + [0.0] * prob.J for k, m in ((1e-3, 0.5), (5.0, 0.5), (-5.0, 0.5), (2.0, -1.0), (-2.0, 2.0))]
    rng = np.random.default_rng(5)
    starts += [[rng.normal(0, 4), rng.normal(0, 2), *rng.laplace(0, rng.choice([0.05, 0.5, 2.0]), prob.J)] for _ in range(RANDOM_STARTS)]
    return np.array(starts)


def _failed(key_name, key_value, n_obs) -> pd.DataFrame:
    return pd.DataFrame(
        [
            {
                key_name: key_value,
                "status": "failed",
                "n_obs": n_obs,
                "t0": None,
                "t_span_days": None,
                "floor": None,
                "cap": None,
                "k": None,
                "m": None,
                "changepoints": None,
                "deltas": None,
                "fourier": None,
                "holiday_effects": None,
                "sigma": None,
                "log_posterior": None,
            }
        ]
    )


def build_problem(days: np.ndarray, y: np.ndarray, holiday_lists: list, settings: dict):
    """The scaled problem of one series and what is needed to map it back to ``y`` units."""
    order = np.argsort(days)
    days, y = days[order], y[order]
    holiday_lists = [holiday_lists[i] for i in order]
    n = len(y)
    t0 = int(days[0])
    span = int(days[-1] - days[0])
    t = (days - t0) / span if span > 0 else np.zeros(n)
    y_min, y_max = float(y.min()), float(y.max())
    floor = 0.0 if y_min < 0 else 0.8 * y_min
    cap = 1.1 * y_max
    scale = float(np.max(np.abs(y - floor))) or 1.0

    N, P = settings["fourier_order"], settings["year_days"]
    cols = []
    for k in range(1, N + 1):
        angle = 2.0 * np.pi * k * days / P
        cols += [np.cos(angle), np.sin(angle)]
    names = sorted({h for hs in holiday_lists for h in hs})
    for name in names:
        cols.append(np.array([1.0 if name in hs else 0.0 for hs in holiday_lists]))
    X = np.column_stack(cols) if cols else np.zeros((n, 0))
    s = changepoint_grid(t, settings["n_changepoints"], settings["changepoint_range"])
    A = np.maximum(0.0, t[:, None] - s[None, :]) if len(s) else np.zeros((n, 0))
    prob = SeriesProblem(t, (y - floor) / scale, (cap - floor) / scale, A, X, settings.get("prior_scale", LAPLACE_SCALE))
    meta = {"t0": t0, "span": span, "floor": floor, "cap": cap, "scale": scale, "names": names,
            "changepoints": s, "fourier_order": N}
    return prob, meta


def solve_problem(prob: SeriesProblem) -> tuple[np.ndarray, float, float, float]:
    """The best solution over all starts; returns parameters, sigma, objective and the best objective of a start."""
    if not np.isfinite(prob.ys).all():
        raise ValueError("the series has values that aren't finite")
    trends = _start_trends(prob)
    r, _ = prob._trend_residual(trends)
    sigma = prob._next_sigma(r, np.full(len(trends), 0.1))
    start_value = float(np.min(prob._misfit(r, sigma) + prob._others(trends, sigma, SMOOTHING_STAGES[-1])))
    for eps in SMOOTHING_STAGES:
        last = eps == SMOOTHING_STAGES[-1]
        trends, sigma, value = prob.solve(trends, sigma, eps, LAST_STEPS if last else STAGE_STEPS, LAST_GAIN if last else STAGE_GAIN, last)
        order = np.argsort(value)
        apart = np.diff(value[order]) > 1e-6 * np.abs(value[order][1:])
        chosen = order[np.concatenate([[True], apart])]  # one of those that have met
        trends, sigma, value = trends[chosen], sigma[chosen], value[chosen]
    if not np.isfinite(value[0]):
        raise ValueError("no start has a finite posterior")
    return np.concatenate([trends[0], prob.linear_terms(trends[0], sigma[0])]), float(sigma[0]), float(value[0]), start_value


def fit_series(days: np.ndarray, y: np.ndarray, holiday_lists: list, settings: dict) -> dict:
    """Fit one series given days since 1970-01-01, values and holiday names per week."""
    prob, meta = build_problem(days, y, holiday_lists, settings)
    p, sigma, obj, _ = solve_problem(prob)
    k, m, delta, beta = p[0], p[1], p[2 : 2 + prob.J], p[2 + prob.J :]
    N, scale = meta["fourier_order"], meta["scale"]
    fourier = beta[: 2 * N] * scale
    effects = beta[2 * N :] * scale
    values = np.concatenate([[k, m, sigma], delta, fourier, effects])
    ok = bool(np.all(np.isfinite(values))) and np.isfinite(obj) and meta["cap"] > meta["floor"]
    return {
        "status": "ok" if ok else "failed",
        "n_obs": prob.n,
        "t0": EPOCH + dt.timedelta(days=meta["t0"]),
        "t_span_days": meta["span"],
        "floor": meta["floor"],
        "cap": meta["cap"],
        "k": float(k),
        "m": float(m),
        "changepoints": [float(v) for v in meta["changepoints"]],
        "deltas": [float(v) for v in delta],
        "fourier": [float(v) for v in fourier],
        "holiday_effects": {name: float(v) for name, v in zip(meta["names"], effects)},
        "sigma": float(sigma * scale),
        "log_posterior": float(-obj),
    }


def fit_group(pdf: pd.DataFrame, settings: dict) -> pd.DataFrame:
    """``applyInPandas`` body: one series in, one model row out."""
    key_name = settings["key"]
    key_value = pdf[key_name].iloc[0]
    n = len(pdf)
    if n < 3:
        return _failed(key_name, key_value, n)
    days = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]").astype(np.int64)
    y = pdf["y"].to_numpy(dtype=float)
    hol = [list(h) if h is not None else [] for h in pdf["holidays"]]
    try:
        row = fit_series(days, y, hol, settings)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        return _failed(key_name, key_value, n)
    row[key_name] = key_value
    return pd.DataFrame([row])
