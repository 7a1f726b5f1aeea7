"""Candidate models for a single store's time series, which has at most one value per day.

For each forecast day, a model returns the predicted mean and the ratio of its error variance to
that of a one-step-ahead forecast.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

Forecast = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing with a level and additive weekday seasonality."""

    level_gain: float
    weekday_gain: float

    def __str__(self) -> str:
        return f"smoothing{[self.level_gain, self.weekday_gain]}"

    def forecast(
        self, days: np.ndarray, sales: np.ndarray, forecast_days: np.ndarray
    ) -> Forecast:
        """Forecast sales. ``days`` and ``forecast_days`` must be ascending day numbers."""
        level, seasonal = float(sales[0]), [0.0] * 7
        for weekday, value in zip((days % 7).tolist(), sales.tolist()):
            error = value - level - seasonal[weekday]
            level += self.level_gain * error
            seasonal[weekday] += self.weekday_gain * error
        # Each unobserved day adds variance via the level, and every seventh via seasonality too.
        n_unobserved = np.maximum(forecast_days - days[-1] - 1, 0)
        seasonal_variance = (
            self.level_gain + self.weekday_gain
        ) ** 2 - self.level_gain**2
        variance_factors = (
            1
            + n_unobserved * self.level_gain**2
            + n_unobserved // 7 * seasonal_variance
        )
        return level + np.array(seasonal)[forecast_days % 7], variance_factors


@dataclass(frozen=True)
class Autoregression:
    """Autoregression on deviations from the weekday means. Missing days have zero deviation."""

    lags: tuple[int, ...]

    def __str__(self) -> str:
        return f"autoregression{list(self.lags)}"

    def forecast(
        self, days: np.ndarray, sales: np.ndarray, forecast_days: np.ndarray
    ) -> Forecast:
        """Forecast sales. ``days`` and ``forecast_days`` must be ascending day numbers."""
        counts = np.bincount(days % 7, minlength=7)
        sums = np.bincount(days % 7, sales, minlength=7)
        means = np.where(counts > 0, sums / np.maximum(counts, 1), sales.mean())
        deviations = sales - means[days % 7]
        lags = np.array(self.lags)

        def get_deviations(lookup_days: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(days[:-1], lookup_days)
            return np.where(days[indices] == lookup_days, deviations[indices], 0.0)

        weights = np.linalg.lstsq(
            get_deviations(days[:, None] - lags), deviations, rcond=None
        )[0]
        # Keep the L1 norm of the weights below 1 so the forecast cannot diverge.
        transition = np.eye(lags.max(), k=-1)
        transition[0, lags - 1] = weights / max(1.0, np.abs(weights).sum() / 0.99)
        state = get_deviations(days[-1] - np.arange(lags.max()))
        expected, variance_factors = _propagate_state(
            transition, state, np.maximum(forecast_days - days[-1], 0)
        )
        return means[forecast_days % 7] + np.where(
            forecast_days > days[-1], expected, 0.0
        ), np.maximum(variance_factors, 1)


def _propagate_state(
    transition: np.ndarray, state: np.ndarray, lead_times: np.ndarray
) -> Forecast:
    """Advance a linear recurrence to each lead time, using matrix powers for long gaps."""
    unit_vector = np.eye(len(transition))[0]

    @cache
    def compute_step_matrices(n_days: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``n_days`` transition and the Gram matrix for summing ``state[0] ** 2``."""
        if n_days < 2:
            return np.linalg.matrix_power(transition, n_days), n_days * np.outer(
                unit_vector, unit_vector
            )
        (first_power, first_gram), (second_power, second_gram) = compute_step_matrices(
            n_days // 2
        ), compute_step_matrices(n_days - n_days // 2)
        return (
            second_power @ first_power,
            first_gram + first_power.T @ second_gram @ first_power,
        )

    shock = unit_vector
    expected = []
    variance_factors = [0.0]
    for n_days in np.diff(lead_times, prepend=0).tolist():
        power, gram = compute_step_matrices(n_days)
        variance_factors.append(variance_factors[-1] + shock @ gram @ shock)
        state, shock = power @ state, power @ shock
        expected.append(state[0])
    return np.array(expected), np.array(variance_factors[1:])
