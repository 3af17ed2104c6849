"""Single-machine reference implementations for job results that cannot be expressed in SQL."""

import math
from collections import Counter

import numpy as np

from tests.support import group_rows, is_finite_number, read_rows

SERIES = ("agency_name", "indicator_name")


def load_histories(data_dir: str) -> dict[tuple, dict]:
    """Return the latest finite actual per series and month, in month order."""
    rows = [
        row
        for row in read_rows(data_dir, "kpi_reports")
        if row["yyyy_mm"] and is_finite_number(row["monthly_actual"])
    ]
    series = group_rows(
        sorted(rows, key=lambda row: (row["yyyy_mm"], row["report_id"])), *SERIES
    )
    return {
        key: {r["yyyy_mm"]: r["monthly_actual"] for r in group}
        for key, group in series.items()
        if None not in key
    }


def examples(data_dir: str) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the (month, agency, indicator) keys, the nine history features and the labels, in time order."""
    rows = []
    for key, history in load_histories(data_dir).items():
        y = list(history.values())
        for i, day in list(enumerate(history))[12:]:
            past_features = [
                *(y[i - k] for k in (1, 3, 12)),
                *(np.mean(y[i - k : i]) for k in (3, 6, 12)),
            ]
            rows.append(
                (
                    (day, *key),
                    [*past_features, day.year, day.month, (day.month + 2) // 3],
                    y[i],
                )
            )
    keys, x, y = zip(*sorted(rows))
    return list(keys), np.array(x), np.array(y)


def load_forecast_pairs(data_dir: str) -> list[dict]:
    histories, pairs = load_histories(data_dir), []
    for point in read_rows(data_dir, "forecast_points"):
        actual = histories.get((point["agency_name"], point["indicator_name"]), {}).get(
            point["yyyy_mm"]
        )
        if actual is not None and is_finite_number(point["prediction"]):
            pairs.append({**point, "residual": actual - point["prediction"]})
    return pairs


def average_ranks(values) -> np.ndarray:
    sorted_values = np.sort(values)
    return (
        sorted_values.searchsorted(values, "left")
        + sorted_values.searchsorted(values, "right")
        + 1
    ) / 2


def tie_term(values) -> int:
    return sum(size**3 - size for size in Counter(values).values())


def normal_sf(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_sf(x: float, dof: int) -> float:
    log_norm = -dof / 2 * math.log(2) - math.lgamma(dof / 2)
    return _tail_integral(
        lambda u: 2 * np.exp(log_norm + (dof - 1) * np.log(u) - u * u / 2), math.sqrt(x)
    )


def student_t_two_sided_p(t: float, dof: int) -> float:
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * _tail_integral(
        lambda u: np.exp(log_norm - (dof + 1) / 2 * np.log1p(u * u / dof)), abs(t)
    )


def _tail_integral(density, start: float, steps: int = 100_000) -> float:
    """Integrate ``density`` from ``start`` to infinity with the midpoint rule, after mapping the range onto (0, 1)."""
    s = (np.arange(steps) + 0.5) / steps
    return float(np.mean(density(start + s / (1 - s)) / (1 - s) ** 2))
