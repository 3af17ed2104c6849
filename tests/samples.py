"""Seeded generators for small test tables. All names, numbers and malformed strings are synthetic."""

import json
import math
import random

from monthwise.operators.features import HISTORY_FEATURES
from monthwise.schemas import MEASURE_COLS, SOURCE_SCHEMA
from tests.support import RECEIVED_AT, month, report

NAN, INF = math.nan, math.inf
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# The last two sort differently by code point than by UTF-16 code unit.
AGENCIES = [
    "North",
    "north",
    "North ",
    'Bay, "Old"',
    "",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{BUS}",
]
INDICATORS = [
    "Trips",
    " Trips",
    f"Trips{NO_BREAK_SPACE}\t",
    "% On Time",
    "PERCENT Clean",
    "Café Sales",
    "OTHER",
]
MODELS = {
    "forest": "ML",
    "boosting": "ML",
    "linear": "ML",
    "trend_season": "TS",
    "sarima": "TS",
}


def make_synthetic_reports(num_series: int = 14, num_months: int = 72) -> list[dict]:
    """Generate series with known trend and seasonality at widely varying scales, plus a few modeling edge cases."""
    rng, records = random.Random(1), []
    for series_id in range(num_series):
        level = 10 * 2.2**series_id
        for i in range(num_months):
            signal = (1 + 0.002 * i) * (
                1 + 0.2 * math.sin(2 * math.pi * (i + series_id) / 12)
            )
            if series_id % 5 or i % 17 != 9:
                records.append(
                    (
                        i,
                        level * signal * rng.gauss(1, 0.01),
                        f"Agency {series_id % 3}",
                        f"Measure {series_id}",
                        level,
                    )
                )
    records += [
        (i, 97 + 3 * math.sin(i * math.pi / 6), "Agency 0", "% On Time", 95.0)
        for i in range(num_months)
    ]
    records += [(i, 7.5, "Agency 1", "Constant", None) for i in range(num_months)]
    records += [
        (i, -500 + rng.gauss(0, 30), "Agency 1", "Deficit", NAN)
        for i in range(num_months)
    ]
    records += [
        (i, 40.0 + i + rng.random(), "Agency 2", "Two years", 0.0)
        for i in range(40, 66)
    ]
    records += [(i, 30.0 - 2 * i, "Agency 2", "Short", 0.0) for i in range(5)] + [
        (3, 9.0, "Agency 2", "Single", 0.0)
    ]
    records += [
        (20, NAN, "Agency 0", "Measure 0", 1.0),
        (None, 5.0, "Agency 0", "Measure 0", 1.0),
        (2, 1.0, None, "x", 1.0),
    ]
    records += records[:30:3]
    return [
        report(n, *record[:4], monthly_target=record[4], ytd_target=record[4])
        for n, record in enumerate(records)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with nulls, non-finite values, ties, duplicates and a hot key (a third of the rows)."""
    rng = random.Random(7)
    reports = _make_reports(rng)
    return {
        "kpi_reports": reports,
        "kpi_raw": [_to_raw_row(rng, row) for row in reports],
        "forecast_points": _make_forecast_points(rng),
        "eval_results": _make_eval_results(rng),
        "series_fits": _make_series_fits(rng),
        "search_trials": _make_search_trials(rng),
        "model_registry": _make_model_registry(rng),
        "scenario_requests": _make_scenario_requests(rng),
        "metric_documents": _make_metric_documents(rng),
    }


def _maybe_replace(rng, value, *replacements, share=0.06):
    return rng.choice(replacements) if rng.random() < share else value


def _maybe_special_value(rng, value, share=0.06):
    return _maybe_replace(rng, value, None, NAN, INF, -INF, 0.0, -0.0, share=share)


def _series(rng) -> tuple[str, str]:
    return (
        ("North", "Trips")
        if rng.random() < 1 / 3
        else (rng.choice(AGENCIES), rng.choice(INDICATORS))
    )


def _series_level(agency: str, indicator: str) -> float:
    return [5000.0, 80.0, 3.0, -200.0, 2e6][
        (AGENCIES.index(agency) + INDICATORS.index(indicator)) % 5
    ]


def _make_reports(rng) -> list[dict]:
    rows = []
    for _ in range(3200):
        agency, indicator = _series(rng)
        level = _series_level(agency, indicator)
        month_index = _maybe_replace(rng, rng.randrange(78), None, 30, 30, 30)
        rows.append(
            report(
                0,
                month_index,
                _maybe_special_value(
                    rng, round(level * rng.lognormvariate(0, 0.06), 1), share=0.03
                ),
                _maybe_replace(rng, agency, None, share=0.02),
                _maybe_replace(rng, indicator, None, share=0.02),
                monthly_target=_maybe_replace(
                    rng,
                    _maybe_special_value(rng, level + rng.randrange(4)),
                    0.0,
                    share=0.03 * len(agency),
                ),
                ytd_target=_maybe_special_value(
                    rng, 3 * level + rng.randrange(4), share=0.2
                ),
                ytd_actual=float(rng.randrange(4000)),
                indicator_unit=rng.choice(["%", "-", "-", "-", "", None, "kg"]),
                desired_change=rng.choice(
                    ["Increase", "Decrease", "decrease", "", None]
                ),
                description=rng.choice(
                    [
                        None,
                        "",
                        'say "hi", twice',
                        "two\nlines",
                        "two\r\nlines",
                        " \\ ",
                        "\N{BUS}",
                    ]
                ),
                frequency=rng.choice(["Monthly", None]),
            )
        )
    rows += [
        report(0, i, 0.1, "Flat", "Constant", indicator_unit="-") for i in range(40)
    ]
    rows += [
        report(
            0,
            60 + i,
            4.0 * i,
            "Late",
            f"Rare {i % 30}",
            monthly_target=0.0,
            indicator_unit="%",
        )
        for i in range(40)
    ]
    rows += [dict(row) for row in rng.sample(rows, 100)]
    rng.shuffle(rows)
    return [
        {"ytd_actual": 1.0, **row, "report_id": 10**12 + 3 * i}
        for i, row in enumerate(rows)
    ]


def _to_raw_row(rng, row: dict) -> dict:
    raw = {
        name: None if row.get(name) is None else str(row[name])
        for name in SOURCE_SCHEMA.names
    }
    raw_months = [
        "2015-9",
        "2015-09-15",
        "2014-13",
        "2013-02-30",
        "2015",
        "2015-9-1",
        " 2015-09",
        "2015-09\n",
        "unknown",
        "",
    ]
    raw_numbers = [
        " 95.2 ",
        "9.52E+01",
        "+.5",
        "5.",
        "1,234",
        "95%",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        "1_0",
        "n/a",
        "",
    ]
    raw["yyyy_mm"] = _maybe_replace(rng, (raw["yyyy_mm"] or "")[:7], *raw_months)
    for name in set(MEASURE_COLS) - {"ytd_actual"}:
        raw[name] = _maybe_replace(
            random.Random(f"{row['report_id']}{name}"),
            raw[name],
            *raw_numbers,
            share=0.03,
        )
    return {"row_id": row["report_id"], **raw}


def _make_forecast_points(rng) -> list[dict]:
    rows = []
    for _ in range(160):
        agency, indicator = _series(rng)
        level = _series_level(agency, indicator)
        origin = rng.choice([-3, 0, 40, 60, 60, 75])
        model = rng.choice(list(MODELS))
        growth = rng.choice([0, 0.01, 0.05, -0.04])
        half_width = rng.choice([0.05, 0.1 * abs(level)])
        for step in range(1, rng.choice([2, 3, 7, 13])):
            value = level * (1 + growth * step) * rng.gauss(1, 0.02)
            rows.append(
                {
                    "agency_name": agency if origin else "Unreported",
                    "indicator_name": indicator,
                    "model_name": model,
                    "origin_month": month(origin),
                    "step": step,
                    "yyyy_mm": month(origin + step),
                    "prediction": _maybe_special_value(
                        rng,
                        _maybe_replace(
                            rng, value, 1e13, -value, 300 * value, share=0.02
                        ),
                    ),
                    "lower_bound": _maybe_special_value(rng, value - half_width),
                    "upper_bound": _maybe_special_value(rng, value + half_width),
                    "issued_at": RECEIVED_AT,
                }
            )
    return [
        {**row, "point_id": point_id} for point_id, row in enumerate(rows + rows[:60])
    ]


def _make_eval_results(rng) -> list[dict]:
    rows = []
    for _ in range(260):
        (agency, indicator), split_id = _series(rng), rng.randrange(1, 12)
        for model in rng.sample(list(MODELS), rng.randrange(1, 6)):
            errors = {
                name: _maybe_special_value(rng, rng.randrange(60 + 9 * len(model)) / 4)
                for name in ("mae", "rmse")
            }
            run = {
                "agency_name": agency,
                "kpi_name": indicator,
                "model_type": MODELS[model],
                "model_name": model,
            }
            rows.append(
                {
                    **run,
                    **errors,
                    "split_id": split_id,
                    "mape": _maybe_special_value(rng, 250 * rng.random()),
                }
            )
    rows.append({**rows[0], "model_name": "once", "model_type": "other", "mae": 3.0})
    return [
        {**row, "n_train": 30 + row["split_id"], "n_test": 6}
        for row in rows + rows[:40]
    ]


def _make_series_fits(rng) -> list[dict]:
    return [
        {
            "fit_id": fit_id,
            **dict(
                zip(
                    ("agency_name", "indicator_name"),
                    _maybe_replace(rng, _series(rng), ("Unreported", "Trips")),
                )
            ),
            "model_name": rng.choice(["trend_season", "sarima"]),
            "stage": rng.choice(["Baseline", "Tuned"]),
            **{
                f"test_{name}": _maybe_special_value(rng, float(rng.randrange(6)))
                for name in ("mae", "rmse", "mape")
            },
            "trained_at": RECEIVED_AT,
        }
        for fit_id in range(400)
    ]


def _make_search_trials(rng) -> list[dict]:
    return [
        {
            "trial_id": trial_id,
            "search_id": rng.choice([1, 1, 2, 3, 4]),
            "param_max_depth": rng.choice([6, 8, None]),
            "param_learning_rate": _maybe_special_value(rng, rng.randrange(30) / 100),
            "param_subsample": 1.0,
            "mean_test_score": _maybe_special_value(rng, -float(rng.randrange(5))),
        }
        for trial_id in range(200)
    ]


def _make_model_registry(rng) -> list[dict]:
    valid = {"feature_cols": [*HISTORY_FEATURES[:6], "month", "rain"], "intercept": 0.5}
    valid["coefficients"] = [0.4, 0.1, 0.2, 0.1, 0.1, 0.1, -0.01, 3.0]
    params = [
        {"param": "depth", "setting": "1"},
        None,
        {"param": None, "setting": "x"},
        {"param": "depth", "setting": "2"},
    ]
    entries = [
        {"model_name": "linear", **valid, "stage": "Baseline", "params": params},
        {
            "model_name": "linear",
            **valid,
            "feature_cols": ["m_act_lag1"] * 4 + [None] * 4,
            "test_mae": 20_000.0,
        },
        {
            "model_name": "linear",
            **valid,
            "coefficients": [0.9, None, 0.1],
            "params": [{"param": "depth", "setting": "1.0"}],
        },
        {
            "model_name": "legacy",
            **valid,
            "feature_cols": ["m_act_lag1", "Year", "b"],
            "coefficients": [1.0, 2.0, 3.0],
        },
        {
            "model_name": "legacy",
            **valid,
            "intercept": NAN,
            "stage": "Baseline",
            "test_mae": NAN,
        },
        {
            "model_name": "what_if",
            "feature_cols": [],
            "intercept": 2.0,
            "coefficients": [],
            "test_mae": None,
        },
        {
            "model_name": "forest",
            "feature_cols": ["year"],
            "test_mae": 14.0,
            "params": [{"param": "n", "setting": None}],
        },
        {
            "model_name": "forest",
            "feature_cols": ["year"],
            "artifact_bytes": 0,
            "stage": "Baseline",
            "test_mae": 0.0,
        },
        {"model_name": "tree_stack", "feature_cols": None, "artifact_bytes": None},
    ]
    defaults = {"stage": "Tuned", "saved_at": RECEIVED_AT, "artifact_bytes": 10}
    return [
        {"model_id": i, **defaults, "test_mae": 100 * rng.random(), **entry}
        for i, entry in enumerate(entries, 1)
    ]


def _make_scenario_requests(rng) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": RECEIVED_AT,
            "agency_name": "North",
            "indicator_name": "Trips",
            "model_id": rng.choice([None, 99, *range(1, 10)]),
            "inputs": _maybe_replace(
                rng,
                [
                    _maybe_special_value(rng, rng.random())
                    for _ in range(rng.choice([0, 2, 3, 3, 8, 8]))
                ],
                None,
            ),
        }
        for request_id in range(300)
    ]
    return rows + rows[:1] * 150


def _make_metric_documents(rng) -> list[dict]:
    def make_metrics():
        models = rng.sample(["forest", "Forest", "a.b", "linear"], rng.randrange(4))
        return {
            model: {
                "MAE": rng.choice([0, 8, 9.0, 9.5, 10, None]),
                "R²": rng.choice([0.5, 0.75, None]),
            }
            for model in models
        }

    docs = [
        json.dumps(
            {"Baseline": make_metrics(), "Tuned": make_metrics()},
            ensure_ascii=bool(i % 2),
        )
        for i in range(80)
    ]
    valid = '{"Baseline": {"m": {"MAE": 2e1}}, "Tuned": {"m": {"MAE": 1}}}'
    docs += [
        valid,
        valid[:-1],
        valid + " trailing",
        valid + valid,
        None,
        "",
        "[]",
        "null",
        '{"Baseline": null}',
    ]
    return [
        {"run_id": run_id, "written_at": RECEIVED_AT, "metrics_json": doc}
        for run_id, doc in enumerate(docs)
    ]
