"""Column names and explicit schemas for the library's tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ["agency_name", "indicator_name"]
SERIES_MONTH_KEY = [*SERIES_KEY, "yyyy_mm"]
FORECAST_KEY = [*SERIES_KEY, "model_name", "origin_month"]

ACTUAL_COLS = ["monthly_actual", "ytd_actual"]
TARGET_COLS = ["monthly_target", "ytd_target"]
MEASURE_COLS = ["monthly_actual", "monthly_target", "ytd_actual", "ytd_target"]
INTERVAL_COLS = ["lower_bound", "upper_bound"]
ERROR_METRIC_COLS = ["mae", "rmse", "mape"]

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The 17 source columns reported by agencies.
_SOURCE_TYPES = {
    "indicator_seq": _LONG,
    "parent_seq": _LONG,
    "agency_name": _TEXT,
    "indicator_name": _TEXT,
    "description": _TEXT,
    "category": _TEXT,
    "frequency": _TEXT,
    "desired_change": _TEXT,
    "indicator_unit": _TEXT,
    "decimal_places": _INT,
    "period_year": _INT,
    "period_month": _INT,
    "ytd_target": _DOUBLE,
    "ytd_actual": _DOUBLE,
    "monthly_target": _DOUBLE,
    "monthly_actual": _DOUBLE,
    "yyyy_mm": _DATE,
}
SOURCE_SCHEMA = _struct(**_SOURCE_TYPES)

KPI_REPORTS_SCHEMA = _struct(report_id=_LONG, **_SOURCE_TYPES, received_at=_TIME)
KPI_RAW_SCHEMA = _struct(row_id=_LONG, **dict.fromkeys(_SOURCE_TYPES, _TEXT))
KPI_FILES_SCHEMA = _struct(
    file_id=_LONG, file_name=_TEXT, received_at=_TIME, csv_bytes=BinaryType()
)
FORECAST_POINTS_SCHEMA = _struct(
    point_id=_LONG,
    agency_name=_TEXT,
    indicator_name=_TEXT,
    model_name=_TEXT,
    origin_month=_DATE,
    step=_INT,
    yyyy_mm=_DATE,
    prediction=_DOUBLE,
    lower_bound=_DOUBLE,
    upper_bound=_DOUBLE,
    issued_at=_TIME,
)
EVAL_RESULTS_SCHEMA = _struct(
    agency_name=_TEXT,
    kpi_name=_TEXT,
    model_type=_TEXT,
    model_name=_TEXT,
    split_id=_LONG,
    mae=_DOUBLE,
    rmse=_DOUBLE,
    mape=_DOUBLE,
    n_train=_INT,
    n_test=_INT,
)
SERIES_FITS_SCHEMA = _struct(
    fit_id=_LONG,
    agency_name=_TEXT,
    indicator_name=_TEXT,
    model_name=_TEXT,
    stage=_TEXT,
    arima_order=_struct(p=_INT, d=_INT, q=_INT),
    test_mae=_DOUBLE,
    test_rmse=_DOUBLE,
    test_mape=_DOUBLE,
    trained_at=_TIME,
)
SEARCH_TRIALS_SCHEMA = _struct(
    trial_id=_LONG,
    search_id=_LONG,
    param_n_estimators=_INT,
    param_max_depth=_INT,
    param_learning_rate=_DOUBLE,
    param_subsample=_DOUBLE,
    param_colsample_bytree=_DOUBLE,
    param_reg_alpha=_DOUBLE,
    param_reg_lambda=_DOUBLE,
    mean_test_score=_DOUBLE,
    mean_train_score=_DOUBLE,
)
MODEL_REGISTRY_SCHEMA = _struct(
    model_id=_LONG,
    model_name=_TEXT,
    stage=_TEXT,
    saved_at=_TIME,
    artifact_bytes=_LONG,
    feature_cols=ArrayType(_TEXT),
    intercept=_DOUBLE,
    coefficients=ArrayType(_DOUBLE),
    params=ArrayType(_struct(param=_TEXT, setting=_TEXT)),
    cv_mae=_DOUBLE,
    cv_std=_DOUBLE,
    test_mae=_DOUBLE,
    test_rmse=_DOUBLE,
    test_mape=_DOUBLE,
)
SCENARIO_REQUESTS_SCHEMA = _struct(
    request_id=_LONG,
    requested_at=_TIME,
    agency_name=_TEXT,
    indicator_name=_TEXT,
    model_id=_LONG,
    inputs=ArrayType(_DOUBLE),
)
METRIC_DOCUMENTS_SCHEMA = _struct(run_id=_LONG, written_at=_TIME, metrics_json=_TEXT)

TABLE_SCHEMAS = {
    "kpi_reports": KPI_REPORTS_SCHEMA,
    "kpi_raw": KPI_RAW_SCHEMA,
    "kpi_files": KPI_FILES_SCHEMA,
    "forecast_points": FORECAST_POINTS_SCHEMA,
    "eval_results": EVAL_RESULTS_SCHEMA,
    "series_fits": SERIES_FITS_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "scenario_requests": SCENARIO_REQUESTS_SCHEMA,
    "metric_documents": METRIC_DOCUMENTS_SCHEMA,
}
