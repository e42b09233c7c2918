"""DuckDB reference queries for the metric log jobs."""

from mailsieve.plans.shared_sql import (
    NUMBER_PATTERN,
    WHITE_SPACE,
    all_elements_match_sql,
)

_IS_VALID_METRIC = f"lower(v) = 'nan' OR (regexp_full_match(v, '{NUMBER_PATTERN}') AND isfinite(try_cast(v AS DOUBLE)))"
_BATCH_SIZE_FOLDER_PATTERN = r"^([0-9]+)k/(?:bnb|mnb|sgd|kmc)\.csv$"
_FILENAME_SETTINGS_PATTERN = rf"^(?:[^/]+/)?(bnb|mnb|sgd|kmc)(?:_([0-9]+)k)?(?:_all?pha({NUMBER_PATTERN}))?\.csv$"

_METRIC_LOG_CTES = f"""
WITH received AS (
    SELECT DISTINCT experiment_id, file_path, line_no, string_split(trim(log_line, {WHITE_SPACE}), ',') AS cells,
           regexp_extract(lower(file_path), '{_BATCH_SIZE_FOLDER_PATTERN}', 1) AS folder_size,
           regexp_extract(lower(file_path), '{_FILENAME_SETTINGS_PATTERN}', ['model', 'size', 'alpha']) AS settings
    FROM metric_logs),
counted AS (
    SELECT *, list_transform(cells, lambda v: if(lower(v) = 'nan', NULL, try_cast(v AS DOUBLE))) AS numbers
    FROM received WHERE settings.model <> '' AND {all_elements_match_sql("cells", 5, _IS_VALID_METRIC)}),
lines AS (
    SELECT experiment_id, file_path,
           row_number() OVER (PARTITION BY experiment_id, file_path ORDER BY line_no) AS batch_no, line_no,
           settings.model, 1000 * try_cast(folder_size || settings.size AS BIGINT) AS batch_size,
           try_cast(settings.alpha AS DOUBLE) AS alpha, numbers[1] AS r2, numbers[2] AS accuracy,
           numbers[3] AS precision, numbers[4] AS recall, numbers[5] AS f1
    FROM counted),
series AS (
    SELECT *, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
           unnest([accuracy, precision, recall, f1]) AS metric_value
    FROM lines),
compared AS (
    SELECT * FROM series WHERE model <> 'kmc' AND alpha IS NULL AND batch_size IN (1000, 5000, 10000, 15000))"""

_MODEL_PIVOT_COLUMNS = ", ".join(
    f"avg(coalesce(metric_value, 0)) FILTER (model = '{m}') AS {m}"
    for m in ("bnb", "mnb", "sgd")
)
_BATCH_SIZE_PIVOT_COLUMNS = ", ".join(
    f"avg(metric_value) FILTER (batch_size = {k}000) AS size_{k}k"
    for k in (1, 5, 10, 15)
)

IMPORT_METRIC_LOGS = f"{_METRIC_LOG_CTES} SELECT * FROM lines"

METRIC_SERIES_BY_BATCH = f"{_METRIC_LOG_CTES} SELECT experiment_id, file_path, metric, batch_no, model, metric_value FROM series"

COMPARE_CLASSIFIERS = f"{_METRIC_LOG_CTES} SELECT experiment_id, batch_size, metric, {_MODEL_PIVOT_COLUMNS} FROM compared GROUP BY ALL"

COMPARE_BATCH_SIZES = f"{_METRIC_LOG_CTES} SELECT experiment_id, model, metric, {_BATCH_SIZE_PIVOT_COLUMNS} FROM compared GROUP BY ALL"

CLASSIFIER_RUN_REPORT = f"""{_METRIC_LOG_CTES}
SELECT experiment_id, file_path, metric, model, batch_size, alpha, count(*) AS n_batches,
       count(*) - count(metric_value) AS n_undefined, avg(metric_value) AS mean_defined,
       avg(coalesce(metric_value, 0)) AS mean_all
FROM series GROUP BY ALL
"""

COMPARE_ALPHAS = f"""{_METRIC_LOG_CTES}
SELECT experiment_id, model, if(model = 'sgd', 0.0001, 1)::DOUBLE AS default_alpha,
       avg(accuracy) FILTER (alpha IS NULL) AS accuracy_default, avg(accuracy) FILTER (alpha = 0.5) AS accuracy_half
FROM lines WHERE model <> 'kmc' AND batch_size = 10000 AND coalesce(alpha, 0.5) = 0.5 GROUP BY ALL
"""

BEST_RUN_PER_EXPERIMENT = f"""{_METRIC_LOG_CTES},
runs AS (
    SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_runs, file_path, model, batch_size, alpha,
           avg(coalesce(f1, 0)) AS mean_f1, avg(coalesce(accuracy, 0)) AS mean_accuracy
    FROM lines GROUP BY experiment_id, file_path, model, batch_size, alpha
    QUALIFY max(mean_f1) OVER (PARTITION BY experiment_id) - mean_f1 <= 1e-9)
SELECT * FROM runs QUALIFY file_path = min(file_path) OVER (PARTITION BY experiment_id)
"""

STREAM_UPSERT_RUN_STATUS = f"""{_METRIC_LOG_CTES}
SELECT experiment_id, file_path, model, count(*) AS n_batches, max(line_no) AS last_line_no,
       last(accuracy ORDER BY line_no) AS last_accuracy, last(f1 ORDER BY line_no) AS last_f1,
       avg(accuracy) AS mean_accuracy
FROM lines GROUP BY ALL
"""
