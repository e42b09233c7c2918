"""DuckDB reference SQL for resumed naive Bayes training."""

from mailsieve.plans.scoring_sql import latest_model_with_counts_sql
from mailsieve.plans.shared_sql import FEATURE_ROWS

_IS_VALID_FEATURE_SUM = "isfinite(v) AND v >= 0"

STREAM_RESUME_NAIVE_BAYES = f"""
WITH {FEATURE_ROWS},
bases AS (
    SELECT 'bnb' AS learner, {latest_model_with_counts_sql("bnb", _IS_VALID_FEATURE_SUM)} AS model
    UNION ALL SELECT 'mnb', {latest_model_with_counts_sql("mnb", _IS_VALID_FEATURE_SUM)}),
parameters AS (SELECT *, unnest(range(10))::INT AS dim FROM (SELECT *, unnest([0, 1]) AS label FROM bases))
SELECT learner, label AS class_no, dim, model.model_id AS base_model_id,
       coalesce(any_value(model.counts[label + 1]), 0) + count(x) AS n_rows,
       coalesce(any_value(model.params[label + 1][dim + 1]), 0)
           + coalesce(sum(if(learner = 'bnb', (x > 0)::DOUBLE, x)), 0) AS total
FROM parameters LEFT JOIN (SELECT * FROM cells WHERE is_train) USING (label, dim) GROUP BY ALL
"""
