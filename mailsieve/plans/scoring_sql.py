"""DuckDB reference queries for the scoring jobs."""

from mailsieve.plans.shared_sql import (
    EMBEDDED,
    FEATURE_ROWS,
    EVALUATION_METRICS,
    LINEAR_MODELS,
    all_elements_match_sql,
    confusion_counts_sql,
)


def latest_model_with_counts_sql(learner: str, condition: str) -> str:
    """Build a subquery for the learner's latest model whose 2 x 10 params all satisfy ``condition``.

    In ``condition``, ``v`` is the parameter value and ``{count}`` is the count for its class or cluster.
    """
    params_filter = " AND ".join(
        all_elements_match_sql(
            f"params[{row}]", 10, condition.format(count=f"counts[{row}]")
        )
        for row in (1, 2)
    )
    return f"""(
    SELECT saved FROM saved_models saved
    WHERE learner = '{learner}' AND {all_elements_match_sql("counts", 2, "v > 0")} AND len(params) = 2 AND {params_filter}
    ORDER BY model_id DESC LIMIT 1)"""


def _build_row_sum_ctes(learner: str, condition: str, term: str) -> str:
    """Build CTEs ending in ``sums``, which sums ``term`` over the features for each of the two parameter rows.

    ``term`` may reference the feature value ``x`` and the corresponding ``param``.
    """
    return f"""
WITH {FEATURE_ROWS},
paired AS (SELECT *, {latest_model_with_counts_sql(learner, condition)} AS model, unnest([1, 2]) AS side FROM valid_rows),
terms AS (
    SELECT row_id, model.model_id, side, model.counts[side] AS n_rows, list_sum(model.counts) AS all_rows,
           list_sum(model.params[side]) AS all_params, unnest(features) AS x, unnest(model.params[side]) AS param
    FROM paired WHERE model IS NOT NULL),
sums AS (
    SELECT row_id, model_id, sum({term}) FILTER (side = 1) AS score_0, sum({term}) FILTER (side = 2) AS score_1
    FROM terms GROUP BY ALL)"""


_LOG_PRIOR_TERM = "ln(n_rows / all_rows) / 10"
_BERNOULLI_TERM = (
    f"{_LOG_PRIOR_TERM} + ln(if(x > 0, param + 1, n_rows + 1 - param) / (n_rows + 2))"
)
_MULTINOMIAL_TERM = f"{_LOG_PRIOR_TERM} + x * ln((param + 1) / (all_params + 10))"

PREDICT_BERNOULLI_NB = f"""{_build_row_sum_ctes("bnb", "v BETWEEN 0 AND {count}", _BERNOULLI_TERM)}
SELECT *, (score_1 - score_0 > 1e-9)::INT AS prediction FROM sums
"""

PREDICT_MULTINOMIAL_NB = f"""{_build_row_sum_ctes("mnb", "isfinite(v) AND v >= 0", _MULTINOMIAL_TERM)}
SELECT *, (score_1 - score_0 > 1e-9)::INT AS prediction FROM sums
"""

ASSIGN_NEAREST_CENTRE = f"""{_build_row_sum_ctes("kmc", "isfinite(v)", "(x - param) ^ 2")}
SELECT row_id, model_id, (score_1 < score_0)::INT AS cluster_no, least(score_0, score_1) AS squared_distance FROM sums
"""

_LATEST_LINEAR_MODEL = (
    "(SELECT newest FROM linear_models newest ORDER BY model_id DESC LIMIT 1)"
)

PREDICT_LINEAR_SVM = f"""
WITH {FEATURE_ROWS}, {LINEAR_MODELS}
SELECT row_id, model.model_id, list_dot_product(features, model.weights) + model.intercept AS score,
       (score > 0)::INT AS prediction
FROM (SELECT *, {_LATEST_LINEAR_MODEL} AS model FROM valid_rows) WHERE model IS NOT NULL
"""

EVALUATE_SAVED_LINEAR_MODELS = f"""
WITH {FEATURE_ROWS}, {LINEAR_MODELS},
predictions AS (
    SELECT *, (list_dot_product(features, model.weights) + model.intercept > 0)::INT AS prediction
    FROM (SELECT *, unnest((SELECT list(saved) FROM linear_models saved)) AS model FROM labelled_rows)),
outcomes AS (SELECT model.model_id, batch_id, {confusion_counts_sql()} FROM predictions GROUP BY ALL)
SELECT *, {EVALUATION_METRICS} FROM outcomes
"""

STREAM_SCORE_EMAILS = f"""
WITH {EMBEDDED}, {LINEAR_MODELS},
scores AS (
    SELECT email_id, model.model_id,
           sum(least(greatest(2 * value + 0.5, 0), 1) * model.weights[dim + 1]) + any_value(model.intercept) AS score
    FROM (SELECT *, {_LATEST_LINEAR_MODEL} AS model FROM embedded) WHERE model IS NOT NULL GROUP BY ALL)
SELECT *, (score > 1e-9)::INT AS prediction FROM scores
"""
