"""DuckDB reference queries for the naive Bayes jobs."""

from mailsieve.plans.shared_sql import FEATURE_ROWS, EVALUATION_METRICS, NAIVE_BAYES

_BERNOULLI = f"""
WITH {FEATURE_ROWS},
evidence AS (
    SELECT * REPLACE ((x > run)::DOUBLE AS x), 'bnb' AS model
    FROM (SELECT *, unnest([0, 0.5])::DOUBLE AS run FROM cells)),
{NAIVE_BAYES}"""

_MULTINOMIAL = f"""
WITH {FEATURE_ROWS},
evidence AS (SELECT *, 0 AS run, 'mnb' AS model FROM cells),
{NAIVE_BAYES}"""

BERNOULLI_NB_STATE_BY_BATCH = f"""{_BERNOULLI}
SELECT batch_id, class_no, dim, n_rows, total::BIGINT AS n_present, probability FROM versions WHERE run = 0
"""

MULTINOMIAL_NB_STATE_BY_BATCH = f"""{_MULTINOMIAL}
SELECT batch_id, class_no, dim, n_rows, total, probability FROM versions
"""

BERNOULLI_NB_LEARNING_CURVE = f"""{_BERNOULLI}
SELECT run AS threshold, batch_id, tp, fp, fn, tn, {EVALUATION_METRICS} FROM outcomes
"""

MULTINOMIAL_NB_LEARNING_CURVE = f"""{_MULTINOMIAL}
SELECT batch_id, n_train, tp, fp, fn, tn, {EVALUATION_METRICS} FROM outcomes
"""
