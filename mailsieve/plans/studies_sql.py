"""DuckDB reference SQL for the batch size sweep."""

from mailsieve.plans.shared_sql import FEATURE_ROWS, EVALUATION_METRICS, NAIVE_BAYES

BATCH_SIZE_SWEEP = f"""
WITH {FEATURE_ROWS},
placed AS (SELECT *, dense_rank() OVER (ORDER BY row_id) - 1 AS place FROM cells),
by_size AS (SELECT *, unnest([1000, 5000, 10000, 15000])::BIGINT AS run FROM placed),
evidence AS (
    SELECT * REPLACE (place // run AS batch_id, if(model = 'bnb', (x > 0)::DOUBLE, x) AS x)
    FROM (SELECT *, unnest(['bnb', 'mnb']) AS model FROM by_size)),
{NAIVE_BAYES}
SELECT model, run AS batch_size, count(*) AS n_batches, avg(accuracy) AS accuracy, avg(precision) AS precision,
       avg(recall) AS recall, avg(coalesce(f1, 0)) AS f1
FROM (SELECT model, run, {EVALUATION_METRICS} FROM outcomes WHERE tp + fp + fn + tn > 0) GROUP BY ALL
"""
