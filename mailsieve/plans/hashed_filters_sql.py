"""DuckDB reference queries for the naive Bayes classifiers on hashed bigram features."""

from mailsieve.plans.shared_sql import (
    ACCURACY,
    F1_SCORE,
    TERMS,
    confusion_counts_sql,
    log_prior_sql,
    is_train_sql,
)


def _build_scoring_ctes(runs: str, train_filter: str, scoring_filter: str) -> str:
    """Build CTEs ending in ``scored``, which has both class scores and the prediction per run and e-mail.

    ``runs`` is a SQL list of structs with ``model`` and ``alpha`` fields. Both filters may reference ``run``.
    """
    return f"""
WITH {TERMS},
runs AS (SELECT unnest({runs}) AS run),
mail_by_run AS (SELECT email_id, batch_id, split_name, label, unnest({runs}) AS run FROM mail),
features AS (SELECT email_id, field_name, bucket, count(*) AS n FROM terms GROUP BY ALL),
learned AS (SELECT email_id, label AS class_no, run FROM mail_by_run WHERE label IS NOT NULL AND {train_filter}),
class_rows AS (
    SELECT run, class_no, count(email_id) AS n_rows, sum(count(email_id)) OVER (PARTITION BY run) AS all_rows
    FROM (SELECT run, unnest([0, 1]) AS class_no FROM runs) LEFT JOIN learned USING (run, class_no)
    GROUP BY run, class_no),
counts AS (
    SELECT run, class_no, field_name, bucket, sum(if(run.model = 'bnb', 1, n)) AS total
    FROM learned JOIN features USING (email_id) GROUP BY ALL),
classes AS (
    SELECT run, class_no, n_rows, {log_prior_sql("n_rows", "all_rows")} AS prior, coalesce(sum(total), 0) AS all_terms,
           coalesce(sum(CASE WHEN run.model = 'bnb' THEN ln(1 - (total + run.alpha) / (n_rows + 2 * run.alpha)) END), 0)
               + (16000 - count(total)) * ln(1 - run.alpha / (n_rows + 2 * run.alpha)) AS all_absent
    FROM class_rows LEFT JOIN counts USING (run, class_no) GROUP BY run, class_no, n_rows, all_rows),
chances AS (
    SELECT *, (coalesce(total, 0) + run.alpha)
                  / if(run.model = 'bnb', n_rows + 2 * run.alpha, all_terms + 16000 * run.alpha) AS p
    FROM (SELECT * FROM mail_by_run WHERE {scoring_filter}) JOIN classes USING (run)
    LEFT JOIN features USING (email_id) LEFT JOIN counts USING (run, class_no, field_name, bucket)),
by_class AS (
    SELECT run, email_id, label, class_no,
           any_value(prior + if(run.model = 'bnb', all_absent, 0))
               + coalesce(sum(if(run.model = 'bnb', ln(p) - ln(1 - p), n * ln(p))) FILTER (n > 0), 0) AS score
    FROM chances GROUP BY ALL),
scored AS (
    SELECT run, email_id, label, max(score) FILTER (class_no = 0) AS score_0,
           max(score) FILTER (class_no = 1) AS score_1, (score_1 > score_0 + 1e-9)::INT AS prediction
    FROM by_class GROUP BY run, email_id, label)"""


_TRAIN = "split_name = 'train'"
_TEST = "split_name = 'test' AND label IS NOT NULL"
_VARIANTS = ", ".join(
    f"{{model: '{model}', alpha: {alpha}::DOUBLE}}"
    for model in ("bnb", "mnb")
    for alpha in (0.5, 1)
)

HASHED_BERNOULLI_TEST_PREDICTIONS = f"""{_build_scoring_ctes("[{model: 'bnb', alpha: 1}]", _TRAIN, _TEST)}
SELECT * EXCLUDE (run) FROM scored WHERE isfinite(score_0) AND isfinite(score_1)
"""

CLASSIFY_UNLABELLED_EMAILS = f"""{_build_scoring_ctes("[{model: 'mnb', alpha: 1}]", "true", "label IS NULL")}
SELECT email_id, score_0 AS score_ham, score_1 AS score_spam, if(prediction = 1, 'spam', 'ham') AS verdict
FROM scored WHERE isfinite(score_0) AND isfinite(score_1)
"""

NB_ALPHA_SWEEP = f"""{_build_scoring_ctes(f"[{_VARIANTS}]", _TRAIN, _TEST)}
SELECT *, {ACCURACY}
FROM (SELECT run.model, run.alpha, {confusion_counts_sql()} FROM runs LEFT JOIN scored USING (run) GROUP BY ALL)
"""

_RUNS_PER_BATCH = (
    "(SELECT list(DISTINCT {model: 'mnb', alpha: 1, last_batch: batch_id}) FROM mail)"
)
_CUMULATIVE_TRAIN_FILTER = f"batch_id <= run.last_batch AND {is_train_sql('email_id')}"
_HOLDOUT_FILTER = f"batch_id = run.last_batch AND NOT {is_train_sql('email_id')}"

HASHED_NB_LEARNING_CURVE = f"""{_build_scoring_ctes(_RUNS_PER_BATCH, _CUMULATIVE_TRAIN_FILTER, _HOLDOUT_FILTER)}
SELECT *, {ACCURACY}, {F1_SCORE}
FROM (SELECT batch_id, count(*) - count(prediction) AS n_train, count(prediction) AS n_test, {confusion_counts_sql()}
      FROM mail LEFT JOIN scored USING (email_id, label) WHERE label IS NOT NULL GROUP BY ALL)
"""

STREAM_MERGE_HASHED_COUNTS = f"""
WITH {TERMS}
SELECT label, field_name, bucket, count(*) AS occurrences, count(DISTINCT email_id) AS n_emails, class_emails
FROM terms JOIN (SELECT label, count(*) AS class_emails FROM mail GROUP BY ALL) USING (label) GROUP BY ALL
"""
