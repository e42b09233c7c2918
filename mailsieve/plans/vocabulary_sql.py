"""DuckDB reference SQL for the exact vocabulary jobs."""

from mailsieve.plans.shared_sql import TERMS

BIGRAM_VOCABULARY = f"""
WITH {TERMS}
SELECT field_name, bigram, count(*) AS occurrences, count(DISTINCT email_id) AS n_emails,
       min(batch_id) AS first_batch_id
FROM terms GROUP BY ALL
"""

HASHED_BIGRAM_COUNTS = f"""
WITH {TERMS}
SELECT email_id, bucket, count(*) AS occurrences FROM terms WHERE field_name = 'message' GROUP BY ALL
"""

HASH_BUCKET_LOAD = f"""
WITH {TERMS},
counts AS (SELECT bucket, bigram, count(*) AS n FROM terms WHERE field_name = 'message' GROUP BY ALL)
SELECT bucket, count(*) AS n_bigrams, sum(n)::BIGINT AS occurrences,
       first(bigram ORDER BY n DESC, bigram) AS top_bigram, max(n) AS top_occurrences
FROM counts GROUP BY bucket
"""

VOCABULARY_COVERAGE_BY_BATCH = f"""
WITH {TERMS},
known AS (
    SELECT email_id, field_name, count(*) AS hits
    FROM terms SEMI JOIN bigram_vectors USING (field_name, bigram) GROUP BY ALL)
SELECT batch_id, field_name, count(*) AS n_emails, sum(len(bigrams))::BIGINT AS n_bigrams,
       coalesce(sum(hits), 0)::BIGINT AS n_known, n_known / nullif(n_bigrams, 0) AS coverage,
       count(*) FILTER (hits IS NULL) AS n_uncovered
FROM texts LEFT JOIN known USING (email_id, field_name) GROUP BY batch_id, field_name
"""
