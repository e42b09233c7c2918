"""DuckDB reference queries for the preprocessing jobs."""

from mailsieve.plans.shared_sql import TERMS, TOKENISED, is_train_sql

_LABEL_TEXT = "trim(coalesce(ham_spam, 'nan'), ' ') AS label_text"
_SUBJECT_MESSAGE_JOIN_CONDITION = (
    "s.email_id = m.email_id AND s.field_name = 'subject' AND m.field_name = 'message'"
)

NORMALISE_EMAILS = """
SELECT email_id, batch_id, length(coalesce(message, 'nan')) AS length,
       trim(coalesce(subject, 'nan'), ' ') AS subject_of_message,
       trim(coalesce(message, 'nan'), ' ') AS content_of_message,
       trim(coalesce(ham_spam, 'nan'), ' ') AS ham_spam
FROM emails
"""

SPLIT_TRAIN_TEST = (
    f"SELECT email_id, batch_id, {is_train_sql('email_id')} AS is_train FROM emails"
)

INDEX_LABELS_PER_BATCH = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, label_text) AS in_batch,
           count(*) OVER (PARTITION BY label_text) AS in_all
    FROM (SELECT email_id, batch_id, {_LABEL_TEXT} FROM emails))
SELECT email_id, batch_id, label_text,
       (dense_rank() OVER (PARTITION BY batch_id ORDER BY in_batch DESC, label_text) - 1)::INT AS label,
       (dense_rank() OVER (ORDER BY in_all DESC, label_text) - 1)::INT AS overall_label
FROM counted
"""

DISCOVER_CLASSES = f"""
WITH used AS (
    SELECT batch_id, {_LABEL_TEXT}, {is_train_sql("email_id")} AS is_train FROM emails WHERE ham_spam IS NOT NULL),
classes AS (
    SELECT label_text, (row_number() OVER (ORDER BY label_text) - 1)::INT AS class_no
    FROM used WHERE is_train AND batch_id = (SELECT min(batch_id) FROM used WHERE is_train) GROUP BY label_text)
SELECT label_text, class_no, count(*) AS n_emails, min(batch_id) AS first_batch_id
FROM used LEFT JOIN classes USING (label_text) GROUP BY ALL
"""

TOKENISE_EMAILS = f"""
WITH {TOKENISED}
SELECT s.email_id, s.tokens AS subject_tokens, m.tokens AS message_tokens
FROM tokenised s JOIN tokenised m ON {_SUBJECT_MESSAGE_JOIN_CONDITION}
"""

REMOVE_STOP_WORDS = f"""
WITH {TERMS}
SELECT s.email_id, s.kept AS subject_tokens, m.kept AS message_tokens,
       (len(s.tokens) - len(s.kept) + len(m.tokens) - len(m.kept))::INT AS n_removed
FROM texts s JOIN texts m ON {_SUBJECT_MESSAGE_JOIN_CONDITION}
"""

EMAIL_BIGRAMS = f"""
WITH {TERMS}
SELECT s.email_id, s.bigrams AS subject_bigrams, m.bigrams AS message_bigrams
FROM texts s JOIN texts m ON {_SUBJECT_MESSAGE_JOIN_CONDITION}
"""

PREVIEW_BATCHES = f"""
WITH {TERMS}
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY email_id))::INT AS place, email_id,
       count(*) OVER (PARTITION BY batch_id) AS batch_rows, {_LABEL_TEXT}, bigrams AS message_bigrams
FROM texts JOIN emails USING (email_id, batch_id) WHERE field_name = 'message' QUALIFY place <= 20
"""
