"""DuckDB reference queries for the dataset jobs."""

SPLIT_TEXT_LINES = r"""
WITH files AS (
    SELECT file_id, regexp_replace(content, '\r\n|\r', chr(10), 'g') AS unified,
           string_split(regexp_replace(unified, '\n\z', ''), chr(10)) AS lines
    FROM dataset_files WHERE dataset = 'text' AND content <> '')
SELECT file_id, unnest(range(len(lines))) AS line_no, unnest(lines) AS line_text FROM files
"""

BATCH_EMAILS_IN_FILE_ORDER = """
WITH placed AS (
    SELECT email_id, split_name, row_number() OVER (PARTITION BY split_name ORDER BY email_id) - 1 AS place
    FROM emails WHERE split_name IN ('train', 'test'))
SELECT email_id, split_name,
       row_number() OVER (ORDER BY split_name = 'test', email_id) - 1 AS ordinal,
       dense_rank() OVER (ORDER BY split_name = 'test', place // 100) - 1 AS batch_no,
       (place % 100)::INT AS row_in_batch,
       count(*) OVER (PARTITION BY split_name, place // 100) >= 99 AS published
FROM placed
"""
