"""DuckDB reference query for arrivals per second. DuckDB's JSON parser is too strict for the other receiving jobs."""

STREAM_ARRIVALS_PER_SECOND = """
SELECT floor(epoch_us(received_at) / 1e6)::BIGINT AS epoch_second, sum(deliveries)::BIGINT AS n_deliveries,
       count(*) AS n_envelopes, sum(coalesce(length(payload), 0))::BIGINT AS n_chars,
       min(batch_id) AS lowest_batch_id, max(batch_id) AS highest_batch_id
FROM (SELECT *, count(*) AS deliveries FROM envelopes GROUP BY ALL) GROUP BY ALL
"""
