"""DuckDB reference queries for the feature jobs that do not train embeddings."""

from mailsieve.plans.shared_sql import EMBEDDED, all_elements_match_sql

_EMBEDDING_COLUMNS = ", ".join(
    f"max(value) FILTER (place = {dim}) AS e{dim}" for dim in range(5)
)
_FEATURE_COLUMNS = ", ".join(
    f"max(least(greatest(scaled, 0), 1)) FILTER (dim = {dim}) AS x{dim}"
    for dim in range(10)
)
_MINMAX_SCALE_EXPR = "if(high = low, 0.5, (value - low) / (high - low)) AS scaled"

EMBED_EMAILS = f"""
WITH {EMBEDDED}
SELECT email_id, field_name, n_bigrams, n_known, {_EMBEDDING_COLUMNS} FROM embedded GROUP BY ALL
"""

MINMAX_SCALE_EMBEDDINGS = f"""
WITH cells AS (
    SELECT vec_id, unnest(range(64))::INT AS dim, unnest(embedding)::DOUBLE AS value
    FROM embeddings WHERE {all_elements_match_sql("embedding", 64, "isfinite(v)")}),
ranges AS (SELECT dim, min(value) AS low, max(value) AS high FROM cells GROUP BY ALL)
SELECT vec_id, dim, {_MINMAX_SCALE_EXPR} FROM cells JOIN ranges USING (dim)
"""

FEATURISE_WITH_SAVED_VECTORS = f"""
WITH {EMBEDDED},
ranges AS (SELECT batch_id, dim, min(value) AS low, max(value) AS high FROM embedded GROUP BY ALL)
SELECT email_id, batch_id, label, {_FEATURE_COLUMNS}
FROM (SELECT *, {_MINMAX_SCALE_EXPR} FROM embedded JOIN ranges USING (batch_id, dim)) GROUP BY ALL
"""

FEATURISE_WITH_FROZEN_SCALER = f"""
WITH {EMBEDDED},
ranges AS (
    SELECT dim, min(value) AS low, max(value) AS high
    FROM embedded WHERE batch_id = (SELECT min(batch_id) FROM emails) GROUP BY ALL)
SELECT email_id, batch_id, (count(*) FILTER (scaled < -1e-9 OR scaled > 1 + 1e-9))::INT AS n_clipped, {_FEATURE_COLUMNS}
FROM (SELECT *, {_MINMAX_SCALE_EXPR} FROM embedded JOIN ranges USING (dim)) GROUP BY ALL
"""
