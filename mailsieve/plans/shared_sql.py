"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
WHITE_SPACE_PATTERN = r"[ \t\n\x0B\f\r]"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def hash_sql(text: str) -> str:
    """Build an expression that converts the first eight hex digits of the MD5 hash to an integer."""
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


def is_train_sql(row_id: str) -> str:
    """Build a predicate that checks whether ``row_id`` hashes into the training split."""
    return hash_sql(f"'42:' || {row_id}") + " % 100 < 80"


def all_elements_match_sql(values: str, size: int, condition: str) -> str:
    """Build a predicate that checks that a list has ``size`` elements and each one, ``v``, satisfies ``condition``."""
    return f"(len({values}) = {size} AND len(list_filter({values}, lambda v: {condition})) = {size})"


def confusion_counts_sql(condition: str = "true") -> str:
    """Build aggregates for the four confusion matrix counts over rows that satisfy ``condition``."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return ", ".join(
        f"count(*) FILTER ({condition} AND label = {label} AND prediction = {prediction}) AS {name}"
        for name, (label, prediction) in outcomes.items()
    )


def log_prior_sql(class_count: str, total_count: str) -> str:
    """Build an expression for a class's log prior from training row counts."""
    return f"CASE WHEN {class_count} > 0 THEN ln({class_count} / ({total_count})) ELSE '-inf'::DOUBLE END"


ACCURACY = "(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy"
F1_SCORE = "CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1"

EVALUATION_METRICS = f"""
    CASE WHEN tp + fp + fn + tn < 2 THEN NULL
         WHEN (tp + fn) * (fp + tn) = 0 THEN (fp + fn = 0)::DOUBLE
         ELSE 1 - (fp + fn) * (tp + fp + fn + tn) / ((tp + fn) * (fp + tn)) END AS r2,
    {ACCURACY},
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    {F1_SCORE}"""

# Defines ``mail``: the e-mails with a numeric class label.
MAIL = """
mail AS (SELECT *, CASE trim(ham_spam, ' ') WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS label FROM emails)"""

# Defines ``tokenised``: one row per e-mail and field, with its ``tokens``.
TOKENISED = f"""{MAIL},
fields AS (
    SELECT email_id, batch_id, split_name, label, unnest(['subject', 'message']) AS field_name,
           trim(coalesce(unnest([subject, message]), 'nan'), ' ') AS text
    FROM mail),
tokenised AS (
    SELECT * EXCLUDE (text),
           CASE WHEN text = '' THEN ['']
                WHEN rtrim(text, {WHITE_SPACE}) = '' THEN []
                ELSE string_split(
                    regexp_replace(lower(rtrim(text, {WHITE_SPACE})), '{WHITE_SPACE_PATTERN}', ' ', 'g'), ' ')
           END AS tokens
    FROM fields)"""

# Defines ``texts`` (each field's non-stop-word tokens in ``kept``, plus ``bigrams``) and ``terms`` (one row per bigram).
TERMS = f"""{TOKENISED},
without_stop_words AS (
    SELECT * EXCLUDE (words), list_filter(tokens, lambda token: NOT list_contains(words, token)) AS kept
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS words FROM tokenised)),
texts AS (
    SELECT *, list_transform(range(1, len(kept)), lambda i: kept[i] || ' ' || kept[i + 1]) AS bigrams
    FROM without_stop_words),
terms AS (
    SELECT *, ({hash_sql("bigram")} % 8000)::INT AS bucket
    FROM (SELECT email_id, batch_id, split_name, label, field_name, unnest(bigrams) AS bigram FROM texts))"""

# Defines ``embedded``: one row per e-mail and ``dim`` (0 to 9), with the mean saved embedding's ``value``.
EMBEDDED = f"""{TERMS},
known AS (
    SELECT email_id, field_name, unnest(range(5)) AS place, unnest(embedding) AS value
    FROM terms JOIN bigram_vectors USING (field_name, bigram)
    WHERE {all_elements_match_sql("embedding", 5, "isfinite(v)")}),
embedded AS (
    SELECT email_id, batch_id, label, field_name, place, place + 5 * (field_name = 'message')::INT AS dim, n_bigrams,
           count(value)::INT AS n_known, coalesce(sum(value) / any_value(n_bigrams), 0) AS value
    FROM (SELECT email_id, batch_id, label, field_name, len(bigrams)::INT AS n_bigrams, unnest(range(5)) AS place
          FROM texts)
    LEFT JOIN known USING (email_id, field_name, place)
    GROUP BY ALL)"""

# Defines ``valid_rows``, ``labelled_rows`` and ``cells`` (one row per labelled row and ``dim``).
FEATURE_ROWS = f"""
valid_rows AS (
    SELECT DISTINCT *, {is_train_sql("row_id")} AS is_train
    FROM feature_rows WHERE {all_elements_match_sql("features", 10, "v BETWEEN 0 AND 1")}),
labelled_rows AS (SELECT * REPLACE (label::INT AS label) FROM valid_rows WHERE label IN (0, 1)),
cells AS (SELECT * EXCLUDE (features), unnest(range(10))::INT AS dim, unnest(features) AS x FROM labelled_rows)"""

# Defines ``linear_models``: the saved linear models, excluding incomplete ones.
LINEAR_MODELS = f"""
linear_models AS (
    SELECT model_id, params[1] AS weights, intercept FROM saved_models
    WHERE learner = 'sgd' AND len(params) = 1 AND {all_elements_match_sql("params[1]", 10, "isfinite(v)")} AND isfinite(intercept))"""

# Requires ``evidence`` (run, model, batch_id, row_id, label, is_train, dim, x). Defines ``versions``
# (the naive Bayes model after each batch) and ``outcomes`` (confusion counts per batch).
NAIVE_BAYES = f"""
by_class AS (SELECT *, unnest([0, 1]) AS class_no FROM evidence),
totals AS (
    SELECT run, model, batch_id, class_no, dim,
           (sum(count(*) FILTER (is_train AND label = class_no)) OVER so_far)::BIGINT AS n_rows,
           sum(coalesce(sum(x) FILTER (is_train AND label = class_no), 0)) OVER so_far AS total
    FROM by_class GROUP BY run, model, batch_id, class_no, dim
    WINDOW so_far AS (PARTITION BY run, model, class_no, dim ORDER BY batch_id)),
versions AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY run, model, batch_id, dim) AS all_rows,
           sum(total) OVER (PARTITION BY run, model, batch_id, class_no) AS all_totals,
           (total + 1) / if(model = 'bnb', n_rows + 2, all_totals + 10) AS probability
    FROM totals),
scores AS (
    SELECT run, model, batch_id, row_id, label, is_train, class_no,
           any_value({log_prior_sql("n_rows", "all_rows")})
               + sum(x * ln(probability) + if(model = 'bnb', (1 - x) * ln(1 - probability), 0)) AS score
    FROM by_class JOIN versions USING (run, model, batch_id, class_no, dim) GROUP BY ALL),
predictions AS (
    SELECT run, model, batch_id, row_id, label, is_train,
           (max(score) FILTER (class_no = 1) > max(score) FILTER (class_no = 0) + 1e-9)::INT AS prediction
    FROM scores GROUP BY ALL),
outcomes AS (
    SELECT run, model, batch_id, count(*) FILTER (is_train) AS n_train, {confusion_counts_sql("NOT is_train")}
    FROM predictions GROUP BY ALL)"""
