"""Parse metric log lines. A run is one file of one experiment; its path encodes its settings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    when,
)

from mailsieve.functions import numbers, text
from mailsieve.functions.binding import optimizer_barrier
from mailsieve.operators.lookup import lookup
from mailsieve.operators.metrics import METRICS
from mailsieve.operators.ordering import number_rows
from mailsieve.runtime import checkpoint_to_shared_folder

RUN_KEYS = ("experiment_id", "file_path")
SETTING_COLUMNS = ("model", "batch_size", "alpha")

# Placeholder for an undefined metric in a log.
UNDEFINED = "nan"

# The only log with a header row, and the name of its accuracy column.
CLUSTERING_LOG = "clusters/kmeans.csv"
CLUSTERING_ACCURACY = "acc"

# Log paths have two formats: 10k/mNB.csv and tuning/bNB_10k_alpha0.5.csv. The misspelling "allpha" also occurs.
_MODEL = "(bnb|mnb|sgd|kmc)"
_SIZE_AS_FOLDER = rf"([0-9]++)k/{_MODEL}"
_SETTINGS_IN_NAME = (
    rf"(?:[^/]++/)?{_MODEL}(?:_([0-9]++)k)?(?:_all?pha({numbers.DECIMAL}))?"
)
_PATH = rf"(?is)\A(?:(?:{_SIZE_AS_FOLDER}|{_SETTINGS_IN_NAME})\.csv|.*)\z"

_VALUE = f"(?:{numbers.DECIMAL}|(?i:{UNDEFINED}))"
_LINE = rf"\A\s*+{','.join([_VALUE] * len(METRICS))}\s*+\z"


def parse(logs: DataFrame) -> DataFrame:
    """Add the run's settings, the line's metrics, and a rejection ``reason`` if the line is invalid."""
    # Rewrite every path as "model,batch size in thousands,alpha", leaving missing parts empty.
    settings = split(lower(regexp_replace("file_path", _PATH, "$2$3,$1$4,$5")), ",")
    cells = split(regexp_substr("log_line", lit(r"\S++")), ",")
    values = when(col("log_line").rlike(_LINE), cells.try_cast("array<double>"))
    return logs.select(
        "*", optimizer_barrier(settings=settings, values=values)
    ).selectExpr(
        *logs.columns,
        "nullif(settings[0], '') AS model",
        "try_multiply(try_cast(nullif(settings[1], '') AS bigint), 1000) AS batch_size",
        "try_cast(nullif(settings[2], '') AS double) AS alpha",
        *(
            f"nanvl(values[{index}], NULL) AS {metric}"
            for index, metric in enumerate(METRICS)
        ),
        """CASE WHEN model IS NULL THEN 'unknown path'
                WHEN values IS NULL OR arrays_overlap(values, array(double('inf'), double('-inf')))
                THEN 'malformed line'
           END AS reason""",
    )


def deduplicate_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines. Only rejected lines keep their raw text through the shuffle."""
    rejected_text = when(col("reason").isNotNull(), col("log_line"))
    return parsed.withColumn("log_line", rejected_text).drop("received_at").distinct()


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines. Undefined metrics are null."""
    return parsed.filter(col("reason").isNull()).select(
        *RUN_KEYS, "line_no", *SETTING_COLUMNS, *METRICS
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and the rejection ``reason``."""
    return parsed.filter(col("reason").isNotNull()).select(
        *RUN_KEYS, "line_no", "log_line", "reason"
    )


def number_batches(lines: DataFrame) -> DataFrame:
    """Add ``batch_no``, the one-based row number within each run, ordered by ``line_no``."""
    return number_rows(lines, RUN_KEYS, "line_no", "batch_no", start=1)


def parse_clustering_lines(logs: DataFrame) -> DataFrame:
    """Deduplicate the non-blank clustering log lines and split them into trimmed ``cells``.

    ``batch_no`` is 0 for an experiment's header; subsequent lines are numbered from 1.
    """
    lines = (
        logs.filter((col("file_path") == CLUSTERING_LOG) & ~text.is_blank("log_line"))
        .select("experiment_id", "line_no", "log_line")
        .distinct()
    )
    cells = transform(split("log_line", ","), lambda cell: text.strip_whitespace(cell))
    return number_rows(lines, ["experiment_id"], "line_no", "batch_no").withColumn(
        "cells", cells
    )


def parse_clustering_headers(lines: DataFrame) -> DataFrame:
    """Return each clustering log's header with the zero-based ``accuracy_column`` index (null if absent)."""
    accuracy_index = (
        nullif(array_position("cells", CLUSTERING_ACCURACY), lit(0)).cast("int") - 1
    )
    return lines.filter(col("batch_no") == 0).select(
        "experiment_id", "log_line", accuracy_index.alias("accuracy_column")
    )


def parse_clustering_accuracy(lines: DataFrame) -> DataFrame:
    """Return the ``accuracy`` of every logged batch; null if it is missing or not a finite number."""
    headers = checkpoint_to_shared_folder(
        parse_clustering_headers(lines).drop("log_line")
    )
    accuracy = numbers.parse_finite_number(get("cells", col("accuracy_column")))
    batches = lookup(lines.filter(col("batch_no") > 0), headers, ["experiment_id"])
    return batches.select("experiment_id", "batch_no", accuracy.alias("accuracy"))
