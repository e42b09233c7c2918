"""Assign numeric indices to arbitrary labels in ``label_text``.

Rows are first aggregated to one count per label, and only those counts are ranked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from mailsieve.operators.lookup import lookup
from mailsieve.operators.ordering import rank_rows
from mailsieve.runtime import checkpoint_to_shared_folder


def index_by_frequency(df: DataFrame) -> DataFrame:
    """Add zero-based label indices by descending frequency: ``label`` per batch, ``overall_label`` globally."""
    frequency_order = [desc("n_rows"), "label_text"]
    batch_counts = checkpoint_to_shared_folder(
        df.groupBy("batch_id", "label_text").agg(count("*").alias("n_rows"))
    )
    overall_counts = batch_counts.groupBy("label_text").agg(
        F.sum("n_rows").alias("n_rows")
    )
    label_index = (
        rank_rows(batch_counts, ["batch_id"], frequency_order, "label")
        .join(
            rank_rows(overall_counts, [], frequency_order, "overall_label"),
            "label_text",
        )
        .select(
            "batch_id",
            "label_text",
            col("label").cast("int"),
            col("overall_label").cast("int"),
        )
    )
    return lookup(
        df, checkpoint_to_shared_folder(label_index), ["batch_id", "label_text"]
    )


def discover(df: DataFrame) -> DataFrame:
    """Return one row per label, with the ``class_no`` that a model assigns in its first training batch.

    ``class_no`` is null for labels that appear only in later batches or held-out rows.
    """
    labels = checkpoint_to_shared_folder(
        df.groupBy("label_text").agg(
            count("*").alias("n_emails"),
            F.min("batch_id").alias("first_batch_id"),
            F.min(when(col("is_train"), col("batch_id"))).alias("first_trained"),
        )
    )
    initial_classes = labels.filter(
        col("first_trained") == labels.agg(F.min("first_trained")).first()[0]
    )
    class_index = rank_rows(
        initial_classes.select("label_text"), [], ["label_text"], "class_no"
    )
    return labels.join(class_index, "label_text", "left").select(
        "label_text", col("class_no").cast("int"), "n_emails", "first_batch_id"
    )
