"""Pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the directory of the other input
tables. All stages except the last preserve their input columns. ``run`` materialises each stage's
output, so executor loss recomputes at most one stage, and intermediate results can be inspected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from mailsieve.llm.bpe import encode_documents, read_ranks
from mailsieve.llm.decontamination import drop_contaminated_documents
from mailsieve.llm.quality import drop_low_quality_documents
from mailsieve.llm.queries import RANKS_FILE, train_quality_model
from mailsieve.llm.secrets import REDACTION, redact_secrets
from mailsieve.llm.simhash import drop_near_duplicates
from mailsieve.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from mailsieve.sources.folders import output_folder
from mailsieve.sources.versioned import save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled corpus. Null text is scored as empty."""
    return drop_low_quality_documents(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` where it appears. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn(
        "n_chars",
        when(col("text").contains(REDACTION), length).otherwise(col("n_chars")),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and the SHA-256 of the decoded text. Null and empty texts have no ids."""
    encoded_df = encode_documents(
        docs, read_ranks(resolve_tokenizer_path(RANKS_FILE)), round_trip=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet under ``out_dir``."""
    folder = output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), folder / name)
    return docs
