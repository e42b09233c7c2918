"""Queries that run each corpus operator on its full table in ``data_dir`` with production settings.

Long outputs, such as ids and spans, are reduced to digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from mailsieve.llm import bpe, sharding
from mailsieve.llm.columns import encode_utf8
from mailsieve.llm.decontamination import find_leaks
from mailsieve.llm.licenses import scan_licenses
from mailsieve.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from mailsieve.llm.secrets import find_secrets
from mailsieve.llm.simhash import group_near_duplicates
from mailsieve.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from mailsieve.llm.threshold_search import quantise, top_inner_products
from mailsieve.llm.token_counts import count_tokens
from mailsieve.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Licence phrases and secret kinds that are also reported separately.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
BASE_SECRET_KINDS = ("assign", "access", "hex")

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

SHARD_TREE = sharding.build_uniform_tree(regions=2, racks=2, shards=2)

VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
N_NEIGHBOURS = 10


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, leaked benchmark item) pair with the position and similarity of the match."""
    return find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, highest confidence and base phrase positions."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scans = scan_licenses(read_documents(spark, data_dir)).withColumns(
        {
            "base": F.filter(
                "detections",
                lambda detection: detection["pattern"].isin(*BASE_LICENSE_PHRASES),
            ),
            "surviving": F.filter(
                "detections", lambda detection: ~detection["suppressed"]
            ),
        }
    )
    return scans.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "surviving.label")).alias("labels"),
        coalesce(array_max("surviving.confidence"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by a direct rule match or through an alias."""
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest of the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode_documents(
        read_documents(spark, data_dir), ranks, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        *(sha2(x, 256).alias(f"{x}_sha256") for x in ("ids", "decoded")),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added.

    The size includes one separator byte. The sharding strategy (``law``) is ``key``: the assignment
    depends only on the id and the shard tree.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), sharding.add_shard(SHARD_TREE)
    )
    return sharding.assign_shards(doc_metadata, SHARD_TREE).withColumn(
        "grown_shard", rebalanced_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other embeddings for every hundredth id, ranked by inner product after quantisation."""
    vector = quantise(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )
