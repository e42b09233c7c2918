"""Tests for tokenisation, bigram extraction and approximate text statistics."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer

from mailsieve.functions import text
from mailsieve.plans import preparation, vocabulary
from mailsieve.sources.tables import read_stop_words
from tests.support import awkward, brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def test_bigrams_match_known_examples(spark):
    # Synthetic input texts.
    examples = {
        "Win a FREE prize - claim now": ["win free", "free prize", "prize claim"],
        "the meeting is at noon": ["meeting noon"],
        "Hi,  team\nnotes attached\n": [
            "hi, ",
            " team",
            "team notes",
            "notes attached",
        ],
        "": [],
        None: [],
    }
    texts_df = spark.createDataFrame([(raw,) for raw in examples], "raw string")
    assert_same_rows(
        texts_df.select("raw", text.bigrams("raw", awkward.STOP_WORDS)),
        examples.items(),
    )


def test_tokens_and_bigrams_match_spark_ml(spark, data_dir):
    expected_df = preparation.normalise_emails(spark, data_dir)
    stages = (
        Tokenizer(inputCol="content_of_message", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="kept",
            stopWords=read_stop_words(spark, data_dir),
        ),
        NGram(inputCol="kept", outputCol="pairs"),
    )
    for stage in stages:
        expected_df = stage.transform(expected_df)
    tokens_df = preparation.tokenise_emails(spark, data_dir)
    bigrams_df = preparation.email_bigrams(spark, data_dir)
    assert_same_rows(
        tokens_df.select("email_id", "message_tokens"),
        expected_df.select("email_id", "tokens"),
    )
    assert_same_rows(
        bigrams_df.select("email_id", "message_bigrams"),
        expected_df.select("email_id", "pairs"),
    )


def test_default_stop_words_are_standard_english_plus_hyphen(
    spark, sample_dir, tmp_path
):
    assert read_stop_words(spark, str(tmp_path)) == read_stop_words(spark, sample_dir)


def test_vocabulary_growth_is_within_five_percent(spark, data_dir):
    stop_words = brute_force.stop_words(data_dir)
    grouped_bigrams = defaultdict(list)
    for email in read_rows(data_dir, "emails"):
        for field in ("subject", "message"):
            grouped_bigrams[email.batch_id, field] += brute_force.bigrams(
                getattr(email, field), stop_words
            )

    estimates = sorted(vocabulary.approx_vocabulary_growth(spark, data_dir).collect())

    assert [row[:3] for row in estimates] == sorted(
        (*key, len(bigrams)) for key, bigrams in grouped_bigrams.items()
    )
    cumulative_vocab = defaultdict(set)
    for row in estimates:
        batch_vocab = set(grouped_bigrams[row.batch_id, row.field_name])
        cumulative_vocab[row.field_name] |= batch_vocab
        assert row.distinct_in_batch == pytest.approx(len(batch_vocab), rel=0.05)
        assert row.distinct_so_far == pytest.approx(
            len(cumulative_vocab[row.field_name]), rel=0.05
        )


def test_frequent_bigram_estimates_are_within_error_bounds(spark, data_dir):
    stop_words = brute_force.stop_words(data_dir)
    counts = defaultdict(Counter)
    for email in read_rows(data_dir, "emails"):
        counts[brute_force.encode_label(email.ham_spam)].update(
            brute_force.bigrams(email.message, stop_words)
        )

    frequent_bigrams = vocabulary.approx_frequent_bigrams(spark, data_dir).collect()

    for label in (0, 1):
        total = counts[label].total()
        estimates = {
            row.bigram: row.estimate
            for row in frequent_bigrams
            if row.label == label and row.total == total
        }
        assert {
            bigram for bigram, count in counts[label].items() if count >= total / 1000
        } <= estimates.keys()
        assert estimates and all(
            counts[label][bigram] >= total / 2000 for bigram in estimates
        )
        assert all(
            abs(estimate - counts[label][bigram]) <= total / 2000
            for bigram, estimate in estimates.items()
        )


def test_length_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    grouped_lengths = defaultdict(list)
    for email in read_rows(data_dir, "emails"):
        if (label := brute_force.encode_label(email.ham_spam)) is not None:
            grouped_lengths[email.batch_id, label].append(
                len("nan" if email.message is None else email.message)
            )

    estimates = preparation.approx_length_quantiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(sizes), max(sizes)) for key, sizes in grouped_lengths.items()],
    )
    for row in estimates:
        lengths = sorted(grouped_lengths[row.batch_id, row.label])
        rank_tolerance = 0.005 * row.n_emails + 1
        for quantile, length in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert length in lengths
            min_rank = bisect_left(lengths, length) + 1
            max_rank = bisect_right(lengths, length)
            assert (
                min_rank - rank_tolerance
                <= quantile * row.n_emails
                <= max_rank + rank_tolerance
            )
