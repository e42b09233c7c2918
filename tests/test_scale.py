"""Scalability tests for the distributed operators and the physical plans they produce."""

import random
from dataclasses import astuple
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, spark_partition_id

from mailsieve import catalogue
from mailsieve.learners import MultinomialNaiveBayes, NewtonSvm, linear
from mailsieve.operators import ordering
from mailsieve.operators.lookup import BROADCAST_CONFIG_KEY, lookup
from mailsieve.runtime import cached, ensure_min_partitions
from mailsieve.sources import versioned
from mailsieve.sources.folders import Folder
from mailsieve.sources.tables import read_table
from mailsieve.streaming.job import DeduplicationStore
from mailsieve.streaming.revisions import LandingTable, BatchModelHistory
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

JOBS = catalogue.discover_jobs()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def room_for_a_few_entries(spark, nothing_fits_in_a_broadcast):
    spark.conf.set(BROADCAST_CONFIG_KEY, "400")


@pytest.mark.parametrize(
    "keys",
    [
        range(5),
        range(-3000, 3000, 2),
        [-(2**63), -1, 0, 2**63 - 1],
        [random.Random(n).randrange(-(2**63), 2**63) for n in range(500)],
    ],
)
def test_running_totals_are_exact_for_any_key_distribution(spark, keys):
    keys = sorted(keys)
    amounts = [key % 7 - 3 for key in keys]
    df = spark.createDataFrame(
        [(group, *pair) for group in "ab" for pair in zip(keys, amounts)],
        ["name", "key", "amount"],
    )
    expected = [
        (group, *pair) for group in "ab" for pair in zip(keys, accumulate(amounts))
    ]
    assert_same_rows(ordering.running_totals(df, ["name"], "key", ["amount"]), expected)


def test_number_rows_distributes_large_group_across_partitions(
    spark, partitions_stay_apart
):
    numbered_df = ordering.number_rows(spark.range(0, 600_000, 3), [], "id", "place")
    with cached(numbered_df):
        assert numbered_df.filter("id != 3 * place").isEmpty()
        partition_sizes = [
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000


@pytest.mark.parametrize("size", [10, 5000])
def test_rank_rows_supports_custom_sort_order(spark, size):
    df = spark.range(size).selectExpr("id % 2 AS side", "string(id) AS name")
    names = [sorted(map(str, range(side, size, 2)), reverse=True) for side in (0, 1)]
    expected = [
        (side, name, rank) for side in (0, 1) for rank, name in enumerate(names[side])
    ]
    assert_same_rows(
        ordering.rank_rows(df, ["side"], [desc("name")], "place"), expected
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_table_lookup_matches_standard_join(spark, room_for_a_few_entries, how):
    # Three hot keys: one present in the lookup table, one missing from it, and one null.
    key_expr = "CASE id % 5 WHEN 0 THEN 'k0' WHEN 1 THEN 'absent' WHEN 2 THEN NULL ELSE concat('k', id) END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 20_000, 2).selectExpr(
        "concat('k', id) AS key", "if(id % 3 = 0, NULL, array(id)) AS value"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("hot_key", ["0L", "-1L", "NULL"])
def test_hot_key_does_not_cause_partition_skew(
    spark, room_for_a_few_entries, partitions_stay_apart, hot_key
):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    with cached(
        lookup(
            skewed_df,
            spark.range(90_000).selectExpr("id AS key", "-id AS value"),
            ["key"],
        )
    ) as joined_df:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_executed_plan(
        ensure_min_partitions(spark.range(0, 100, 1, parallelism + 1), "id")
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalise_emails",
        "split_train_test",
        "tokenise_emails",
        "remove_stop_words",
        "email_bigrams",
        "hashed_bigram_counts",
        "read_csv_positional_cells",
        "split_text_lines",
        "classify_unlabelled_emails",
    ],
)
def test_row_wise_jobs_require_no_python_udfs_or_shuffles(spark, small_dir, name):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert not any(
        marker in plan for marker in ("Python", "Arrow", "Join", "ENSURE_REQUIREMENTS")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("split_train_test", "ReadSchema: struct<email_id:bigint,batch_id:bigint>"),
        ("hashed_bigram_counts", "ReadSchema: struct<email_id:bigint,message:string>"),
        ("split_text_lines", "EqualTo(dataset,text)"),
        ("clustering_accuracy_series", "EqualTo(file_path,clusters/kmeans.csv)"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, expected
):
    assert expected in get_executed_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "costly_step"),
    [("unpack_envelope_fields", "from_json"), ("bigram_vocabulary", "lower(")],
)
def test_texts_are_parsed_once(spark, small_dir, name, costly_step):
    assert get_executed_plan(JOBS[name](spark, small_dir)).count(costly_step) == 1


def test_large_stop_word_list_is_not_truncated(spark, tmp_path):
    emails = [(1, 0, "train", "w0 a w20000 b", "", "ham")]
    stop_words = [(f"w{n}",) for n in range(20_001)]
    data_dir = write_tables(tmp_path, emails=emails, stop_words=stop_words)
    assert_same_rows(JOBS["email_bigrams"](spark, data_dir), [(1, ["a b"], [])])


def test_naive_bayes_spark_job_count_does_not_grow_with_batch_count(spark, out):
    def count_spark_jobs(n_batches: int) -> int:
        df = spark.range(200).selectExpr(
            f"id % {n_batches} AS batch_id", "true AS is_train", "int(id % 2) AS label"
        )
        landing_table = LandingTable(
            versioned.VersionedTable(
                out / f"rows_{n_batches}", partition_by=["batch_id"]
            )
        )
        landing_table.table.commit(
            df.withColumn("features", lit([0.5] * 10)).coalesce(1)
        )
        spark.sparkContext.setJobGroup(job_group := f"{out.path} {n_batches}", "")
        model_history = BatchModelHistory(
            out / f"models_{n_batches}", MultinomialNaiveBayes()
        )
        model_history.catch_up(landing_table, landing_table.arrivals())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(model_history.store.versions()) == n_batches
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(30) <= count_spark_jobs(3)


def test_deduplication_skips_version_listing_and_reads_few_files_for_old_keys(
    spark, out, monkeypatch
):
    monkeypatch.setattr(versioned, "FAN_IN", 3)
    monkeypatch.delattr(Folder, "numbered")
    dedup_store = DeduplicationStore(out, "id bigint")
    file_counts = []
    for trigger in range(13):
        batch_df = spark.range(1).selectExpr(
            f"explode(array(0L, {trigger // 2 * 1000}L, {trigger * 1000}L)) AS id"
        )
        seen_df = dedup_store.earlier(batch_df, trigger)
        file_counts.append(len(seen_df.inputFiles()))
        new_df = dedup_store.first_deliveries(batch_df, trigger)
        assert new_df.collect() == [(trigger * 1000,)]
        dedup_store.record(new_df.coalesce(1), trigger)
    assert file_counts == [0, 1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert_same_rows(seen_df, [(0,), (6000,)])


def make_noisy_batches(spark, train_sizes: list[int]) -> DataFrame:
    """Generate batches with noisy labels, each with the given number of training rows plus one held-out row."""
    rng = random.Random(8)
    assignments = [
        (3 * n, row_no < size)
        for n, size in enumerate(train_sizes)
        for row_no in range(size + 1)
    ]
    points = [[rng.random(), rng.random()] for _ in assignments]
    rows = [
        (*assignment, point, int(point[0] + rng.gauss(0, 0.2) > point[1]))
        for assignment, point in zip(assignments, points)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(
        rows, "batch_id bigint, is_train boolean, features array<double>, label int"
    )


def test_linear_learner_does_not_run_a_spark_job_per_small_batch(spark):
    sc = spark.sparkContext
    with cached(make_noisy_batches(spark, [20] * 40)) as df:
        sc.setLocalProperty("spark.jobGroup.id", "small linear batches")
        model_versions = list(NewtonSvm(width=2).learn_in_order(df))
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [model.rows_seen for _, model in model_versions] == list(range(20, 801, 20))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("small linear batches")) < 10


def test_batch_groups_are_bounded_and_models_match_per_batch_updates(
    spark, monkeypatch
):
    for name, value in {
        "LEAST_ROWS_PER_TASK": 50,
        "STRETCH_ROWS": 80,
        "STRETCH_BATCHES": 3,
    }.items():
        monkeypatch.setattr(linear, name, value)
    train_sizes = [0, 30, 1, 40, 40, 20, 90, 0]
    learner = NewtonSvm(width=2)
    assert [list(group) for group in linear._group_batches(enumerate(train_sizes))] == [
        [0, 1, 2],
        [3, 4],
        [5],
        [6],
        [7],
    ]
    with cached(make_noisy_batches(spark, train_sizes)) as df:
        model, expected = learner.untrained(), []
        for batch_id in range(0, 3 * len(train_sizes), 3):
            model = learner.update(
                model, df.filter(f"batch_id = {batch_id} AND is_train")
            )
            expected.append((batch_id, *astuple(model)))
        assert_same_rows(
            [
                (batch_id, *astuple(model))
                for batch_id, model in learner.learn_in_order(df)
            ],
            expected,
        )
