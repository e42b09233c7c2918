"""Test the pipeline end to end on sample data with injected synthetic cases, and every query on empty tables."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailsieve.llm import bpe, queries
from mailsieve.llm.tables import resolve_tokenizer_path
from mailsieve.sources.versioned import load
from tests.llm.corpus import documents, edge_case_rows, table, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path, out):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    good_ids = {row.doc_id for row in read_rows(sample_dir, "labels") if row.quality}
    longest_texts = sorted(
        (
            row.text
            for row in read_rows(sample_dir, "documents")
            if row.doc_id in good_ids
        ),
        key=len,
    )[::-1]
    text_a, text_b, text_c = (
        " ".join(filter(str.isalpha, longest_texts[n].split()[::-1][:2000]))
        for n in (0, 10, 20)
    )
    cases = {
        "original": text_a,
        "junk": "BUY!! NOW!! $$$ " * 100,
        "near copy": f"{text_a} ending",
        "leak": f"{text_b} {read_rows(sample_dir, 'benchmark')[0].text}",
        "secret": f"{text_c} password=madeup123",
    }
    case_ids = {name: doc_id for doc_id, name in enumerate(cases, start=10**6)}
    case_rows = [
        {"doc_id": case_ids[name], "text": text, "n_chars": len(text)}
        for name, text in cases.items()
    ]
    schema = tables["documents"].schema
    tables["documents"] = tables["documents"].from_pylist(
        tables["documents"].to_pylist() + case_rows, schema
    )

    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, **tables), out.path)

    outputs = [load(out / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage_df.columns == schema.names for stage_df in outputs)
    outputs = [{row.doc_id: row for row in stage_df.collect()} for stage_df in outputs]
    assert [
        [name for name in cases if case_ids[name] in rows_by_id]
        for rows_by_id in outputs
    ] == [
        ["original", "near copy", "leak", "secret"],
        ["original", "leak", "secret"],
        ["original", "secret"],
        ["original", "secret"],
    ]
    assert (
        outputs[0].keys() > outputs[1].keys() > outputs[2].keys() == outputs[3].keys()
    )
    assert len(good_ids & outputs[0].keys()) >= 0.99 * len(good_ids) and len(
        outputs[3]
    ) >= 0.85 * len(outputs[0])
    assert outputs[3][case_ids["secret"]].text == f"{text_c} [REDACTED]"
    assert all(row.n_chars == len(row.text) for row in outputs[3].values())

    texts = [(doc_id, row.text.encode()) for doc_id, row in outputs[3].items()]
    assert_same_rows(
        bpe.decode_documents(
            tokens_df, bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))
        ),
        texts,
    )
    assert_same_rows(
        tokens_df.select("doc_id", "decoded_sha256"),
        [(doc_id, hashlib.sha256(text).hexdigest()) for doc_id, text in texts],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_column_names(
    spark, sample_dir, name, stage
):
    result_df = stage(spark, documents(spark, edge_case_rows()), sample_dir)
    n_rows = len(result_df.collect())
    assert name == "tokens" or result_df.columns == table([]).column_names
    assert (
        0 < n_rows < len(edge_case_rows())
        if name in ("quality", "near_duplicates")
        else n_rows == len(edge_case_rows())
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        queries.license_report,
        queries.url_verdicts,
        queries.secret_report,
        queries.encoding_digests,
        queries.token_counts,
        queries.shard_manifest,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
