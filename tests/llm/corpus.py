"""Helpers for building small test corpora. All texts and credentials here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import read_rows

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "fingerprint",
    "spans",
    "ids",
    "shard",
    "slot",
    "place",
    "n",
    "version",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "İstanbul ÉCOLE ǅ ß ſ K\u00a0no-break\u2028line\x85next \x1c\x1f \x00nul",
    "\ufeff😀 emoji 👩‍👩‍👧 and 漢字かな交じり文, ½ ٣ e\u0301",
    "it's they're I'LL we'd 'tis   spaces\n\n\n  12345 !!?' <|endoftext|> <|endoftext|><|endoftext",
    "z" * 5000,
]


def words(seed: int, count: int, vocab_size: int = 3000) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ru", "te", "so", "ny", "wo", "é", "zu"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def edge_case_rows() -> list[tuple]:
    """Odd texts, a very long one, copies, a repeated row and null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 70_000), "a tie", "a tie"], start=10**6
        )
    )
    return [
        *rows,
        (-5, "a repeated row"),
        (-5, "a repeated row"),
        (None, "a row without an id"),
        (None, None),
    ]


def sample_rows(data_dir: str) -> list[tuple]:
    return [(row.doc_id, row.text) for row in read_rows(data_dir, "documents")]


def table(rows: list[tuple], **schema: pa.DataType) -> pa.Table:
    """Build an Arrow table with extra columns to test name collisions. The schema defaults to ``doc_id``, ``text``."""
    schema = schema or {"doc_id": pa.int64(), "text": pa.string()}
    arrays = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    return pa.table(
        arrays
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
