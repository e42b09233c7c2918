"""Helpers for reading and writing input tables without Spark."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")

COLUMNS = {
    "emails": dict(
        email_id=_LONG,
        batch_id=_LONG,
        split_name=_TEXT,
        subject=_TEXT,
        message=_TEXT,
        ham_spam=_TEXT,
    ),
    "envelopes": dict(
        envelope_id=_LONG, batch_id=_LONG, received_at=_TIME, payload=_TEXT
    ),
    "dataset_files": dict(
        file_id=_LONG, dataset=_TEXT, split_name=_TEXT, content=_TEXT
    ),
    "feature_rows": dict(
        row_id=_LONG, batch_id=_LONG, label=_DOUBLE, features=pa.list_(_DOUBLE)
    ),
    "metric_logs": dict(
        experiment_id=_LONG,
        file_path=_TEXT,
        line_no=_INT,
        received_at=_TIME,
        log_line=_TEXT,
    ),
    "centroid_files": dict(
        snapshot_id=_LONG, experiment_id=_LONG, file_path=_TEXT, content=_TEXT
    ),
    "flat_images": dict(
        image_id=_LONG, file_name=_TEXT, pixels=pa.list_(_INT), label=_INT
    ),
    "nested_images": dict(
        image_id=_LONG,
        file_name=_TEXT,
        img=pa.list_(pa.list_(pa.list_(_INT))),
        label=_INT,
    ),
    "embeddings": dict(vec_id=_LONG, embedding=pa.list_(pa.float32())),
    "stop_words": dict(word=_TEXT),
    "bigram_vectors": dict(field_name=_TEXT, bigram=_TEXT, embedding=pa.list_(_DOUBLE)),
    "saved_models": dict(
        model_id=_LONG,
        learner=_TEXT,
        counts=pa.list_(_LONG),
        params=pa.list_(pa.list_(_DOUBLE)),
        intercept=_DOUBLE,
    ),
}
COLUMNS |= {"topic_emails": COLUMNS["emails"], "topic_envelopes": COLUMNS["envelopes"]}


def append_rows(data_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Append rows to a table as one new Parquet file, simulating a streaming producer."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row, strict=True)) for row in rows],
        pa.schema(COLUMNS[name]),
    )
    staging_path = table_dir / "_draft"
    pq.write_table(table, staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):04}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables and create empty tables for the rest."""
    for name in COLUMNS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(content, newline="")
    return str(base_dir)


def read_rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))
