import pyarrow as pa
import pytest

from tests.llm.corpus import edge_case_rows, sample_rows, table, write_corpus


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, small_dir) -> tuple[str, list[tuple]]:
    """Write a corpus of sample and edge-case documents and return its directory and rows."""
    rows = sample_rows(small_dir) + edge_case_rows()
    return write_corpus(tmp_path_factory.mktemp("mixed"), documents=table(rows)), rows


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("no-corpus"),
        documents=table([]),
        labels=table([], doc_id=pa.int64(), quality=pa.int32()),
        benchmark=table([], item_id=pa.int64(), text=pa.string()),
        pages=table([], page_id=pa.int64(), url=pa.string(), html=pa.string()),
        embeddings=table([], vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
    )
