"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from mailsieve import catalogue
from tests.support.compare import assert_same_table
from tests.support.tables import run_sql

JOBS = catalogue.discover_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# Centres with no assigned rows keep their initial values and still appear in the output.
STARTING_CENTRE_ROWS = {"kmeans_until_converged": 20}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(result_of, data_dir, name):
    expected = run_sql(data_dir, get_reference_sql(name))
    assert len(expected) > 0
    assert_same_table(result_of(name, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "index_labels_per_batch",
        "preview_batches",
        "hashed_nb_learning_curve",
        "publish_flat_images",
    ],
)
def test_job_matches_sql_without_broadcast_joins(
    result_of, awkward_dir, nothing_fits_in_a_broadcast, name
):
    assert_same_table(
        result_of(name, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(result_of, empty_dir, name):
    result = result_of(name, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_same_table(result, run_sql(empty_dir, get_reference_sql(name)))
    else:
        assert len(result.collect()) == STARTING_CENTRE_ROWS.get(name, 0)
