"""Tests for CSV parsing, using Python's csv module as the reference implementation."""

import csv
import io
import random
import re
from collections import defaultdict

from mailsieve.plans import datasets
from mailsieve.sources.versioned import load
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables


def cells(data_dir):
    return [
        (file, record_no, column_no, cell)
        for file in read_rows(data_dir, "dataset_files")
        if file.dataset != "text"
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file.content)[0]
        )
        for column_no, cell in enumerate(record)
    ]


def named_cells(data_dir):
    return [
        (file.file_id, record_no, f"feature{column_no}", file.dataset, cell)
        for file, record_no, column_no, cell in cells(data_dir)
    ]


def test_read_email_csv_applies_schema_and_quarantines_malformed_records(
    spark, data_dir, out
):
    parsed_files = [
        (file, *brute_force.parse_csv_records(file.content))
        for file in read_rows(data_dir, "dataset_files")
    ]
    parsed_files = [entry for entry in parsed_files if entry[0].dataset == "spam"]
    expected = [
        (file.file_id, record_no, file.split_name, *[*record, None, None][:3])
        for file, records, _ in parsed_files
        for record_no, record in enumerate(records)
    ]
    assert_same_rows(datasets.read_email_csv(spark, data_dir, out.path), expected)
    assert (
        load(out / "quarantine").count()
        == sum(n_malformed for _, _, n_malformed in parsed_files)
        > 0
    )


def test_cells_are_named_by_position(spark, data_dir):
    assert_same_rows(
        datasets.read_csv_positional_cells(spark, data_dir), named_cells(data_dir)
    )


def test_infers_narrowest_column_types(spark, data_dir):
    column_values = defaultdict(list)
    for file, _, column_no, cell in cells(data_dir):
        column_values[file.dataset, column_no].append(cell)

    def infer_type(values):
        if all(value and re.fullmatch("-?[0-9]{1,18}", value) for value in values):
            return "bigint"
        return (
            "double"
            if all(
                brute_force.DECIMAL_PATTERN.fullmatch(value)
                for value in values
                if value
            )
            else "string"
        )

    expected = [
        (*key, len(values), values.count(None), infer_type(values))
        for key, values in column_values.items()
    ]
    assert_same_rows(datasets.infer_csv_column_types(spark, data_dir), expected)


def test_parsing_random_csv_matches_reference_parser(spark, tmp_path):
    rng = random.Random(3)

    def generate_random_csv():
        buffer = io.StringIO()
        n_columns = rng.randint(1, 4)
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        for _ in range(8):
            n_fields = n_columns if rng.random() < 0.8 else rng.randint(0, 5)
            writer.writerow(
                "".join(rng.choices('""",,\n\r\\ NAé', k=rng.randint(0, 4)))
                for _ in range(n_fields)
            )
        return buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))

    data_dir = write_tables(
        tmp_path,
        dataset_files=[
            (n, "random", "train", generate_random_csv()) for n in range(500)
        ],
    )
    assert_same_rows(
        datasets.read_csv_positional_cells(spark, data_dir), named_cells(data_dir)
    )
