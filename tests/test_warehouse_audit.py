"""Tests for table comparison using key-range checksums, and for the warehouse audit built on it."""

import pytest
from tests.support import write_table
from tieout.operators.merge import count_changes
from tieout.sources.catalog import TABLES


def test_count_changes_detects_changed_duplicates_and_swapped_values(spark):
    before_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", 3)], "k STRING, v INT"
    )
    after_df = spark.createDataFrame(
        [("a", 9), ("a", 9), ("b", 3), ("c", 2)], "k STRING, v INT"
    )
    assert count_changes(before_df, after_df, "k", ["v"]).first() == (3, 3)


def reference_audit(source_rows, stored_rows, table_name):
    table = TABLES[table_name]
    expected, actual = (
        {
            tuple(row[c] for c in table.key_columns): [
                None if row[c] == "" else row[c] for c in table.columns
            ]
            for row in rows
        }
        for rows in (source_rows, stored_rows)
    )
    num_changed = sum(
        expected[key] != actual[key] for key in expected.keys() & actual.keys()
    )
    num_from_other_batches = sum(
        row["_batch_id"].startswith("INGEST-RUN") for row in stored_rows
    )
    diff_counts = (
        len(expected.keys() - actual),
        len(actual.keys() - expected),
        num_changed,
        num_from_other_batches,
    )
    return (
        table_name,
        len(source_rows),
        len(stored_rows),
        *diff_counts,
        "DIFFERENT" if any(diff_counts) else "OK",
    )
