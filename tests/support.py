"""Test helpers for converting data between Python, Parquet, Spark and DuckDB."""

import csv
import io
import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tieout.queries import sql
from tieout.sources.catalog import INCREMENTAL_TABLES, SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    "DECIMAL(18,8)": pa.decimal128(18, 8),
}
RECEIVED_AT = datetime(2026, 2, 11, tzinfo=UTC)


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    column_names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_table(path, rows, table_name):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, table_name), path)


def write_tables(directory, **tables):
    for table_name, rows in tables.items():
        write_table(Path(directory) / f"{table_name}.parquet", rows, table_name)
    return str(directory)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def bag(table):
    """Return the rows of a DataFrame or an Arrow table as a multiset of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in collect_dicts(df)}


def query_duckdb(directory, statement):
    """Run a DuckDB statement against the Parquet tables in ``directory`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            if (path := Path(directory) / f"{table_name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def expected_rows(directory, query_name):
    return query_duckdb(directory, sql.build_sql_statement(query_name)).to_pylist()


def assert_matches_sql(df, directory, query_name):
    actual = df.toArrow()
    expected = query_duckdb(directory, sql.build_sql_statement(query_name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert bag(actual) == bag(expected)


def format_csv_record(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        value.isoformat() if isinstance(value, datetime) else value for value in values
    )
    return buffer.getvalue().removesuffix("\r\n")


def build_run_files(**rows_by_table):
    """Build the CSV files and manifest of a valid run from the given rows, as lists of records keyed by file path."""
    files = {
        table.file_path: [
            ",".join(table.columns),
            *(
                format_csv_record(row.get(column) for column in table.columns)
                for row in rows_by_table.get(table.name, [])
            ),
        ]
        for table in INCREMENTAL_TABLES
    }
    row_counts = {
        path.removesuffix(".csv"): len(records) - 1 for path, records in files.items()
    }
    return files | {
        "_manifest.json": [json.dumps({"row_counts": row_counts}, indent=2)]
    }


def write_run(directory, files, line_ending="\n"):
    """Write the output of :func:`build_run_files` to disk."""
    for path, records in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(line_ending.join([*records, ""]).encode())
    return str(directory)


def delivery_records(**runs):
    """Flatten :func:`build_run_files` outputs, keyed by run ID, into delivery records."""
    return [
        {
            "run_id": run_id,
            "file_path": path,
            "record_no": record_no,
            "record_text": text,
            "received_at": RECEIVED_AT,
        }
        for run_id, files in runs.items()
        for path, records in files.items()
        for record_no, text in enumerate(records)
    ]


def get_data_files(df):
    """Return the paths of the data files that contain a stored table's rows."""
    return {path for (path,) in bag(df.selectExpr("_metadata.file_path"))}


def count_scanned_rows(df):
    """Return the number of rows a filtered Parquet scan outputs after statistics-based data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
