"""Test helpers for building small tables and comparing results."""

import contextlib
import csv
import io
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsight.schemas import DATE, TABLES, TIMESTAMP
from gapsight.sources.tables import REPORT_TABLES, ReportInputs

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat

_PARSERS = {DATE: day, TIMESTAMP: parse_timestamp}


def order(order_no, customer=1, item=1, created="2024-02-29", **overrides):
    """Build a partner order row. Columns without a value or default are null."""
    keys = {"order_no": order_no, "customer_id": customer, "order_item_suffix": item}
    defaults = {"call_type": "PARTNER-PLAN", "loaded_at": "2024-02-29 12:00"}
    return {**keys, "created_date": created, **defaults, **overrides}


def make_contract(
    contract_id,
    customer=1,
    item=1,
    start="2024-01-01",
    end="2024-12-31",
    loaded="2024-01-01",
):
    return contract_id, customer, item, start, end, loaded


def make_agreement(
    customer, suffix, start="2024-01-01", end="2024-12-31", loaded="2024-01-01"
):
    return customer, suffix, start, end, loaded


def make_change(
    change_id, change_type, changed_at, contract_id=1, start=None, end=None
):
    return change_id, change_type, contract_id, 1, 1, start, end, changed_at


def as_dicts(schema, rows):
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Dates and times may be objects or ISO strings."""
    records, columns = as_dicts(schema, rows), {}
    for field in schema:
        parse = _PARSERS.get(field.dataType, str)
        values = (row.get(field.name) for row in records)
        columns[field.name] = [parse(v) if isinstance(v, str) else v for v in values]
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is a table name from ``TABLES`` or a DDL string."""
    schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def report_inputs(spark, orders=(), contracts=(), agreements=()):
    tables = zip(REPORT_TABLES, (orders, contracts, agreements))
    return ReportInputs(*(make_df(spark, name, rows) for name, rows in tables))


def write_tables(data_dir, **tables):
    """Write every declared table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_landing_file(landing_dir, table_name, rows):
    """Add a Parquet file for ``table_name`` to a streaming source's landing directory."""
    Path(landing_dir).mkdir(exist_ok=True)
    file_index = len(list(Path(landing_dir).iterdir()))
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        f"{landing_dir}/{file_index}.parquet",
    )


def sort_rows(rows):
    """Sort tuples with nulls last. Floats only break ties, so rounding does not reorder rows."""

    def sort_key(row):
        exact_key = [
            (v is None, v) if not isinstance(v, float) else (False, 0) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    actual = collect_sorted(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def list_csv_files(path):
    path = Path(path)
    return [path] if path.is_file() else sorted(path.rglob("*.csv"))


def read_csv_column(path, column):
    """Return a column's sorted values from all CSV files at ``path``. At least one must exist."""
    assert list_csv_files(path)
    values = []
    for file in list_csv_files(path):
        with file.open(newline="", encoding="utf-8") as handle:
            values += [record[column] for record in csv.DictReader(handle)]
    return sorted(values)


def get_file_mtimes(path):
    """Map every file under ``path`` to its modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }
