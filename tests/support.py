"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundgauge.definitions import build_definition_sql
from fundgauge.sources.schemas import LANDED_TABLES, RAW_TABLES

INPUT_TABLES = {**RAW_TABLES, **LANDED_TABLES}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

day = date.fromisoformat


def utc(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_quote(secid, tradedate, close, value=None, loaded="2024-05-01", **figures):
    row = {
        "secid": secid,
        "tradedate": tradedate,
        "close": close,
        "value": value,
        **figures,
    }
    string_fields = {
        name: None if field is None else str(field) for name, field in row.items()
    }
    return {**string_fields, "ingested_at": utc(loaded)}


def make_fund(secid, name=None, loaded="2024-05-01", **fields):
    return {"secid": secid, "secname": name, "ingested_at": utc(loaded), **fields}


def make_page(response_id, ticker, records, fetched_at="2024-06-18", start=0):
    """Build a landed API response page from (trade date, close) records."""
    history = [
        {"TRADEDATE": trade_date, "CLOSE": close} for trade_date, close in records
    ]
    metadata = {
        "response_id": response_id,
        "fetched_at": utc(fetched_at),
        "request_key": ticker,
    }
    return {
        **metadata,
        "page_start": start,
        "attempt": 1,
        "body": json.dumps({"history": history}),
    }


def make_arrow_table(name, records):
    columns = (column.split() for column in INPUT_TABLES[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(records), schema)


def append_input_file(data_dir, name, records):
    """Append records to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, records), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir, files=1, **tables):
    """Write every input table, empty unless records are provided, and return the directory."""
    for name in INPUT_TABLES:
        for file_index in range(files):
            append_input_file(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


def read_input_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def query_definition_rows(name, data_dir, **overrides):
    """Run a SQL definition on `data_dir`, with optional table overrides, and return its rows."""
    return query_definition_table(name, data_dir, **overrides).to_pylist()


def query_definition_table(name, data_dir, **overrides):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if table in overrides:
                connection.register(table, make_arrow_table(table, overrides[table]))
            else:
                connection.register(
                    table, pq.read_table(Path(data_dir) / f"{table}.parquet")
                )
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def rows(df):
    return df.toArrow().to_pylist()


def collect_as_strings(df, *columns):
    """Collect rows as string tuples, preserving order, to compare with hand-calculated values."""
    selected_rows = rows(df.select(*columns) if columns else df)
    return [
        tuple(None if value is None else str(value) for value in row.values())
        for row in selected_rows
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a rounding tolerance for floats only."""
    actual, expected = (
        sorted(
            map(_normalize_row, result if isinstance(result, list) else rows(result)),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _approx_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_row(row):
    return {
        name: value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for name, value in sorted(row.items())
    }


def _sort_key(row):
    non_float_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _approx_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
