"""Builders for small test rows, files and tables. All values are synthetic."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import FEED_COLUMNS, INBOX, SCHEMAS, STAGING

HEADER = "\t".join(column.replace("_", " ").title() for column in FEED_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(9,6)": pa.decimal128(9, 6),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_ROW = {
    "category": "Office",
    "city": "Easton",
    "country": "United States",
    "customer_id": "C1",
    "customer_name": "Ann",
    "discount": Decimal("0.1"),
    "market": "US",
    "record_count": 1,
    "order_date": datetime(2013, 1, 5),
    "order_id": "O1",
    "priority": "Low",
    "product_id": "P1",
    "product_name": "Desk",
    "profit": 10.0,
    "quantity": 2,
    "region": "East",
    "row_id": 1,
    "sales": 100.0,
    "segment": "Trade",
    "ship_date": datetime(2013, 1, 9),
    "ship_mode": "Ground",
    "ship_cost": 4.5,
    "state": "Northland",
    "subcategory": "Desks",
    "year": 2013,
    "market2": "Home",
    "weeknum": 1,
    "file_id": 1,
    "insert_date": datetime(2015, 1, 1),
}


def make_staged_row(id: int, **overrides) -> dict:
    """Build a staged row from the default values and the given overrides."""
    return {"id": id, **_DEFAULT_ROW, **overrides}


def format_feed_field(value) -> str:
    """Serialize a value as it would appear in a source feed file."""
    if isinstance(value, str) and (value == "" or re.search('["\t\r\n]', value)):
        return '"' + value.replace('"', '""') + '"'
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f")
    return "" if value is None else str(value)


def make_feed_line(row: dict | None = None, **raw_fields: str) -> str:
    """Serialize `row` (or the default row) as a feed line, overriding the given fields with raw text."""
    return "\t".join(
        raw_fields.get(name, format_feed_field((row or _DEFAULT_ROW)[name]))
        for name in FEED_COLUMNS
    )


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    column_types = dict(column.split(" ") for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession, rows: list, schema: str = SCHEMAS[STAGING]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_feed_lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Build a DataFrame of feed lines, with the standard header before each file's data lines."""
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([HEADER, *lines], start=1)
    ]
    return make_df(spark, rows, SCHEMAS[INBOX])


def write_feed_files(
    folder: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    """Write feed files containing the standard header and the given data lines."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(line + line_ending for line in [HEADER, *lines]).encode()
        )
    return str(folder)


def write_tables(folder: Path, files: int = 1, **tables: list) -> str:
    """Write every table to `folder`, split round-robin across `files` Parquet files. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(tables.get(name, [])[part::files], schema),
                table_dir / f"{part}.parquet",
            )
    return str(folder)
