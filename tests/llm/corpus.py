"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
VOCABULARY = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = "row score digest salt fingerprint ids length count label kept item spans sequence_id".split()


def make_text(
    seed: int, num_words: int = 60, vocabulary: list[str] = VOCABULARY
) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, very long and duplicate texts, and null, negative and duplicate ids."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two WORDS",
        "É \x1c\x85 ß\0 😀",
        make_text(1),
        make_text(1),
        make_text(2, 120_000),
    ]
    return [
        *enumerate(texts, start=-2),
        (20, make_text(3)),
        (20, make_text(3)),
        (21, "x" * 20_000),
        (None, make_text(4)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with a null column for each of `COLLIDING_COLUMN_NAMES`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.nulls(len(rows), pa.string()))
        )
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def read_sample_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(Path(folder, f"{name}.parquet"))


def run_reference_sql(query: str, **tables: pa.Table) -> pa.Table:
    """Run `query` in DuckDB over the given Arrow tables and return the result."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def held_out_positive_rates(
    scores_df: DataFrame, folder: str, label_column: str
) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each true label."""
    query = f"SELECT {label_column}, avg(predicted) FROM scores JOIN labels USING (doc_id) WHERE held_out GROUP BY 1"
    rates = run_reference_sql(
        query, scores=scores_df.toArrow(), labels=read_sample_table(folder, "labels")
    )
    return dict(zip(*(values.to_pylist() for values in rates.columns)))
