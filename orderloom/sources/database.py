"""Read and write relational database tables over JDBC.

JDBC converts timestamps using the JVM's default time zone, which can shift them or lose an hour at daylight saving
transitions. Every JVM in the application must therefore run in UTC; the session time zone has no effect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import OrderloomError
from orderloom.operators.profiling import tidy_columns

SETTINGS_PREFIX = "spark.orderloom.database."
HISTOGRAM_BUCKETS = 256
ROWS_PER_REQUEST = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties such as user and password, omitted from repr to keep them out of logs."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Read `spark.orderloom.database.url`. Other settings under that prefix become properties."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise OrderloomError(
                f"set {SETTINGS_PREFIX}url to the JDBC URL of the database"
            )
        return cls(settings.pop("url"), settings)


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    key_col: str,
    num_partitions: int,
) -> DataFrame:
    """Read a table over up to `num_partitions` parallel connections, range-partitioned on the integer `key_col`.

    Column names are lowercased and timestamps have no time zone. The partitions cover every possible key, including
    null, exactly once. Unlike fixed strides, they have similar row counts even when the keys have large gaps.
    """
    key_col = _quoted_column(spark, database, table, key_col)
    boundaries = _compute_slice_boundaries(
        spark, database, table, key_col, num_partitions
    )
    range_predicates = [
        f"{key_col} >= {low} AND {key_col} < {high}"
        for low, high in zip(boundaries, boundaries[1:])
    ]
    predicates = (
        [
            f"{key_col} < {boundaries[0]} OR {key_col} IS NULL",
            *range_predicates,
            f"{key_col} >= {boundaries[-1]}",
        ]
        if boundaries
        else None
    )
    return tidy_columns(_read(spark, database, table, predicates))


def read_database_query(
    spark: SparkSession, database: Database, query: str
) -> DataFrame:
    """Push a SELECT query down to the database. The result is read over one connection, so it should be small."""
    return tidy_columns(_read(spark, database, f"({query}) answer"))


def write_database_table(
    df: DataFrame, database: Database, table: str, max_connections: int
) -> None:
    """Append `df` to a table, creating it if needed, using at most `max_connections` concurrent connections.

    Each task commits independently. Give the table a primary key so a retried task fails instead of adding duplicates.
    """
    options = {
        "batchsize": str(ROWS_PER_REQUEST),
        "numPartitions": str(max_connections),
        **database.properties,
    }
    _require_utc(df).write.jdbc(database.url, table, mode="append", properties=options)


def _read(
    spark: SparkSession,
    database: Database,
    source: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    options = {
        "fetchsize": str(ROWS_PER_REQUEST),
        "preferTimestampNTZ": "true",
        **database.properties,
    }
    return _require_utc(
        spark.read.jdbc(database.url, source, predicates=predicates, properties=options)
    )


def _require_utc(df: DataFrame) -> DataFrame:
    if any(data_type == "timestamp_ntz" for _, data_type in df.dtypes):
        time_zone_class = df.sparkSession._jvm.java.util.TimeZone
        if not time_zone_class.getDefault().hasSameRules(
            time_zone_class.getTimeZone("UTC")
        ):
            raise OrderloomError(
                "timestamps would shift on the way; start all JVMs with -Duser.timezone=UTC"
            )
    return df


def _quoted_column(
    spark: SparkSession, database: Database, table: str, column: str
) -> str:
    """Resolve a column name case-insensitively and quote it for the database's JDBC dialect."""
    column_names = _read(spark, database, table).columns
    resolved_name = next(
        (name for name in column_names if name.lower() == column.lower()), None
    )
    if resolved_name is None:
        raise OrderloomError(f"{table} has no column {column}")
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(resolved_name)


def _compute_slice_boundaries(
    spark: SparkSession,
    database: Database,
    table: str,
    key_col: str,
    num_partitions: int,
) -> list[int]:
    """Compute partition boundaries from a database-side key histogram, repeatedly splitting oversized buckets."""

    def query_key_ranges(*sources: str) -> list[_KeyRange]:
        queries = (
            f"SELECT MIN({key_col}) AS low, MAX({key_col}) AS high, COUNT({key_col}) AS n FROM {source}"
            for source in sources
        )
        range_stats = read_database_query(
            spark, database, " UNION ALL ".join(queries)
        ).collect()
        return [_KeyRange(*map(int, row)) for row in range_stats if row.n]

    def build_histogram_sql(low: int, high: int) -> str:
        midpoint = (low + high + 1) // 2
        stride = (high - low) // HISTOGRAM_BUCKETS + 1
        bucket_sql = f"SELECT {key_col}, FLOOR(({key_col} - ({midpoint})) / {stride}) AS bucket FROM {table}"
        return f"({bucket_sql} WHERE {key_col} BETWEEN {low} AND {high}) bucketed GROUP BY bucket"

    ranges = query_key_ranges(table)
    rows_per_partition = sum(key_range.rows for key_range in ranges) / num_partitions
    while oversized_ranges := {
        key_range
        for key_range in ranges
        if key_range.rows > rows_per_partition / 2 and key_range.low < key_range.high
    }:
        ranges = [
            *(set(ranges) - oversized_ranges),
            *query_key_ranges(
                *(build_histogram_sql(low, high) for low, high, _ in oversized_ranges)
            ),
        ]

    boundaries, cumulative_rows = [], 0
    for key_range in sorted(ranges):
        if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
            boundaries.append(key_range.low)
        cumulative_rows += key_range.rows
    return boundaries
