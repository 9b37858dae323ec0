"""DuckDB SQL equivalents of the ingestion queries, used as reference implementations in the tests."""

from orderloom.schema import FEED_COLUMNS, FEED_FIELDS

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_TYPE_FORMATS = {
    "int": ("INTEGER", _INTEGER_PATTERN),
    "bigint": ("BIGINT", _INTEGER_PATTERN),
    "double": ("DOUBLE", _NUMBER_PATTERN),
    "decimal(9,6)": ("DECIMAL(9,6)", _NUMBER_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}
_RANGE_CHECKS = {"DOUBLE": "isfinite({})", "TIMESTAMP": "year({}) > 0"}


def _cast_field_sql(position: int, data_type: str) -> str:
    if data_type == "string":
        return f"f[{position}]"
    sql_type, pattern = _TYPE_FORMATS[data_type]
    cast_expr = f"TRY_CAST(f[{position}] AS {sql_type})"
    in_range = _RANGE_CHECKS.get(sql_type, "true").format(cast_expr)
    return f"CASE WHEN regexp_full_match(f[{position}], '{pattern}') AND {in_range} THEN {cast_expr} END"


_FIELD_POSITIONS = list(enumerate(FEED_FIELDS, start=1))
_TYPE_ERROR_CASES = " ".join(
    f"WHEN f[{position}] IS NOT NULL AND {field.name} IS NULL THEN '{field.name}'"
    for position, field in _FIELD_POSITIONS
)
_FIELD_WIDTHS = [
    (position, field.name, field.width)
    for position, field in _FIELD_POSITIONS
    if field.width
]
_WIDTH_ERROR_CASES = " ".join(
    f"WHEN length(rtrim({name}, ' ')) > {width} THEN '{name}'"
    for _, name, width in _FIELD_WIDTHS
)

FEED_COLUMN_LIST = ", ".join(FEED_COLUMNS)

SPLIT_LINES = r"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^\t"]*)(\t("([^"]|"")*"|[^\t"]*))*') THEN [
        CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') WHEN x != '' THEN x END
        FOR x IN regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^\t"]*)\t', 1)
    ] END AS f
    FROM feed_lines
)"""

VALIDATED_LINES = f"""{SPLIT_LINES},
typed AS (
    SELECT *, {", ".join(f"{_cast_field_sql(position, field.type)} AS {field.name}" for position, field in _FIELD_POSITIONS)}
    FROM split WHERE line_no != 1
),
faults AS (
    SELECT *, len(f) IS DISTINCT FROM 27 AS bad_shape,
           CASE {_TYPE_ERROR_CASES} END AS bad_type, CASE {_WIDTH_ERROR_CASES} END AS bad_width
    FROM typed
),
judged AS (
    SELECT *,
           CASE WHEN bad_shape THEN 'shape' WHEN bad_type IS NOT NULL THEN 'type'
                WHEN bad_width IS NOT NULL THEN 'width' END AS reason,
           CASE WHEN NOT bad_shape THEN coalesce(bad_type, bad_width) END AS field_name
    FROM faults
)"""

PROFILE_FEED_FILES = f"""
WITH {SPLIT_LINES},
names AS (
    SELECT file_name, len(f) AS fields, generate_subscripts(f, 1) AS field_position,
           replace(replace(lower(coalesce(unnest(f), '')), ' ', '_'), '-', '_') AS column_name
    FROM split WHERE line_no = 1
),
cells AS (
    SELECT file_name, len(f) AS fields, generate_subscripts(f, 1) AS field_position, unnest(f) AS v, line_no
    FROM split WHERE line_no != 1
),
inferred AS (
    SELECT file_name, field_position, column_name,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN count(v) = count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '{_INTEGER_PATTERN}')) THEN 'integer'
                WHEN count(v) = count(v) FILTER (regexp_full_match(v, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(v AS DOUBLE)))
                THEN 'float' ELSE 'text' END AS inferred_type,
           count(line_no) - count(v) AS null_count, max(length(v)) AS longest, max(TRY_CAST(v AS BIGINT)) AS greatest
    FROM names LEFT JOIN cells USING (file_name, fields, field_position)
    GROUP BY ALL
)
SELECT file_name, field_position::INTEGER AS field_position, column_name,
       count(*) OVER (PARTITION BY file_name, column_name) > 1 AS name_clash, inferred_type, null_count,
       (CASE inferred_type WHEN 'text' THEN longest END)::INTEGER AS max_length,
       CASE inferred_type WHEN 'integer' THEN greatest END AS max_integer
FROM inferred
"""

CHECK_FIELD_WIDTHS = f"""
WITH {SPLIT_LINES},
widths (field_position, field_name, max_width) AS (VALUES {", ".join(map(str, _FIELD_WIDTHS))}),
cells AS (
    SELECT file_name, line_no, generate_subscripts(f, 1) AS field_position, unnest(f) AS v
    FROM split WHERE line_no != 1 AND len(f) = 27
)
SELECT file_name, line_no, field_name, max_width, length(rtrim(v, ' '))::INTEGER AS actual_length
FROM cells JOIN widths USING (field_position)
WHERE actual_length > max_width
"""

QUARANTINE_MALFORMED_LINES = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, reason, field_name, line_text FROM judged WHERE reason IS NOT NULL
"""

QUARANTINE_NULL_IDS = """
SELECT *, concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id' END,
                         CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                         CASE WHEN product_id IS NULL THEN 'product_id' END) AS reason
FROM stg_orders WHERE reason != ''
"""

STAGE_NEW_FILES = f"""
WITH {VALIDATED_LINES},
verdicts AS (
    SELECT file_name,
           CASE WHEN file_name IN (SELECT file_name FROM load_files) THEN 'skipped'
                WHEN count(reason) > 0 THEN 'refused' ELSE 'loaded' END AS status
    FROM feed_lines LEFT JOIN judged USING (file_name, line_no) GROUP BY file_name
),
file_ids AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) + (
        SELECT coalesce(max(file_id), 0) FROM (SELECT file_id FROM load_files UNION SELECT file_id FROM stg_orders)
    ) AS file_id
    FROM verdicts WHERE status = 'loaded'
),
appended AS (
    SELECT file_name,
           row_number() OVER (ORDER BY file_name, line_no) + (SELECT coalesce(max(id), 0) FROM stg_orders) AS id
    FROM judged JOIN file_ids USING (file_name)
)
SELECT file_name, status, file_id, count(id) AS rows_added, min(id) AS first_id, max(id) AS last_id
FROM verdicts LEFT JOIN file_ids USING (file_name) LEFT JOIN appended USING (file_name)
GROUP BY ALL
"""

FEED_ROUND_TRIP = f"SELECT {FEED_COLUMN_LIST} FROM stg_orders"
