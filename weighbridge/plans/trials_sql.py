"""DuckDB reference queries for the CSV jobs, run against the archived lines."""

_COLUMN_SQL_TYPES = {
    "id": "BIGINT",
    **{f"feature{i}": "DOUBLE" for i in range(1, 11)},
    "treatment": "INT",
    "label": "INT",
}
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"

_SPLIT_LINES = f"""
    SELECT file_name, string_split(line_text, ',') AS fields
    FROM trial_lines WHERE line_text NOT IN ('', '{",".join(_COLUMN_SQL_TYPES)}')
"""

_ALL_FIELDS_VALID = " AND ".join(
    f"""(fields[{index}] = '' OR try_cast(fields[{index}] AS {sql_type}) IS NOT NULL
         AND regexp_full_match(fields[{index}], '{_DECIMAL_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN}'))"""
    for index, sql_type in enumerate(_COLUMN_SQL_TYPES.values(), start=1)
)

_TYPED_COLUMNS = ", ".join(
    f"if(status = 'ok', try_cast(fields[{index}] AS {sql_type}), NULL) AS {name}"
    for index, (name, sql_type) in enumerate(_COLUMN_SQL_TYPES.items(), start=1)
)

LOADED_LINES = f"""
    SELECT file_name,
           CASE WHEN len(fields) <> 13 THEN 'field_count'
                WHEN {_ALL_FIELDS_VALID} THEN 'ok' ELSE 'bad_value' END
               AS status,
           {_TYPED_COLUMNS}
    FROM ({_SPLIT_LINES})
"""

COLUMN_TYPES = f"""
    SELECT file_name, column_name,
           CASE WHEN bool_and(field = '') THEN 'empty'
                WHEN bool_and(regexp_full_match(field, '({_INTEGER_PATTERN})?')) THEN 'integer'
                WHEN bool_and(regexp_full_match(field, '({_DECIMAL_PATTERN})?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (field <> '') AS n_values, count(*) FILTER (field = '') AS n_empty
    FROM (
        SELECT file_name, unnest({list(_COLUMN_SQL_TYPES)}) AS column_name, unnest(fields) AS field
        FROM ({_SPLIT_LINES}) WHERE len(fields) = 13
    )
    GROUP BY ALL
"""

COMPLETE_LINES = f"""
    SELECT try_cast(fields AS DOUBLE[]) AS numbers FROM ({_SPLIT_LINES})
    WHERE len(fields) = 13 AND list_bool_and([regexp_full_match(f, '{_DECIMAL_PATTERN}') FOR f IN fields])
      AND list_bool_and([isfinite(number) FOR number IN numbers])
"""
