"""SQL fragments shared by the plain-SQL queries, all of which use the DuckDB dialect."""

NOW = "TIMESTAMPTZ '2025-03-05 01:00:00+00'"
DELAY_SECONDS = "(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6"
SOURCES = "(VALUES ('stock'), ('social')) AS sources(source)"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def time_bucket_sql(ts_col: str, seconds: int) -> str:
    return f"make_timestamptz(epoch_us({ts_col}) // {seconds}000000 * {seconds}000000)"


def json_field_sql(json_col: str, field: str, types: str) -> str:
    """Build SQL that extracts a top-level JSON field as a string, or NULL if its type is not in `types`."""
    return f"try(CASE WHEN json_type({json_col}, '$.{field}') IN {types} THEN json_extract_string({json_col}, '$.{field}') END)"


def is_labelled_sql(json_col: str = "attributes_json") -> str:
    flag_sql = json_field_sql(
        json_col, "injected_anomaly", "('BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"coalesce({flag_sql} IN ('true', '1', '1.0'), false)"


def top_n_rows_sql(relation: str, columns: str, order_by: str, limit: int) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS row_no, {columns} FROM {relation} QUALIFY row_no <= {limit}"""
