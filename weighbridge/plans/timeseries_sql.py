"""DuckDB reference queries for the time-series jobs that do not fit a model."""

LATEST_READINGS = """
    SELECT series_id, ts, reading_id, market_id,
           if(isnan(y), NULL, y) AS y, if(isnan(x), NULL, x) AS x
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY reading_id DESC) = 1
"""

DIFFERENCES = f"""
    SELECT series_id, ts, y - lag(y IGNORE NULLS) OVER in_time AS dy,
           x - lag(x IGNORE NULLS) OVER in_time AS dx
    FROM ({LATEST_READINGS}) WINDOW in_time AS (PARTITION BY series_id ORDER BY ts)
"""
