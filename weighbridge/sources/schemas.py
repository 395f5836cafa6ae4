"""Explicit schemas for the tables that can be read as streams."""

_FEATURE_COLUMNS_DDL = ", ".join(f"feature{number} double" for number in range(1, 11))

STREAM_SCHEMAS = {
    "offers": (
        "offer_id long, portfolio_id long, customer_id long, tier int, subtier int,"
        " amount double, rate double, created_at timestamp_ntz"
    ),
    "prospects": f"prospect_id long, {_FEATURE_COLUMNS_DDL}, seen_at timestamp_ntz",
    "score_log": (
        "score_id long, customer_id long, campaign_id long, side string,"
        " probability array<double>, treatment int, label int, scored_at timestamp_ntz"
    ),
    "judgments": (
        "judgment_id long, profile_id long, parent_path string, crit_a string, crit_b string,"
        " ratio double, submitted_at timestamp_ntz"
    ),
    "readings": (
        "reading_id long, series_id long, market_id long, ts timestamp_ntz, y double, x double,"
        " received_at timestamp_ntz"
    ),
    "doc_arrays": (
        "row_id long, header_id long, list_name string,"
        " code array<string>, descr array<string>, qty array<string>"
    ),
}
