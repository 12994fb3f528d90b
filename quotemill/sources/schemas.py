"""Schemas and column constraints for the input and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

PRICE_TYPE = "decimal(12,4)"
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_KEY = ("ticker", "date")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Schemas of the tables in an input or landing folder.
SCHEMAS: dict[str, Schema] = {
    "raw_stock_prices": {
        "id": "string",
        "ticker": "string",
        "date": "date",
        **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
        "volume": "bigint",
        "created_at": "timestamp_ntz",
    },
    "stock_metadata": {
        "ticker": "string",
        "company_name": "string",
        "sector": "string",
        "industry": "string",
        "market_cap": "bigint",
        "country": "string",
        "exchange": "string",
        "currency": "string",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "market_indices": {
        "id": "string",
        "index_name": "string",
        "date": "date",
        "close_price": PRICE_TYPE,
        "volume": "bigint",
        "created_at": "timestamp_ntz",
    },
    "run_logs": {
        "id": "string",
        "job_name": "string",
        "execution_date": "date",
        "status": "string",
        "records_processed": "int",
        "error_message": "string",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    "price_extracts": {
        "extract_id": "bigint",
        "batch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "ticker": "string",
        "date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
    },
    "quote_payloads": {
        "payload_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "ticker_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "request_type": "string",
        "ticker": "string",
        "company_name": "string",
        "sector": "string",
        "exchange": "string",
    },
    "corporate_actions": {
        "notice_id": "bigint",
        "announced_at": "timestamp_ntz",
        "ticker": "string",
        "ex_date": "date",
        "action_type": "string",
        "new_shares": "int",
        "old_shares": "int",
        "cash_amount": PRICE_TYPE,
        "is_cancelled": "boolean",
    },
}


def _select_fields(table: str, *columns: str) -> Schema:
    return {column: SCHEMAS[table][column] for column in columns}


def _fields_of_type(data_type: str, *columns: str) -> Schema:
    return dict.fromkeys(columns, data_type)


# Lineage columns stored with each bar: its source delivery, so that late-arriving older data cannot overwrite newer
# values, and the commits that inserted and last wrote it. All are null for bars adopted from external data.
LINEAGE_SCHEMA = {
    "fetched_at": "timestamp_ntz",
    **_fields_of_type("bigint", "delivery_id", "inserted_in", "written_in"),
}

# Schemas of the warehouse tables that can be read as empty before their first write.
WAREHOUSE_SCHEMAS: dict[str, Schema] = {
    "raw_stock_prices": {**SCHEMAS["raw_stock_prices"], **LINEAGE_SCHEMA},
    "stock_metadata": SCHEMAS["stock_metadata"],
    "market_indices": SCHEMAS["market_indices"],
    "run_logs": {
        **SCHEMAS["run_logs"],
        **_fields_of_type("bigint", "records_processed", "tickers_processed"),
    },
    "rejected_payloads": {**SCHEMAS["quote_payloads"], "reason": "string"},
    "rejected_extracts": {**SCHEMAS["price_extracts"], "reason": "string"},
    "rejected_requests": {**SCHEMAS["ticker_requests"], "reason": "string"},
    "fct_portfolio_analytics": {
        **_select_fields("stock_metadata", "ticker", "company_name", "sector"),
        "analysis_date": "date",
        "current_price": PRICE_TYPE,
        "current_volume": "bigint",
        **_fields_of_type("double", "volatility_30d", "rsi_14"),
        "trend_signal": "string",
        **_fields_of_type(
            "double", "return_1d", "return_20d", "return_ytd", "return_90d"
        ),
        **_fields_of_type(
            "double",
            "avg_volume_30d",
            "sharpe_ratio",
            "max_drawdown_20d",
            "win_rate_pct",
        ),
        **_fields_of_type(
            "double",
            "sector_return_1d",
            "sector_return_20d",
            "sector_volatility",
            "sector_sharpe_ratio",
        ),
        **_fields_of_type("double", "excess_return_1d", "excess_return_20d"),
        **_fields_of_type(
            "string", "performance_grade", "risk_category", "recommendation"
        ),
    },
    "latest_bars": {
        **_select_fields(
            "raw_stock_prices", "ticker", "date", "close", "volume", "adj_close"
        ),
        "fetched_at": "timestamp_ntz",
    },
    "current_indicators": {
        **_select_fields("raw_stock_prices", "ticker", "date", "close"),
        **_fields_of_type(
            "double", "sma_20", "sma_50", "macd", "rsi_14", "pct_change_1d"
        ),
        **_fields_of_type("string", "trend_signal", "rsi_signal"),
        "revision": "bigint",
    },
    "seen_extracts": {
        **_select_fields("price_extracts", "extract_id", "ticker", "close", "volume"),
        "fetch_date": "date",
    },
    "feed_quality": {
        "fetch_date": "date",
        **_fields_of_type(
            "bigint",
            "record_count",
            "ticker_count",
            "null_close_count",
            "zero_volume_count",
        ),
        "passed": "boolean",
    },
    "seen_run_events": _select_fields(
        "run_logs", "id", "job_name", "execution_date", "status", "created_at"
    ),
    "run_durations": {
        "start_id": "string",
        **_select_fields("run_logs", "job_name", "execution_date"),
        "start_time": "timestamp_ntz",
        "outcome": "string",
        "duration_seconds": "double",
    },
}

# Maximum string lengths, in code points, that the base tables accept.
MAX_TEXT_LENGTHS = {
    "ticker": 10,
    "company_name": 255,
    "sector": 100,
    "industry": 100,
    "country": 50,
    "exchange": 50,
    "currency": 10,
    "index_name": 50,
    "job_name": 100,
    "status": 20,
}

# Columns required on insert because they are non-nullable and have no default.
REQUIRED_COLUMNS = {
    "raw_stock_prices": BAR_KEY,
    "stock_metadata": ("ticker",),
    "market_indices": ("index_name", "date"),
    "run_logs": ("job_name", "execution_date", "status"),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
