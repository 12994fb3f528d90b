"""Validate raw JSON payloads from the quote service and parse them into typed bars.

Each payload is accepted or rejected as a whole, and malformed input never fails the job. Parsing is done row by row
with Spark's built-in JSON functions, so it needs no shuffle or Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    case_when,
    literal,
    explode_variants,
    struct,
    with_columns,
)
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import is_small, materialize
from quotemill.sources.schemas import PRICE_TYPE

ACCEPTED = "ok"

# The service's JSON keys: the series, the bar fields, and the notices that invalidate a payload (most severe first).
SERIES_KEY = "Time Series (Daily)"
PRICE_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_KEY = "5. volume"
NOTICE_KEYS = {
    "error_message": "Error Message",
    "note": "Note",
    "information": "Information",
}

_TEXT_FIELDS = ", ".join(
    f"`{key}`: string" for key in (*PRICE_KEYS.values(), VOLUME_KEY)
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_DATE_LIST = literal(r"\A(?:(?!0000)\d{4}-\d\d-\d\d(?:,(?!\z)|\z))*+\z")
_NUMERAL = literal(r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z")
_INTEGER = literal(r"\A\s*+[+-]?\d++\s*+\z")
_PLAIN_DIGITS = literal(r"\A[-.0123456789]*+\z")
_ESCAPED_QUOTE_OR_BACKSLASH = literal(r'\\(?:["\\]|u0022)')
# Match a number outside any JSON string that exceeds double precision, plus all text since the previous match.
_LONG_NUMERAL = r"-?[\d.]{16,}+(?:[eE][+-]?\d++)?"
_UP_TO_LONG_NUMERAL = literal(
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMERAL})[-+.\deE]++)*+)({_LONG_NUMERAL})'
)


def _bar_array_type(date_type: str, price_type: str, volume_type: str) -> str:
    price_fields = ", ".join(f"{name}: {price_type}" for name in PRICE_KEYS)
    return f"array<struct<date: {date_type}, quote: struct<{price_fields}, volume: {volume_type}>>>"


def _parse_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def _parse_series(json_expr: str, schema: str) -> str:
    return _parse_json(json_expr, f"`{SERIES_KEY}` {schema}") + f".`{SERIES_KEY}`"


def _quote_long_numerals() -> str:
    """Build SQL that quotes long numbers in the body to preserve their precision.

    Spark parses unquoted numbers as doubles, even when the target type is string.
    """
    quoted_body = f"regexp_replace(body, {_UP_TO_LONG_NUMERAL}, {literal('$1"$2"')})"
    return f"if(body RLIKE {literal(rf':\s*+{_LONG_NUMERAL}')}, {quoted_body}, body)"


def _parse_with_sentinel(fields: str = "") -> str:
    """Build SQL that parses the body as an array ending in a sentinel.

    The sentinel detects trailing content, which Spark otherwise ignores after the first JSON value.
    """
    wrapped_body = "concat('[', _body, ',', to_json(map('end_marker', _marker)), ']')"
    return _parse_json(wrapped_body, f"array<struct<{fields}end_marker: string>>")


def _is_single_json_value(parsed_expr: str) -> str:
    return f"slice({parsed_expr}.end_marker, 2, 2) <=> array(_marker)"


def _parse_series_as_strings() -> str:
    """Build SQL that parses the series into an array of bars with string fields, or null if it is not a JSON object.

    A single typed pass handles nearly all payloads. It cannot diagnose errors or pick the last of duplicate series
    keys, so the rest fall back to parsing one nesting level at a time. The fallback masks escaped quotes so that a
    string cannot be mistaken for an object.
    """
    single_pass_series = f"get(_typed, 0).`{SERIES_KEY}`"
    has_single_series = (
        f"size(_keys) - size(array_remove(_keys, {literal(SERIES_KEY)})) = 1"
    )

    masked_body = f"regexp_replace(_body, {_ESCAPED_QUOTE_OR_BACKSLASH}, '_')"
    series_map = _parse_json(
        _parse_series(masked_body, "string"), "map<string, string>"
    )
    parsed_entry = struct(
        [
            "entry.key",
            _parse_json("entry.value", f"struct<{_TEXT_FIELDS}>") + " AS value",
        ]
    )
    is_object = _parse_series("body", "struct<unused: string>") + " IS NOT NULL"
    return f"""CAST(coalesce(
        if({has_single_series}, map_entries({single_pass_series}), NULL),
        if({is_object}, transform(map_entries({series_map}), entry -> {parsed_entry}), NULL)
    ) AS {_bar_array_type("string", "string", "string")})"""


def _castable_price(price_expr: str) -> str:
    """Build SQL that makes a price string safe to cast to decimal.

    The magnitude is checked as a double first, because rescaling 1e-999999999 as a decimal would exhaust the executor.
    """
    magnitude = f"abs(try_cast(if({price_expr} RLIKE {_NUMERAL}, {price_expr}, NULL) AS double))"
    return f"CASE WHEN {magnitude} < 1e-5 THEN '0' WHEN {magnitude} < 1e9 THEN {price_expr} END"


def _parse_typed_bars() -> str:
    """Build SQL that keeps the last bar per date and casts its fields, setting invalid values to null.

    In the common case of unique dates and plain decimal numbers, the whole array is cast in compiled code.
    Otherwise each bar is first sanitized to remove invalid strings that Spark's lenient casts would accept.
    """
    has_unique_dates = "size(array_distinct(_texts.date)) = size(_texts)"
    numeric_fields = ", ".join(
        f"_texts.quote.{name}" for name in (*PRICE_KEYS, "volume")
    )
    is_plain_format = f"concat_ws(',', _texts.date) RLIKE {_DATE_LIST} AND concat_ws('', {numeric_fields}) RLIKE {_PLAIN_DIGITS}"

    deduplicated_bars = "filter(_texts, (bar, i) -> array_position(reverse(_texts.date), bar.date) = size(_texts) - i)"
    price_exprs = [
        _castable_price(f"bar.quote.{name}") + f" AS {name}" for name in PRICE_KEYS
    ]
    quote_expr = struct(
        [
            *price_exprs,
            f"if(bar.quote.volume RLIKE {_INTEGER}, bar.quote.volume, NULL) AS volume",
        ]
    )
    sanitized_bars = f"""transform(
        if({has_unique_dates}, _texts, {deduplicated_bars}),
        bar -> struct(if(bar.date RLIKE {_DATE_LIST}, bar.date, NULL) AS date, {quote_expr} AS quote)
    )"""
    return f"try_cast(if({has_unique_dates} AND {is_plain_format}, _texts, {sanitized_bars}) AS {_bar_array_type('date', PRICE_TYPE, 'bigint')})"


def _status_expr() -> str:
    has_null_field = " OR ".join(
        [
            "bar.date IS NULL",
            *(f"bar.quote.{name} IS NULL" for name in (*PRICE_KEYS, "volume")),
        ]
    )
    rules = {
        "invalid_json": f"_keys IS NULL OR NOT ({_is_single_json_value('_typed')} OR {_is_single_json_value(_parse_with_sentinel())})",
        **{
            status: f"array_contains(_keys, {literal(key)})"
            for status, key in NOTICE_KEYS.items()
        },
        "missing_series": "_bars IS NULL",
        "empty_series": "size(_bars) = 0",
        "malformed_bar": f"exists(_bars, bar -> {has_null_field})",
    }
    return case_when(rules, ACCEPTED)


def _count_input_partitions(payloads_df: DataFrame) -> int:
    """Return the input file count, or the partition count for micro-batches, which report no input files."""
    return len(payloads_df.inputFiles()) or payloads_df.rdd.getNumPartitions()


def validate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``status``, ``bar_count`` and ``bars`` (null if rejected) to each payload. Does not deduplicate."""
    parallelism = payloads_df.sparkSession.sparkContext.defaultParallelism
    if is_small(payloads_df) and _count_input_partitions(payloads_df) < parallelism:
        # The JSON compresses about 20x, so even a file too small to split has enough work for every core.
        payloads_df = payloads_df.repartition(parallelism, "payload_id")
    typed_parse_expr = _parse_with_sentinel(
        f"`{SERIES_KEY}`: map<string, struct<{_TEXT_FIELDS}>>, "
    )
    parsed_df = (
        with_columns(
            payloads_df, _body=_quote_long_numerals(), _marker="string(xxhash64(body))"
        )
        .selectExpr(
            "*", "json_object_keys(body) AS _keys", f"{typed_parse_expr} AS _typed"
        )
        .selectExpr("*", f"{_parse_series_as_strings()} AS _texts")
        .selectExpr("*", f"{_parse_typed_bars()} AS _bars")
        .selectExpr("*", f"{_status_expr()} AS _status")
    )
    result_columns = {
        "status": "_status",
        "bar_count": f"if(_status = '{ACCEPTED}', size(_bars), 0L)",
        "bars": f"if(_status = '{ACCEPTED}', _bars, NULL)",
    }
    # A single-row generator stops Catalyst from inlining the parsing expressions into filters on these columns.
    return parsed_df.selectExpr(
        *payloads_df.columns, explode_variants([result_columns])
    )


def filter_bars_by_date(
    validated_df: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Filter each payload's bars to an inclusive date range. The bounds are SQL expressions and may reference columns."""
    return with_columns(
        validated_df,
        bars=f"filter(bars, bar -> bar.date BETWEEN {start_expr} AND {end_expr})",
    )


def explode_bars(validated_df: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per bar. The service has no adjusted close, so ``close`` is used."""
    payload_columns = ("payload_id", "fetched_at", "ticker")
    bars_df = validated_df.selectExpr(*payload_columns, "inline(bars)")
    return bars_df.selectExpr(
        *payload_columns,
        "date",
        *(f"quote.{name}" for name in PRICE_KEYS),
        "quote.close AS adj_close",
        "quote.volume",
    )


def get_rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Return rejected payloads with their raw body and rejection reason."""
    rejected_df = validated_df.filter(f"status <> '{ACCEPTED}'")
    return rejected_df.selectExpr(
        "payload_id", "ticker", "fetched_at", "body", "status AS reason"
    )


def get_payload_statuses(validated_df: DataFrame) -> DataFrame:
    """Return the status and bar count of each distinct payload, without its body or bars."""
    return validated_df.selectExpr(
        "payload_id", "ticker", "fetched_at", "status", "bar_count"
    ).distinct()


def classify_payloads(payloads_df: DataFrame) -> DataFrame:
    """Accept or reject each distinct payload. Deduplicates after parsing to avoid shuffling the raw JSON."""
    return get_payload_statuses(validate_payloads(payloads_df))


def parse_daily_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the bars of each distinct accepted payload.

    Duplicates are detected from the IDs alone, so only the few affected payloads go through deduplication.
    """
    duplicate_ids_df = broadcast_if_small(
        materialize(
            payloads_df.groupBy("payload_id").count().filter("count > 1").drop("count")
        )
    )
    unique_df, duplicates_df = (
        payloads_df.join(duplicate_ids_df, "payload_id", how)
        for how in ("left_anti", "left_semi")
    )
    return explode_bars(
        validate_payloads(unique_df.union(duplicates_df.dropDuplicates(["payload_id"])))
    )
