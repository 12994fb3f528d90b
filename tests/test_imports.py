import os
from datetime import UTC, datetime

import pytest

from quotemill.cli import main
from quotemill.jobs.checks import QualityFailure
from quotemill.jobs.imports import import_rows
from quotemill.sources.files import scan_table
from quotemill.sources.imports import read_export
from quotemill.sources.schemas import SCHEMAS
from quotemill.sources.warehouse import BASE_TABLES, METADATA, PRICES
from tests.support import (
    NOW,
    RUN_DATE,
    assert_same_rows,
    bar,
    run_duckdb,
    make_df,
    make_response,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("kind", ["csv", "json"])
@pytest.mark.parametrize("table", BASE_TABLES)
def test_export_round_trips_and_import_is_idempotent(
    warehouse, awkward, tmp_path, table, kind
):
    export_path = tmp_path / f"export.{kind}"
    expected = run_duckdb(awkward, f"COPY {table} TO '{export_path}'; FROM {table}")
    for _ in range(2):
        assert (
            main(
                [
                    "import",
                    table,
                    str(export_path),
                    "--format",
                    kind,
                    "--warehouse",
                    warehouse.folder,
                ]
            )
            == 0
        )
    # Cast because the run log stores its counts in a wider type than the export does.
    assert_same_rows(
        warehouse.read(table).select(*SCHEMAS[table]).toArrow().cast(expected.schema),
        expected,
    )


def test_seed_import_fills_default_values(spark, warehouse, tmp_path):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text(
        'company_name,ticker,remark\n"Saws, ""Sharp""\n& Sons",A,ignored\n'
    )
    import_rows(warehouse, METADATA, read_export(spark, METADATA, str(seed_path)), NOW)
    [row] = collect_rows(warehouse.read(METADATA))
    assert (row["company_name"], row["is_active"], row["created_at"]) == (
        'Saws, "Sharp"\n& Sons',
        True,
        NOW,
    )


def test_single_invalid_row_aborts_import(spark, warehouse):
    with pytest.raises(QualityFailure, match="date: not_null"):
        import_rows(
            warehouse,
            PRICES,
            make_df(spark, PRICES, [bar("A", RUN_DATE, 1), bar("A", None, 1)]),
        )
    assert not warehouse.table(PRICES).exists


def test_saved_responses_are_landed_with_ticker_and_utc_timestamp(spark, tmp_path):
    responses = [
        make_response(0, ticker, {RUN_DATE: 5}) for ticker in ("A+B.C", "^IDX")
    ]
    folder = tmp_path / "saved" / "evening"
    folder.mkdir(parents=True)
    (folder / "notes.txt").write_text("not a response")
    for row in responses:
        file = folder / f"{row['ticker']}.json"
        file.write_text(row["body"])
        os.utime(file, (datetime(2024, 6, 27, 18, tzinfo=UTC).timestamp(),) * 2)

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            main(
                [
                    "land-responses",
                    str(tmp_path / "saved"),
                    "--landing",
                    str(tmp_path / "in"),
                ]
            )
            == 0
        )
    landed_rows = collect_rows(
        scan_table(spark, str(tmp_path / "in"), "quote_payloads"), "ticker"
    )
    assert [{**row, "payload_id": 0} for row in landed_rows] == responses
    assert landed_rows[0]["payload_id"] != landed_rows[1]["payload_id"]
