"""Test feed parsing and ingestion. The malformed response bodies are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from fundgauge import api
from fundgauge.jobs.ingest import PRICE_FEED, load_macro, load_quotes, load_registry
from fundgauge.jobs.reload import reload_ranges
from fundgauge.sources import folders, paging
from fundgauge.sources.json_blocks import (
    extract_block_records,
    parse_block,
    with_record_count,
)
from fundgauge.sources.schemas import DATE_RANGE_SCHEMA
from fundgauge.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import (
    cast_metrics_to_float,
    extract_complete_quotes,
    parse_records,
)
from tests.support import (
    assert_same_rows,
    day,
    query_definition_rows,
    make_fund,
    read_input_table,
    append_input_file,
    make_page,
    make_quote,
    rows,
    collect_as_strings,
    utc,
    write_tables,
)

QUOTE_FIELDS = brute_force.QUOTE_FIELDS


def make_responses_df(spark, bodies):
    schema = "sent string, error string, body string"
    return spark.createDataFrame([(body, None, body) for body in bodies], schema)


def test_parse_block_accepts_only_strictly_valid_json(spark):
    invalid = [
        "",
        " ",
        "[{}] x",
        "{} {}",
        "{},{}",
        "[{}],[{}]",
        "[{},]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"history": [{}]',
        "[[]]]",
        "1],[2",
        '{"a": "\t"}',
        "<html/>",
        None,
    ]
    invalid += ['[{}], "a": 1', '[]], "a": [[]']
    empty = [
        "[]",
        "{}",
        "null",
        " 7 ",
        '"text"',
        '{"History": [{}]}',
        '{"history": {"a": 1}}',
    ]
    empty += ['{"history": "[{}]"}', '[{"history": null}, {"history": [{}]}]']
    empty += ['[[{"history": [{}]}]]', r'[{"histor\u0079": null}, {"history": [{}]}]']
    empty += [json.dumps(['{"history": [{}]}']), json.dumps('{"history": [{}]}')]
    single = ['\n[1, {"history": [{}]}]\n', '[null, {"history": [{}]}]']
    single += [r'{"histor\u0079": [{}]}']
    expected = {
        **dict.fromkeys(invalid),
        **dict.fromkeys(empty, []),
        **dict.fromkeys(single, [{}]),
    }
    assert (
        dict(parse_block(make_responses_df(spark, expected), "history").collect())
        == expected
    )


def test_duplicate_keys_use_last_value_and_no_record_is_dropped(spark):
    records = [
        '{"A": 1, "a": 2}',
        '{"a": 1, "A": null}',
        r'{"a": 1, "a": " \u044f"}',
        "null",
    ]
    records += [
        "[1]",
        json.dumps('{"a": 1}'),
        '{"b": {"a": 1}}',
        '{"b": ["{x"], "a": "{y"}',
    ]
    body = f'{{"history": [{", ".join(records)}]}}'
    parsed_df = extract_block_records(
        make_responses_df(spark, [body]), "history", ["a"]
    ).orderBy("record_no")
    assert [row["a"] for row in rows(parsed_df)] == [
        "2",
        None,
        " я",
        None,
        None,
        None,
        None,
        "{y",
    ]


def test_parsing_preserves_numeric_precision_and_string_contents(spark):
    numbers = [
        "99999999999999.99",
        "100.00004999999999999",
        "1e400",
        "-2.0E23",
        "1" * 30,
        "0.1",
    ]
    strings = ['x": 1.00000000000000000001, "', "\\", "12345678901234567890,"]
    records = ", ".join(
        f'{{"a" : {value} }}' for value in [*map(json.dumps, strings), *numbers]
    )
    invalid = [
        '{"history": [{"a": 0123456789012345.6}]}',
        '{"history": [{123456789012345.6: 1}]}',
    ]
    responses_df = make_responses_df(spark, [f'{{"history": [{records}]}}', *invalid])
    actual = [
        row["a"]
        for row in rows(
            extract_block_records(responses_df, "history", ["a"]).orderBy("record_no")
        )
    ]
    assert actual[: len(strings)] == strings
    assert list(map(Decimal, actual[len(strings) :])) == list(map(Decimal, numbers))


def random_body(rng):
    """Generate a random response body with occasional unexpected values or malformed JSON."""

    def maybe_corrupt(fragment):
        replacements = ["null", "7", '""', '"{}"', "[]", "[{}]", "{}", "true"]
        return rng.choice(replacements) if rng.random() < 0.1 else fragment

    def make_array(make_element):
        return maybe_corrupt(
            "[" + ", ".join(make_element() for _ in range(rng.randrange(4))) + "]"
        )

    def make_object(keys, make_value):
        sampled_keys = rng.choices(keys, k=rng.randrange(3))
        return maybe_corrupt(
            "{" + ", ".join(f'"{key}": {make_value()}' for key in sampled_keys) + "}"
        )

    def make_record():
        return make_object(
            "aAb", lambda: rng.choice(["null", "1", '"x"', '"{"', '"history"'])
        )

    def make_envelope():
        return make_object(
            ["history", "history", "other", "mark"], lambda: make_array(make_record)
        )

    body = make_array(make_envelope) if rng.random() < 0.7 else make_envelope()
    return rng.choice([body[:-1], body + "]", f"{body},{body}", *[body] * 17])


def test_parsing_matches_reference_parser_on_random_bodies(spark):
    rng = random.Random(11)
    bodies = {random_body(rng) for _ in range(6_000)}
    expected = {
        body: parse_records({"error": None, "body": body}, "history", "a")
        for body in bodies
    }
    responses_df = make_responses_df(spark, bodies)
    expected_counts = {
        body: None if records is None else len(records)
        for body, records in expected.items()
    }
    assert dict(with_record_count(responses_df, "history").collect()) == expected_counts
    assert_same_rows(
        extract_block_records(responses_df, "history", ["a"]),
        [
            {"sent": body, "record_no": record_no, **record}
            for body, records in expected.items()
            for record_no, record in enumerate(records or [], 1)
        ],
    )


def test_json_block_rows_match_reference_parser(spark, data_dir):
    expected = [
        {"response_id": response["response_id"], "record_no": record_no, **record}
        for response in read_input_table(data_dir, "price_pages")
        for record_no, record in enumerate(
            parse_records(response, "history", QUOTE_FIELDS) or [], 1
        )
    ]
    assert_same_rows(
        api.json_block_rows(spark, data_dir), cast_metrics_to_float(expected)
    )


def test_paged_scan_matches_reference_pagination(spark, data_dir):
    expected = []
    fetches = brute_force.group_records(
        read_input_table(data_dir, "price_pages"), "request_key", "fetched_at"
    )
    for (key, fetched_at), pages in fetches.items():
        valid_pages, is_complete = brute_force.walk(pages)
        expected.append(
            {
                "request_key": key,
                "fetched_at": fetched_at,
                "is_complete": is_complete,
                "pages_read": len(valid_pages),
                "records_read": sum(
                    len(parse_records(page, "history", ())) for page in valid_pages
                ),
                "failed_page": None if is_complete else 100 * len(valid_pages),
            }
        )
    assert_same_rows(api.paged_scan(spark, data_dir), expected)


def test_fund_and_index_ingestion_loads_only_complete_fetches(spark, data_dir):
    fund_quotes = extract_complete_quotes(read_input_table(data_dir, "price_pages"))
    assert_same_rows(
        api.ingest_fund_prices(spark, data_dir), cast_metrics_to_float(fund_quotes)
    )
    index_quotes = extract_complete_quotes(
        read_input_table(data_dir, "index_pages"), "BENCH"
    )
    assert_same_rows(
        api.ingest_index_prices(spark, data_dir, index_ticker="BENCH"),
        cast_metrics_to_float(index_quotes),
    )


def test_load_appends_idempotently_and_records_metrics(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
    first_run, second_run = (load_quotes(warehouse, PRICE_FEED) for _ in range(2))
    appended_count = len(
        extract_complete_quotes(read_input_table(awkward_dir, "price_pages"))
    )
    assert (first_run.rows_written, second_run.rows_written) == (appended_count, 0)
    assert len(warehouse.table("raw_fund_prices").tags()) == 1
    existing_count = len(read_input_table(awkward_dir, "raw_fund_prices"))
    assert warehouse.read("raw_fund_prices").count() == existing_count + appended_count

    failed_fetches = api.paged_scan(spark, awkward_dir).filter("NOT is_complete")
    failed_fetches = rows(
        failed_fetches.select("request_key", "fetched_at", "failed_page")
    )
    assert_same_rows(warehouse.read("failed_price_pages"), failed_fetches)
    assert [
        entry["figures"] for entry in api.journal(spark, str(tmp_path)).collect()
    ] == [
        {"rows_written": 0, "failed_fetches": len(failed_fetches)},
        {"rows_written": appended_count, "failed_fetches": len(failed_fetches)},
    ]


@pytest.mark.parametrize("last_changed", ["loaded_price_pages", "raw_fund_prices"])
def test_ingestion_is_exactly_once_when_new_fetches_arrive_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, last_changed
):
    pages = read_input_table(awkward_dir, "price_pages")
    warehouse_dir = write_tables(
        tmp_path, price_pages=[p for p in pages if p["request_key"] < "F10"]
    )
    original_rename = folders.rename

    def rename_then_fail(spark, source, target):
        original_rename(spark, source, target)
        if f"/{last_changed}/" in target:
            raise OSError("planned stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned stop"):
        patch.setattr(folders, "rename", rename_then_fail)
        api.ingest_fund_prices(spark, warehouse_dir, warehouse_dir)
    append_input_file(
        warehouse_dir, "price_pages", [p for p in pages if p["request_key"] >= "F10"]
    )
    api.ingest_fund_prices(spark, warehouse_dir, warehouse_dir)
    loaded_rows = rows(Warehouse.at(spark, warehouse_dir).read("raw_fund_prices"))
    assert_same_rows(
        cast_metrics_to_float(loaded_rows),
        cast_metrics_to_float(extract_complete_quotes(pages)),
    )


def test_macro_responses_are_fully_loaded_or_rejected(spark, awkward_dir, tmp_path):
    result = load_macro(Warehouse(spark, awkward_dir, str(tmp_path)))
    assert sorted(collect_as_strings(result.rows.drop("ingested_at"))) == [
        ("2024-01-01", None, "7.5", None),
        ("2024-02-01", None, "8", None),
        ("2024-03-01", None, "7.5", None),
        ("2024-03-01", None, "7.5", None),
        ("y-x-01", None, None, "4"),
    ]
    reasons = Counter(row["rejection"] for row in rows(result.failures))
    assert reasons == {"bad period": 2, "malformed XML": 2, "no answer": 2}


def test_macro_ingestion_warns_on_namespaced_or_missing_records(spark, tmp_path):
    record = (
        '<RI a="1"><n:DTS>9.1999</n:DTS><DTS b="2">1.2024</DTS><DTS>2.2024</DTS></RI>'
    )
    payloads = [record, f"{record}<n:RI><DTS>3.2024</DTS></n:RI>", "<RI><DTS/></RI>"]
    responses = [
        {
            "response_id": response_id,
            "fetched_at": utc("2024-06-18"),
            "body": f'<InflationXMLResult xmlns:n="other">{payload}</InflationXMLResult>',
        }
        for response_id, payload in enumerate(payloads)
    ]
    warehouse_dir = write_tables(tmp_path, macro_responses=responses)
    assert (
        collect_as_strings(
            api.ingest_macro(spark, warehouse_dir, warehouse_dir), "period"
        )
        == [("2024-01-01",)] * 2
    )
    warnings_df = Warehouse.at(spark, warehouse_dir).read("doubtful_macro_responses")
    warnings = dict(collect_as_strings(warnings_df, "response_id", "warning"))
    assert warnings == {"1": "records in a namespace", "2": "no records"}
    assert collect_as_strings(
        api.journal(spark, warehouse_dir).filter("needs_attention"), "step"
    ) == [("warn",)]


def test_registry_uses_latest_listing_with_funds(spark, data_dir):
    expected = brute_force.get_latest_registry(
        read_input_table(data_dir, "registry_responses")
    )
    assert_same_rows(api.ingest_registry(spark, data_dir), expected)


def test_listings_without_funds_do_not_overwrite_registry(spark, tmp_path):
    def make_listing(response_id, name):
        body = json.dumps({"securities": [{"SECID": "NEW", "SECNAME": name}]})
        return {
            "response_id": response_id,
            "fetched_at": utc(f"2024-01-1{response_id}"),
            "body": body,
        }

    share_listings = [
        make_listing(response_id, "Plain share") for response_id in range(1, 8)
    ]
    warehouse_dir = write_tables(
        tmp_path, raw_fund_info=[make_fund("OLD")], registry_responses=share_listings
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    assert load_registry(warehouse) == 0
    assert collect_as_strings(warehouse.read("raw_fund_info"), "secid") == [("OLD",)]
    write_tables(tmp_path, registry_responses=[make_listing(0, "Some ETF")])
    assert load_registry(warehouse) == 1
    assert collect_as_strings(warehouse.read("raw_fund_info"), "secid") == [("NEW",)]


def test_sync_appends_planned_dates_idempotently(spark, data_dir, tmp_path):
    outcomes, appended_rows = brute_force.simulate_sync(
        query_definition_rows("sync_plan", data_dir),
        read_input_table(data_dir, "price_pages"),
    )
    assert_same_rows(api.sync_prices(spark, data_dir, str(tmp_path)), outcomes)
    assert api.journal(spark, str(tmp_path)).first()["figures"] == {
        "tickers_succeeded": sum(outcome["status"] != "failed" for outcome in outcomes),
        "tickers": len(outcomes),
        "rows_loaded": len(appended_rows),
    }
    assert not any(
        row["rows_loaded"]
        for row in rows(api.sync_prices(spark, data_dir, str(tmp_path)))
    )
    table = Warehouse(spark, data_dir, str(tmp_path)).table("raw_fund_prices")
    assert_same_rows(
        cast_metrics_to_float(rows(table.without_seed().read())),
        cast_metrics_to_float(appended_rows),
    )


def test_sync_does_not_parse_superseded_or_unplanned_fetches(
    spark, tmp_path, monkeypatch
):
    records = [("2024-06-03", 1)]
    pages = [
        make_page(1, "A", records, "2024-06-04"),
        make_page(2, "B", records, "2024-06-05"),
    ]
    pages += [
        make_page(3, "B", records, "2024-06-06"),
        make_page(4, "UNLISTED", records, "2024-06-07"),
    ]
    warehouse_dir = write_tables(
        tmp_path, raw_fund_info=[make_fund("A"), make_fund("B")], price_pages=pages
    )
    parsed_ids = []
    original_decode = paging.decode_pages

    def spy_decode_pages(pages_df):
        parsed_ids.extend(collect_as_strings(pages_df, "response_id"))
        return original_decode(pages_df)

    monkeypatch.setattr(paging, "decode_pages", spy_decode_pages)
    api.sync_prices(spark, warehouse_dir, warehouse_dir)
    assert sorted(parsed_ids) == [("1",), ("3",)]


@pytest.fixture
def with_gaps(tmp_path):
    """Write two funds with no prices for 4 to 6 June. Only fund A's latest fetch is complete."""
    trade_dates = [f"2024-06-0{day_of_month}" for day_of_month in range(3, 8)]
    records = [*zip(trade_dates, [1, 2, None, 4, 5]), (trade_dates[1], 2)]
    pages = [make_page(1, "A", records), make_page(2, "B", records, "2024-06-17")]
    pages += [make_page(3, "B", [], start=100)]
    return write_tables(
        tmp_path,
        raw_fund_prices=[
            make_quote(ticker, trade_date, 9)
            for ticker in "AB"
            for trade_date in trade_dates[::4]
        ],
        raw_index_prices=[
            make_quote("IDX", trade_date, 1) for trade_date in trade_dates
        ],
        price_pages=pages,
    )


def test_gap_backfill_is_idempotent(spark, with_gaps):
    assert sorted(
        collect_as_strings(api.reload_price_ranges(spark, with_gaps, with_gaps))
    ) == [
        ("A", "2024-06-04", "2024-06-06", "loaded", "4", "2"),
        ("B", "2024-06-04", "2024-06-06", "failed", "0", "0"),
    ]
    assert api.journal(spark, with_gaps).first().figures == {
        "rows_written": 4,
        "failed_ranges": 1,
    }
    rerun_df = api.reload_price_ranges(spark, with_gaps, with_gaps)
    assert min(collect_as_strings(rerun_df)) == (
        "A",
        "2024-06-05",
        "2024-06-05",
        "loaded",
        "0",
        "0",
    )
    assert Warehouse.at(spark, with_gaps).read("raw_fund_prices").count() == 4 + 4


def test_open_ended_and_overlapping_ranges_append_each_record_once(spark, with_gaps):
    ranges = [("A", None, day("2024-06-04")), *[("A", day("2024-06-04"), None)] * 2]
    warehouse = Warehouse.at(spark, with_gaps)
    outcomes_df = reload_ranges(
        warehouse, spark.createDataFrame(ranges, DATE_RANGE_SCHEMA), day("2024-06-07")
    )
    assert sorted(collect_as_strings(outcomes_df)) == [
        ("A", "2018-01-01", "2024-06-04", "loaded", "3", "1"),
        *[("A", "2024-06-04", "2024-06-06", "loaded", "4", "2")] * 2,
    ]
    assert warehouse.read("raw_fund_prices").count() == 4 + 5


def test_reconciliation_detects_revised_and_missing_quotes(spark, data_dir):
    stored_by_key = {
        (row["fund_ticker"], row["trade_date"]): row
        for row in query_definition_rows("stg_fund_prices", data_dir)
    }
    latest_dates = dict(sorted(stored_by_key))
    feed_quotes = extract_complete_quotes(read_input_table(data_dir, "price_pages"))
    expected = []
    for row in query_definition_rows(
        "stg_fund_prices", data_dir, raw_fund_prices=feed_quotes
    ):
        ticker = row["fund_ticker"]
        trade_date = row["trade_date"]
        stored_row = stored_by_key.get((ticker, trade_date), {})
        if (
            ticker in latest_dates
            and trade_date <= latest_dates[ticker]
            and stored_row != row
        ):
            expected.append(
                {
                    "fund_ticker": ticker,
                    "trade_date": trade_date,
                    "finding": "revised" if stored_row else "missing",
                    "stored_close": stored_row.get("close_price"),
                    "feed_close": row["close_price"],
                    "stored_volume_rub": stored_row.get("volume_rub"),
                    "feed_volume_rub": row["volume_rub"],
                }
            )
    assert_same_rows(api.feed_reconciliation(spark, data_dir), expected)


def test_feed_health_counts_every_response(spark, awkward_dir):
    block_by_table = {
        "registry_responses": "securities",
        "price_pages": "history",
        "index_pages": "history",
    }
    expected = [("macro_responses", "2024-06-18", 11, 6, 2, 5)]
    for table, block in block_by_table.items():
        responses = [
            {**row, "day": row["fetched_at"].date()}
            for row in read_input_table(awkward_dir, table)
        ]
        for (fetch_date,), daily_responses in brute_force.group_records(
            responses, "day"
        ).items():
            parsed = [
                parse_records(response, block, ()) for response in daily_responses
            ]
            record_count = sum(len(records or []) for records in parsed)
            expected.append(
                (
                    table,
                    fetch_date,
                    len(parsed),
                    parsed.count(None),
                    parsed.count([]),
                    record_count,
                )
            )
    actual = collect_as_strings(api.feed_health(spark, awkward_dir))
    assert sorted(actual) == sorted(tuple(map(str, row)) for row in expected)
