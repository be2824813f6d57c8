"""The connector against made-up services: files behind a URL, and functions that misbehave."""

import io
import json
import urllib.request
from collections import Counter

from pyspark import TaskContext

from fundgauge import api
from fundgauge.jobs.fetch import land_pages
from fundgauge.sources.live_feed import Pace, fetch_responses, make_url_reader
from fundgauge.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_fund,
    make_quote,
    rows,
    collect_as_strings,
    write_tables,
)


def test_paging_and_retries(spark):
    calls = Counter()

    def read_page(request, start):
        ticker = request["fund_ticker"]
        calls[ticker, start] += 1
        if (
            ticker == "down"
            and start == 100
            or ticker == "flaky"
            and calls[ticker, start] == 1
        ):
            raise TimeoutError("no answer")
        if ticker == "flaky" and calls[ticker, start] == 2:
            return '{"history": ['
        length = int(ticker) if ticker.isdigit() else 150
        offset = 0 if ticker == "stuck" else start
        return json.dumps([{}, {"history": list(range(length))[offset : offset + 100]}])

    tickers = ["0", "99", "100", "250", "flaky", "down", "stuck"]
    wanted = spark.createDataFrame(
        [(ticker,) for ticker in tickers], "fund_ticker string"
    )
    landed = rows(
        fetch_responses(wanted, read_page, Pace(3, page_pause=0, retry_pause=0))
    )
    answered = Counter(row["request_key"] for row in landed if row["error"] is None)
    assert answered == {
        "0": 1,
        "99": 1,
        "100": 2,
        "250": 3,
        "flaky": 2,
        "down": 1,
        "stuck": 1,
    }
    failed = Counter(row["request_key"] for row in landed if row["error"])
    assert failed == {"flaky": 4, "down": 3, "stuck": 3}


def test_every_connection_is_used_even_after_a_shuffle_by_ticker(spark):
    def read_page(request, start):
        return str(TaskContext.get().partitionId())

    connections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = spark.range(200).selectExpr("string(id) AS fund_ticker").distinct()
    landed = rows(fetch_responses(wanted, read_page, Pace(connections)))
    assert len({row["body"] for row in landed}) == connections


def test_a_long_plan_is_landed_in_waves_that_cover_each_fund_once(spark, tmp_path):
    plan = spark.range(40).selectExpr(
        "string(id) AS fund_ticker", "id < 30 AS needs_request"
    )
    warehouse = Warehouse.at(spark, str(tmp_path))
    pace = Pace(connections=2, requests_per_task=5)
    landed = rows(land_pages(warehouse, plan, lambda request, start: "{}", pace))
    assert sorted(int(row["request_key"]) for row in landed) == list(range(30))
    assert len({row["response_id"] for row in landed}) == 30
    assert len(warehouse.table("price_pages").tags()) == 3


def test_pages_land_once_when_tasks_are_lost_midway(spark, tmp_path):
    asked = []

    def read_page(request, start):
        asked.append(request)
        if TaskContext.get().attemptNumber() == 0 and len(asked) == 300:
            raise RuntimeError("made-up loss of an executor")
        return str(TaskContext.get().attemptNumber())

    plan = spark.range(900).selectExpr(
        "string(id) AS fund_ticker", "true AS needs_request"
    )
    landed = rows(
        land_pages(Warehouse.at(spark, str(tmp_path)), plan, read_page, Pace(2))
    )
    assert sorted(int(row["request_key"]) for row in landed) == list(range(900))
    assert {row["body"] for row in landed} == {"1"}


def test_a_payload_is_posted_with_the_requested_days(monkeypatch):
    def echo(call, timeout):
        return io.BytesIO(
            f"{call.get_method()} {call.headers} {call.data.decode()}".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", echo)
    read_page = make_url_reader(
        "https://feed.invalid/", "<ask>{first} {last}</ask>", {"Action": "a"}
    )
    request = {
        "fund_ticker": "",
        "from_date": day("2018-01-01"),
        "till_date": day("2024-06-18"),
    }
    assert (
        read_page(request, 0) == "POST {'Action': 'a'} <ask>2018-01-01 2024-06-18</ask>"
    )


def test_an_empty_folder_is_filled_from_the_four_services(spark, tmp_path):
    def history(april, may):
        closes = {"2024-04-30": april, "2024-05-31": may}
        return json.dumps(
            {"history": [{"TRADEDATE": d, "CLOSE": c} for d, c in closes.items()]}
        )

    month = "<RI><DTS>05.2024</DTS><KeyRate>16</KeyRate><infVal>0</infVal></RI>"
    answers = {
        api.fetch_listing: json.dumps(
            {"securities": [{"SECID": "AAA", "SECNAME": "An ETF"}]}
        ),
        api.fetch_index: history(100, 104),
        api.fetch_macro: f"<a><InflationXMLResult>{month}</InflationXMLResult></a>",
        api.fetch_prices: history(10, 11),
    }
    folder = str(tmp_path)
    for fetch, body in answers.items():
        service = tmp_path / f"{fetch.__name__}.txt"
        service.write_text(body)
        fetch(spark, folder, service.as_uri(), folder)
        if fetch is api.fetch_listing:
            api.ingest_registry(spark, folder, folder)
    published = api.daily_refresh(spark, folder, folder).filter(
        "report_month = '2024-05-01'"
    )
    assert collect_as_strings(published) == [
        ("AAA", "2024-05-01", "0.1000", "0.0400", "0.1000", "0.0600", "16.00", None)
    ]


def test_fetched_pages_feed_the_next_sync(spark, tmp_path):
    service = tmp_path / "service"
    service.mkdir()
    body = json.dumps({"history": [{"TRADEDATE": "2024-06-14", "CLOSE": 5}]})
    for name in ("OLD-2024-06-11-2024-06-17-0", "NEW 1-2018-01-01-2024-06-17-0"):
        (service / name).write_text(body)
    folder = write_tables(
        tmp_path / "data",
        raw_fund_info=[make_fund("OLD"), make_fund("new 1"), make_fund("DONE")],
        raw_fund_prices=[
            make_quote("OLD", "2024-06-10", 4),
            make_quote("DONE", "2024-06-17", 4),
        ],
    )
    url = service.as_uri() + "/{ticker}-{first}-{last}-{start}"
    landed = [
        row
        for _ in range(2)
        for row in rows(api.fetch_prices(spark, folder, url, folder))
    ]
    assert len({row["response_id"] for row in landed}) == 4
    assert sorted(collect_as_strings(api.sync_prices(spark, folder, folder))) == [
        ("DONE", "incremental", "skipped", "0", "2024-06-17"),
        ("NEW 1", "backfill", "loaded", "1", "2024-06-14"),
        ("OLD", "incremental", "loaded", "1", "2024-06-14"),
    ]
