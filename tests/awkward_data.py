"""A small market dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, timedelta

from tests.support import make_fund, make_quote, utc

TICKERS = [f"F{number:02d}" for number in range(24)] + ["ФОНД1", "TAB\t", ""]
BAD_NUMBERS = ["", " ", "n/a", "NaN", "12,5", "1e30", "Infinity", "0x1F.8"]
BAD_DATES = ["2024", "2023-02-30", "05.01.2024", "2024-01-05 junk", "2024-1-5", ""]

# Price multipliers whose products often produce exact rounding ties.
ROUND_PRICE_FACTORS = [1, 1, 1.005, 1.01, 0.995, 1.025, 0.98, 1.05, 0.95]


def generate_dirty_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        "raw_fund_info": _generate_registry(rng),
        "raw_fund_prices": _generate_fund_prices(rng),
        "raw_index_prices": _generate_index_prices(rng),
        "raw_macro": _generate_macro(rng),
        "registry_responses": _generate_listings(rng),
        "price_pages": _generate_pages(rng, TICKERS + ["f01", "NEW1"]),
        "index_pages": _generate_pages(rng, ["IDX", "other", "IDX2"]),
        "macro_responses": _generate_macro_reports(),
        **_requests(rng),
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _date_range(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _random_date(rng):
    return date(2020, 6, 1) + timedelta(rng.randrange(1550))


def _random_ticker_variant(rng, ticker):
    return rng.choice([ticker, ticker, ticker.lower(), f" {ticker} "])


def _generate_quote_with_duplicates(rng, ticker, day, close):
    """Generate a quote, occasionally with duplicate or conflicting rows for the same day."""

    def make_row(lag_days, close, tradedate=str(day)):
        value = rng.choice(
            [None, 0, -5, 100.005, *(rng.randrange(10**6) for _ in range(9))]
        )
        metrics = {
            name: rng.choice([None, "n/a", -1, rng.randrange(50, 150), 99.5])
            for name in ("open", "high", "low", "volume")
        }
        ingested_at = (
            f"{day + timedelta(lag_days)} {rng.choice(['00:00', '00:00', '23:30'])}"
        )
        return make_quote(
            _random_ticker_variant(rng, ticker),
            tradedate,
            close,
            value,
            ingested_at,
            **metrics,
        )

    original = make_row(1, close)
    duplicates = [
        original,
        make_row(1, close + 1),
        make_row(rng.randrange(400), close),
        make_row(rng.randrange(400), round(close * 1.01, 6)),
        make_row(30, None),
        make_row(9, rng.choice(BAD_NUMBERS)),
        make_row(9, close, rng.choice(BAD_DATES)),
        make_row(8, f" {close:e} ", f"{day} 00:00:00"),
    ]
    return [original, *rng.sample(duplicates, rng.choice([0, 0, 0, 0, 1, 3]))]


def _generate_fund_prices(rng):
    records = []
    for ticker in TICKERS[4:]:
        start_date = date(2020, 1, 1) + timedelta(
            rng.choice([0, 0, 400, 900, 1300, 1600])
        )
        end_date = rng.choice(
            [date(2024, 6, 18), date(2024, 6, 17), date(2024, 5, 9), date(2024, 1, 9)]
        )
        halt_date, price = _random_date(rng), 100.0
        for day in _date_range(start_date, end_date):
            if day.day == 1:
                price = round(price * rng.choice(ROUND_PRICE_FACTORS), 4)
            if rng.random() < 0.15 and not 0 < (day - halt_date).days < 70:
                outlier_factor = (
                    rng.choice([0, 10, 0.5, -1]) if rng.random() < 0.01 else 1
                )
                records += _generate_quote_with_duplicates(
                    rng, ticker, day, round(price * outlier_factor, 4)
                )
    # Two funds with identical prices, one with a constant price, and one with a single quote.
    for i, day in enumerate(_date_range(date(2021, 1, 1), date(2024, 6, 1))[::20]):
        ingested_at = str(day + timedelta(1))
        records += [
            make_quote(symbol, day, 100 + i**2, 5, ingested_at)
            for symbol in TICKERS[:2]
        ]
        records.append(make_quote(TICKERS[2], day, 7, None, ingested_at))
    # Three copies of one daily series, each missing a different day.
    for i, day in enumerate(_date_range(date(2024, 1, 15), date(2024, 4, 5))):
        copies = [f"COPY{copy}" for copy in range(3) if i != copy * 10]
        records += [make_quote(copy, day, 50 + i, 5, "2024-04-06") for copy in copies]
    return [*records, make_quote(TICKERS[3], "2024-02-29", 1)]


def _generate_index_prices(rng):
    records, level = [], 3000.0
    for day in _date_range(date(2020, 3, 1), date(2024, 6, 14)):
        level = round(level * rng.uniform(0.99, 1.01), 2)
        if day.weekday() < 5 and (day.year, day.month) != (2022, 3):
            records += _generate_quote_with_duplicates(
                rng, rng.choice(["IDX"] * 19 + ["OTHER"]), day, level
            )
    return [*records, make_quote("IDX", "2023-10-31", None, loaded="2024-06-10")]


def _generate_macro(rng):
    def random_rate():
        edge_cases = [None, "-100", "-100.01", "7,5", "999.995", "7.445"]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.06
            else str(rng.randrange(1500) / 100)
        )

    months = [
        str(day)
        for day in _date_range(date(2020, 1, 1), date(2024, 5, 1))
        if day.day == 1
    ]
    return [
        {
            "period": period,
            "key_rate": random_rate(),
            "inflation_yoy": random_rate(),
            "target_inflation": random_rate(),
            "ingested_at": utc(ingested_at),
        }
        for period in [*months[:20], *months[21:], "2021-09-15", "2022-13-01"]
        for ingested_at in rng.sample(
            ["2023-01-01", "2024-01-01", "2024-01-01", "2024-06-03"], 2
        )
    ]


def _name(rng):
    words = [
        "БПИФ",
        "ETF",
        "Фонд",
        "паёк",
        "Пай",
        "8%",
        "a_b",
        "(fx)",
        "Ltd",
        "Éco",
        "😀",
        ".",
    ]
    return rng.choice(
        [None, "", *(" ".join(rng.choices(words, k=k)) for k in (1, 2, 4, 30))]
    )


def _generate_registry(rng):
    return [
        make_fund(
            _random_ticker_variant(rng, ticker),
            _name(rng),
            rng.choice(["2024-06-01", "2024-06-02"]),
            shortname=_name(rng),
            isin=rng.choice([None, "", f" xx{rng.randrange(60)}"]),
            listlevel=rng.choice([None, "1", "2", " 3", "+2", "1.0", "", "9999999999"]),
        )
        for ticker in [*TICKERS[1:], "NOPRICE"]
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]


def _generate_body(rng, block, records):
    """Serialize records as JSON under ``block``, with random key casing and a supported envelope."""
    mixed_case_records = [
        (
            {
                rng.choice([key, key.lower(), key.title()]): value
                for key, value in record.items()
            }
            if isinstance(record, dict)
            else record
        )
        for record in records
    ]
    envelopes = [
        [{}, {block: mixed_case_records}],
        {block: mixed_case_records},
        [
            7,
            None,
            {f"{block}.cursor": [{}], block: mixed_case_records},
            {block: [{"SECID": "LATE"}]},
        ],
    ]
    return json.dumps(rng.choice(envelopes), ensure_ascii=rng.random() < 0.5)


def _maybe_corrupt_response(rng, body):
    faults = [
        ("timeout", None),
        ("HTTP 503", body),
        (None, body[:-2]),
        (None, ""),
        (None, None),
    ]
    error, body = rng.choice(faults) if rng.random() < 0.2 else (None, body)
    return {"error": error, "body": body}


def _with_response_ids(responses):
    return [{"response_id": i, **response} for i, response in enumerate(responses)]


def _generate_listings(rng):
    responses = []
    for month in range(1, 7):
        has_funds = month not in (3, 6)
        for _ in range(4):
            records = [
                {
                    "SECID": rng.choice(
                        [None, _random_ticker_variant(rng, ticker), ticker, ticker]
                    ),
                    "SECNAME": (
                        rng.choice(["ETF", _name(rng)]) if has_funds else "Plain Ltd"
                    ),
                    "ISIN": rng.choice(
                        [None, None, None, "", f"XX{rng.randrange(60)}"]
                    ),
                    "LISTLEVEL": rng.choice([1, 1, 1, "2", None, 1.5]),
                }
                for ticker in rng.sample([*TICKERS, "NEW1"], 12)
            ]
            response = _maybe_corrupt_response(
                rng, _generate_body(rng, "securities", records)
            )
            responses.append({"fetched_at": utc(f"2024-0{month}-05"), **response})
    return _with_response_ids(responses)


def _generate_history(rng, ticker, num_days):
    records = []
    for days_ago in range(num_days):
        day = str(date(2024, 6, 18) - timedelta(days_ago))
        record = {
            "SECID": rng.choice([ticker] * 9 + [None, "", "F09"]),
            "TRADEDATE": rng.choice([day] * 9 + [None, "", "soon", f"{day} 00:00:00"]),
            "OPEN": rng.choice([None, True, [1], 99]),
            "CLOSE": rng.choice([None, "n/a", "101.5", 100.25, 12345678.9, 98]),
            "VALUE": rng.randrange(1000),
        }
        records.append(rng.choice([record] * 30 + [None, 5, {**record, "cLOSE": 1}]))
    return records


def _generate_pages(rng, tickers):
    responses = []
    for ticker in tickers:
        for hour in range(rng.choice([0, 1, 1, 2, 3])):
            records = _generate_history(rng, ticker, rng.choice([0, 30, 99, 100, 250]))
            offsets = [
                *range(0, len(records) + 1, 100),
                *rng.sample([-100, 50, 0, 400], 1),
            ]
            for offset in offsets:
                for attempt in rng.choice(
                    [[1], [1], [1, 2], [1, 2, 3], [2, 2], [0, 4]]
                ):
                    page = records[max(offset, 0) : offset + 100][
                        :: rng.choice([1, -1])
                    ]
                    responses.append(
                        {
                            "fetched_at": utc(f"2024-06-18 0{hour}:00"),
                            "request_key": ticker,
                            "page_start": offset,
                            "attempt": attempt,
                            **_maybe_corrupt_response(
                                rng, _generate_body(rng, "history", page)
                            ),
                        }
                    )
    return _with_response_ids(responses)


def _generate_macro_reports():
    def record(period, inflation="7.5"):
        return f"<RI><DTS>{period}</DTS><KeyRate/><infVal>{inflation}</infVal></RI>"

    def report(content, tag="InflationXMLResult"):
        return f'<E xmlns:m="urn:m">{record("01.1999")}<{tag}>{content}</{tag}></E>'

    bodies = [
        report(
            record("1.2024") + f"<G><G>{record(' 02.2024 ', '<![CDATA[ 8 ]]>')}</G></G>"
        ),
        report(record("03.2024") * 2 + record(" ") + "<RI/>", "m:InflationXMLResult"),
        report(
            '<RI a="1"><G><DTS>9.9</DTS></G><AimVal>4</AimVal><DTS>x.y</DTS><DTS>1.1</DTS></RI>'
        ),
        report(record("04.2024") + record("1.04.2024")),
        report(record("04.2024") + record("2024")),
        report(record("05.2024"))[:-3],
        report(record("05.2024"), "Fault"),
        report(""),
        "",
        None,
    ]
    responses = [
        {"fetched_at": utc("2024-06-18"), "error": None, "body": body}
        for body in bodies
    ]
    return _with_response_ids([*responses, {**responses[0], "error": "HTTP 500"}])


def _requests(rng):
    def random_ticker_input():
        ticker = rng.choice([*TICKERS, "F05", "F05", "F05", "NOBODY"])
        return rng.choice([ticker, ticker.lower(), f" {ticker}\t", f"　{ticker} "])

    def random_date_bound():
        return rng.choice([None, _random_date(rng), _random_date(rng).replace(day=1)])

    def make_investment():
        start_date = _random_date(rng)
        valid_amounts = [100000.0, 100000.0, 2.5, 1234.56, 10.0]
        invalid_amounts = [0.0, -1.0, None, float("nan"), float("inf")]
        return {
            "ticker": rng.choice([random_ticker_input()] * 9 + [None]),
            "amount": rng.choice(valid_amounts * 5 + invalid_amounts),
            "from_date": rng.choice([start_date] * 9 + [None]),
            "to_date": start_date + timedelta(rng.choice([-40, 31, 62, 92, 400, 4000])),
        }

    def make_chart():
        tickers = [
            random_ticker_input() for _ in range(rng.choice([0, 1, 2, 3, 5, 20, 22]))
        ]
        return {
            "tickers": rng.choice([",".join(tickers)] * 9 + [None, " , ,"]),
            "from_date": random_date_bound(),
            "to_date": random_date_bound(),
            "show_index": rng.choice([None, True, False]),
            "show_inflation": rng.choice([None, True, False]),
        }

    def make_ranking():
        return {
            "lookback_months": rng.choice([None, -1, 0, 1, 2, 3, 5, 12, 60, 61]),
            "top_n": rng.choice([None, 0, 1, 3, 50, 51]),
        }

    def make_search():
        text = rng.choice([random_ticker_input(), _name(rng) or "?", _name(rng) or "%"])
        start = rng.randrange(len(text) + 1)
        substring = text[start : start + rng.choice([1, 2, 3, 6, 9, 17, 200])]
        return {
            "search_text": rng.choice(
                [substring, substring.lower(), f" {substring} ", None]
            )
        }

    factories = {
        "calculator": make_investment,
        "chart": make_chart,
        "ranking": make_ranking,
        "search": make_search,
    }
    timestamps = [
        "2024-06-01 00:00",
        "2024-05-31 23:59",
        "2021-01-15 12:00",
        "2030-01-01 12:00",
    ]
    return {
        f"{kind}_requests": [
            {
                "request_id": request_id,
                "requested_at": utc(rng.choice(timestamps)),
                **factory(),
            }
            for request_id in range(600 if kind == "calculator" else 150)
        ]
        for kind, factory in factories.items()
    }
