"""Row-by-row reference implementation of the feed ingestion rules in plain Python."""

import json
import re
from collections import defaultdict
from datetime import date

from fundgauge.sources.listings import FUND_KEYWORDS
from fundgauge.sources.schemas import QUOTE_FIELDS, QUOTE_METRICS, SECURITY_FIELDS


def parse_records(response, block, fields):
    """Parse a response into records with string values, or return None if it failed."""
    if response["error"] is not None or response["body"] is None:
        return None
    try:
        payload = json.loads(response["body"], parse_float=str, parse_int=str)
    except ValueError:
        return None
    parts = payload if isinstance(payload, list) else [payload]
    raw_records = next(
        (part[block] for part in parts if isinstance(part, dict) and block in part), []
    )
    records = []
    for record in raw_records if isinstance(raw_records, list) else []:
        normalized = (
            {k.lower(): v for k, v in record.items()}
            if isinstance(record, dict)
            else {}
        )
        records.append(
            {
                f: None if normalized.get(f) is None else str(normalized[f])
                for f in fields
            }
        )
    return records


def group_records(records, *keys):
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def walk(fetch):
    """Return a fetch's consecutive successful pages and whether pagination completed."""
    pages = []
    while True:
        valid_attempts = [
            page
            for page in fetch
            if page["page_start"] == 100 * len(pages)
            and 1 <= page["attempt"] <= 3
            and parse_records(page, "history", ()) is not None
        ]
        if not valid_attempts:
            return pages, False
        pages.append(
            min(valid_attempts, key=lambda page: (page["attempt"], page["response_id"]))
        )
        if len(parse_records(pages[-1], "history", ())) < 100:
            return pages, True


def extract_quotes(pages, secid=None):
    return [
        {
            **record,
            "secid": secid or record["secid"] or page["request_key"],
            "ingested_at": page["fetched_at"],
        }
        for page in pages
        for record in parse_records(page, "history", QUOTE_FIELDS) or []
        if record["tradedate"]
    ]


def extract_complete_quotes(pages, secid=None):
    results = map(walk, group_records(pages, "request_key", "fetched_at").values())
    return extract_quotes(
        [
            page
            for valid_pages, is_complete in results
            if is_complete
            for page in valid_pages
        ],
        secid,
    )


def cast_metrics_to_float(quotes):
    def parse_float(text):
        is_number = text and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
        )
        return float(text) if is_number else None

    return [
        {**row, **{name: parse_float(row[name]) for name in QUOTE_METRICS}}
        for row in quotes
    ]


def try_parse_date(text):
    match = re.fullmatch(r" *(\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)? *", text)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def simulate_sync(plan, pages):
    """Return the per-fund outcomes of a sync and the rows it appends."""
    fetches = group_records(pages, "request_key", "fetched_at")
    outcomes, appended_rows = [], []
    for fund in plan:
        fetch_keys = [key for key in fetches if key[0] == fund["fund_ticker"]]
        valid_pages, is_complete = walk(fetches[max(fetch_keys)] if fetch_keys else [])
        status = (
            "skipped"
            if not fund["needs_request"]
            else "loaded" if is_complete else "failed"
        )
        start_date, end_date = fund["from_date"], fund["till_date"]
        loaded_rows = [
            row
            for row in extract_quotes(valid_pages if status == "loaded" else [])
            if start_date <= (try_parse_date(row["tradedate"]) or date.min) <= end_date
        ]
        appended_rows += loaded_rows
        trade_dates = [try_parse_date(row["tradedate"]) for row in loaded_rows]
        outcomes.append(
            {
                "fund_ticker": fund["fund_ticker"],
                "sync_mode": fund["sync_mode"],
                "status": status,
                "rows_loaded": len(loaded_rows),
                "last_day": max(trade_dates, default=fund["last_day"]),
            }
        )
    return outcomes, appended_rows


def extract_securities(responses):
    return [
        {**record, "ingested_at": response["fetched_at"]}
        for response in responses
        for record in parse_records(response, "securities", SECURITY_FIELDS) or []
        if record["secid"]
    ]


def find_first_keyword(records):
    names = [
        (record[key] or "").lower()
        for record in records
        for key in ("secname", "shortname")
    ]
    return next(
        (word for word in FUND_KEYWORDS if any(word in name for name in names)), None
    )


def extract_funds(responses):
    return [
        record
        for record in extract_securities(responses)
        if find_first_keyword([record])
    ]


def get_latest_registry(responses):
    listings = group_records(extract_funds(responses), "ingested_at")
    return listings[max(listings)]


def label_connected_components(edges):
    """Map each node to the smallest node in its component, propagating labels to convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
