from fundgauge import api
from tests import brute_force
from tests.brute_force import extract_funds, group_records
from tests.support import assert_same_rows, query_definition_rows, read_input_table


def normalize_text(text):
    return (text or "").strip(" ").upper()


def test_securities_are_classified_by_their_first_keyword(spark, data_dir):
    records = brute_force.extract_securities(
        read_input_table(data_dir, "registry_responses")
    )
    groups = group_records(
        [{**r, "ticker": normalize_text(r["secid"])} for r in records],
        "ingested_at",
        "ticker",
    )
    expected = [
        {
            "fetched_at": fetched_at,
            "ticker": ticker,
            "record_count": len(group),
            "is_fund": bool(brute_force.find_first_keyword(group)),
            "keyword": brute_force.find_first_keyword(group),
        }
        for (fetched_at, ticker), group in groups.items()
    ]
    assert_same_rows(api.classify_funds(spark, data_dir), expected)


def test_detects_changes_between_registry_snapshots(spark, data_dir):
    snapshots = group_records(
        extract_funds(read_input_table(data_dir, "registry_responses")), "ingested_at"
    )
    change_kinds = {
        (False, True): "added",
        (True, True): "changed",
        (True, False): "removed",
    }
    expected, previous = [], {}
    for (fetched_at,), records in sorted(snapshots.items()):
        staged_rows = query_definition_rows(
            "stg_fund_info", data_dir, raw_fund_info=records
        )
        current = {row["fund_ticker"]: row for row in staged_rows} or previous
        for ticker, row in {**previous, **current}.items():
            if previous.get(ticker) != current.get(ticker):
                kind = change_kinds[ticker in previous, ticker in current]
                expected.append({"fetched_at": fetched_at, "change_kind": kind, **row})
        previous = current
    assert_same_rows(api.registry_changes(spark, data_dir), expected)


def test_tickers_are_linked_through_shared_isins(spark, data_dir):
    records = read_input_table(data_dir, "raw_fund_info") + extract_funds(
        read_input_table(data_dir, "registry_responses")
    )
    ticker_isins = {
        (normalize_text(record["secid"]), normalize_text(record["isin"]))
        for record in records
    }
    edges = [
        (a, b)
        for a, x in ticker_isins
        for b, y in ticker_isins
        if a == b or x and x == y
    ]
    root_by_ticker = brute_force.label_connected_components(edges)
    expected = [
        {
            "fund_ticker": ticker,
            "family_ticker": root,
            "family_size": list(root_by_ticker.values()).count(root),
            "isin_count": len(
                {
                    isin
                    for member, isin in ticker_isins
                    if isin and root_by_ticker[member] == root
                }
            ),
        }
        for ticker, root in root_by_ticker.items()
    ]
    assert_same_rows(api.ticker_lineage(spark, data_dir), expected)
