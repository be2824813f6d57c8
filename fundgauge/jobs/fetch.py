"""Call the remote services and land their raw responses for the ingest jobs to decode.

Fund prices are fetched incrementally from each fund's last stored date. The index and macro data
are fetched in full on every run, to pick up revisions of any age.
"""

from __future__ import annotations

import math
import time
import uuid
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    timestamp_micros,
)

from fundgauge.jobs.journal import record_step
from fundgauge.jobs.sync import build_current_plan
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import AS_OF, BACKFILL_START, INDEX_TICKER
from fundgauge.sources.live_feed import (
    Pace,
    PageReader,
    fetch_responses,
    make_url_reader,
)
from fundgauge.sources.warehouse import Warehouse


def land_responses(
    warehouse: Warehouse, table_name: str, responses: DataFrame, tag: str | None = None
) -> DataFrame:
    """Append fetched responses to a landing table with new ids, and return the stored rows."""
    table = warehouse.table(table_name)
    existing = table.read()
    first_id = existing.agg(coalesce(F.max("response_id") + 1, lit(0))).first()[0]
    metadata_columns = {
        "response_id": monotonically_increasing_id() + first_id,
        "fetched_at": timestamp_micros(lit(time.time_ns() // 1_000)),
    }
    landed = table.append(
        responses.withColumns(metadata_columns).select(*existing.columns), tag
    )
    attempts, failed = landed.agg(count("*"), count("error")).first()
    record_step(
        warehouse,
        "fetch",
        table_name,
        failed > 0,
        attempts=attempts,
        failed_attempts=failed,
    )
    return landed


def land_pages(
    warehouse: Warehouse, plan: DataFrame, read_page: PageReader, throttle: Pace
) -> DataFrame:
    """Fetch every date range in a sync plan into ``price_pages``; return the stored responses.

    A backfill can take days, so funds are fetched and landed in batches. Losing an executor then
    retries one short task, and an interrupted job keeps its completed batches for the next sync.
    """
    requests = checkpoint_dataframe(plan.filter("needs_request"))
    num_batches = math.ceil(
        requests.count() / (throttle.connections * throttle.requests_per_task)
    )
    tags = [uuid.uuid4().hex for _ in range(num_batches)]
    for batch_index, tag in enumerate(tags):
        batch = requests.filter(pmod(F.hash("fund_ticker"), num_batches) == batch_index)
        land_responses(
            warehouse, "price_pages", fetch_responses(batch, read_page, throttle), tag
        )
    return warehouse.table("price_pages").read_tagged(set(tags))


def fetch_prices(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    output_dir: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
    connections: int = Pace.connections,
) -> DataFrame:
    """Fetch all planned price histories from a paginated API and land them for the next sync."""
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    plan = build_current_plan(warehouse, today, backfill_start)
    return land_pages(warehouse, plan, make_url_reader(url_template), Pace(connections))


def fetch_index(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    output_dir: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Fetch the full index history up to yesterday from a paginated API, and land it."""
    request = _build_single_request(
        spark, index_ticker, backfill_start, today - timedelta(days=1)
    )
    responses = fetch_responses(
        request, make_url_reader(url_template), Pace(connections=1)
    )
    return land_responses(
        Warehouse.for_job(spark, data_dir, output_dir), "index_pages", responses
    )


def fetch_listing(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    output_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Fetch today's listing of all securities and land it for the next registry load."""
    request = _build_single_request(spark, "", today, today)
    responses = fetch_responses(
        request, make_url_reader(url_template), Pace(connections=1)
    )
    return land_responses(
        Warehouse.for_job(spark, data_dir, output_dir), "registry_responses", responses
    )


def fetch_macro(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    output_dir: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
    envelope_file: str | None = None,
    soap_action: str = "",
) -> DataFrame:
    """Fetch the XML report of the full inflation and key rate history, and land it.

    For a SOAP service, ``envelope_file`` holds the request template, with ``{first}`` and
    ``{last}`` placeholders.
    """
    envelope = (
        Path(envelope_file).read_text(encoding="utf-8") if envelope_file else None
    )
    headers = {"Content-Type": "text/xml; charset=utf-8", "SOAPAction": soap_action}
    read_report = make_url_reader(url_template, envelope, headers if envelope else None)
    request = _build_single_request(spark, "", backfill_start, today)
    responses = fetch_responses(
        request, read_report, Pace(connections=1), is_json=False
    )
    return land_responses(
        Warehouse.for_job(spark, data_dir, output_dir), "macro_responses", responses
    )


def _build_single_request(
    spark: SparkSession, ticker: str, start: date, end: date
) -> DataFrame:
    schema = "fund_ticker string, from_date date, till_date date"
    return spark.createDataFrame([(ticker, start, end)], schema)
