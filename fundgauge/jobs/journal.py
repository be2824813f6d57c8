"""Persistent audit log of job step metrics: rows written, rows rejected and model errors.

Application logs are lost when the cluster terminates. The journal is stored next to the tables, as
one small JSON file per step, so that alerts and dashboards can be built on it.
"""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fundgauge.sources import folders
from fundgauge.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

JOURNAL_FOLDER = "journal"

_SCHEMA = (
    "recorded_at timestamp, application_id string, step string, table_name string, "
    "needs_attention boolean, figures map<string, double>"
)


def record_step(
    warehouse: Warehouse,
    step: str,
    table_name: str,
    needs_attention: bool = False,
    **figures: float | None,
) -> None:
    """Log a step's metrics (``figures``) for a table and append them to the journal."""
    summary = ", ".join(f"{name}={value}" for name, value in figures.items())
    level = logging.WARNING if needs_attention else logging.INFO
    logger.log(level, "%s %s: %s", step, table_name, summary)
    now = datetime.now(timezone.utc)
    entry = {
        "recorded_at": now.isoformat(),
        "application_id": warehouse.spark.sparkContext.applicationId,
        "step": step,
        "table_name": table_name,
        "needs_attention": needs_attention,
        "figures": figures,
    }
    path = f"{warehouse.output_dir}/{JOURNAL_FOLDER}/{now:%Y%m%d-%H%M%S}-{uuid.uuid4().hex}.json"
    folders.write_text(warehouse.spark, path, json.dumps(entry) + "\n")


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data folder's journal of loads, rejected rows and failures, newest first."""
    folder = f"{Warehouse.at(spark, data_dir).output_dir}/{JOURNAL_FOLDER}"
    entries = spark.read.schema(_SCHEMA).json(
        [folder] if folders.exists(spark, folder) else []
    )
    return entries.orderBy(desc("recorded_at"))
