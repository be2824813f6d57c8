"""Check that every report with a SQL definition matches that definition's schema and rows."""

import shutil

import pyarrow as pa
import pytest

from fundgauge import api
from fundgauge.definitions import list_definition_names
from fundgauge.plans.staging import STAGING_SPECS
from tests.support import (
    assert_same_rows,
    query_definition_rows,
    query_definition_table,
)

API_DEFINITION_NAMES = [name for name in list_definition_names() if name in api.__all__]


def columns(table):
    """Return ordered (name, type) pairs, ignoring time zones and list element field names."""

    def normalize_type(dtype):
        if pa.types.is_list(dtype):
            return [dtype.value_type]
        return "instant" if pa.types.is_timestamp(dtype) else dtype

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", API_DEFINITION_NAMES)
def test_report_matches_sql_definition(spark, data_dir, name):
    actual = getattr(api, name)(spark, data_dir).toArrow()
    expected = query_definition_table(name, data_dir)
    assert expected.num_rows
    assert columns(actual) == columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_reports_match_sql_definitions_on_published_tables(
    spark, awkward_dir, tmp_path
):
    published_dir = str(shutil.copytree(awkward_dir, tmp_path / "published"))
    for name in [*(spec.name for spec in STAGING_SPECS), "monthly_performance"]:
        getattr(api, name)(spark, published_dir, published_dir)
    for name in (
        "fund_fact_sheets",
        "return_reconciliation",
        "leader_curves",
        "price_gaps",
    ):
        assert_same_rows(
            getattr(api, name)(spark, published_dir),
            query_definition_rows(name, published_dir),
        )
