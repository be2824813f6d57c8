"""Test that reports and jobs handle empty input tables."""

import inspect

import pytest

from fundgauge import api
from tests.support import write_tables

FIXED_ROW_COUNTS = {"quality_report": 8, "incremental_checks": 8, "check_not_null": 29}


def requires_only_data_dir(name):
    parameters = list(inspect.signature(getattr(api, name)).parameters.values())
    return all(parameter.default is not parameter.empty for parameter in parameters[2:])


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in api.__all__ if requires_only_data_dir(name)]
)
def test_handles_empty_tables(spark, empty_dir, name):
    assert len(getattr(api, name)(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
