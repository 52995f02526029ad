"""Compare the built-in queries with their reference SQL on the sample and edge-case lakes."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from filingferry.plans.registry import all_plans
from filingferry.session import settings
from tests import awkward_lake
from tests.support import assert_matches_sql

PLANS = all_plans()


def get_reference_sql(plan_name):
    sql_module = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), plan_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return awkward_lake.build_lake(tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_the_sample_lake(spark, lake, name):
    assert_matches_sql(PLANS[name](spark, lake), lake, get_reference_sql(name))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_with_edge_cases_hot_keys_and_non_utc_time_zone(
    spark, awkward, as_if_large, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            PLANS[name](spark, awkward), awkward, get_reference_sql(name)
        )
