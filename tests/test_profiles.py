"""The table of whole customers against SQL, and its look-up by phone number."""

from __future__ import annotations

import os

import pytest

from callstats.operators import profiles_sql
from callstats.plans import profiles
from callstats.sources import store
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert assert_same_rows(profiles.customer_profiles(spark, path), duck_for(path), profiles_sql.CUSTOMER_PROFILES)


def test_a_number_is_found_in_few_files(spark, small_dir, tmp_path):
    for _ in range(2):
        profiles.run_customer_profiles(spark, small_dir, str(tmp_path))
    table = store.read_current(spark, f"{tmp_path}/customer_profiles")
    assert table.count() == table.select("ID").distinct().count() > 0
    number = table.filter("TelephoneNumber > 0 and calls > 0").first()["TelephoneNumber"]
    found = profiles.profiles_of_number(spark, str(tmp_path), number)
    assert {r["calls"] for r in found.collect()} != {0}
    assert f"EqualTo(TelephoneNumber,{number})" in found._jdf.queryExecution().executedPlan().toString()
