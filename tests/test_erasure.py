"""Erasure of customers: what goes, what stays, repeated runs and runs that stop midway."""

from __future__ import annotations

import pytest

from callstats.plans import erasure
from callstats.sources import store
from tests.rows import T0, frame, queue_call


def account(i, number):
    """A made-up customer."""
    return {"ID": i, "UserName": f"name {i}", "EMail": f"{i}@example.org", "TelephoneNumber": number, "StatusID": 2,
            "BirthDate": T0, "DateRegistered": T0, "FraudIndex": 0, "ActiveNotifications": 1, "RegistrationIP": "10.0.0.1"}


@pytest.fixture
def root(spark, tmp_path):
    """Accounts 1 and 2 are to go; 2 shares its number with 3, and 4 has none."""
    calls = [{**queue_call(i, T0, caller=c), "from_displayname": "shown"}
             for i, c in [(1, "+79 10"), (1, "+79 10"), (2, "007910"), (3, "7920"), (4, None), (5, "0"), (6, "17910")]]
    parties = [{"id": i, "role": 1, "dn_type": 13, "dn": "2000", "caller_number": c, "display_name": "shown"}
               for i, c in [(1, "7910"), (2, ""), (3, "7920")]]
    tables = {"accounts": [account(1, 7910), account(2, 7920), account(3, 7920), account(4, 0), account(5, None)],
              "queue_calls": calls, "hotline_calls": calls[2:3], "party_info": parties}
    for name, rows in tables.items():
        store.publish(frame(spark, name, rows), f"{tmp_path}/{name}")
    return str(tmp_path)


def ids(spark):
    return spark.createDataFrame([(1,), (2,), (1,), (99,)], "ID long")


def current(spark, root, name):
    return store.read_current(spark, f"{root}/{name}")


WANT = {("accounts", 1, 1), ("accounts", 2, 1), ("queue_calls", 1, 2), ("queue_calls", 2, 1), ("hotline_calls", 2, 1),
        ("party_info", 1, 1)}


def test_only_personal_data_goes(spark, root):
    before = {n: current(spark, root, n) for n in ("accounts", *erasure.CALL_TABLES)}
    found, replaced = erasure.erase_customers(spark, root, ids(spark))
    assert {tuple(r) for r in found.collect()} == WANT
    assert len(replaced) == 4
    for name, old in before.items():
        new = current(spark, root, name)
        assert new.schema == old.schema
        changed = erasure.PERSONAL if name == "accounts" else erasure.CALL_TABLES[name][::2]
        assert new.drop(*changed).exceptAll(old.drop(*changed)).isEmpty() and new.count() == old.count()
    calls = {r["id"]: (r["from_userpart"], r["from_displayname"]) for r in current(spark, root, "queue_calls").collect()}
    assert calls == {1: (None, None), 2: (None, None), 3: ("7920", "shown"), 4: (None, "shown"), 5: ("0", "shown"),
                     6: ("17910", "shown")}
    parties = {r["id"]: (r["caller_number"], r["display_name"]) for r in current(spark, root, "party_info").collect()}
    assert parties == {1: ("", None), 2: ("", "shown"), 3: ("7920", "shown")}
    people = {r["ID"]: [r[c] for c in erasure.PERSONAL] for r in current(spark, root, "accounts").collect()}
    assert people[1] == people[2] == [None] * 5 and None not in people[3]


def test_a_second_run_writes_nothing(spark, root):
    erasure.erase_customers(spark, root, ids(spark))
    versions = {n: store.versions(spark, f"{root}/{n}") for n in ("accounts", *erasure.CALL_TABLES)}
    erasure.erase_customers(spark, root, ids(spark))
    assert versions == {n: store.versions(spark, f"{root}/{n}") for n in versions}


@pytest.mark.parametrize("stop_at", ["hotline_calls", "accounts"])
def test_a_run_after_a_stop_erases_the_rest(spark, root, monkeypatch, stop_at):
    publish = store.publish

    def stopping(df, path, *args, **kwargs):
        if path.endswith(stop_at):
            raise RuntimeError("stopped")
        return publish(df, path, *args, **kwargs)

    monkeypatch.setattr(store, "publish", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_customers(spark, root, ids(spark))
    monkeypatch.setattr(store, "publish", publish)
    _, replaced = erasure.erase_customers(spark, root, ids(spark))
    assert len(replaced) == 4
    for name, (number, _, _) in erasure.CALL_TABLES.items():
        assert current(spark, root, name).filter(erasure.phone_digits(number) == "7910").isEmpty()
    assert current(spark, root, "accounts").filter("EMail is null").count() == 2
