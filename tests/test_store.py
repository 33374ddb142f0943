"""Copying serving tables to a relational store; the store itself is replaced by a dictionary."""

from __future__ import annotations

import pytest

from zonecast.__main__ import jobs
from zonecast.plans import store


@pytest.fixture()
def stored(monkeypatch):
    """What would stand in the store: table name to rows."""
    tables = {}
    monkeypatch.setattr(store, "replace_jdbc_table", lambda spark, rows, url, name, properties: tables.update({name: rows}))
    monkeypatch.setattr(store, "read_jdbc_table", lambda spark, url, name, properties: tables[name])
    return tables


def test_connection_properties(tmp_path):
    """The password is made up for the test."""
    path = tmp_path / "store.properties"
    path.write_text("# who\nuser = reader\n\npassword=a=b\n")
    assert store.connection_properties(str(path)) == {"user": "reader", "password": "a=b"}


def test_jobs_of_all_modules_can_be_run_by_name():
    assert {"nearest_zone_assignment", "near_repeats", "district_forecast", "zone_risk_forecast"} <= set(jobs())
