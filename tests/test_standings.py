"""Statistics carried forward day by day against statistics over all rows up to each day."""

from __future__ import annotations

import tempfile

import pytest

from paddock.operators import marts
from paddock.plans import standings
from paddock.plans.layers import FeedLayers
from paddock.plans.warehouse import Warehouse
from paddock.session import materialize


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return materialize(FeedLayers(spark, f"{data_dir}/sf0.01").fact_with_race)


def table(warehouse):
    found = standings.read(warehouse).collect()
    out = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(out) == len(found)
    return out


def test_every_day_equals_the_statistics_up_to_it(spark, rows):
    days = sorted(r[0] for r in rows.select("date_str").distinct().collect())
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="paddock-standings-"))
    for batch in (days[:-3], days[-3:-2], days[-2:-1], days[-1:]):
        before = table(warehouse) if batch != days[:-3] else {}
        standings.add_days(warehouse, rows.where(rows["date_str"].isin(batch)))
        after = table(warehouse)
        assert {key: after[key] for key in before} == before
    # The last day once more: nothing changes.
    standings.add_days(warehouse, rows.where(rows["date_str"] == days[-1]))
    assert table(warehouse) == after
    for day in (days[0], days[-2], days[-1]):
        so_far = rows.where(rows["date_str"] <= day)
        known = {r["entraineur"]: tuple(r)[1:] for r in marts.trainer_stats(so_far).collect()}
        latest = {}
        for (role, name, file_date), values in sorted(after.items()):
            if role == "trainer" and file_date.strftime("%Y%m%d") <= day:
                latest[name] = values
        assert latest == known
    drivers = {r["driver"]: tuple(r)[1:] for r in marts.driver_stats(rows).collect()}
    latest = {name: values[:-1] for (role, name, _), values in sorted(after.items()) if role == "driver"}
    assert latest == drivers


def test_no_rows(spark, rows):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="paddock-standings-"))
    standings.add_days(warehouse, rows.limit(0))
    assert standings.read(warehouse).count() == 0
