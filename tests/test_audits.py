"""Feed audits against plain-Python versions over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from paddock.operators import audits
from paddock.plans.layers import FeedLayers
from paddock.sources import files


def _payload(content):
    try:
        doc = json.loads(bytes(content).decode("utf-8")) if content else None
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None
    if not isinstance(doc, dict):
        return None
    return {k: v for k, v in doc.items() if k not in ("cached", "timestampFlux")}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_delivery_churn_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = {}
    for table in files.FILE_TABLES:
        rows = sorted(pq.read_table(f"{folder}/{table}.parquet").to_pylist(),
                      key=lambda r: (r["delivered_at"], r["delivery_id"]))
        by_path = collections.defaultdict(list)
        for r in rows:
            by_path[r["path"]].append(r)
        for path, deliveries in by_path.items():
            good = [p for p in (_payload(r["content"]) for r in deliveries) if p is not None]
            changes = sum(1 for a, b in zip(good, good[1:]) if a != b)
            expected[(table, path)] = (len(deliveries), len(good), len({bytes(r["content"]) for r in deliveries}),
                                       changes)
    layers = FeedLayers(spark, folder)
    got = {(r["table_name"], r["path"]): (r["deliveries"], r["good"], r["distinct_bytes"], r["payload_changes"])
           for r in audits.delivery_churn({t: layers.table(t) for t in files.FILE_TABLES}).collect()}
    assert got == expected


def test_changes_across_buckets(spark):
    # Made-up sequence of one key over three hours: A A | B B | B A
    rows = [("k", dt.datetime(2024, 1, 1, h, m), i, v) for i, (h, m, v) in enumerate(
        [(0, 1, "A"), (0, 2, "A"), (1, 1, "B"), (1, 5, "B"), (2, 1, "B"), (2, 9, "A")])]
    df = spark.createDataFrame(rows, "key string, at timestamp, id int, value string")
    from pyspark.sql import functions as F
    got = audits.count_value_changes(df, ["key"], ["at", "id"], "value", F.date_trunc("hour", F.col("at"))).first()
    assert got["changes"] == 2


def test_result_consistency_matches_python(spark, data_dir):
    layers = FeedLayers(spark, f"{data_dir}/sf0.01")
    races = layers.clean_races.collect()
    runners = collections.defaultdict(dict)
    for r in layers.clean_runners.collect():
        runners[r["race_id"]][r["numPartant"]] = r["ordreArrivee"]
    expected = {}
    for race in races:
        order = json.loads(race["ordreArrivee_json"]) if race["ordreArrivee_json"] else None
        if not order or not isinstance(order, list) or not all(isinstance(x, list) for x in order):
            continue
        listed = [(k, int(str(n))) for k, group in enumerate(order, start=1) for n in group]
        bad = sum(1 for k, n in listed if runners[race["race_id"]].get(n) != k)
        expected[race["race_id"]] = (len(listed), bad)
    got = {r["race_id"]: (r["checked"], r["mismatched"])
           for r in audits.result_consistency(layers.clean_races, layers.clean_runners).collect()}
    assert got == expected
