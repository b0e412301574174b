"""Plan properties that matter at scale: pruning, one parse per document, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import tempfile

from paddock import catalog, schemas
from paddock.plans import jobs, layers, releases
from paddock.plans.warehouse import Warehouse
from tests.test_jobs import D1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_parse_each_table_once_without_python(spark, data_dir):
    plan = _plan(catalog.driver_stats(spark, f"{data_dir}/sf0.01"))
    assert plan.count("parseJson") == 2
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_metadata_reads_names_only(spark, data_dir):
    plan = _plan(catalog.file_metadata(spark, f"{data_dir}/sf0.01"))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stored_day_reads_prune_partitions(spark, small_feed):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="paddock-plan-wh-"))
    jobs.refresh_day(spark, small_feed, wh, D1, dt.datetime(2024, 6, 2, 1), run_id=1)
    plan = _plan(wh.read_partitions("clean_runners", [D1], schemas.CLEAN_RUNNERS))
    assert "PartitionFilters: [" in plan and "file_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_one_day_reads_only_the_range_of_its_deliveries(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(catalog.scan_day_files(spark, f"{data_dir}/sf0.01"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(delivery_id," in plan and "LessThanOrEqual(delivery_id," in plan


def test_feature_store_stores_no_document_texts(spark, small_feed, monkeypatch):
    stored = []
    for module in (layers, releases):
        monkeypatch.setattr(module, "materialize", lambda df: stored.append(df.columns) or df)
    assert not catalog.build_feature_store(spark, small_feed).isEmpty()
    assert len(stored) == 3 and all("race_id" in columns for columns in stored)
    assert not [c for columns in stored for c in columns if c.endswith("_json") or c == "file_hash"]
