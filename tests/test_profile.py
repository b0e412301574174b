"""The feed's key paths and types against a recursive walk in plain Python."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from paddock.plans.layers import FeedLayers
from paddock.sources import profile
from tests.conftest import at, write_file_table
from tests.test_documents import _python_raw
from tests.test_pipeline_vs_python import _file_fields

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def walk(value, path):
    inside = ([(k if path is None else f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict)
              else [(f"{path or ''}[]", v) for v in value] if isinstance(value, list) else [])
    for name, child in inside:
        yield name, TYPES[type(child)]
        yield from walk(child, name)


def python_profile(folder):
    files, values, days = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for table in ("programme_files", "runner_files"):
        for path, raw in _python_raw(pq.read_table(f"{folder}/{table}.parquet")).items():
            found = collections.Counter((table, *x) for x in walk(raw["json"], None))
            values.update(found)
            files.update(found.keys())
            for key in found:
                days[key].add(_file_fields(path)[0])
    return {key: (files[key], n, min(days[key] - {None}, default=None), max(days[key] - {None}, default=None))
            for key, n in values.items()}


def found_profile(spark, folder):
    layers = FeedLayers(spark, folder)
    rows = profile.schema_profile({"programme_files": layers.raw_programmes, "runner_files": layers.raw_runners}).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_feed_profile(spark, data_dir, name):
    if not os.path.isdir(f"{data_dir}/{name}"):
        pytest.skip(f"no {name} folder")
    assert found_profile(spark, f"{data_dir}/{name}") == python_profile(f"{data_dir}/{name}")


def test_odd_keys_and_deep_documents(spark, tmp_folder):
    # Made-up documents: keys with dots, brackets and no text, empty containers, a number written as text, 30 levels.
    deep = '{"x":' * 30 + "[[1, null]]" + "}" * 30
    write_file_table(tmp_folder, "programme_files", [
        ("/f/20240101_course.json", at("2024-01-01"), {"a.b": 1, "a": {"b": 2, "": {"c": []}}, "": {"": 1}, "[]": [{}], "cached": 1}),
        ("/f/other.json", at("2024-01-01"), {"a": {"b": "2", "cached": True}}), ("/f/deep.json", at("2024-01-01"), deep)])
    write_file_table(tmp_folder, "runner_files", [("/f/20240101_participant_r1_c1.json", at("2024-01-01"), "{}")])
    got = found_profile(spark, tmp_folder)
    assert got == python_profile(tmp_folder)
    assert got["programme_files", "a.b", "number"][:2] == (1, 2)


def test_no_documents(spark, tmp_folder):
    for table in ("programme_files", "runner_files"):
        write_file_table(tmp_folder, table, [])
    assert found_profile(spark, tmp_folder) == {}
