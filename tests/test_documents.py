"""Parsing, rejection reasons, fingerprints and the raw fold, against plain Python."""

from __future__ import annotations

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from paddock.sources import documents, files
from tests.conftest import at, write_file_table

# Made-up deliveries covering every rejection reason.
CASES = [
    ("/f/20240101_course.json", b"", "empty"),
    ("/f/20240102_course.json", b"\xff\xfe{}", "not_utf8"),
    ("/f/20240103_course.json", "﻿{\"a\": 1}".encode(), "bad_json"),
    ("/f/20240104_course.json", b'{"a": 1} trailing', "bad_json"),
    ("/f/20240105_course.json", b'{"a": 1, "b": ', "bad_json"),
    ("/f/20240106_course.json", b"[1, 2]", "not_object"),
    ("/f/20240107_course.json", b'"text"', "not_object"),
    ("/f/20240108_course.json", b'{"a": 1, "a": 2, "cached": true}', None),
    ("/f/20240109_course.json", b' {"b": {"y": 1, "x": "\\u00e9"}, "timestampFlux": 5}\n', None),
]


def test_rejection_reasons_and_payload(spark, tmp_folder):
    write_file_table(tmp_folder, "programme_files", [(p, at("2024-01-01"), c) for p, c, _ in CASES])
    df = files.read_table(spark, tmp_folder, "programme_files")
    got = {r["path"]: r for r in documents.parse_documents(df).collect()}
    for path, _, reason in CASES:
        assert got[path]["reason"] == reason, path
        assert got[path]["ok"] == (reason is None)
    assert json.loads(got["/f/20240108_course.json"]["payload"]) == {"a": 2}
    assert json.loads(got["/f/20240109_course.json"]["payload"]) == {"b": {"x": "é", "y": 1}}


def test_fingerprint_ignores_volatile_keys_order_and_layout(spark, tmp_folder):
    docs = [b'{"a": 1, "b": [1, "2"], "cached": true, "timestampFlux": 1}',
            b'{"timestampFlux": 99, "b": [1, "2"],\n "a": 1}',
            b'{"b":[1,"2"],"a":1,"cached":false}',
            b'{"b":[1,2],"a":1}',
            b'{"b":[1,"2"],"a":"1"}']
    write_file_table(tmp_folder, "runner_files", [(f"/f/2024010{i}_participant_r1_c1.json", at("2024-01-01"), d)
                                                  for i, d in enumerate(docs)])
    df = files.read_table(spark, tmp_folder, "runner_files")
    prints = {r["delivery_id"]: r["fingerprint"] for r in documents.canonical_fingerprint(df).collect()}
    assert prints[1] == prints[2] == prints[3]
    assert len({prints[1], prints[4], prints[5]}) == 3
    assert all(len(p) == 64 for p in prints.values())
    hashes = {r["delivery_id"]: r["file_hash"] for r in files.content_fingerprint(df).collect()}
    assert hashes[1] == hashlib.sha256(docs[0]).hexdigest()


def _python_raw(table):
    """Plain-Python replay of keyed upserts, delivery by delivery."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["delivered_at"], r["delivery_id"]))
    state, seen = {}, set()
    for r in rows:
        if (r["path"], r["delivered_at"]) in seen:
            continue
        content = r["content"]
        try:
            doc = json.loads(content.decode("utf-8")) if content else None
        except (UnicodeDecodeError, json.JSONDecodeError):
            doc = None
        if not isinstance(doc, dict):
            continue
        seen.add((r["path"], r["delivered_at"]))
        payload = {k: v for k, v in doc.items() if k not in ("cached", "timestampFlux")}
        old = state.get(r["path"])
        state[r["path"]] = {"json": payload, "ingested_at": old["ingested_at"] if old else r["delivered_at"],
                            "updated_at": r["delivered_at"], "import_count": (old["import_count"] if old else 0) + 1}
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_raw_fold_matches_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = _python_raw(pq.read_table(f"{folder}/runner_files.parquet"))
    got = {r["source_file"]: r for r in documents.raw_rows(files.read_table(spark, folder, "runner_files")).collect()}
    assert set(got) == set(expected)
    for path, e in expected.items():
        g = got[path]
        assert json.loads(g["json_data"]) == e["json"], path
        assert (g["ingested_at"], g["updated_at"], g["import_count"]) == (e["ingested_at"], e["updated_at"], e["import_count"])
    assert len({g["id"] for g in got.values()}) == len(got)


def test_equal_numbers_have_equal_fingerprints(spark, tmp_folder):
    same = [b'{"a":100}', b'{"a":1e2}', b'{"a":100.0}', b'{"a":1.00E+2}', b'{"a":10000e-2}', b'{"a":0.1e3}']
    other = [b'{"a":"1e2"}', b'{"a":"100"}', b'{"a":1e3}', b'{"a":-1e2}', b'{"a":1e-2}']
    write_file_table(tmp_folder, "runner_files", [(f"/f/{i}.json", at("2024-01-01"), d) for i, d in enumerate(same + other)])
    df = files.read_table(spark, tmp_folder, "runner_files")
    prints = [r["fingerprint"] for r in documents.canonical_fingerprint(df).orderBy("delivery_id").collect()]
    assert len(set(prints[:len(same)])) == 1
    assert len(set(prints)) == 1 + len(other)


# Made-up texts that are no JSON document, though each begins like one.
@pytest.mark.parametrize("text", ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1},2', "12 abc", '{"a":01e2}', '{"a":1e2e3}', '{"a":"1e2'])
def test_text_around_a_document_is_rejected(spark, tmp_folder, text):
    write_file_table(tmp_folder, "runner_files", [("/f/1.json", at("2024-01-01"), text)])
    row = documents.parse_documents(files.read_table(spark, tmp_folder, "runner_files")).first()
    assert (row["ok"], row["reason"], row["payload"]) == (False, "bad_json", None)


def test_damaged_last_delivery_hides_a_file_only_from_loaders_that_see_one(spark, tmp_folder):
    write_file_table(tmp_folder, "runner_files", [
        ("/f/1.json", at("2024-01-01"), '{"a":1}'), ("/f/1.json", at("2024-01-02"), '{"a":'),
        ("/f/2.json", at("2024-01-01"), '{"a":'), ("/f/2.json", at("2024-01-02"), '{"a":2}')])
    df = files.read_table(spark, tmp_folder, "runner_files")
    assert {r["source_file"] for r in documents.raw_rows(df).collect()} == {"/f/1.json", "/f/2.json"}
    assert {r["source_file"] for r in documents.raw_rows(df, visible_only=True).collect()} == {"/f/2.json"}


def test_load_report_counts_good_and_damaged_files(spark, tmp_folder):
    write_file_table(tmp_folder, "programme_files", [
        ("/f/20240101_course.json", at("2024-01-01"), "{"), ("/f/20240101_course.json", at("2024-01-02"), "{}"),
        ("/f/20240101_other.json", at("2024-01-01"), "[]"), ("/f/20240102_course.json", at("2024-01-01"), "{}")])
    write_file_table(tmp_folder, "runner_files", [])
    report = documents.load_report({name: files.scan_day_files(files.read_table(spark, tmp_folder, name), "2024-01-01")
                                    for name in files.FILE_TABLES})
    assert sorted(map(tuple, report.collect())) == [("programme_files", 2, 1, 1), ("runner_files", 0, 0, 0)]
