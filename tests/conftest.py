"""Shared fixtures: one local Spark session, the test data folder and feed-folder builders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paddock.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="paddock-tests-")
    session = build_session("local[4]", app_name="paddock-tests", shuffle_partitions=8,
                            checkpoint_dir=f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder() -> str:
    return tempfile.mkdtemp(prefix="paddock-feed-")


FILE_SCHEMA = pa.schema([("delivery_id", pa.int64()), ("path", pa.string()), ("delivered_at", pa.timestamp("us")),
                         ("length", pa.int64()), ("content", pa.binary())])


def write_file_table(folder: str, name: str, deliveries: list[tuple]) -> None:
    """Write a file table from (path, delivered_at, content) tuples; content is str, bytes or a dict."""
    rows = {"delivery_id": [], "path": [], "delivered_at": [], "length": [], "content": []}
    for i, (path, when, content) in enumerate(deliveries):
        if isinstance(content, dict):
            content = json.dumps(content, ensure_ascii=False)
        if isinstance(content, str):
            content = content.encode("utf-8")
        rows["delivery_id"].append(i + 1)
        rows["path"].append(path)
        rows["delivered_at"].append(when)
        rows["length"].append(len(content))
        rows["content"].append(content)
    pq.write_table(pa.table(rows, schema=FILE_SCHEMA), f"{folder}/{name}.parquet")


def write_requests(folder: str, rows: list[tuple]) -> None:
    """run_requests from (request_id, requested_at, job, date_input, model_run) tuples."""
    schema = pa.schema([("request_id", pa.int64()), ("requested_at", pa.timestamp("us")), ("job", pa.string()),
                        ("date_input", pa.string()), ("model_run", pa.string())])
    cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
    pq.write_table(pa.table({n: list(c) for n, c in zip(schema.names, cols)}, schema=schema),
                   f"{folder}/run_requests.parquet")


def at(day: str, hh: int = 1, mm: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hh, minute=mm)


def _programme(day_ms, races):
    return {"cached": False, "timestampFlux": day_ms, "programme": {"reunions": [{"numOfficiel": 1, "courses": [
        {"numReunion": 1, "numOrdre": n, "heureDepart": day_ms + n * 1_800_000, "discipline": "PLAT",
         "distance": 1600 + n, "conditions": "C", "nombreDeclaresPartants": size} for n, size in races]}]}}


def _runners(n, results=None, flux=1):
    return {"cached": True, "timestampFlux": flux, "participants": [
        {"numPartant": i, "idCheval": f"H{i}", "nom": f"HORSE {i}", "driver": f"D{i % 2}", "entraineur": "T",
         "nombreCourses": 4, "nombreVictoires": 1, **({"ordreArrivee": results[i - 1]} if results else {})}
        for i in range(1, n + 1)]}


@pytest.fixture(scope="module")
def small_feed():
    """A made-up two-day feed: pre-race files, results versions (one runner fewer) and a second day."""
    folder = tempfile.mkdtemp(prefix="paddock-jobs-feed-")
    ms1, ms2 = 1717221600000, 1717308000000
    write_file_table(folder, "programme_files", [
        ("/l/course/20240601_course.json", at("2024-06-01", 0, 50), _programme(ms1, [(1, 3), (2, 2)])),
        ("/l/course/20240602_course.json", at("2024-06-02", 0, 50), _programme(ms2, [(1, 2)])),
    ])
    write_file_table(folder, "runner_files", [
        ("/l/participant/20240601_participant_r1_c1.json", at("2024-06-01", 1, 0), _runners(3)),
        ("/l/participant/20240601_participant_r1_c2.json", at("2024-06-01", 1, 1), _runners(2)),
        # The results version of race 1 lists one runner fewer.
        ("/l/participant/20240601_participant_r1_c1.json", at("2024-06-02", 0, 30), _runners(2, [2, 1], flux=2)),
        ("/l/participant/20240601_participant_r1_c2.json", at("2024-06-02", 0, 31), _runners(2, [1, 2], flux=3)),
        ("/l/participant/20240602_participant_r1_c1.json", at("2024-06-02", 1, 0), _runners(2, [1, 2])),
    ])
    return folder
