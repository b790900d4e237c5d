"""Streaming jobs equal their batch counterparts across batch boundaries and restarts."""

import os
import shutil

import duckdb
import pytest

from homesignal.plans import ingest
from tests.compare import assert_same


def land(src_root, name, dest_root, parts, order):
    """Split a table into ``parts`` files in ``order`` and return the file paths (not yet landed)."""
    df = duckdb.sql(f"SELECT * FROM read_parquet('{src_root}/{name}.parquet') ORDER BY {order}").df()
    staged = os.path.join(dest_root, "staged", name)
    os.makedirs(staged, exist_ok=True)
    size = -(-len(df) // parts)
    files = []
    for i in range(parts):
        p = os.path.join(staged, f"part-{i:03d}.parquet")
        df.iloc[i * size : (i + 1) * size].to_parquet(p, index=False)
        files.append(p)
    return files


def deliver(files, dest_root, name):
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def keyset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_store_equals_ingest(spark, small, tmp_path):
    got = ingest.upsert_gas_store(spark, small, store_path=str(tmp_path / "s"), batch_hours=24)
    again = ingest.upsert_gas_store(spark, small, store_path=str(tmp_path / "s"), batch_hours=24)
    want = ingest.ingest_gas_readings(spark, small)
    cols = ["reading_id", "received_at", "ts"]
    assert keyset(got, cols) == keyset(want, cols) == keyset(again, cols)


def test_batchwise_store_keeps_latest_and_resumes(spark, data_dir, scratch):
    from homesignal.plans.ingest import upsert_gas_store

    root = os.path.join(data_dir, "sf0.001")
    latest = "SELECT reading_id, max(received_at) AS received_at FROM gas_readings GROUP BY 1"
    for _ in range(2):  # the second run finds every batch committed
        assert_same(upsert_gas_store(spark, root, scratch + "/store").select("reading_id", "received_at"), root, latest)
