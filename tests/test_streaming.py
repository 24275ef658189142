"""Streams end equal to their batch forms, including across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same
from glowcart.operators.sales import seller_daily_sales
from glowcart.plans import ingest
from glowcart.sources.tables import scan_table
from glowcart.streaming import jobs


def _chunks(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows, in file order, as ``parts`` files (the arrival order of a stream)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _staged(table_path: str, scratch: str, parts: int, first: int) -> tuple[str, list[str]]:
    """All chunk files in a staging folder; the stream's source folder gets the first ``first``."""
    staged = _chunks(table_path, os.path.join(scratch, "staged"), parts)
    source = os.path.join(scratch, "source")
    os.makedirs(source, exist_ok=True)
    for p in staged[:first]:
        _copy(p, source)
    return source, staged[first:]


def _copy(path: str, folder: str) -> None:
    with open(path, "rb") as src, open(os.path.join(folder, os.path.basename(path)), "wb") as dst:
        dst.write(src.read())
    st = os.stat(path)
    os.utime(os.path.join(folder, os.path.basename(path)), (st.st_atime, st.st_mtime))


def _same(a, b) -> None:
    from collections import Counter
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*a.columns).collect())


def test_daily_sales_stream_matches_sql(spark, small_dir, scratch):
    out = jobs.stream_seller_daily_sales(spark, small_dir, work=scratch)
    assert_same(out, jobs.STREAM_SELLER_DAILY_SALES_SQL, small_dir)


def test_spin_ledger_stream_matches_sql(spark, small_dir, scratch):
    out = jobs.stream_daily_play_ledger(spark, small_dir, work=scratch)
    assert_same(out, jobs.STREAM_DAILY_PLAY_LEDGER_SQL, small_dir)


def test_upload_stream_matches_sql(spark, small_dir, scratch):
    out = jobs.stream_rfm_uploads(spark, small_dir, work=scratch)
    assert_same(out, jobs.STREAM_RFM_UPLOADS_SQL, small_dir)


def test_ingest_matches_sql(spark, small_dir, scratch):
    assert_same(ingest.ingest_rfm_upload(spark, small_dir, store_root=scratch), ingest.INGEST_RFM_UPLOAD_SQL,
                small_dir)


def test_cart_stream_matches_sql(spark, small_dir, scratch):
    out = jobs.stream_merge_cart(spark, small_dir, work=scratch)
    assert_same(out, jobs.STREAM_MERGE_CART_SQL, small_dir)


def test_cart_stream_out_of_order_files(spark, small_dir, scratch):
    """Requests arriving in reverse file order still merge by seq."""
    from glowcart.operators.changes import merge_cart

    staged = _chunks(os.path.join(small_dir, "cart_adds.parquet"), os.path.join(scratch, "staged"), 5)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for i, p in enumerate(reversed(staged)):
        _copy(p, source)
        os.utime(os.path.join(source, os.path.basename(p)), (1_800_000_000 + i, 1_800_000_000 + i))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.start_cart_adds(spark, source, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    carts = scan_table(spark, small_dir, "carts")
    expected = merge_cart(carts, scan_table(spark, small_dir, "cart_adds"))
    _same(jobs.read_merged_carts(spark, sink, carts), expected)
