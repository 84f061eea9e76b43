"""Vector search, web archives and the whole pipeline, on small tables made for the test."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from geodissolve.llm import vectors, warc


@pytest.mark.parametrize("shard", [8192, 70])
def test_nearest_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vectors, "LEAF", 16)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 8)) * rng.uniform(0.5, 2, (300, 1))
    points[50:110] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest(table, F.col("vec_id") % 20 == 0, 20, shard=shard).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = (points * points[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:20]
        expected += [(q, rank, i) for rank, i in enumerate(best, 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == expected
    assert vectors.nearest(table.limit(0), F.lit(True)).count() == 0


def test_few_rows_give_all_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in vectors.nearest(table, F.col("vec_id") == 0).collect()] == [1]


def test_archives_hold_every_page_in_a_member_of_its_own(spark, tmp_path):
    html = ["<p>one</p>", "", None, "<p>two</p>\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "é" * 5000, "<p>one</p>"]
    rows = [(i, None if i == 1 else f"http://a.example/{i} ü\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    stored = warc.write_archives(pages, str(tmp_path), roll=2000)
    normal = warc.normalise(stored)
    found = {r.page_id: r for r in warc.read_archives(normal).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i].refers_to == (None if last[h or ""] == i else last[h or ""])
        assert found[i].record_type == ("response" if last[h or ""] == i else "revisit")
    for r in normal.collect():
        files, path = pafs.FileSystem.from_uri(r.archive)
        with files.open_input_file(path) as archive:
            whole = gzip.decompress(archive.read())
        assert len(list(warc.records(io.BytesIO(whole)))) == r.n_records
    assert warc.read_archives(warc.normalise(warc.write_archives(pages.limit(0), str(tmp_path)))).count() == 0


def test_small_payloads_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    archives = warc.normalise(warc.write_archives(pages, str(tmp_path), smallest=3))
    assert {r.record_type for r in warc.read_archives(archives).collect()} == {"response"}


def test_of_many_different_vectors_with_equal_product_the_smallest_ids_are_nearest(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 16)
    ids = [(i * 137) % 400 + 1 for i in range(400)]
    rows = [(0, [1.0, 0.0, 0.0]), *[(v, [1.0, float(i % 20), float(i // 20)]) for i, v in enumerate(ids)]]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, 21))


def test_shorter_vectors_count_as_filled_up_with_zeros(spark):
    rows = [(0, [1.0, 2.0, 0.5]), (1, [3.0]), (2, [1.0, 1.5]), (3, [0.0, 0.0, 1.0])]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank")
    assert [(r.vec_id, r.score) for r in found.collect()] == [(2, 4.0), (1, 3.0), (3, 0.5)]
