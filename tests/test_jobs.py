"""Jobs over the test tables checked against brute force, full rebuilds and round trips."""

import os
import struct
import zipfile

import pytest

from geodissolve.functions import geometry as G
from geodissolve.operators import dissolve as D
from geodissolve.streaming import units_stream

from shapes import polygon, square


def folder(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_stream_handles_late_older_versions(spark, tmp_path):
    """Three made-up versions of one parcel arrive newest first, split over batches."""
    import datetime as dt

    src = tmp_path / "src"
    rows = [
        (1, 10, 0, polygon(square(-120, 37, 0.002)), dt.datetime(2020, 1, 3)),
        (1, 10, 0, polygon(square(-120, 37, 0.001)), dt.datetime(2020, 1, 1)),
        (1, 11, 0, polygon(square(-120, 37, 0.003)), dt.datetime(2020, 1, 2)),
    ]
    schema = "holding_id bigint, unit_id bigint, cff int, wkb_geometry binary, edited_at timestamp_ntz"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.parquet(str(src / f"b{i}"))
    flat = src / "flat"
    os.makedirs(flat)
    for i in range(3):
        (part,) = [p for p in os.listdir(src / f"b{i}") if p.endswith(".parquet")]
        os.link(src / f"b{i}" / part, flat / f"{i}.parquet")
    out = units_stream.run_units_stream(spark, str(flat), str(tmp_path / "state")).collect()
    assert [(r["unit_id"], r["cff"], r["parts"]) for r in out] == [(10, 0, 1)]


def test_stream_dissolves_no_unit_anew_for_each_batch(spark, tmp_path):
    """Twelve files of made-up parcels, then a later run in which one parcel moves to another unit."""
    import datetime as dt

    flat = tmp_path / "flat"
    schema = "holding_id bigint, unit_id bigint, cff int, wkb_geometry binary, edited_at timestamp_ntz"

    def arrive(i, *row):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        (part,) = [p for p in os.listdir(tmp_path / f"b{i}") if p.endswith(".parquet")]
        os.link(tmp_path / f"b{i}" / part, flat / f"{i:02d}.parquet")

    def run():
        out = units_stream.run_units_stream(spark, str(flat), str(tmp_path / "state")).collect()
        merges = [f for f in os.listdir(tmp_path / "state") if f.startswith("units-")]
        return sorted((r["unit_id"], r["parts"]) for r in out), len(merges)

    os.makedirs(flat)
    for i in range(12):
        arrive(i, i, 10, 0, polygon(square(-120 + i * 0.01, 37, 0.002)), dt.datetime(2020, 1, 1))
    assert run() == ([(10, 12)], 5)  # after 1, 2, 4 and 8 batches, and at the end
    arrive(12, 3, 11, 0, polygon(square(-120, 38, 0.002)), dt.datetime(2020, 1, 2))
    assert run() == ([(10, 11), (11, 1)], 6)
    assert run() == ([(10, 11), (11, 1)], 6)


def test_staged_unions_match_the_union_in_one_pass(spark):
    shapes = [(1, polygon(square(-120 + i * 0.004, 37 + j * 0.004, 0.004))) for i in range(6) for j in range(6) if (i, j) != (2, 3)]
    df = spark.createDataFrame(shapes, "unit_id long, wkb_geometry binary")
    measured = [
        D.dissolve(df, ["unit_id"], levels=levels).select(G.nparts("wkb_geometry"), G.area("wkb_geometry")).first()
        for levels in ((), (0.002, 0.01, 0.05), (0.0031, 0.0137, 0.0713))
    ]
    assert all(m[0] == measured[0][0] and m[1] == pytest.approx(measured[0][1], rel=1e-9) for m in measured)
