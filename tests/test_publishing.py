"""Two builds in one place, and comparisons with what was registered or released before."""

import datetime as dt

from pyspark.sql import functions as F

from geodissolve.plans import catalog
from geodissolve.sources.tables import read_current, replace_table
from shapes import polygon, rect


def test_a_table_may_be_replaced_by_rows_of_itself(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(5), path)
    replace_table(read_current(spark, path).filter("id > 2"), path)
    (tmp_path / "numbers" / "v00000009-half-written").mkdir()
    assert sorted(r.id for r in read_current(spark, path).collect()) == [3, 4]


def _tables(spark, tmp_path):
    shape, at = polygon(rect(-120, 37, 0.01, 0.01)), dt.datetime(2024, 1, 1)
    tables = {
        "holdings": ([(1, 1, 0, shape, at), (2, 2, 0, shape, at)], "holding_id long, unit_id long, cff int, wkb_geometry binary, edited_at timestamp_ntz"),
        "unit_attrs": (
            [(1, "Oak Park", "Open", 1, 1, None, None, None, None, None), (2, " elm  PARK", "open ", 1, 1, None, None, None, None, None)],
            "unit_id long, sub_name string, access_typ string, agncy_id int, mng_ag_id int, park_url string, county string, own_type string, p_des_tp string, label_name string",
        ),
        "agencies": (
            [(1, "City", "City", "", "", "", "", "", "", 1)],
            "agncy_id int, agncy_name string, agncy_lev string, agncy_typ string, layer string, agncy_web string, gap_ag_cod string, gap_ag_nam string, gap_ag_typ string, agncy_uid int",
        ),
        "su_registry": ([(7, "Oak Park", 1, "Open", "old"), (8, "Elm Park", 1, "Open", None)], "suid_nma long, park_name string, manager_id int, access_typ string, su_status string"),
        "previous_release": ([(8, "Elm", 2.0), (8, "Elm", None), (9, "Fir", None)], "suid_nma long, park_name string, gis_acres double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_changes_and_suggestions(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    changes = {r.suid_nma: r for r in catalog.superunit_changes(spark, folder).collect()}
    assert {i: (r.park_name, r.change) for i, r in changes.items()} == {7: ("Oak Park", "added"), 8: ("Elm Park", "retired"), 9: ("Fir", "retired")}
    assert changes[7].acres_change == changes[7].acres_now > 200 and changes[8].acres_change == -2 and changes[9].acres_before == 0
    found = catalog.suggest_registry_matches(spark, folder).select("park_name", "suid_nma", "registered_name").collect()
    assert [tuple(r) for r in found] == [(" elm  PARK", 8, "Elm Park")]
    assert catalog.suggest_registry_matches(spark, folder).filter(F.col("manager_id") != 1).count() == 0
