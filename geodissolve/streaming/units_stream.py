"""Unit acreage kept current from a stream of holdings rows.

Rows arrive in any order, late and repeated. Each micro-batch is added to the
state as it comes. Once the added rows are as many as the current holdings, and
when the stream has caught up, they are merged into a stored table of current
holdings (latest ``edited_at`` per ``holding_id``, so a late older version never
replaces a newer one), and only the (unit_id, cff) groups they touch, before and
after the merge, are dissolved again and replaced in the stored unit table. So
the work grows with the rows that arrive, not with the number of batches.

State lives in a folder shared by the cluster. Every step writes its
tables into new folders named by batch id and attempt, then adds a small
commit file that names them; a replayed batch starts again from the last committed
state, so a restart after a stop neither loses nor double-counts rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators import dissolve as D
from geodissolve.operators.versions import latest_versions
from geodissolve.plans import products as P
from geodissolve.session import register_sql_functions
from geodissolve.sources import exports
from geodissolve.sources.tables import HOLDINGS

UNIT_ACREAGE = "unit_id bigint, cff int, parts int, acres decimal(15,3)"


class UnitAcreageState:
    """The committed state of the stream: current holdings, unit acreage, and rows that neither holds yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def committed(self) -> dict:
        """What the newest commit names; its file appears at once, so a stopped commit doesn't count."""
        commits = exports.file_names(f"{self.folder}/commits/*.json")
        if not commits:
            return {"batch": -1, "current": None, "units": None, "added": []}
        return {"added": []} | json.loads("".join(r.value for r in self.spark.read.text(commits[-1]).collect()))

    def current(self) -> DataFrame:
        c = self.committed()["current"]
        if c is None:
            return self.spark.createDataFrame([], HOLDINGS)
        return self.spark.read.schema(HOLDINGS).parquet(c)

    def added(self) -> DataFrame:
        """Rows that arrived since the last merge."""
        folders = self.committed()["added"]
        if not folders:
            return self.spark.createDataFrame([], HOLDINGS)
        return self.spark.read.schema(HOLDINGS).parquet(*folders)

    def units(self) -> DataFrame:
        u = self.committed()["units"]
        if u is None:
            return self.spark.createDataFrame([], UNIT_ACREAGE)
        return self.spark.read.schema(UNIT_ACREAGE).parquet(u)

    def commit(self, batch: int, current: str | None, units: str | None, added: list[str]) -> None:
        state = {"batch": batch, "current": current, "units": units, "added": added}
        step = "added" if added else "merged"  # a batch is added first, then merged
        exports.write_text(f"{self.folder}/commits/{batch:012d}-{step}.json", json.dumps(state))


def unit_acreage(current: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Parts and acres of each (unit_id, cff) from current holdings (nightly repair and dissolve)."""
    d = P.dissolve_units(current, levels)
    return d.select("unit_id", "cff", G.nparts("wkb_geometry").alias("parts"), G.acres("wkb_geometry").alias("acres"))


def _groups(df: DataFrame) -> DataFrame:
    return df.select("unit_id", "cff").filter(F.col("unit_id").isNotNull()).distinct()


def _match(df: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    g = groups.select(F.col("unit_id").alias("_u"), F.col("cff").alias("_c"))
    return df.join(g, (df["unit_id"] == g["_u"]) & df["cff"].eqNullSafe(g["_c"]), how).select(*df.columns)


def apply_batch(state: UnitAcreageState, batch: DataFrame, batch_id: int, levels=D.DEFAULT_LEVELS) -> None:
    """Add one micro-batch to the state (idempotent per batch id), and merge once enough rows were added."""
    done = state.committed()
    if batch_id <= done["batch"]:
        return
    path = f"{state.folder}/added-{batch_id:06d}-{uuid.uuid4().hex[:8]}"
    batch.select(*[F.col(f.name).cast(f.dataType) for f in HOLDINGS.fields]).write.parquet(path)
    state.commit(batch_id, done["current"], done["units"], [*done["added"], path])
    if state.added().count() >= state.current().count():
        merge_added(state, levels)


def merge_added(state: UnitAcreageState, levels=D.DEFAULT_LEVELS) -> None:
    """Merge the added rows into the current holdings and bring the acreage of the units they touch up to date."""
    done = state.committed()
    if not done["added"]:
        return
    old, rows = state.current(), state.added()
    ids = rows.select("holding_id").distinct()
    before = old.join(ids, "holding_id", "left_semi")
    merged_ids = latest_versions(before.unionByName(rows))
    tag = f"{done['batch']:06d}-{uuid.uuid4().hex[:8]}"
    cur_path = f"{state.folder}/current-{tag}"
    old.join(ids, "holding_id", "left_anti").unionByName(merged_ids).write.parquet(cur_path)
    current = state.spark.read.schema(HOLDINGS).parquet(cur_path)
    # Every version that arrived counts as touched: its group is dissolved from current holdings, whichever won.
    touched = _groups(before).unionByName(_groups(rows)).distinct()
    fresh = unit_acreage(_match(current, touched, "left_semi"), levels)
    units = _match(state.units(), touched, "left_anti").unionByName(fresh)
    units_path = f"{state.folder}/units-{tag}"
    units.write.parquet(units_path)
    state.commit(done["batch"], cur_path, units_path, [])


def run_units_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    files_per_trigger: int = 1,
    levels=D.DEFAULT_LEVELS,
) -> DataFrame:
    """Stream the holdings in ``source``, a folder or a pattern of files, into the state at ``state_dir`` until caught up.

    Returns the unit acreage after the last batch. Calling it
    again with the same ``state_dir`` resumes from the stream checkpoint.
    """
    register_sql_functions(spark)
    state = UnitAcreageState(spark, state_dir)
    reader = spark.readStream.schema(HOLDINGS).option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(state, df, bid, levels))
        .option("checkpointLocation", f"{state.folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_added(state, levels)
    return state.units()


def stream_units_acreage(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Unit parts and acres after streaming the whole holdings table of ``folder``."""
    from geodissolve.sources.tables import new_workspace

    state_dir = state_dir or new_workspace(spark, "units-stream")
    # As a pattern, the path may be one file or a folder of part files; a stream takes no plain file.
    return run_units_stream(spark, f"{folder.rstrip('/')}/{{holdings}}.parquet", state_dir)
