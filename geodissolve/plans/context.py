"""One build over a folder of input tables, with its products made once.

Products that several steps read (units, super-units, the release shapes)
are written to the run's workspace and read back, so each is computed once
and later steps start from stored rows instead of re-running the geometry
work; this also cuts the lineage a lost executor would have to replay.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from geodissolve.operators import dissolve as D
from geodissolve.operators.versions import current_holdings
from geodissolve.plans import products as P
from geodissolve.session import register_sql_functions
from geodissolve.sources.tables import Tables, new_workspace, replace_table


class Build:
    """Lazily built products of the tables in ``folder``.

    ``workspace`` is a folder shared by all executors for the written
    products; by default a fresh one under ``spark.checkpoint.dir``. Builds given
    the same folder replace each other's tables there and add to one history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        workspace: str | None = None,
        levels=D.DEFAULT_LEVELS,
        fuzz: float = D.DEFAULT_FUZZ,
    ):
        register_sql_functions(spark)
        self.spark = spark
        self.tables = Tables(spark, folder)
        self._workspace = workspace
        self.levels = levels
        self.fuzz = fuzz

    @property
    def workspace(self) -> str:
        if self._workspace is None:
            self._workspace = new_workspace(self.spark, "build")
        return self._workspace

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` of the workspace by ``df`` and read it back."""
        return replace_table(df, f"{self.workspace}/{name}")

    @property
    def holdings(self) -> DataFrame:
        return self.tables.holdings

    @cached_property
    def current(self) -> DataFrame:
        return current_holdings(self.tables.holdings)

    @cached_property
    def repaired(self) -> DataFrame:
        return P.repair(self.current)

    @cached_property
    def view_rows(self) -> DataFrame:
        """The holdings view, not written: for reports that read it once."""
        return P.holdings_view(self.repaired, self.tables.unit_attrs, self.tables.agencies)

    @cached_property
    def view(self) -> DataFrame:
        return self.store(self.view_rows, "holdings_view")

    @cached_property
    def unit_rows(self) -> DataFrame:
        """The units without shape and acreage."""
        return P.unit_rows(self.holdings, self.tables.unit_attrs, self.tables.agencies)

    @cached_property
    def units(self) -> DataFrame:
        t = self.tables
        return self.store(P.units_of(self.repaired, t.unit_attrs, t.agencies, self.levels), "units")

    @cached_property
    def superunits(self) -> DataFrame:
        t = self.tables
        su = P.build_superunits(self.units, t.agencies, t.su_registry, self.fuzz, True, self.levels)
        return self.store(su, "superunits")

    @cached_property
    def release_shapes(self) -> DataFrame:
        t = self.tables
        return self.store(P.release_shapes(t.holdings, t.unit_attrs, self.levels), "release_shapes")

    @cached_property
    def release_keys(self) -> DataFrame:
        """The keys of the release shapes, one row each, without the shapes."""
        return P.release_unit_rows(self.holdings, self.tables.unit_attrs).select(*P.RELEASE_KEYS).distinct()

    @cached_property
    def release_registry(self) -> DataFrame:
        return self.store(P.release_registry(self.release_keys, self.tables.su_registry), "registry")

    @cached_property
    def release(self) -> DataFrame:
        t = self.tables
        return P.build_release(self.release_shapes, self.release_registry, t.agencies, t.park_names)
