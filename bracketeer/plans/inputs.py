"""The raw input tables of one data folder, read lazily with fixed schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bracketeer.session import checkpoint_root
from bracketeer.sources.tables import bind, read_csv_table, read_table, table_path


class Inputs:
    """Lazy handles on ``seasons``, ``teams``, ``seeds``, ``regular_games``,
    ``tourney_games``, ``ordinals``, ``submission`` and ``schedule`` under ``base_dir``.

    ``fmt`` is ``"parquet"`` (``<name>.parquet``) or ``"csv"`` (``<name>.csv``
    with a header, columns bound by name); ``paths`` points single tables
    elsewhere, e.g. another rankings file: ``paths={"ordinals": ".../prelim.csv"}``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 paths: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self.paths = dict(paths or {})
        # Jobs cut lineage with checkpoints; make sure the session has a shared folder for them.
        checkpoint_root(spark)

    def _t(self, name: str) -> DataFrame:
        path = self.paths.get(name)
        if path is None and self.fmt == "parquet":
            return read_table(self.spark, self.base_dir, name)
        path = path or table_path(self.base_dir, name, self.fmt)
        if path.endswith(".csv") or self.fmt == "csv":
            return read_csv_table(self.spark, path, name)
        return bind(self.spark.read.parquet(path), name)

    @cached_property
    def seasons(self) -> DataFrame:
        return self._t("seasons")

    @cached_property
    def teams(self) -> DataFrame:
        return self._t("teams")

    @cached_property
    def seeds(self) -> DataFrame:
        return self._t("seeds")

    @cached_property
    def regular_games(self) -> DataFrame:
        return self._t("regular_games")

    @cached_property
    def tourney_games(self) -> DataFrame:
        return self._t("tourney_games")

    @cached_property
    def ordinals(self) -> DataFrame:
        return self._t("ordinals")

    @cached_property
    def submission(self) -> DataFrame:
        return self._t("submission")

    @cached_property
    def schedule(self) -> DataFrame:
        return self._t("schedule")
