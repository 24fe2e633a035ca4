"""Shared preparation: clean ratings and the two repeatable splits, built once per data folder.

Every model and exploration job starts from the same three tables:

* the clean ratings R (one current valid rating per user and item);
* the hold-out split of R into 'dev' and 'validation' (10%, seed 1, put-back);
* the warm split of dev into 'train', 'test' and 'dropped' (20%, seed 1978).

They are written once per session and data folder under the shared work
folder (which cuts their lineage and survives lost executors) and read back
with partition pruning on ``split``.  Fitted models are kept the same way,
keyed by their parameters.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import epoch_to_timestamp, release_year
from ratecraft.operators import bias, clean, split
from ratecraft.session import Workspace
from ratecraft.sources import tables

_LOCK = threading.Lock()
_CONTEXTS: dict[tuple[str, str], "Prepared"] = {}


class Prepared:
    """Lazily built, persisted inputs of the model jobs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark)
        self._tables: dict[str, DataFrame] = {}
        self._models: dict[tuple, bias.BiasModel] = {}
        self.putback_count: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Prepared":
        """The shared context of ``data_dir`` in this session."""
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)
        with _LOCK:
            if key not in _CONTEXTS:
                _CONTEXTS[key] = cls(spark, data_dir)
            return _CONTEXTS[key]

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    # -- inputs -----------------------------------------------------------
    def ratings(self) -> DataFrame:
        return tables.ratings(self.spark, self.data_dir)

    def titles(self) -> DataFrame:
        return tables.titles(self.spark, self.data_dir)

    # -- clean ratings ----------------------------------------------------
    def rejects(self) -> DataFrame:
        """Quarantine list of invalid delivered rows, written once."""
        return self._once("rating_rejects", lambda: self.ws.save(clean.rating_rejects(self.ratings()), "rating_rejects"))

    def clean(self) -> DataFrame:
        """Clean ratings R, written once together with the quarantine list."""
        def build():
            self.rejects()
            return self.ws.save(clean.clean_ratings(self.ratings()), "clean_ratings")
        return self._once("clean", build)

    # -- hold-out split ---------------------------------------------------
    def holdout(self) -> DataFrame:
        """R with split 'dev' or 'validation'."""
        def build():
            labelled = split.holdout_with_putback(
                self.clean(), 0.1, 1, lambda df: self.ws.save(df, "holdout_flagged"))
            return self.ws.save(labelled, "holdout", partition_by=["split"])
        return self._once("holdout", build)

    def dev(self) -> DataFrame:
        return self.holdout().where(F.col("split") == "dev").drop("split", "held_out")

    def validation(self) -> DataFrame:
        return self.holdout().where(F.col("split") == "validation").drop("split", "held_out")

    def enriched(self, df: DataFrame) -> DataFrame:
        """Attach title, genres, rating time and release year by a left join on the catalogue."""
        t = self.titles().select("item_id", "title", "genres")
        return (
            df.join(t, "item_id", "left")
            .withColumn("ts", epoch_to_timestamp("epoch_s"))
            .withColumn("release_year", release_year(F.col("title")))
        )

    def snapshot(self) -> DataFrame:
        """Enriched R with its hold-out label: the development and validation tables together."""
        def build():
            snap = self.enriched(self.holdout()).select(
                "user_id", "item_id", "rating", "epoch_s", "title", "genres", "release_year", "split"
            )
            return self.ws.save(snap, "snapshot", partition_by=["split"])
        return self._once("snapshot", build)

    def dev_enriched(self) -> DataFrame:
        return self.snapshot().where(F.col("split") == "dev").drop("split")

    # -- warm split ---------------------------------------------------------
    def warm(self) -> DataFrame:
        """Dev rows with split 'train', 'test' or 'dropped'."""
        def build():
            labelled = split.warm_test_split(
                self.dev(), 0.2, 1978, lambda df: self.ws.save(df, "warm_flagged"))
            return self.ws.save(labelled, "warm", partition_by=["split"])
        return self._once("warm", build)

    def train(self) -> DataFrame:
        return self.warm().where(F.col("split") == "train").drop("split")

    def test(self) -> DataFrame:
        return self.warm().where(F.col("split") == "test").drop("split")

    # -- fitted models --------------------------------------------------------
    @staticmethod
    def _model_tag(params: bias.BiasParams, regex_genres: bool) -> str:
        tag = "model_" + "_".join(f"{v}" for v in params.as_dict().values()).replace(".", "p").replace("-", "m")
        return tag + ("_regex" if regex_genres else "")

    def model_folder(self, params: bias.BiasParams = bias.BiasParams()) -> str:
        """Where the model of ``params`` is stored, for ``load_bias_model``; it is fitted first if it isn't there."""
        self.model(params)
        return self.ws.path(self._model_tag(params, False))

    def model(self, params: bias.BiasParams = bias.BiasParams(), regex_genres: bool = False) -> bias.BiasModel:
        """The bias model fitted on train at ``params``; term tables are written under this run."""
        key = (params, regex_genres)
        if key not in self._models:
            tag = self._model_tag(params, regex_genres)

            def save(df: DataFrame, name: str) -> DataFrame:
                return self.ws.save(df, f"{tag}/{name}")

            fitted = bias.fit_bias_model(self.train(), self.titles(), params, save=save, regex_genres=regex_genres)
            save(fitted.scalars(self.spark).coalesce(1), "scalars")
            self._models[key] = fitted
        return self._models[key]
