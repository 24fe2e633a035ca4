"""Error metrics over prediction columns, computed in one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(truth, pred) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(truth) - F.col(pred), 2)))


def mae(truth, pred) -> F.Column:
    return F.avg(F.abs(F.col(truth) - F.col(pred)))


def metrics_table(df: DataFrame, stages: list[tuple[int, str, str]], truth: str = "rating",
                  id_col: str = "stage", id_type: str = "int") -> DataFrame:
    """One row per (id, label, prediction column): id, method, rmse, mae, all from a single pass."""
    aggs = []
    for i, (_, _, col) in enumerate(stages):
        aggs += [rmse(truth, col).alias(f"r{i}"), mae(truth, col).alias(f"m{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(sid).cast(id_type).alias(id_col),
            F.lit(label).alias("method"),
            F.col(f"r{i}").alias("rmse"),
            F.col(f"m{i}").alias("mae"),
        )
        for i, (sid, label, _) in enumerate(stages)
    ])
    return wide.select(F.explode(rows).alias("s")).select("s.*")
