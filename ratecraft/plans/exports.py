"""The import job: rating and catalogue exports from storage become one typed table of ratings with their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.plans.ingest import _RATING_FIELDS
from ratecraft.session import Workspace
from ratecraft.sources import lines
from ratecraft.sources.text_files import read_lines

IMPORT_EXPORTS_SQL = _RATING_FIELDS + """,
c AS (SELECT file, line_no, regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', '') AS v FROM title_lines),
t AS (SELECT file, line_no, TRY_CAST(trim(split_part(v, '::', 1), ' ') AS BIGINT) AS item_id, split_part(v, '::', 2) AS title,
             CASE WHEN len(string_split(v, '::')) > 2 THEN list_aggregate(string_split(v, '::')[3:], 'string_agg', '::') ELSE '' END AS genres
      FROM c WHERE v <> ''),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file DESC, line_no DESC) AS rn FROM t) WHERE rn = 1)
SELECT p.file, p.line_no, p.user_id, p.item_id, p.rating, p.epoch_s, title, genres
FROM p LEFT JOIN last ON last.item_id = p.item_id
WHERE len(parts) = 4 AND user_id IS NOT NULL AND p.item_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
"""


def import_exports(spark: SparkSession, ratings_folder: str, titles_folder: str, work: Workspace | None = None) -> DataFrame:
    """Every accepted rating line of the exports, with its file, number and the title and genres of its item.

    If the catalogue lists an item more than once, its last line counts; an item that it lacks has nulls.  The result and
    the rejected rating lines, with their reasons, are written under ``work`` as ``ratings`` and ``rejects``."""
    work = work or Workspace(spark)
    parsed = work.save(lines.parse_rating_lines(read_lines(spark, ratings_folder, Workspace(spark, work.path("ratings-in")))),
                       "parsed", partition_by=["status"])
    work.save(lines.rejected_lines(parsed), "rejects")
    catalogue = lines.parse_title_lines(read_lines(spark, titles_folder, Workspace(spark, work.path("titles-in"))))
    last = catalogue.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.max_by(F.struct("title", "genres"), F.struct("file", "line_no")).alias("last")).select("item_id", "last.*")
    return work.save(lines.accepted_ratings(parsed).join(last, "item_id", "left").select(
        "file", "line_no", "user_id", "item_id", "rating", "epoch_s", "title", "genres"), "ratings")
