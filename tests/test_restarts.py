"""The loaders and streams continue where an earlier process stopped: new files are added, nothing is doubled."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pandas as pd

from ratecraft.plans import streams
from ratecraft.operators import ingest as loaders
from ratecraft.sources import archives as arch
from tests.test_lines_and_archives import _archives, _zip

START = dt.datetime(2001, 3, 1, tzinfo=dt.timezone.utc)

FIRST_PROCESS = """
import sys
from ratecraft.plans import ingest, streams
from ratecraft.session import build_session
spark = build_session("local[2]", 8, extra={"spark.checkpoint.dir": sys.argv[1]})
for job in (ingest.ingest_archives, ingest.upsert_rating_batches, streams.stream_ingest_ratings,
            streams.stream_rating_trend_weekly, streams.stream_item_stats):
    print(job.__name__, job(spark, sys.argv[2]).count())
"""


def _deliver(folder, day):
    """Twelve made-up ratings and an archive of two lines that arrive on ``day``."""
    rows = pd.DataFrame([(u, day, 3.0, 980_000_000 + day * 700_000 + u, START + dt.timedelta(days=day)) for u in range(12)],
                        columns=["user_id", "item_id", "rating", "epoch_s", "received_at"])
    content = _zip({arch.RATINGS_MEMBER: f"1::{day}::3::4\n2::{day}::3::4\n", arch.TITLES_MEMBER: f"{day}::T{day}::X\n"})
    upload = pd.DataFrame([(f"{day}.zip", START + dt.timedelta(days=day), len(content), content)],
                          columns=["path", "modification_time", "length", "content"])
    for name, table in (("ratings", rows), ("archives", upload)):
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        table.to_parquet(f"{folder}/{name}.parquet/{day}.parquet", index=False, coerce_timestamps="us")


def test_damaged_catalogue_member_is_reported_and_loaded_once_it_is_sound(spark, scratch_dir):
    sound = _zip({arch.RATINGS_MEMBER: "1::2::3::4\n", arch.TITLES_MEMBER: "2::Name::X\n"})
    at = sound.index(b"2::Name")
    damaged = sound[:at] + b"?" + sound[at + 1:]                  # no longer fits the member's checksum
    loader = loaders.ArchiveLoader(spark, f"{scratch_dir}/store")
    for content, status, titles in ((damaged, "unreadable", 0), (damaged, "unreadable", 0), (sound, "ok", 1), (sound, None, 1)):
        found = {r.member: r.status for r in loader.load(_archives(spark, [("a.zip", content)])).collect()}
        assert found.get(arch.TITLES_MEMBER) == status
        assert (loader.ratings().count(), loader.titles().count()) == (1, titles)
