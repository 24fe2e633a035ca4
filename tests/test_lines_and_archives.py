"""Raw line parsing edge cases and zip archives built in the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from ratecraft.operators import ingest
from ratecraft.sources import archives as arch

BOM = "﻿"


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file string, line_no bigint, value string")


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark, items):
    t = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(p, t + dt.timedelta(minutes=k), len(c), bytearray(c)) for k, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_read_member_line_rules(spark):
    good = _zip({"export/ratings.dat": BOM + "1::2::3::4\r\n\n5::6::7::8", "export/README.txt": "hi"})
    trailing = _zip({"export/ratings.dat": "1::2::3::4\n", "export/titles.dat": "1::A::B\n"})
    no_member = _zip({"export/titles.dat": "1::A::B\n"})
    truncated = good[: len(good) // 2]
    df = _archives(spark, [("a.zip", good), ("b.zip", trailing), ("c.zip", no_member), ("d.zip", truncated),
                           ("e.zip", b"not a zip")])
    got = sorted((r.path, r.line_no, r.value) for r in arch.read_member(df).collect())
    assert got == [("a.zip", 1, BOM + "1::2::3::4\r"), ("a.zip", 2, ""), ("a.zip", 3, "5::6::7::8"),
                   ("b.zip", 1, "1::2::3::4")]
    status = {r.path: r.status for r in arch.archive_status(df).collect()}
    assert status == {"a.zip": "ok", "b.zip": "ok", "c.zip": "missing_member", "d.zip": "unreadable",
                      "e.zip": "unreadable"}


def test_archive_loader_loads_each_archive_once(spark, scratch_dir):
    a = _zip({"export/ratings.dat": "1::2::3::4\nbad line\n1::2::3::4\n", "export/titles.dat": "2::Old::X\n"})
    b = _zip({"export/ratings.dat": "5::6::4.5::7\n", "export/titles.dat": "2::New::Y\n3::Added::Z\n"})
    loader = ingest.ArchiveLoader(spark, f"{scratch_dir}/store")
    loader.load(_archives(spark, [("a.zip", a)]))
    loader.load(_archives(spark, [("a.zip", a), ("b.zip", b)]))
    loader.load(_archives(spark, [("a.zip", a), ("b.zip", b)]))
    got = sorted((r.path, r.line_no, r.user_id, r.rating) for r in loader.ratings().collect())
    assert got == [("a.zip", 1, 1, 3.0), ("a.zip", 3, 1, 3.0), ("b.zip", 1, 5, 4.5)]
    assert [(r.line_no, r.reason) for r in loader.rejects().collect()] == [(2, "field_count")]
    titles = spark.createDataFrame([(1, "Keep", "K"), (2, "Orig", "O")], "item_id bigint, title string, genres string")
    merged = {r.item_id: (r.title, r.genres, r.change) for r in
              ingest.merge_catalogue(titles, loader.titles(), _archives(spark, [("a.zip", a), ("b.zip", b)])).collect()}
    assert merged == {1: ("Keep", "K", "kept"), 2: ("New", "Y", "changed"), 3: ("Added", "Z", "added")}


def test_damaged_member_is_reported_and_skipped(spark):
    """Archives made up for the test: one sound, one with a flipped byte in the member's data."""
    import io
    import zipfile

    from ratecraft.sources import archives

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(archives.RATINGS_MEMBER, "1::2::3::4\n" * 500)
    sound = packed.getvalue()
    at = 30 + len(archives.RATINGS_MEMBER) + 3
    damaged = sound[:at] + bytes([sound[at] ^ 255]) + sound[at + 1:]
    rows = spark.createDataFrame([("a", bytearray(sound)), ("b", bytearray(damaged))], "path string, content binary")
    assert {r.path: r.status for r in archives.archive_status(rows).collect()} == {"a": "ok", "b": "unreadable"}
    assert {r.path for r in archives.read_member(rows).collect()} == {"a"}
