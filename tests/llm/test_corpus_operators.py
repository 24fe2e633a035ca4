"""The corpus operators against plain Python on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ratecraft.llm import (decontamination, key_filter, lattice_model, near_duplicates, packing, quality_classifier, quality_rules, sharding,
                           substring_dedup, suffix_dedup)
from ratecraft.llm.html_text import extract_text, main_text

SCHEMA = "doc_id long, text string, lang string, findings string, shard string, removed string"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstuvé", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: null, empty, blank and short ones, copies, a near copy, a shared passage, a long text, a null id."""
    base, passage = prose(300, 1), prose(60, 2)
    words = base.split()
    texts = {1: base, 2: base, 3: " ".join(words[:150] + ["changed"] + words[151:]), 4: None, 5: "", 6: " \n ", 7: "one two",
             8: f"{prose(40, 3)} {passage} {prose(40, 4)}", 9: f"{prose(50, 5)} {passage} {prose(9, 6)}", 10: prose(9000, 7),
             11: "so so so " * 60, 12: "x" * 5000, None: prose(80, 8)}
    found = [(i, t, "en", "a", "b", "c") for i, t in texts.items()]
    return found + [found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages(spark, docs, nothing, rows):
    words = rows[0][1].split()
    items = [("a", " ".join(words[20:40]).upper().replace("É", "é")), ("b", "one, TWO!"), ("c", None), ("d", ""), (None, "so so so"), ("b", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for limit in (decontamination.MAX_BLOCK_BYTES, 200):  # in one pass, and in several
        found = {r.doc_id: r.findings_ for r in decontamination.find_passages(docs, benchmark, max_block_bytes=limit).collect()}
        assert (found[1]["n_words"], found[1]["n_hit"], found[1]["items"], found[1]["hit_words"]) == (300, 20, ["a"], [20, 40])
        assert (found[7]["n_hit"], found[7]["items"]) == (2, ["b"])
        assert (found[11]["n_hit"], found[11]["items"]) == (180, [])
        assert found[4]["n_words"] == found[5]["n_words"] == found[10]["n_hit"] == 0
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 8, 9, 10, 12, None}
    cut = {r.doc_id: r.text for r in decontamination.without_passages(docs, benchmark).collect()}
    assert cut[4] is None and words[20] not in cut[1].split() and words[19] in cut[1].split()
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_quality_counts_and_line_labels(docs, nothing, rows):
    found = {r.doc_id: r.measures for r in quality_rules.measure_quality(docs, quality_rules.LineField()).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert (found[doc_id]["n_words"], found[doc_id]["n_repeat_words"]) == (len(words), len(repeated))
    assert {r.doc_id for r in quality_rules.keep_good(docs, quality_rules.LineField()).collect()} == {1, 2, 3, 8, 9, 10, None}
    assert quality_rules.keep_good(nothing, quality_rules.LineField()).count() == 0


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 7):
        features = rng.normal(size=(n, 1))
        field = quality_rules.LineField(np.array([1.0]), 0.7)
        labels = field.content(features, np.array([0, n]))
        value = lambda y: sum(features[i, 0] for i in range(n) if y[i]) + 0.7 * sum(y[i] == y[i + 1] for i in range(n - 1))
        assert value(labels) == pytest.approx(max(value([k >> i & 1 for i in range(n)]) for k in range(1 << n)))


def test_classifier_learns_from_bags():
    rng = np.random.default_rng(1)
    bags = [rng.normal(size=(rng.integers(1, 6), 8)).astype(np.float32) for _ in range(400)]
    good = np.arange(400) % 2
    for bag, g in zip(bags, good):
        bag[rng.integers(len(bag)), 0] += 6 * g  # one passage tells
    model = quality_classifier.AttentionModel.fit(bags[:300], good[:300])
    first = np.cumsum([0, *map(len, bags[300:])])
    assert ((model.score(np.concatenate(bags[300:]), first) > 0.5) == good[300:]).mean() > 0.9
    assert quality_classifier.AttentionModel.fit(bags[:3], np.ones(3)).score(bags[0], np.array([0, len(bags[0])])) == 1


def test_every_text_gets_a_score(docs):
    model = quality_classifier.AttentionModel({}, 0.25)
    assert [r.score for r in quality_classifier.score_quality(docs, model).collect()] == [0.25] * docs.count()


def test_packing_is_whole_and_tight(docs, nothing, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    found = packing.pack(packing.token_pieces(docs, file)).toPandas()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows}
    for r in found[found.doc_id.notna()].itertuples():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert found.length.sum() == sum(len(ids[r[0]]) for r in rows)
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == list(group.length.cumsum() - group.length) and group.length.sum() <= 2048
    assert packing.pack(packing.token_pieces(nothing, file)).count() == 0


def test_encoder_equals_the_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = packing.Encoder(open(file, encoding="utf-8").read()), random.Random(5)
    texts = ["".join(rng.choices([" ", "  ", "\n", "\t", "'s", "a", "B9", "é", "漢", ".", "\xa0", "\x1c", "<|endoftext|>"], k=rng.randint(0, 12)))
             for _ in range(5000)]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in plain]


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(2).integers(0, 50, 101)
    counts[0], used = 0, np.zeros(101, int)
    for mixture, times in packing.plan_sequences(counts):
        assert sum(mixture) <= 100
        np.add.at(used, mixture, times)
    assert (used == counts).all()


def test_near_duplicate_classes(docs, nothing):
    found = {r.id: r["class"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: 1 if i in (1, 2, 3) else i for i in found} and len(found) == 13
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_among_many_alike_texts(spark):
    """Every text has 200 words of one template; only texts 2k and 2k + 1 share enough of the rest to be near duplicates."""
    template = prose(204, 20)
    texts = [(i, f"{template} {prose(20, 1000 + i // 2)} {prose(23, 5000 + i)}") for i in range(3000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert sum(r["class"] != r.id - r.id % 2 for r in found) <= 3  # signatures miss a few pairs in 100,000


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.full(400, 3.0), np.full(400, 3.0)
    b[:200] = 1.0
    signed = near_duplicates.dart_signatures(np.repeat([0, 1], 400), np.tile(elements, 2), np.concatenate([a, b]), 2, 2000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05)


def test_repeated_passages_are_cut(docs, nothing, rows):
    texts = {r[0]: r[1] for r in rows}
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert found[1].text == texts[1] and found[2].text == "" and found[4].text is None
    assert found[8].text == texts[8] and found[9].removed_["n_removed"] > 0 and found[None].text == texts[None]
    assert len(found[9].text.encode()) == found[9].removed_["n_bytes"] - found[9].removed_["n_removed"]
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_repeated_strings_are_removed_exactly(docs, nothing, rows):
    covered = {(p - q) % suffix_dedup.PERIOD for p in suffix_dedup.COVER for q in suffix_dedup.COVER}
    assert covered == set(range(suffix_dedup.PERIOD))
    texts, first = {r[0]: (r[1] or "").encode() for r in rows}, {}
    for i in sorted(k for k in texts if k):
        for p in range(len(texts[i]) - 49):
            first.setdefault(texts[i][p:p + 50], i)
    for r in suffix_dedup.remove_repeated_strings(docs).collect():
        text, gone = texts[r.id], set()
        if r.id:
            for p in range(len(text) - 49):
                if first[text[p:p + 50]] < r.id:
                    gone.update(range(p, p + 50))
        assert bytes(r.kept) == bytes(b for p, b in enumerate(text) if p not in gone)
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_repeated_strings_are_found_across_parts_and_texts_move_once(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 2000)
    rng = np.random.default_rng(5)
    passages = ["".join(rng.choice(list("abcdefgh \u00e9"), n)) for n in (49, 50, 51, 79, 80, 300)]  # made-up text
    texts = {i: "".join(passages[rng.integers(6)][rng.integers(3):] if rng.random() < 0.4 else "".join(rng.choice(list("ijklmnop"), 40))
                        for _ in range(5)).encode() for i in range(1, 61)}
    texts[61] = texts[62] = b"z" * 200
    first = {}
    for i, text in texts.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    found = suffix_dedup.remove_repeated_strings(spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string"))
    rows = {r.id: bytes(r.kept) for r in found.collect()}
    for i, text in texts.items():
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < i for q in range(p, p + 50)}
        assert rows[i] == bytes(b for p, b in enumerate(text) if p not in gone)
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Scan ") == 1


@pytest.mark.parametrize("bits", [1 << 15, key_filter.BITS])
def test_key_filter_keeps_all_wanted_rows(spark, bits):
    rows = spark.range(-500, 200_000).selectExpr("IF(id = 7, NULL, id) AS id", "'t' AS text", "id AS part")
    wanted = spark.range(-500, 200_000, 100)
    found = key_filter.likely_wanted(rows, wanted, "id", bits)
    assert found.columns == rows.columns
    assert found.join(wanted, "id", "left_semi").count() == wanted.count()
    assert found.count() < wanted.count() + 200_000 * 1.2 * wanted.count() / bits + 5
    assert key_filter.likely_wanted(rows, wanted.limit(0), "id").isEmpty()


def test_shards_keep_the_limit(spark, docs, nothing):
    many = docs.unionByName(spark.createDataFrame([(77, "copy " * 50, "en", "a", "b", "c")] * 40, SCHEMA))
    found = sharding.assign_shards(many, limit=3000).toPandas()
    size = found.text.map(lambda t: len((t or "").encode()) + sharding.ROW_BYTES)
    name = found.shard_.map(lambda s: s["name"])
    assert len(found) == many.count()
    for shard, group in found.groupby(name):
        total = size[group.index].sum()
        assert (total <= 3000 or len(group) == 1) and group.shard_.iloc[0]["bytes"] == total and group.shard_.iloc[0]["n_rows"] == len(group)
    assert sharding.assign_shards(nothing).count() == 0


def test_likelihood_counts_and_lattice(docs, nothing, rows):
    from pyspark.sql import functions as F

    scored = lattice_model.score_texts(docs, F.col("doc_id") % 2 == 1, ["so", "one", "tw"], frequent_words=50).toPandas()
    learned = Counter(w for i, t, *_ in rows if i and i % 2 for w in [*(t or "").split(), ""])
    total, kinds = sum(learned.values()), len(learned)
    texts = {i: [*(t or "").split(), ""] for i, t, *_ in rows}
    assert len(scored) == len(rows)
    for r in scored[scored.id.notna()].itertuples():
        base = sum(np.log10((learned[w] + 1) / (total + kinds + 1)) for w in texts[r.id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(texts[r.id]), sum(learned[w] > 0 for w in texts[r.id]), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score)
    assert scored[scored.id == 5].score.iloc[0] == pytest.approx(np.log10(learned[""] / total))
    assert lattice_model.score_texts(nothing, F.lit(True), ["a"]).count() == 0


def test_chances_of_all_tokens_add_up_to_one(spark):
    from pyspark.sql import functions as F

    words = prose(300, 90).split()
    counts = Counter(words + words[:100])
    texts = spark.createDataFrame([(0, " ".join(words + words[:100])), (1, ""), *[(k, w) for k, w in enumerate(sorted(counts), 2)]], "doc_id long, text string")
    found = {r.id: 10 ** r.score for r in lattice_model.score_texts(texts, F.col("doc_id") == 0, ["a", "st"]).collect()}
    seen = found[1] + sum(found[k] / found[1] for k in range(2, len(counts) + 2))
    assert found[1] == pytest.approx(1 / 401) and 1 - len(counts) / 401 < seen < 1


def test_lattice_uses_long_pieces_and_whole_words():
    import pyarrow as pa

    piece = "internationalisation"  # longer than most
    model = lattice_model.Lattice.from_vocabulary([piece])
    log = model.logs[np.flatnonzero(model.hashes == lattice_model._block(pa.array([piece])).hashes(np.array([0]), np.array([20]), fold=None)[0])][0]
    one, many = model.score(lattice_model._block(pa.array([piece, piece * 5])))
    assert one >= log + model.stop  # the piece itself is among the segmentations
    assert many >= 5 * log + 4 * np.log1p(-np.exp(model.stop)) + model.stop  # also where a piece lies across the 64th byte


def test_lattice_adds_up_all_segmentations():
    import pyarrow as pa

    model = lattice_model.Lattice.from_vocabulary(["ab", "abc", "bc"])
    chance = lambda t: np.exp(model.logs[model.single[ord(t)]]) if len(t) == 1 else np.exp(model.logs[np.flatnonzero(model.hashes == lattice_model._block(
        pa.array([t])).hashes(np.array([0]), np.array([len(t)]), fold=None))[0]])
    go, stop = 1 - np.exp(model.stop), np.exp(model.stop)
    ways = [("a", "b", "c"), ("ab", "c"), ("a", "bc"), ("abc",)]
    want = sum(np.prod([chance(p) for p in w]) * go ** (len(w) - 1) * stop for w in ways)
    assert np.exp(model.score(lattice_model._block(pa.array(["abc"]))))[0] == pytest.approx(want)


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=a>Menu</a></nav>
        <div class="cookie-notice">Cookies</div><article><h1>Title &amp; more</h1><p>First   <b>bold</b> text, long enough to tell.<p>Second<br>line.
        <form>Mail <input></form><div id="comments"><p>Nice post</p></div></article><aside>Side</aside><footer>End</footer></body>"""
    assert main_text(page) == "Title & more\n\nFirst bold text, long enough to tell.\n\nSecond line."
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, page, "x")], "page_id long, html string, text string")
    assert [len(r.text_) > 0 for r in extract_text(pages).orderBy("page_id").collect()] == [False, False, True]


def test_page_text_in_marked_wrappers():
    text, comments = prose(60, 30), '<div id="comments"><p>Nice post</p></div>'
    for wrapper in ('<div class="content has-sidebar">{}</div>', '<div id="page" class="with-ads"><article>{}</article></div>',
                    '<main><div class="with-ads">{}</div></main>'):
        assert main_text("<body>" + wrapper.format(f"<p>{text}</p>{comments}") + "<div class=ad>Buy</div></body>") == text


def test_page_text_without_long_comments():
    text = prose(40, 33)
    comments = "".join(f"<{tag}><p>{prose(50, 500 + k)}</p></{tag}>" for k in range(12) for tag in ["article" if k % 2 else "div"])
    for tag in ("article", "main", "div"):
        for place in ("{0}{1}", "{0}</{2}>{1}<{2}>"):
            inner = place.format(f"<header><h1>Headline</h1></header><p>{text}</p>" if tag == "article" else f"<h1>Headline</h1><p>{text}</p>",
                                 f'<div id="comments">{comments}</div>', tag)
            page = f'<body class="comments-open"><header>Site</header><{tag} class="has-comments">{inner}</{tag}></body>'
            assert main_text(page) == f"Headline\n\n{text}"


def test_page_text_of_deep_pages():
    assert main_text("<div>" * 20_000 + "Deep") == "Deep"


def test_page_text_keeps_the_references_of_an_article():
    links = "".join(f"<li><a href={k}>Source {k}</a></li>" for k in range(4))
    for tag in ("article", "div"):
        page = f"<body><ul>{links}</ul><{tag}><p>{prose(60, 31)}</p><p>{prose(60, 32)}</p><ul>{links}</ul></{tag}></body>"
        assert main_text(page).count("Source") == 4


def test_page_text_of_several_articles():
    parts = [prose(40, 40 + k) for k in range(3)]
    first = "".join(f"<p>{prose(50, 70 + k)}</p>" for k in range(6))
    others = "".join(f"<section><article><p>{p}</p></article></section>" for p in parts)
    teaser = "<article><a href=x><b>More</b></a> <a href=y><i>news</i></a></article>"
    found = main_text(f"<body><div><article>{first}</article>{others}</div>{teaser}</body>")
    assert all(p in found for p in parts) and prose(50, 70) in found and "More" not in found
