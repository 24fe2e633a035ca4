"""Encoding through the chunk table against the model itself."""

from __future__ import annotations

import os
import random

import numpy as np

from ratecraft.llm import sentence_pieces


def test_ids_and_texts_equal_the_models(spark, monkeypatch):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = sentencepiece.SentencePieceProcessor(model_file=file), random.Random(4)
    signs = [" ", " ", "  ", "▁", "a", "the", "ing", "\n", "\t", "\r\n", "é", "漢字", "🙂", "12", ".", "\0", "\xa0", "<s>", "<0x0A>", "<unk>", "é"]
    texts = [None, "", " ", "  ", "▁", "a ", *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(3000)), "word " * 5000, "x" * 20_000]
    rows = [(i, t, "here") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, IDS string")
    encoded = sentence_pieces.encode_texts(docs, file)
    found = sentence_pieces.decode_ids(encoded, file, "ids_").collect()
    assert len(found) == len(texts) + 1
    for r in found:
        want = model.encode(r.text or "")
        assert r.ids_ == want and r.decoded == model.decode(want)
    assert sentence_pieces.encode_texts(docs.limit(0), file).count() == 0

    monkeypatch.setattr(sentence_pieces, "TABLE_CHUNKS", 50)
    monkeypatch.setattr(sentence_pieces, "WINDOW", 7)
    table = sentence_pieces.ChunkTable(file)
    for k in range(1, 3000, 10):
        assert [ids.tolist() for ids in table.encode(texts[k:k + 10])] == [model.encode(t) for t in texts[k:k + 10]]
    for ids in ([1, 264, 2], [0, 264], [3 + 0xE2, 264], []):  # control, unknown and broken ones
        assert table.decode(np.array(ids, "<i4")) == model.decode(ids)
