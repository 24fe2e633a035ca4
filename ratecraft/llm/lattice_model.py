"""Score texts by a language model that sums over all ways to build a word from subwords.

The pieces and their order come from an existing subword vocabulary.  Each piece has a
probability, a word's lattice holds every segmentation into pieces, and the forward recursion
in log space adds them all up, so a word never seen still has a sensible probability.  The
words' own counts in the training documents are discounted, and the lattice shares out what
that frees:  p(word) = (max(count - d, 0) + d * V * lattice(word)) / N, with V different words in N
training tokens.  The end token has just its share of them, so all probabilities add up to 1.

Word counts cover all training documents.  The pieces' probabilities start from the vocabulary's
order and are re-estimated on all different words.  The ``FREQUENT_WORDS`` most frequent words are
looked up where the documents are read; only rarer ones are joined, so no word gathers a large
share of the rows.

* A text is its words, cut at white space, with A-Z as a-z, and one end token.  A null text is empty.
* Pieces and words may have any length; the time grows with a word's length, as does the memory.
* Without training documents the lattice alone decides, and every second token is expected to be the end.
* Repeated rows are scored alike, and count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LOWER, SPACED_WORD, TextBlock, blocks, map_batches, row_of
from ratecraft.session import Workspace

FREQUENT_WORDS = 1 << 16
SLICE_BYTES = 8 << 20


@dataclass
class Lattice:
    """Hashes of the pieces in order, their log probabilities, and the log chance that a word ends after a piece."""

    hashes: np.ndarray
    logs: np.ndarray
    single: np.ndarray  # the number of each one-byte piece
    sizes: np.ndarray  # the different lengths of longer pieces
    stop: float = np.log(0.4)

    @classmethod
    def from_vocabulary(cls, pieces: list[str]) -> Lattice:
        """Start from a vocabulary in its order, most useful first; all single bytes are added at its end."""
        texts = list(dict.fromkeys(p.encode() for p in pieces if p))
        texts = list(dict.fromkeys(texts + [bytes([b]) for b in range(256)]))
        rows = np.cumsum([0, *map(len, texts)])
        hashes = TextBlock(np.frombuffer(b"".join(texts), np.uint8), rows).hashes(rows[:-1], rows[1:], fold=None)
        chance = 1 / (np.arange(len(texts)) + 10.0)
        order = np.argsort(hashes)
        place = {t: i for i, t in enumerate(texts[k] for k in order)}
        return cls(hashes[order], np.log(chance / chance.sum())[order], np.array([place[bytes([b])] for b in range(256)]),
                   np.setdiff1d([len(t) for t in texts], [1]))

    def _edges(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        """Every piece in the rows of ``block`` (words): its row, start, end and number."""
        rows, found = row_of(block.rows), []
        at = np.arange(len(block.data))
        inside, ends = at - block.rows[rows], block.rows[1:][rows]
        for size in [1, *self.sizes]:
            if size == 1:
                some, piece = at, self.single[block.data]
            else:
                some = at[at + size <= ends]
                if not len(some):
                    break
                here = block.hashes(some, some + size, fold=None)
                piece = np.minimum(np.searchsorted(self.hashes, here), len(self.hashes) - 1)
                known = self.hashes[piece] == here
                some, piece = some[known], piece[known]
            found.append((rows[some], inside[some], inside[some] + size, piece))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _sums(self, first_of: np.ndarray, row: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Log sums over all paths from the start of each row to every position, in order of the targets.

        Position i of a row is at ``first_of[row] + i``; the last item is the end of all."""
        sums = np.full(first_of[-1], -np.inf)
        sums[first_of[:-1]] = 0
        order = np.lexsort((row, target))
        row, source, target, weight = row[order], source[order], target[order], weight[order]
        for a, b in zip(cuts := np.searchsorted(target, np.arange(target.max(initial=0) + 2)), cuts[1:]):
            if b > a:
                value = sums[first_of[row[a:b]] + source[a:b]] + weight[a:b]
                first = np.flatnonzero(np.append(True, np.diff(row[a:b]) != 0))
                top = np.maximum.reduceat(value, first)
                size = np.diff(np.append(first, b - a))
                safe = np.where(np.isfinite(top), top, 0)
                with np.errstate(divide="ignore"):
                    sums[first_of[row[a:b][first]] + target[a]] = safe + np.log(np.add.reduceat(np.exp(value - np.repeat(safe, size)), first))
        return sums

    def score(self, words: TextBlock) -> np.ndarray:
        """The natural log of each word's probability; 0 for an empty word."""
        row, start, end, piece = self._edges(words)
        go, size = np.log1p(-np.exp(self.stop)), np.diff(words.rows)
        first_of = words.rows + np.arange(len(words) + 1)  # a word has one position more than bytes
        sums = self._sums(first_of, row, start, end, self.logs[piece] + go)
        return sums[first_of[:-1] + size] + np.where(size > 0, self.stop - go, 0)

    def uses(self, words: TextBlock) -> np.ndarray:
        """How often each piece is expected in the lattices of the words."""
        if not len(words):
            return np.zeros(len(self.logs))
        row, start, end, piece = self._edges(words)
        size, first_of = np.diff(words.rows), words.rows + np.arange(len(words) + 1)
        weight = self.logs[piece] + np.log1p(-np.exp(self.stop))
        ahead = self._sums(first_of, row, start, end, weight)
        behind = self._sums(first_of, row, size[row] - end, size[row] - start, weight)
        used = np.exp(ahead[first_of[row] + start] + weight + behind[first_of[row] + size[row] - end] - ahead[first_of[:-1] + size][row])
        return np.bincount(piece, used, len(self.logs))

    def renewed(self, uses: np.ndarray, n_words: int) -> Lattice:
        """The model for which these uses in so many words are likeliest."""
        smooth = uses + 0.1
        stop = np.clip(n_words / max(uses.sum(), 1), 0.01, 0.99)
        return Lattice(self.hashes, np.log(smooth / smooth.sum()), self.single, self.sizes, float(np.log(stop)))


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model in order of their scores, without the mark of a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return [model.id_to_piece(i).replace("▁", "") for i in sorted(plain, key=lambda i: -model.get_score(i))]


def _block(words: pa.Array) -> TextBlock:
    parts = list(blocks(words, 1 << 62))
    return parts[0][2] if parts else TextBlock(np.zeros(0, np.uint8), np.zeros(1, np.int64))


def _counted(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The row, hash, count and first place of each different word of each row, and all words."""
    starts, ends, first = block.words(SPACED_WORD)
    hashes, rows = block.hashes(starts, ends), row_of(first)
    order = np.lexsort((hashes, rows))
    new = np.flatnonzero(np.append(True, (np.diff(rows[order]) != 0) | (np.diff(hashes[order]) != 0))[:len(order)])
    edges = np.concatenate([np.stack([starts, ends], 1).reshape(-1), [len(block.data)]]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(LOWER[block.data]))
    return rows[order[new]], hashes[order[new]], np.diff(np.append(new, len(order))), order[new], texts


def count_words(docs: DataFrame) -> DataFrame:
    """word and its count in the training documents, for every word of ``docs`` (text, learn); the end token is ''."""
    def count(batch):
        for low, high, block in blocks(batch.column(0), SLICE_BYTES):
            learn = np.array(batch.column(1)[low:high].fill_null(False)).astype(np.int64)
            rows, hashes, counts, places, texts = _counted(block)
            different, at, back = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.bincount(back, counts * learn[rows], len(different)).astype(np.int64)
            words = texts.take(pa.array(2 * places[at])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(total)], names=["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([int(learn.sum())])], names=["word", "n"])

    return map_batches(docs.select("text", "learn"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, model: Lattice) -> Lattice:
    """Re-estimate the pieces on all different words, each counted once: the lattice stands for words not seen before."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def collect(batches):
        total, n = np.zeros(len(shared.value.logs)), 0
        for batch in batches:
            for low in range(0, len(batch), 50_000):
                total += shared.value.uses(_block(batch.column(0).slice(low, 50_000)))
            n += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], names=["piece", "uses"])

    found = words.select("word").mapInArrow(collect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece, uses = found["piece"].to_numpy(), found["uses"].to_numpy()
    return model.renewed(np.bincount(piece[piece >= 0], uses[piece >= 0], len(model.logs)), int(uses[piece < 0].sum()))


def score_texts(docs: DataFrame, learn: F.Column, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text",
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known (seen in training), train_tokens, base_score (log10 probability
    with add-one counts) and score (log10 probability of the model).  ``learn`` marks the training documents."""
    work = Workspace(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    words = work.save(count_words(docs), "words")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(0.95, max(0.05, (once + 1) / (once + 2 * twice + 2)))

    frequent = words.where("n > 0 AND word != ''").orderBy(F.desc("n"), "word").limit(frequent_words).toArrow().combine_chunks()
    top = frequent["word"].combine_chunks() if len(frequent) else pa.array([], pa.string())
    model = Lattice.from_vocabulary(vocabulary)
    if total:
        for _ in range(3):
            model = model.renewed(model.uses(_block(top)), len(top))
        model = fit_pieces(words.where("n > 0 AND word != ''"), model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def values(texts: pa.Array, n: np.ndarray, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        spread = lattice.score(_block(texts)) + np.log(discount * max(kinds - 1, 1))  # the end is no word
        with np.errstate(divide="ignore"):
            chance = (np.logaddexp(np.log(np.maximum(n - discount, 0)), spread) - np.log(max(total, 1))) / np.log(10)
        ending = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return np.log10(n + 1) - np.log10(total + kinds + 1), np.where(ending, np.log10(np.maximum(n, 1e-300) / total if total else 0.5), chance)

    def judge(batch):
        for low in range(0, len(batch), 50_000):
            some = batch.slice(low, 50_000)
            base, score = values(some.column(0), some.column(1).to_numpy(), shared.value)
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(base), pa.array(score)], names=["word", "n", "base", "score"])

    judged = work.save(map_batches(words, judge, "word string, n long, base double, score double"), "judged")
    block = _block(top)
    hashes = block.hashes(block.rows[:-1], block.rows[1:])
    order = np.argsort(hashes)
    base, score = values(top, frequent["n"].to_numpy(), model)
    table = docs.sparkSession.sparkContext.broadcast((hashes[order], base[order], score[order]))
    ending = judged.where("word = ''").select("n", "base", "score").first() or (0, 0.0, 0.0)

    def look_up(batch):
        known, base, score = table.value
        for low, high, block in blocks(batch.column(2), SLICE_BYTES):
            rows, hashes, counts, places, texts = _counted(block)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            sums = [np.bincount(rows[common], counts[common] * v, len(block)) for v in (1, base[at[common]], score[at[common]])]
            tokens = np.bincount(rows, counts, len(block)).astype(np.int64) + 1
            rare = np.flatnonzero(~common)
            edges = pa.array(np.searchsorted(rows[rare], np.arange(len(block) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, x) for x in (
                texts.take(pa.array(2 * places[rare])).cast(pa.string()), pa.array(counts[rare].astype(np.int64)))]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).slice(low, high - low) for i in (0, 1)), pa.array(tokens), pa.array(sums[0].astype(np.int64) + int(ending[0] > 0)),
                pa.array(sums[1] + ending[1]), pa.array(sums[2] + ending[2]), *lists],
                names=["id", "code", "n_tokens", "n_known", "base_score", "score", "words", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    found = map_batches(docs.select("id", F.xxhash64("text").alias("code"), "text"), look_up,
                        f"id {kind}, code long, n_tokens long, n_known long, base_score double, score double, words array<string>, counts array<long>")
    # the first of a document's rows has the sums so far, under a word of its own that no text can have
    own = F.struct(F.concat_ws(" ", F.lit(""), "id", "code").alias("word"), F.lit(1).cast("long").alias("times"), "n_tokens", "n_known", "base_score",
                   F.col("score").alias("so_far"), F.lit(1).alias("rows"))
    none = [F.lit(0).cast(t).alias(c) for c, t in (
        ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("so_far", "double"), ("rows", "int"))]
    others = F.transform(F.arrays_zip("words", "counts"), lambda x: F.struct(x["words"].alias("word"), x["counts"].alias("times"), *none))
    parts = found.select("id", "code", F.inline(F.concat(F.array(own), others)))
    joined = parts.join(judged.withColumnRenamed("word", "w"), F.col("word") == F.col("w"), "left")
    add = lambda so_far, new: F.sum(F.col(so_far) + F.coalesce(F.col("times") * new, F.lit(0)))
    summed = joined.groupBy("id", "code").agg(
        F.sum("n_tokens").alias("n_tokens"), add("n_known", (F.col("n") > 0).cast("long")).alias("n_known"),
        add("base_score", F.col("base")).alias("base_score"), add("so_far", F.col("score")).alias("score"), F.sum("rows").alias("rows"))
    each = [(F.col(c) / F.col("rows")).cast(t).alias(c) for c, t in (
        ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return summed.select("id", *each, F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).select(
        "id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
