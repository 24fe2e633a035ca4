"""Keep or reject documents by counting rules and by labelling their lines.

The rules count words, symbols, repeated lines and repeated three-word runs.  A linear-chain
conditional random field then labels each line as content or boilerplate: every line has
features of its characters, neighbouring lines tend to share a label, and Viterbi decoding
picks the likeliest sequence.  A document stays when it passes the rules and at least half
of its characters lie in content lines.

The field is fitted to labelled documents: lines of a good document count as content, lines
of a bad one as boilerplate.  The fit uses at most ``FIT_DOCUMENTS`` documents of each label.

* A null or empty text has no words, fails the rules and is rejected.
* Without labels of both kinds every line counts as content, so only the rules decide.
* Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.text import SPACED_WORD, TextBlock, blocks, free_name, map_batches, row_of, runs, within_rows

FIT_DOCUMENTS = 600
MIN_WORDS = 50
MAX_REPEAT_SHARE = 50
CONTENT_SHARE = 0.5

_SYMBOLS = b"#*$%&|<>"
_KINDS = np.zeros(256, np.int64)  # 0: control characters
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b".,;:'\"-()?", _SYMBOLS,
                                b"!@+=/\\^_`~[]{}", range(128, 192), range(192, 256)), 1):
    _KINDS[list(_bytes)] = _kind
N_KINDS = 10
_CONTINUATION = (np.arange(256) >= 128) & (np.arange(256) < 192)


def kind_counts(block: TextBlock, cuts: np.ndarray) -> np.ndarray:
    """How many bytes of each kind lie between neighbouring ``cuts``: one row per piece."""
    piece = np.repeat(np.arange(len(cuts) - 1) * N_KINDS, np.diff(cuts))
    return np.bincount(piece + _KINDS[block.data[cuts[0]:cuts[-1]]], minlength=(len(cuts) - 1) * N_KINDS).reshape(-1, N_KINDS)


def _line_cuts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Where lines start (a row's first line at the row's start), with the end; and each row's first line."""
    breaks = np.flatnonzero(block.data == 10) + 1
    starts = np.sort(np.concatenate([block.rows[:-1], breaks]), kind="stable")
    rows = np.searchsorted(breaks, block.rows[:-1], "right") + np.arange(len(block))
    # a break that ends a row's last line opens an empty line there; it stands before the next row's first line
    return np.append(starts, block.rows[-1]), np.append(rows, len(starts))


def line_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and bytes of every line, and each row's first line."""
    cuts, first = _line_cuts(block)
    counts = kind_counts(block, cuts)
    size = np.diff(cuts)
    share = counts / np.maximum(size, 1)[:, None]
    words = counts[:, 4] + 1
    letters = counts[:, 1] + counts[:, 2] + counts[:, 8] + counts[:, 9]
    return np.column_stack([
        share, share[:, 2] > 0.5, np.sqrt(share[:, 6]), np.minimum(counts[:, 6] / words, 2), np.minimum(counts[:, 7] / words, 2),
        np.minimum(letters / words, 20) / 10, np.log1p(size) / 5, np.ones(len(size)),
    ]), size, first


@dataclass
class LineField:
    """A conditional random field of two labels: ``weights`` for content against boilerplate, ``stay`` for equal neighbours."""

    weights: np.ndarray | None = None
    stay: float = 0.0

    def content(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels by Viterbi decoding: True for content lines."""
        if self.weights is None:
            return np.ones(len(features), bool)
        scores, labels = (features @ self.weights).tolist(), np.zeros(len(features), bool)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            bad, good, back = 0.0, scores[a], []
            for i in range(a + 1, b):
                back.append((good > bad + self.stay, bad > good + self.stay))
                bad, good = max(bad + self.stay, good), max(good + self.stay, bad) + scores[i]
            label = good >= bad
            labels[b - 1] = label
            for i in range(b - 2, a - 1, -1):
                label = label != back[i - a][int(label)]
                labels[i] = label
        return labels

    @classmethod
    def fit(cls, sequences: list[np.ndarray], good: np.ndarray, steps: int = 200, rate: float = 0.5,
            shrink: float = 1e-3) -> LineField:
        """Maximise the likelihood of the labels by gradient ascent with the forward-backward sums.

        Every line of sequence i has label ``good[i]``.  Both labels weigh the same in total.
        """
        good = np.asarray(good, bool)
        if good.all() or not good.any():
            return cls()
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        sequences, good = [sequences[i] for i in order], good[order]
        sizes = np.array([len(s) for s in sequences])
        weigh = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum()) / sizes
        active = [int((sizes > t).sum()) for t in range(sizes[0])]
        lines = np.concatenate([np.stack([s[t] for s in sequences[:n]]) for t, n in enumerate(active)])
        at = np.cumsum([0, *active])
        owner = np.concatenate([np.arange(n) for n in active])
        weights, stay = np.zeros(lines.shape[1]), 0.5
        speed = np.zeros(lines.shape[1] + 1)
        for _ in range(steps):
            score = lines @ weights
            ahead, behind = np.zeros(len(lines)), np.zeros(len(lines))  # log odds from the lines before and after
            pull = lambda x, s=stay: np.logaddexp(x + s, 0) - np.logaddexp(x, s)
            for t in range(1, len(active)):
                n, before = active[t], slice(at[t - 1], at[t - 1] + active[t])
                ahead[at[t]:at[t] + n] = pull(ahead[before] + score[before])
            for t in range(len(active) - 1, 0, -1):
                n = active[t]
                behind[at[t - 1]:at[t - 1] + n] = pull(behind[at[t]:at[t] + n] + score[at[t]:at[t] + n])
            likely = 1 / (1 + np.exp(-np.clip(ahead + score + behind, -40, 40)))
            step = lines.T @ (weigh[owner] * (good[owner] - likely)) - shrink * weights
            change = 0.0
            for t in range(1, len(active)):
                n, before = active[t], slice(at[t - 1], at[t - 1] + active[t])
                u = ahead[before] + score[before]
                v = behind[at[t]:at[t] + n] + score[at[t]:at[t] + n]
                same = np.logaddexp(u + v, 0) + stay
                change += float((weigh[:n] * (1 - np.exp(same - np.logaddexp(same, np.logaddexp(u, v))))).sum())
            speed = 0.9 * speed + np.append(step, change - 0.05 * stay)
            weights, stay = weights + rate * speed[:-1], max(0.0, stay + rate * speed[-1])
        return cls(weights, stay)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_label: int,
                    where: F.Column | None = None) -> DataFrame:
    """Up to ``per_label`` documents of each label (0 or 1), picked by a hash of the id; adds ``__label``."""
    known = labels.where(F.col(id_col).isNotNull())
    known = known if where is None else known.where(where)
    known = known.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    some = [known.where(F.col("__label") == k).orderBy(F.xxhash64("__id"), "__id").limit(per_label) for k in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    return docs.join(chosen, docs[id_col] == chosen["__id"])


def fit_lines(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", per_label: int = FIT_DOCUMENTS) -> LineField:
    """Fit the line labels to documents with known quality."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_label)

    def features(batch):
        rows = []
        for _, _, block in blocks(batch.column(0)):
            found, _, first = line_features(block)
            rows += [found[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["lines", "label"])

    found = map_batches(sample.select(text_col, "__label"), features, "lines binary, label int").toArrow()
    width = line_features(TextBlock(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    sequences = [np.frombuffer(x, np.float32).reshape(-1, width).astype(float) for x in found["lines"].to_pylist()]
    return LineField.fit(sequences, np.array(found["label"].to_pylist(), bool))


MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    T.StructField("content_share", T.DoubleType())])


def _measure(block: TextBlock, field: LineField) -> list[np.ndarray]:
    starts, ends, first = block.words(SPACED_WORD)
    n_words = np.diff(first)
    ahead = np.concatenate([[0], np.cumsum(~_CONTINUATION[block.data] & SPACED_WORD[block.data])])
    symbols = np.concatenate([[0], np.cumsum(np.isin(block.data, list(_SYMBOLS)))])

    triples, whole = runs(block.hashes(starts, ends, fold=None), 3), within_rows(first, 3)
    at = np.flatnonzero(whole)
    rows = row_of(first)[at]
    order = np.lexsort((triples[at], rows))
    same = (np.diff(triples[at][order]) == 0) & (np.diff(rows[order]) == 0)
    twice = np.append(same, False) | np.insert(same, 0, False) if len(at) else np.zeros(0, bool)
    edges = np.zeros(len(starts) + 1, np.int64)
    repeated = at[order[twice]]
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 3, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])

    double = []
    for i in range(len(block)):
        lines = [x for x in block.row(i).split(b"\n") if x.strip()]
        double.append(len(lines) - len(set(lines)))

    features, size, lines = line_features(block)
    kept = np.concatenate([[0], np.cumsum(size * field.content(features, lines))])
    share = (kept[lines[1:]] - kept[lines[:-1]]) / np.maximum(np.diff(block.rows), 1)
    return [n_words, ahead[block.rows[1:]] - ahead[block.rows[:-1]], symbols[block.rows[1:]] - symbols[block.rows[:-1]],
            np.array(double), covered[first[1:]] - covered[first[:-1]], share]


def measure_quality(docs: DataFrame, field: LineField, text_col: str = "text", measures: str = "measures") -> DataFrame:
    """``docs`` with one more column, a struct: n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words (words in three-word runs that occur at least twice) and content_share (of the bytes)."""
    name = free_name(docs, measures)
    at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, MEASURES)])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def measure(batch):
        parts = [_measure(block, shared.value) for _, _, block in blocks(batch.column(at))]
        found = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * 6
        columns = [pa.array(x.astype(float if n == "content_share" else np.int64)) for n, x in zip(MEASURES.names, found)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, names=MEASURES.names)],
                                         names=[*batch.schema.names, name])

    return map_batches(docs, measure, schema)


def fails_rules(measures: str = "measures") -> F.Column:
    """Too short, or mostly repeated."""
    words = F.col(f"{measures}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > MAX_REPEAT_SHARE * words)


def is_kept(measures: str = "measures") -> F.Column:
    """Passes the rules, and enough of its text is content."""
    return ~fails_rules(measures) & (F.col(f"{measures}.content_share") >= CONTENT_SHARE)


def keep_good(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they were."""
    name = free_name(docs, "measures")
    return measure_quality(docs, field, text_col, name).where(is_kept(name)).select(*[F.col(f"`{c}`") for c in docs.columns])
