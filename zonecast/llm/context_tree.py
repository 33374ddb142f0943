"""Code length of texts under a context-tree weighting model of bytes.

A byte is eight binary decisions.  For each decision the model keeps counts
after every context of up to ``DEPTH`` earlier bytes, estimates it from each
context's counts (Krichevsky-Trofimov) and mixes the estimates of all depths
with the weights that context-tree weighting derives from the counts.  Texts
are scored in lower case (A-Z only) and closed by a zero byte.

Spark counts byte sequences and words over all training texts.  The counts of
byte sequences become one table per depth, sent to the executors.  A tree of more
than ``MOST_SEQUENCES`` is cut by the latest byte of its contexts into parts that
are fitted and sent one after another.  They meet only in the empty context, so the
scores are those of the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.scratch import stored
from zonecast.llm.texts import NOT_SPACE, Piece, pieces, words

DEPTH = 5
#: Byte sequences in one part of the tree; contexts with the same latest byte stay together.
MOST_SEQUENCES = 1 << 23
#: Words whose counts go to every executor; the others are looked up by a join.
FREQUENT_WORDS = 1 << 20
_END = -1  # stands for the end of a text among word hashes

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def sequences(piece: Piece, depth: int) -> np.ndarray:
    """Each byte with its context as one number: the context's latest byte first, then earlier ones, the byte itself last.  A zero byte ends every text and stands before it."""
    texts = len(piece)
    place = np.arange(len(piece.data)) + np.repeat(np.arange(texts), np.diff(piece.bounds))
    byte = np.zeros(len(piece.data) + texts, np.uint64)
    byte[place] = _LOWER[piece.data]
    start = np.repeat(piece.bounds[:-1] + np.arange(texts), np.diff(piece.bounds) + 1)
    age = np.arange(len(byte)) - start
    out = byte.copy()
    for back in range(1, depth + 1):
        earlier = np.r_[np.zeros(min(back, len(byte)), np.uint64), byte[:-back]][: len(byte)]
        out |= np.where(age >= back, earlier, np.uint64(0)) << np.uint64(8 * (depth + 1 - back))
    return out


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The same bytes after a context without its earliest byte."""
    return keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3) - np.log(product)


def _tables(keys: np.ndarray, counts: np.ndarray, depth: int, root: tuple[np.ndarray, np.ndarray]) -> tuple[list, list]:
    """Byte sequences and counts for each depth, from ``root`` down, and the place of each sequence's shorter form one depth up."""
    tables, parents = [(keys, counts.astype(np.float64))], []
    for _ in range(depth - 1):
        short, up = np.unique(_shorter(tables[0][0]), return_inverse=True)
        parents.insert(0, up)
        tables.insert(0, (short, np.bincount(up, tables[0][1])))
    return [(root[0], root[1].astype(np.float64)), *tables], [np.searchsorted(root[0], tables[0][0] & np.uint64(255)), *parents]


def _decisions(tables: list, bit: int) -> tuple[list, list, list]:
    """Counts and estimates of the decisions on one bit for each depth, and the place of each decision's shorter context one depth up."""
    levels = []
    for key, n in tables:
        node = key >> np.uint64(8 - bit)
        start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        one = (key >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        ones, total = np.add.reduceat(n * one, start), np.add.reduceat(n, start)
        levels.append((node[start], np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(key)])), one, ones, total))
    estimate = [_log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1) - np.log(np.pi) for _, _, _, ones, total in levels]
    low, up = np.uint64((1 << bit) - 1), []
    for upper, lower in zip(levels, levels[1:]):
        up.append(np.searchsorted(upper[0], lower[0] >> np.uint64(8 + bit) << np.uint64(bit) | lower[0] & low))
    return levels, estimate, up


def below_root(keys: np.ndarray, counts: np.ndarray, depth: int, root: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each bit, what the contexts of a part of the tree add to the decisions after the empty context; the parts' sums are those of the whole tree."""
    tables, _ = _tables(keys, counts, depth, root)
    sums = []
    for bit in range(8):
        levels, estimate, up = _decisions(tables, bit)
        weighted = estimate[-1]
        for level in range(depth - 1, 0, -1):
            weighted = np.logaddexp(estimate[level], np.bincount(up[level], weighted, minlength=len(levels[level][0]))) - np.log(2)
        sums.append(np.bincount(up[0], weighted, minlength=len(levels[0][0])))
    return sums


@dataclass
class ContextTree:
    """For each depth, log10 probabilities of the bytes seen after each context, and what contexts leave to other bytes.

    A part of a tree scores the bytes whose latest context byte is in ``latest``.
    """

    keys: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    latest: range

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, depth: int, root: tuple[np.ndarray, np.ndarray], below: list[np.ndarray] | None = None, latest: range = range(256)) -> ContextTree:
        """From sorted byte sequences of ``depth`` context bytes and their counts; ``root`` has the bytes and counts of the whole tree.  A part also needs the whole tree's ``below_root``."""
        tables, parents = _tables(keys, counts, depth, root)
        scores = [np.zeros(len(k)) for k, _ in tables]
        for bit in range(8):
            levels, estimate, up = _decisions(tables, bit)
            weighted, stop = estimate[-1], [np.ones(len(levels[-1][0]))]
            for level in range(depth - 1, -1, -1):
                deeper = np.bincount(up[level], weighted, minlength=len(levels[level][0])) if level or below is None else below[bit]
                weighted = np.logaddexp(estimate[level], deeper) - np.log(2)
                stop.insert(0, np.exp(estimate[level] - np.log(2) - weighted))
            mixed, left = np.zeros(len(levels[0][0])), np.ones(len(levels[0][0]))
            for level, (_, own, one, ones, total) in enumerate(levels):
                if level:
                    above = up[level - 1]
                    mixed, left = (mixed + left * stop[level - 1] * chance)[above], (left * (1 - stop[level - 1]))[above]
                chance = (ones + 0.5) / (total + 1)
                now = (mixed + left * chance)[own]
                scores[level] += np.log10(np.where(one, now, 1 - now))
        contexts, escapes = [], []
        for level, (key, _) in enumerate(tables):
            context = key >> np.uint64(8)
            start = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            rest = 1 - np.add.reduceat(10 ** scores[level], start)
            shared = 1 - np.add.reduceat(10 ** scores[level - 1][parents[level - 1]], start) if level else 256.0 - len(key) + 1e-9
            contexts.append(context[start])
            escapes.append(np.log10(np.maximum(rest, 1e-12) / np.maximum(shared, 1e-12)).astype(np.float32))
        return cls([k for k, _ in tables], [s.astype(np.float32) for s in scores], contexts, escapes, latest)

    def score(self, piece: Piece) -> np.ndarray:
        """log10 probability of each text.  A byte not seen after a context takes the share that the context leaves, as the next shorter one divides it."""
        key = sequences(piece, len(self.keys) - 1)
        latest = key >> np.uint64(8 * (len(self.keys) - 1))
        total, open_ = np.zeros(len(key)), np.flatnonzero((latest >= self.latest.start) & (latest < self.latest.stop))
        key = key[open_]
        for keys, scores, contexts, escapes in zip(self.keys[::-1], self.scores[::-1], self.contexts[::-1], self.escapes[::-1]):
            at = np.searchsorted(keys, key).clip(max=len(keys) - 1)
            known = keys[at] == key
            total[open_[known]] += scores[at[known]]
            open_, key = open_[~known], key[~known]
            at = np.searchsorted(contexts, key >> np.uint64(8)).clip(max=len(contexts) - 1)
            total[open_] += np.where(contexts[at] == key >> np.uint64(8), escapes[at], 0)
            key = _shorter(key)
        return np.add.reduceat(total, piece.bounds[:-1] + np.arange(len(piece)))


def corpus_counts(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``is_word``, ``key`` and ``n``: counts of words (by hash, text ends as -1) and of byte sequences over all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}

        def merged(kind: bool) -> tuple[np.ndarray, np.ndarray]:
            keys, inverse = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
            return keys, np.bincount(inverse, np.concatenate([n for _, n in held[kind]])).astype(np.int64)

        def rows(kind: bool) -> pa.RecordBatch:
            keys, n = merged(kind)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys.view(np.int64)), pa.array(n)], ["is_word", "key", "n"])

        for batch in batches:
            for piece in pieces(batch.column(0)):
                found = words(piece, NOT_SPACE).hashes
                ends = np.full(len(piece), _END).view(np.uint64)
                for kind, values in ((True, np.r_[found, ends]), (False, sequences(piece, depth))):
                    held[kind].append(np.unique(values, return_counts=True))
                    if len(held[kind]) > 8:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > 2_000_000:
                            yield rows(kind)
                            held[kind] = []
        for kind in held:
            if held[kind]:
                yield rows(kind)

    return texts.mapInArrow(count, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def _sorted_counts(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = frame.select("key", "n").toArrow()
    keys, n = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _parts(of_bytes: DataFrame, depth: int) -> list[range]:
    """Ranges of latest context bytes with at most ``MOST_SEQUENCES`` sequences each, or a single byte."""
    latest = F.shiftrightunsigned("key", 8 * depth)
    sizes = {row.latest: row.n for row in of_bytes.groupBy(latest.alias("latest")).agg(F.count("*").alias("n")).collect()}
    starts, held = [0], 0
    for byte in sorted(sizes):
        if held and held + sizes[byte] > MOST_SEQUENCES:
            starts, held = [*starts, byte], 0
        held += sizes[byte]
    return [range(*ends) for ends in zip(starts, [*starts[1:], 256])]


def _part_scores(source: DataFrame, part: ContextTree) -> DataFrame:
    """``row`` and the ``score`` that a part of the tree gives to its bytes."""
    model = source.sparkSession.sparkContext.broadcast(part)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, len(piece)), pa.array(model.value.score(piece))], ["row", "score"])

    return source.select("row", "text").mapInArrow(score, "row long, score double")


def score_texts(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH) -> DataFrame:
    """Scores every row of ``documents`` by the model of ``training``.

    Returns ``id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word
    frequency, half a count added) and ``score`` (by the context tree).  Null
    texts are empty.  Without training rows every byte is equally likely.
    """
    texts = lambda frame: frame.select(F.col(text_column).cast("string").alias("text"))
    counts = stored(corpus_counts(texts(training), depth), "counts")
    of_words, of_bytes = counts.where("is_word"), counts.where("not is_word")
    total = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    parts = _parts(of_bytes, depth)
    root = _sorted_counts(of_bytes.groupBy(F.col("key").bitwiseAND(F.lit(255)).alias("key")).agg(F.sum("n").alias("n")))
    latest = F.shiftrightunsigned("key", 8 * depth)
    part_counts = lambda part: _sorted_counts(of_bytes.where((latest >= part.start) & (latest < part.stop)))
    below = [sum(sums) for sums in zip(*[below_root(*part_counts(part), depth, root) for part in parts])] if len(parts) > 1 else None
    fitted = lambda part: ContextTree.fit(*part_counts(part), depth, root, below, part) if total.n else None
    least, room = 1, FREQUENT_WORDS
    for row in of_words.groupBy(F.least("n", F.lit(1000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect():
        room -= row.words
        if room < 0:
            least = row.n + 1
            break
    frequent = of_words.where((F.col("n") >= least) | (F.col("key") == _END))
    model = documents.sparkSession.sparkContext.broadcast((fitted(parts[0]), *_sorted_counts(frequent)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, n = model.value
        for batch in batches:
            for piece in pieces(batch.column(1)):
                found = words(piece, NOT_SPACE)
                at = np.searchsorted(known, found.hashes).clip(max=max(0, len(known) - 1))
                hit = known[at] == found.hashes if len(known) else np.zeros(len(at), bool)
                value = np.zeros(len(at) + 1)
                value[:-1][hit] = np.log10(n[at[hit]] + 0.5)
                base = np.r_[0, np.cumsum(value[:-1])]
                hits = np.r_[0, np.cumsum(hit)]
                first = found.first
                rare = np.r_[0, np.cumsum(~hit)][first].astype(np.int32)
                ends = n[-1] if len(n) else 0
                columns = [
                    batch.column(0).slice(piece.first_row, len(piece)),
                    pa.array(np.diff(first) + 1),
                    pa.array(np.diff(hits[first]) + (ends > 0)),
                    pa.array(np.diff(base[first]) + np.log10(ends + 0.5)),
                    pa.array(tree.score(piece) if tree else -(np.diff(piece.bounds) + 1) * np.log10(256)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(found.hashes[~hit].view(np.int64))),
                    batch.column(2).slice(piece.first_row, len(piece)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base", "score", "rare", "row"])

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    if len(parts) > 1:
        # Written, so that every reading sees the same numbers.
        source = stored(source, "texts")
    scored = stored(source.mapInArrow(score, f"id {dict(source.dtypes)['id']}, n_tokens long, n_known long, base double, score double, rare array<long>, row long"), "scored")
    if len(parts) > 1:
        more = [stored(_part_scores(source, fitted(part)), "part-scores") for part in parts[1:]]
        whole = reduce(DataFrame.union, [scored.select("row", "score"), *more]).groupBy("row").agg(F.sum("score").alias("score"))
        scored = scored.drop("score").join(whole, "row")
    looked_up = scored.select("row", F.explode("rare").alias("key")).join(of_words.where(F.col("n") < least), "key", "left")
    rare = looked_up.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"))
    each = float(np.log10(total.n + 0.5 * (total.v + 1)))
    return scored.join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )


def run_context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents by a model of four fifths of them; the others are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = lambda number: F.crc32(F.col(number).cast("string")) % 5 == 1
    scores = score_texts(documents, documents.where(~held_out("doc_id")))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
