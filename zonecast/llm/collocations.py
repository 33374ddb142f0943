"""Phrases whose words stand together more often than their parts suggest, for each language.

Counting goes level by level.  A phrase can only be frequent if it is so without
its last and without its first word.  The frequent phrases of one level therefore
go to every task as a trie, all text positions move through it at once, and those
that reach its end count the phrase that the next word makes.  A set of phrases too large for
one trie is taken in blocks, each against all texts.

Words are compared by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.double_array import DoubleArrayTrie
from zonecast.llm.scratch import stored
from zonecast.llm.texts import NOT_SPACE, Piece, mixed, pieces, words

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_LOWER = bytes(range(256)).lower()
#: Phrases in one trie.
TRIE_PHRASES = 500_000
#: Positions counted before their phrases leave a task.
_POSITIONS = 1_000_000


def _read(piece: Piece, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a piece, and whether the next word stands in the same part of the same text."""
    found = words(piece, NOT_SPACE & ~_BREAK)
    text = found.text_of()
    breaks = np.r_[0, np.cumsum(_BREAK[piece.data])]
    linked = np.zeros(len(text), bool)
    linked[:-1] = (text[1:] == text[:-1]) & (breaks[found.start[1:]] == breaks[found.end[:-1]])
    keys = mixed(found.hashes ^ mixed(groups[piece.first_row : piece.first_row + len(piece)].view(np.uint64))[text])
    return keys.view(np.int64), found.start, found.end, linked


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``key``, ``word`` and ``n`` of rows with ``lang``, ``language`` (its hash) and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                keys, start, end, _ = _read(piece, batch.column(1).to_numpy())
                keys, at, n = np.unique(keys, return_index=True, return_counts=True)
                data = piece.data.tobytes().translate(_LOWER)
                spelled = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist())]
                text = np.searchsorted(piece.bounds, start[at], side="right") - 1
                lang = batch.column(0).take(pa.array(piece.first_row + text))
                yield pa.RecordBatch.from_arrays([lang, pa.array(keys), pa.array(spelled, pa.string()), pa.array(n)], ["lang", "key", "word", "n"])

    rows = texts.select("lang", "language", "text").mapInArrow(count, "lang string, key long, word string, n long")
    return rows.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _extended(texts: DataFrame, known: pa.Table, whole: bool) -> DataFrame:
    """Counts phrases of one word more than those in ``known`` (one column per word).

    If these are the ``whole`` level, a longer phrase must also end in one of them.
    """
    paths = np.stack([column.to_numpy() for column in known.columns], 1)
    length = paths.shape[1]
    names = [f"w{i}" for i in range(1, length + 2)]
    shared = texts.sparkSession.sparkContext.broadcast(DoubleArrayTrie(paths))

    def positions(piece: Piece, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie = shared.value
        keys, _, _, linked = _read(piece, groups)
        codes = trie.codes_of(keys)
        at = np.arange(len(keys))
        slots = np.zeros(len(keys), np.int64)
        for depth in range(length):
            slots = trie.step(slots, codes[at + depth])
            alive = slots != trie.dead
            if depth < length - 1:
                alive &= linked[at + depth]
            at, slots = at[alive], slots[alive]
        path = np.full(len(keys) + 1, -1, np.int64)
        path[at] = trie.path_of[slots]
        longer = linked[at + length - 1]
        if whole:
            longer &= path[at + 1] >= 0
        return path[at[longer]], keys[at[longer] + length]

    def counted(path: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        _, at, n = np.unique(mixed(path.view(np.uint64)) ^ last.view(np.uint64), return_index=True, return_counts=True)
        columns = [*shared.value.paths[path[at]].T, last[at], n]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch.column(1)):
                held.append(positions(piece, batch.column(0).to_numpy()))
                size += len(held[-1][0])
                if size > _POSITIONS:
                    yield counted(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield counted(*map(np.concatenate, zip(*held)))

    return texts.select("language", "text").mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))


def frequent_phrases(texts: DataFrame, frequent_words: DataFrame, most_words: int, least: int) -> DataFrame:
    """``words`` (hashes) and ``n`` of all phrases of 1 to ``most_words`` words that occur at least ``least`` times."""
    level = frequent_words.select(F.col("key").alias("w1"), "n")
    levels = [level]
    for length in range(2, most_words + 1):
        blocks = -(-level.count() // TRIE_PHRASES)
        names = [f"w{i}" for i in range(1, length)]
        block = F.pmod(F.xxhash64(*names), F.lit(max(1, blocks)))
        counts = [_extended(texts, level.where(block == i).select(names).toArrow(), blocks == 1) for i in range(blocks)]
        if not counts:
            break
        longer = reduce(DataFrame.union, counts).groupBy(*names, f"w{length}").agg(F.sum("n").alias("n"))
        level = stored(longer.where(F.col("n") >= least), f"phrases-{length}")
        levels.append(level)
    return reduce(DataFrame.union, [one.select(F.array(*one.columns[:-1]).alias("words"), "n") for one in levels])


def _exact(number: str) -> Column:
    return F.col(number).cast("decimal(20,0)")


def _part(start, length) -> Column:
    return F.slice("words", start, length)


def scored_phrases(phrases: DataFrame, covered_percent: int = 80) -> DataFrame:
    """``words``, ``a``, ``l``, ``r`` and ``score`` of phrases of two words or more, by the cut that scores lowest.

    Left out are phrases that lie within a longer one which makes up
    ``covered_percent`` of their places.
    """
    size = F.size("words")
    longer = phrases.where(size > 2).select("n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"))
    inside = longer.select("n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("width") + 1), lambda i: F.slice("words", i, F.col("width")))).alias("words"))
    covered = inside.groupBy("words").agg(F.max("n").alias("covered"))
    candidates = phrases.where(size > 1).withColumnRenamed("n", "a").join(covered, "words", "left")
    candidates = candidates.where(F.col("covered").isNull() | (100 * _exact("covered") < covered_percent * _exact("a")))
    cuts = candidates.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("words", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    first = phrases.select(F.col("words").alias("left"), F.col("n").alias("l"))
    rest = phrases.select(F.col("words").alias("right"), F.col("n").alias("r"))
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    both = cuts.join(first, "left").join(rest, "right").withColumn("score", score)
    lowest = both.groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    return lowest.select("words", "a", "lowest.l", "lowest.r", "lowest.score")


def collocations(
    documents: DataFrame, top: int = 2000, most_words: int = 4, least: int = 30, covered_percent: int = 80, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its places), ``l`` and ``r`` (those of its parts), ``n`` (all words) and ``score``.

    Phrases lie within a part of a text between punctuation marks or line
    breaks.  A null language is ``und``; null and empty texts have no words.
    """
    lang = F.coalesce(F.col(language_column).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col(text_column).cast("string").alias("text"))
    vocabulary = stored(word_counts(texts), "vocabulary")
    frequent = vocabulary.where(F.col("n") >= least)
    scored = scored_phrases(frequent_phrases(texts, frequent, most_words, least), covered_percent)

    best = [F.desc("score"), F.desc("a")]
    named = scored.join(frequent.select(F.col("key").alias("first_key"), "lang"), F.col("first_key") == F.get("words", F.lit(0))).drop("first_key")
    near_top = stored(named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top), "near-top")
    spelled = near_top.select("lang", "words", F.posexplode("words").alias("at", "key")).join(frequent.select("key", "word"), "key")
    spelled = spelled.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = near_top.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
