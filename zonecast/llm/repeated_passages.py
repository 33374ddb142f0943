"""Passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph is the shortest run of whole sentences with at least
``LEAST_WORDS`` words, and one begins at every sentence: a passage is thus found
wherever it stands in a line.  Paragraphs that agree in a band of their MinHash
signature meet; the exact Jaccard similarity of their five-word shingles
decides; and what is linked forms a component, of which the document with the
smallest id keeps its copy.

Sentences may be long, and lines may break elsewhere in a copy.  So runs of
``LEAST_PASSAGE`` words that begin at words chosen by hash meet as well, where
they are equal: ``SURE_PASSAGE`` words in common always hold such a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.near_duplicates import TILE, links_within_blocks
from zonecast.llm.scratch import stored, stored_alone
from zonecast.llm.texts import NOT_SPACE, mixed, pieces, range_hashes, words

LEAST_WORDS = 25
#: Shorter runs of repeated paragraphs are left alone: common lines meet by chance.
LEAST_PASSAGE = 30
#: Equal passages of this many words are found whatever their sentences and lines.
SURE_PASSAGE = 50
WIDTH = 5
PERCENT = 80
#: Two bands of two values let 87 % of pairs at the threshold meet, and a passage of over 50 words has several paragraphs.
BANDS, ROWS = 2, 2
#: Documents to read again that may go to every executor.
BROADCAST_ROWS = 1_000_000
#: Parts that the places of one passage are dealt over.
SHARES = 1024
_SEEDS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def paragraphs(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, word after the last, hash of each paragraph, and the shingle hashes at every word of the piece."""
    found = words(piece, NOT_SPACE)
    n = len(found.hashes)
    after = np.r_[piece.data, np.uint8(10)][found.end] if n else np.zeros(0, np.uint8)
    closes = np.isin(piece.data[found.end - 1], [33, 46, 63]) | (after == 10) if n else np.zeros(0, bool)
    closes[found.first[1:][found.first[1:] > found.first[:-1]] - 1] = True
    stops = np.flatnonzero(closes) + 1
    start = np.r_[0, stops[:-1]][: len(stops)].astype(np.int64)
    text = np.searchsorted(found.first, start, side="right") - 1
    at = np.searchsorted(stops, start + LEAST_WORDS)
    kept = at < len(stops)
    start, text, stop = start[kept], text[kept], stops[at[kept]]
    inside = stop <= found.first[text + 1]
    start, text, stop = start[inside], text[inside], stop[inside]
    padded, shingle = np.r_[found.hashes, np.zeros(WIDTH, np.uint64)], np.zeros(n, np.uint64)
    for k in range(WIDTH):
        shingle = (shingle + padded[k : k + n]) * _SEEDS[0] + np.uint64(k)
    return text, start - found.first[text], stop - found.first[text], range_hashes(found.hashes, start, stop), mixed(shingle)


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or largest of each ``size`` neighbouring values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values, width = pick(values[:-step], values[step:]), width + step
    return values


def chosen_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word (of the piece) of runs of ``LEAST_PASSAGE`` words; the words alone decide where they begin.

    Of any ``SURE_PASSAGE - LEAST_PASSAGE + 1`` neighbouring words of a text, the one with the least hash begins a run.
    """
    size, n = SURE_PASSAGE - LEAST_PASSAGE + 1, len(hashes)
    none = np.zeros(0, np.int64)
    if n < size:
        return none, none
    value = mixed(hashes * _SEEDS[0]) | np.uint64(1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = np.where(text[: n - size + 1] == text[size - 1 :], _sliding(np.minimum, value, size), np.uint64(0))
    edge = np.zeros(size - 1, np.uint64)
    start = np.flatnonzero(_sliding(np.maximum, np.r_[edge, least, edge], size) == value)
    start = start[start + LEAST_PASSAGE <= first[text[start] + 1]]
    return text[start], start


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per paragraph and band, and one per chosen run.  Where documents of a piece meet in a band, only the first row needs to meet those of other pieces."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for piece in pieces(batch.column(1)):
            found = words(piece, NOT_SPACE)
            text, start, stop, own, shingle = paragraphs(piece)
            if len(text):
                first = found.first[text]
                edges = np.stack([first + start, first + stop - WIDTH + 1], 1).ravel()
                low = [np.minimum.reduceat(np.r_[mixed(shingle * seed), np.uint64(2**64 - 1)], edges)[::2] for seed in _SEEDS]
                for band in range(BANDS):
                    key = np.full(len(text), band, np.uint64)
                    for value in low[band * ROWS : (band + 1) * ROWS]:
                        key = mixed((key ^ value) * _SEEDS[-1] + np.uint64(1))
                    yield _meeting(key, ids[piece.first_row + text], own, start, stop)
            text, start = chosen_runs(found.hashes, found.first)
            if len(text):
                own = range_hashes(found.hashes, start, start + LEAST_PASSAGE)
                start = start - found.first[text]
                yield _meeting(mixed(own * _SEEDS[-1] + np.uint64(BANDS)), ids[piece.first_row + text], own, start, start + LEAST_PASSAGE)


def _meeting(key: np.ndarray, number: np.ndarray, own: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    alone = (mixed(mixed(number.view(np.uint64)) + start.astype(np.uint64)) | np.uint64(1)).view(np.int64)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, np.diff(key[order]) != 0]
    group = np.cumsum(new) - 1
    number = number[order]
    shared = (np.bincount(group, number != number[new][group]) > 0)[group]
    columns = [key[order].view(np.int64), np.where(new | ~shared, 0, alone[order]), number, own[order].view(np.int64), (start << 32 | stop)[order], shared]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["band", "apart", "id", "own", "place", "shared"])


def _verified(source: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar paragraphs of each band they met in."""
    bands = met.groupBy("band").agg(F.min("own").alias("block"), F.max("own").alias("last")).where("block < last").drop("last")
    members = stored(met.select("band", "own").distinct().join(bands, "band").select("block", "own").distinct(), "members")
    needed = members.select("own").distinct()
    where = met.groupBy("own").agg(F.min(F.struct("id", "place")).alias("at")).join(needed, "own").groupBy("at.id").agg(F.collect_set("own").alias("owns"))
    where = stored(where, "needed")
    if where.count() <= BROADCAST_ROWS:
        where = F.broadcast(where)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            for piece in pieces(batch.column(1)):
                text, start, stop, own, shingle = paragraphs(piece)
                first, own = words(piece, NOT_SPACE).first[text], own.view(np.int64)
                rows = {}
                for i in range(len(piece)):
                    low, high = np.searchsorted(text, [i, i + 1])
                    for k in low + np.flatnonzero(np.isin(own[low:high], wanted[piece.first_row + i])):
                        rows[int(own[k])] = np.unique(shingle[first[k] + start[k] : first[k] + stop[k] - WIDTH + 1]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.list_(pa.int64()))], ["own", "shingles"])

    sets = stored(source.join(where, "id").select("owns", "text").mapInArrow(fetch, "own long, shingles array<long>").dropDuplicates(["own"]), "paragraph-sets")
    blocks = stored(members.join(sets, "own").select("block", F.col("own").alias("node"), "shingles"), "blocks")
    return links_within_blocks(stored(_closer(blocks, percent), "closer-blocks"), percent)


def _closer(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with blocks too large for one task cut into smaller, overlapping ones.

    Similar sets share one of their few rarest shingles, so only sets that do
    need to meet.  A new block is named after its smallest node.
    """
    sizes = members.groupBy("block").agg(F.count("*").alias("members"))
    sized = members.join(sizes, "block")
    large = stored(sized.where(F.col("members") > TILE).select("node", "shingles").dropDuplicates(["node"]), "large-blocks")
    held = large.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    met = held.join(common, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("met"))
    # Shingles of one set alone are the rarest; they are not in ``met``.
    rarest = F.size("met") - F.ceil(F.col("n") * percent / 100) + 1
    near = stored(met.where(rarest > 0).select("node", F.explode(F.slice("met", 1, rarest.cast("int"))).alias("m")).select("node", "m.shingle"), "rarest")
    names = near.groupBy("shingle").agg(F.min("node").alias("block"), F.max("node").alias("last")).where("block < last").select("shingle", "block")
    # The smallest node itself meets at the same shingle, so each block holds the node it is named after.
    blocks = near.join(names, "shingle").select("block", "node").distinct()
    return sized.where(F.col("members") <= TILE).select("block", "node", "shingles").union(blocks.join(large, "node").select("block", "node", "shingles")).dropDuplicates(["block", "node"])


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document with passages that other documents have too.

    ``id``; ``repeated``, the word spans of such passages; ``removed``, those
    of which a document with a smaller id keeps a copy; and ``passages``, the
    components they belong to.  Null texts and texts of fewer than
    ``LEAST_WORDS`` words have no paragraphs.  Rows need distinct, non-null
    ids: rows with equal ids count as one document, rows without are left out.
    """
    source = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = source.mapInArrow(_bands, "band long, apart long, id long, own long, place long, shared boolean")
    one = Window.partitionBy("band", "apart")
    met = rows.select("band", "id", "own", "place", (F.max("shared").over(one) | (F.min("id").over(one) < F.max("id").over(one))).alias("repeats"))
    met = stored(met.where("repeats").drop("repeats"), "met")
    groups = stored_alone(lambda: connected_components(_verified(source, met, percent)), "groups")
    placed = met.select("id", "own", "place").distinct().join(groups.withColumnRenamed("node", "own"), "own", "left").withColumn("passage", F.coalesce("component", "own"))
    # A passage may stand in a third of all documents: its rows are dealt over SHARES parts, each of which learns the smallest id of all.
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "place"), F.lit(SHARES)))
    parts = placed.groupBy("passage", "part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    whole = Window.partitionBy("passage")
    shared = parts.select("passage", "part", F.min("first").over(whole).alias("keeper"), F.max("last").over(whole).alias("last")).where("keeper < last")
    spans = placed.join(shared, ["passage", "part"]).select("id", "passage", F.struct(F.shiftright("place", 32).alias("start"), F.col("place").bitwiseAND(F.lit(2**32 - 1)).alias("stop")).alias("span"), (F.col("id") > F.col("keeper")).alias("extra"))
    found = spans.groupBy("id").agg(
        _merged(F.collect_set("span")).alias("repeated"), _merged(F.collect_set(F.when(F.col("extra"), F.col("span")))).alias("removed"), F.array_sort(F.collect_set("passage")).alias("passages")
    )
    long = lambda spans: F.filter(spans, lambda x: x.stop - x.start >= LEAST_PASSAGE)
    return found.select("id", long("repeated").alias("repeated"), long("removed").alias("removed"), "passages").where(F.size("repeated") > 0)


def _merged(spans):
    """Joins spans that touch."""
    kind = "array<struct<start: bigint, stop: bigint>>"

    def add(done, x):
        last = F.element_at(done, -1)
        longer = F.struct(last.start.alias("start"), F.greatest(last.stop, x.stop).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).stop >= x.start), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that repeat across documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
