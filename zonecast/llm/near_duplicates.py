"""Groups of near-duplicate documents: an exact Jaccard join of word-shingle sets through pivots.

Jaccard distance is a metric, so distances to pivots bound the distance of two
documents.  Most documents share shingles with none, which leaves them at
distance 1 from any document taken as a pivot.  The join therefore uses two
kinds of pivots:

1. Single shingles.  A document lies nearest to the shingles it has.  Two
   documents within the threshold must meet at one of their first few shingles
   in a common order, so a document is copied only to that window of regions.
   Documents with too many shingles of their own are settled at once.
2. Documents.  Regions that touch form a block.  In a block too large for one
   task, distances to a pivot document cut it into rings; by the triangle
   inequality a ring joins only the rings within the threshold.  Documents near
   enough to the pivot are linked through it and not compared with each other.

Every link between different texts is found or implied by a chain of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.memory import thrifty
from zonecast.llm.scratch import stored
from zonecast.llm.texts import NOT_SPACE, mixed, pieces, ranges, shingles, words

PERCENT = 80
WIDTH = 5
#: Documents compared with each other in one task, at most twice as many.
TILE = 512
_RINGS = 20
#: Rows of (document, key) that may go to every executor.
BROADCAST_ROWS = 2_000_000


def _needed(n, percent: int):
    """Shingles that a set of ``n`` must share with any set it is linked to."""
    return -(-n * percent // 100)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for piece in pieces(texts):
        hashes, owner = shingles(words(piece, NOT_SPACE), WIDTH)
        first = np.searchsorted(owner, np.arange(len(piece) + 1))
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(hashes[low:high])


def _key(one: np.ndarray) -> int:
    """Equal for equal sets."""
    return int((mixed(one + np.uint64(len(one))).sum() if len(one) else np.uint64(0)).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(x) for x in arrays])].astype(np.int32)), pa.array(flat))


def shingle_sets(documents: DataFrame, percent: int) -> DataFrame:
    """``id``, set size ``n``, set ``key`` and the ``first`` shingles by hash, enough to settle most documents."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            every = list(_sets(batch.column(1)))
            first = [one[: len(one) - _needed(len(one), percent) + len(one) // 16 + 2] for one in every]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in every], pa.int64()), pa.array(map(_key, every), pa.int64()), _lists(first)], ["id", "n", "key", "first"])

    return documents.mapInArrow(describe, "id long, n long, key long, first array<long>")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle and set of a batch.  A shingle that several sets of the batch have is known to be shared, so only one of its rows needs to meet other batches."""
    for batch in thrifty(batches):
        shingle = batch.column(1).flatten().to_numpy()
        key = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
        order = np.lexsort([key, shingle])
        shingle, key = shingle[order], key[order]
        new = np.r_[True, (np.diff(shingle) != 0) | (np.diff(key) != 0)][: len(key)]
        shingle, key = shingle[new], key[new]
        first = np.r_[True, np.diff(shingle) != 0][: len(key)]
        shared = ~first | np.r_[~first[1:], False][: len(key)]
        yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(np.where(first, 0, key)), pa.array(key), pa.array(shared)], ["shingle", "apart", "key", "shared"])


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of sets that share enough of their first shingles with other sets to have a link."""
    from pyspark.sql import Window

    met = sets.where("n > 0").select("key", "first").mapInArrow(_meetings, "shingle long, apart long, key long, shared boolean")
    one = Window.partitionBy("shingle", "apart")
    shared = met.select("shingle", "key", (F.col("shared") | (F.min("key").over(one) < F.max("key").over(one))).alias("shared")).where("shared")
    counts = shared.select("key", "shingle").distinct().groupBy("key").agg(F.count("*").alias("shared"))
    sizes = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("node"), F.first("n").alias("n"))
    first = F.col("n") - _needed_column(percent) + F.floor(F.col("n") / 16) + 2
    alone = F.least(first, "n") - F.col("shared")
    return sizes.join(counts, "key").where(alone <= F.col("n") - _needed_column(percent)).select("key", "node")


def _needed_column(percent: int):
    return F.ceil(F.col("n") * percent / 100)


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``block``: documents whose windows of nearest shingles meet, directly or through others."""
    held = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("node").alias("least")).where("sets > 1")
    # Rare shingles come first in the common order, and those of one document before all others.
    met = held.join(common, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle", "least"))).alias("met"))
    window = F.col("n") - _needed_column(percent) + 1 - (F.col("n") - F.size("met"))
    return connected_components(met.where(window > 0).select(F.col("node").alias("a"), F.explode(F.slice("met", 1, window.cast("int"))).alias("m")).select("a", F.col("m.least").alias("b")))


def _links(percent: int):
    """Joins the sets of a group exactly and returns links that connect what belongs together."""

    def join(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        lists = table.column("shingles").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(node)), size)
        order = np.argsort(lists.flatten().to_numpy(), kind="stable")
        value = lists.flatten().to_numpy()[order]
        new = np.r_[True, np.diff(value) != 0][: len(value)]
        start = np.flatnonzero(new)
        count = np.diff(np.r_[start, len(value)])
        token = np.empty(len(value), np.int64)
        token[order] = np.cumsum(new) - 1
        holders, bounds = owner[order], np.r_[0, np.cumsum(size)]
        label, a, b = np.arange(len(node)), [], []
        for i in range(len(node)):
            own = token[bounds[i] : bounds[i + 1]]
            own = own[count[own] > 1]
            both = np.bincount(holders[ranges(start[own], count[own])], minlength=len(node))
            linked = np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (both > 0))
            for other in np.unique(label[linked]).tolist():
                if other != label[i]:
                    a.append(node[i])
                    b.append(node[other])
                    label[label == other] = label[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return join


def _tiles(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of sets to compare (``tile``, ``node``, ``shingles``), and links to pivots (``a``, ``b``)."""
    sizes = members.groupBy("block").agg(F.count("*").alias("members"))
    sized = members.join(sizes, "block")
    groups = max(1, members.count() // TILE)
    small = sized.where(F.col("members") <= TILE).select(F.concat_ws("/", F.lit("small"), F.pmod(F.xxhash64("block"), F.lit(groups))).alias("tile"), "node", "shingles")
    pivots = sized.where((F.col("members") > TILE) & (F.col("node") == F.col("block"))).select("block", F.col("shingles").alias("pivot"))
    shared = F.size(F.array_intersect("shingles", "pivot"))
    union = F.size("shingles") + F.size("pivot") - shared
    near = stored(
        sized.join(pivots, "block").select("block", "node", "shingles", (100 * shared >= percent * union).alias("linked"), F.floor((1 - shared / union) * _RINGS).alias("ring")), "rings"
    )
    parts = near.groupBy("block", "linked", "ring").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    placed = near.join(parts, ["block", "linked", "ring"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = parts.select("block", F.col("linked").alias("linked2"), F.col("ring").alias("ring2"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part2"))
    reach = -(-_RINGS * (100 - percent) // 100) + 1
    pairs = placed.join(other, "block").where((F.abs(F.col("ring") - F.col("ring2")) <= reach) & ~(F.col("linked") & F.col("linked2")))
    here, there = F.struct("linked", "ring", "part"), F.struct(F.col("linked2").alias("linked"), F.col("ring2").alias("ring"), F.col("part2").alias("part"))
    large = pairs.select(F.concat_ws("/", "block", F.to_json(F.least(here, there)), F.to_json(F.greatest(here, there))).alias("tile"), "node", "shingles")
    return small.union(large), near.where("linked").select(F.col("node").alias("a"), F.col("block").alias("b"))


def links_within_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of a block.  Rows are ``block`` (one of its nodes), ``node`` and ``shingles``."""
    tiles, to_pivots = _tiles(members, percent)
    return tiles.groupBy("tile").applyInArrow(_links(percent), "a long, b long").union(to_pivots)


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Two documents are linked when their sets of five-word shingles share at
    least ``percent`` of their union; groups are what links connect.  Texts
    that are null or have no words are linked with nothing.  Ids are whole
    numbers; rows with equal ids and different texts join each other's groups
    through the id only where their texts do.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = stored(shingle_sets(source, percent), "sets")
    candidates = stored(_candidates(sets, percent), "candidates")
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            every = list(_sets(batch.column(2)))
            kept = np.flatnonzero(np.array(list(map(_key, every)), np.int64) == batch.column(1).to_numpy())
            every = [every[i] for i in kept]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), pa.array([len(x) for x in every], pa.int64()), _lists(every)], ["node", "n", "shingles"])

    chosen = source.join(candidates, source.id == candidates.node).select("node", "key", "text")
    full = stored(chosen.mapInArrow(whole, "node long, n long, shingles array<long>").dropDuplicates(["node", "n"]), "full-sets")
    blocks = _blocks(full, percent)
    blocks = stored(blocks.union(blocks.select("component", "component").distinct()), "blocks")
    members = stored(full.join(blocks, "node").select(F.col("component").alias("block"), "node", "shingles"), "members")
    groups = connected_components(links_within_blocks(members, percent))
    nodes = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("node"))
    named = nodes.join(groups, "node", "left").select("key", F.coalesce("component", "node").alias("component"))
    return sets.select("id", "n", "key").join(named, "key", "left").select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id in their group; all columns stay.

    Rows are judged one by one where ids repeat or are null: of equal ids in a
    group one row stays, and a row is never dropped for the text of another
    one with its id.  A null id comes before all others.
    """
    if documents.groupBy(id_column).count().where((F.col("count") > 1) | F.col(id_column).isNull()).isEmpty():
        groups = near_duplicate_groups(documents, id_column, text_column, percent)
        return _without(documents, groups.where("id <> component_id").select(F.col("id").alias(id_column)), id_column)
    row = "_row"
    while row in documents.columns:
        row += "_"
    # Written, so that every reading sees the same numbers.
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, row, text_column, percent)
    placed = stored(groups.join(numbered.select(F.col(row).alias("id"), F.col(id_column).alias("given")), "id").select("id", "given", "component_id"), "placed")
    first = placed.groupBy("component_id").agg(F.min(F.struct("given", "id")).alias("kept")).select(F.col("kept.id").alias("id"))
    return _without(numbered, placed.join(first, "id", "left_anti").select(F.col("id").alias(row)), row).select(documents.columns)


def _without(documents: DataFrame, extra: DataFrame, column: str) -> DataFrame:
    extra = stored(extra, "extra")
    if extra.count() <= BROADCAST_ROWS:
        extra = F.broadcast(extra)
    return documents.join(extra, column, "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
