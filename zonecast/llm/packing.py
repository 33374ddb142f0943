"""Packing documents into as few training sequences of a fixed length as possible.

Best fit in bulk rounds.  Documents are sorted by length, and those of equal
length are interchangeable, so a round matches a whole length class at once:
the successor sweep finds the smallest gaps that still hold the class, the
class's documents take those gaps in order of rank, and the gaps shrink for
the next round.  Lengths are at most the sequence length, so the classes, the
gaps and the placements stay small at any corpus size.  Spark does what grows
with the corpus: it encodes the documents, ranks them within their class, and
gives each its sequence and offset.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.encoding import word_encoder
from zonecast.llm.memory import thrifty
from zonecast.llm.scratch import stored
from zonecast.llm.texts import pieces

SEQUENCE_LENGTH = 1024
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


def cut_documents(documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int, id_column: str, text_column: str) -> DataFrame:
    """Encodes documents and cuts the longer ones into full sequences after a first, shorter piece.

    ``rank`` numbers the pieces of one length within a task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(tokenizer_file), TaskContext.get().partitionId(), Counter()
        for batch in thrifty(batches):
            for part in pieces(batch.column(1)):
                ids, bounds = encoder.encode(part)
                rows = []
                for i, number in enumerate(batch.column(0).slice(part.first_row, len(part)).to_pylist()):
                    own = np.r_[ids[bounds[i] : bounds[i + 1]], end_id].astype("<u4")
                    stops = list(range(len(own), 0, -sequence_length))[::-1]
                    for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                        length = stop - start
                        rows.append((number, piece, start, length, zlib.crc32(own[start:stop]), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [x.split()[0] for x in _PIECES.split(", ")]
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(encode, _PIECES)


def best_fit_rounds(classes: dict[int, int], sequence_length: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Places ``classes`` (length to number of pieces), the longest first, each into the smallest gap that holds it.

    Returns for each length its placements in order of rank: (first rank,
    first sequence, pieces in a row within a sequence, offset of the first).
    Sequences with equal gaps are kept as runs of consecutive numbers.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences, as (first, one after the last)
    sizes: list[int] = []  # the gaps there are, in order
    opened = 0
    placed: dict[int, list[tuple[int, int, int, int]]] = {}

    def put(gap: int, low: int, high: int) -> None:
        if gap and low < high:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((low, high))

    for length in sorted(classes, reverse=True):
        rank, left, moves = 0, classes[length], []
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                low, high = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, low = sequence_length, opened
                high = opened = opened + -(-left // (sequence_length // length))
            each = gap // length
            full = min(high - low, left // each)
            if full:
                moves.append((rank, low, each, sequence_length - gap))
                put(gap - each * length, low, low + full)
                rank, left, low = rank + full * each, left - full * each, low + full
            if left and low < high:  # fewer than fill the next sequence
                moves.append((rank, low, left, sequence_length - gap))
                put(gap - left * length, low, low + 1)
                left, low = 0, low + 1
            put(gap, low, high)
        placed[length] = moves
    return placed


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 2, sequence_length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence it goes to and its offset there.

    A null or empty text is one piece with the end id alone.  Rows with equal
    numbers are packed each for itself.  An empty table has no sequences.
    """
    cut = stored(cut_documents(documents, tokenizer_file, end_id, sequence_length, id_column, text_column), "pieces")
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to the sequence length.
    classes = {row.length: row.n for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = {length: np.array(moves).T for length, moves in best_fit_rounds(classes, sequence_length).items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.zeros((2, len(length)), np.int64)
            for one in np.unique(length).tolist():
                rows = np.flatnonzero(length == one)
                first, target, each, begin = placed[one]
                move = np.searchsorted(first, rank[rows], side="right") - 1
                steps = rank[rows] - first[move]
                sequence[rows] = target[move] + steps // each[move]
                offset[rows] = begin[move] + steps % each[move] * one
            kept = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = cut.join(base, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("base"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
