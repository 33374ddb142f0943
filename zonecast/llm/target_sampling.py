"""Drawing the documents that are most like a target set, by importance resampling over hashed words.

Every run of up to ``max_words`` words is a feature, and the CRC-32 of its text
says which bucket it falls in.  Words are found by an Aho-Corasick automaton of
the different words of a stretch of text, each with a space on both sides and
with its CRC and length as payload.  The CRC of a longer run follows from the
payloads of its words, so no run is ever put together as text.

A bucket's gain says how much more frequent it is in the target.  A document's
weight is the sum of its gains; adding Gumbel noise to it and taking the
largest sums draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.scratch import stored
from zonecast.llm.texts import ALPHANUMERIC, Piece, pieces

#: Letters and digits in lower case (A-Z only), everything else a space.
_NORMAL = bytes(np.where(ALPHANUMERIC, np.frombuffer(bytes(range(256)).lower(), np.uint8), 32).astype(np.uint8))
#: Longer words are searched one by one, since an automaton has a node for every character.
_LONG_WORD = 4096


def _zero_byte_shifts() -> list[np.ndarray]:
    """What appending 1, 2, 4, ... zero bytes does to each bit of a CRC-32."""
    one = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    shifts = [one]
    while len(shifts) < 32:
        shifts.append(_apply(shifts[-1], shifts[-1]))
    return shifts


def _apply(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for bit in range(32):
        out ^= np.where(crc >> np.uint32(bit) & np.uint32(1), shift[bit], np.uint32(0))
    return out


_SHIFTS = _zero_byte_shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from the CRC of each and the length of the second."""
    for power in range(int(second_length.max(initial=0)).bit_length()):
        first = np.where(second_length >> power & 1, _apply(_SHIFTS[power], first), first)
    return first ^ second


def word_payloads(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length in bytes of every word of a piece, in order, and where each text's words begin."""
    data = piece.data.tobytes().translate(_NORMAL)
    # One character per byte, and a space on both sides of every text.
    text = " ".join(["", *(data[a:b].decode("latin-1") for a, b in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist())), ""])
    automaton = ahocorasick.Automaton()
    found = []
    for word in set(text.split(" ")) - {""}:
        payload = zlib.crc32(word.encode("latin-1")) | len(word) << 32
        if len(word) <= _LONG_WORD:
            automaton.add_word(f" {word} ", payload)
            continue
        at = text.find(f" {word} ")
        while at >= 0:
            found.append((at + len(word) + 1, payload))
            at = text.find(f" {word} ", at + len(word) + 1)
    pair = np.dtype([("end", np.int64), ("payload", np.int64)])
    hits = np.array(found, pair)
    if len(automaton):
        automaton.make_automaton()
        hits = np.concatenate([hits, np.fromiter(automaton.iter(text), pair)])
    if found:
        hits = hits[np.argsort(hits["end"])]
    first = np.searchsorted(hits["end"], piece.bounds + np.arange(len(piece.bounds)), side="right")
    return (hits["payload"] & 0xFFFFFFFF).astype(np.uint32), hits["payload"] >> 32, first


def feature_buckets(crc: np.ndarray, length: np.ndarray, first: np.ndarray, buckets: int, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``max_words`` words, grouped by text, and where each text's features begin."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs, owners, run = [crc], [owner], crc
    if max_words > 1:
        spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, length)
        for width in range(2, max_words + 1):
            run = joined_crc(run[:-1], spaced[width - 1 :], length[width - 1 :] + 1)
            inside = owner[: len(run)] == owner[width - 1 :]
            runs.append(run[inside])
            owners.append(owner[: len(run)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(runs) % buckets)[order], np.searchsorted(owner[order], np.arange(len(first)))


@dataclass(frozen=True)
class Features:
    """How texts become buckets."""

    buckets: int = 10_000
    max_words: int = 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2") if self.buckets <= 1 << 16 else np.dtype("<u4")

    def of(self, texts: DataFrame) -> DataFrame:
        """Rows of ``id`` and ``text`` as ``id``, ``n_words``, ``n_features`` and ``features``, the buckets as bytes."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch.column(1)):
                    crc, length, first = word_payloads(piece)
                    found, start = feature_buckets(crc, length, first, self.buckets, self.max_words)
                    found = found.astype(self.dtype)
                    packed = pa.array([found[a:b].tobytes() for a, b in zip(start[:-1], start[1:])], pa.binary())
                    ids = batch.column(0).slice(piece.first_row, len(piece))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), pa.array(np.diff(start)), packed], ["id", "n_words", "n_features", "features"])

        return texts.mapInArrow(scan, "id long, n_words long, n_features long, features binary")

    def counts(self, features: DataFrame) -> np.ndarray:
        """How many features fall in each bucket."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for packed in batch.column(0):
                    total += np.bincount(np.frombuffer(packed.as_buffer(), self.dtype), minlength=self.buckets)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

        total = np.zeros(self.buckets, np.int64)
        for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            total[row.bucket] = row.n
        return total

    def weights(self, features: DataFrame, gains: np.ndarray) -> DataFrame:
        """``id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a row's features."""

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weight = [int(gains[np.frombuffer(packed.as_buffer(), self.dtype)].sum()) for packed in batch.column(3)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())], ["id", "n_words", "n_features", "weight"])

        return features.select("id", "n_words", "n_features", "features").mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of a bucket's smoothed share in the target and in the source, rounded down."""
    size = len(source)
    s_all, t_all = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_positions(rows: DataFrame, *order) -> DataFrame:
    """Adds ``position`` (1, 2, 3, ... in the given order) by sorted ranges, never by one task for all rows."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sorted-ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    base = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.join(F.broadcast(base), "part").withColumn("position", F.col("base") + within).drop("part", "base")


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features = Features(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document row: ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null where not drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Null texts have no words and weight 0.  A row without id has no score and
    is never drawn; rows with equal ids and texts get ranks next to each other.
    """
    read = lambda frame, number: frame.select(number.cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = stored(features.of(read(documents, F.col(id_column))), "features")
    gains = bucket_gains(features.counts(found), features.counts(features.of(read(target, F.lit(0)))))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = features.weights(found, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    eligible = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    placed = with_positions(scored.withColumn("eligible", eligible), F.desc("eligible"), F.desc("score"), F.asc("id"))
    drawn = found.where(eligible).count() * percent // 100
    return placed.select("id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def run_target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of ``documents`` so that they resemble the ``benchmark`` texts."""
    documents, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(documents, target).withColumnRenamed("id", "doc_id")
