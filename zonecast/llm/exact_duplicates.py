"""Exact duplicates of documents, through a lasting index of text digests.

The index is a table of one row per different text, bucketed and sorted by
digest.  A delivery of documents is reduced to one row per text before anything
is shuffled, joined with the index by a sort-merge anti-join that reads the
index bucket by bucket, and what is new is appended.  A delivery that was
interrupted can be added again: what the index has already is not added twice.

Texts are equal when they are identical after lower-casing A to Z.  A null text
counts as empty.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.scratch import scratch_folder, stored

#: A text held by more than one in this many rows is joined by broadcast; there are at most this many of them.
HOT_SHARE = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in lower case (A-Z only)."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase), 256))


@dataclass(frozen=True)
class DigestIndex:
    """A table of ``digest`` and ``keep_id``, the document that stands for the text."""

    spark: SparkSession
    table: str
    buckets: int

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> DataFrame:
        """Appends the texts that the index lacks and returns their rows, one per text.

        ``rows`` has ``digest``, ``id`` and any other columns.  Of equal texts
        in one delivery the row with the largest id counts; a text that the
        index has keeps the document it has.
        """
        largest_first = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
        one_each = rows.select("*", F.row_number().over(largest_first).alias("copy_number")).where("copy_number = 1").drop("copy_number")
        new = stored(one_each.join(self.rows().select("digest").hint("merge"), "digest", "left_anti"), "new-texts")
        new.select("digest", F.col("id").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.table)
        return new


def open_index(spark: SparkSession, table: str, folder: str, buckets: int | None = None) -> DigestIndex:
    """The index stored in ``folder``, declared as ``table`` if the catalog does not have it yet.

    The number of buckets is fixed when the folder is first written; it is the
    session's number of shuffle partitions unless given.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    return DigestIndex(spark, table, buckets)


def new_documents(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents whose text the index did not have, one row per text with all its columns; the index has them afterwards."""
    rows = documents.select(text_digest(F.col(text_column)).alias("digest"), F.col(id_column).cast("long").alias("id"), F.struct("*").alias("document"))
    return index.add(rows).select("document.*")


def duplicate_groups(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """For every row of ``id`` and ``digest``: ``keep_id`` by the index, ``group_size`` (rows of that text here) and ``kept``.

    Rows that are equal in both id and text get the same decision.
    """
    counted = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(counted.join(index.rows().hint("merge"), "digest"), "text-groups")
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_SHARE > digests.count()))
    others = digests.join(hot.select("digest"), "digest", "left_anti").join(groups, "digest")
    return digests.join(hot, "digest").unionByName(others).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row: ``id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    The largest id of each text stays.  The upper half of the id range enters a
    new index first, so the index already has the texts that later rows repeat.
    """
    spark = documents.sparkSession
    digests = stored(documents.select(F.col(id_column).cast("long").alias("id"), text_digest(F.col(text_column)).alias("digest")), "text-digests")
    index = open_index(spark, f"text_digests_{uuid4().hex}", scratch_folder(spark, "digest-index"))
    low, high = digests.agg(F.min("id"), F.max("id")).first()
    upper = F.coalesce(F.col("id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    for delivery in (upper, ~upper):
        index.add(digests.where(delivery))
    return duplicate_groups(digests, index)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text of ``documents``."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
