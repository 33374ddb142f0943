"""Documents as flat files of token ids, and reading them back through memory maps.

A file holds the ids of its documents one after another, as little-endian
unsigned integers (16 bits if the vocabulary fits, else 32), each document
closed by an end id.  After the ids come the 64-bit document numbers, the
64-bit position of each document's first id in the file, the number of
documents (64 bits) and one more end id.  Files are in document order, so a
file's place in the whole corpus is the sum of the ids in the files before it.

Spark's text writer makes the files: a row is a document's ids, and the end id
is the line separator.  Files thus reach any storage Spark can write to, and a
lost executor's unfinished files never appear.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.encoding import word_encoder
from zonecast.llm.scratch import scratch_folder
from zonecast.llm.texts import pieces

#: Stands for a missing document number in the files.
NO_ID = -(2**63)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> np.dtype:
    """Encodes every text and writes the ids in ascending document order; returns the type of the ids.

    A null text is empty and has the end id alone.  Rows with equal numbers
    are kept, ordered by text; rows without a number come first.
    """
    dtype = word_encoder(tokenizer_file).dtype

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        numbers, starts, position = [], [], 0
        for batch in batches:
            numbers.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for piece in pieces(batch.column(1)):
                ids, bounds = encoder.encode(piece)
                starts.append(position + bounds[:-1] + np.arange(len(piece)))
                position += len(ids) + len(piece)
                size = dtype.itemsize
                rows = pa.Array.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer((bounds * size).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([rows.cast(pa.binary())], ["ids"])
        if position:
            index = np.concatenate([*numbers, *starts, [sum(map(len, numbers))]]).astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([index.tobytes()], pa.binary())], ["ids"])

    ordered = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    rows = ordered.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", np.array([end_id], dtype).tobytes().decode("latin-1")).text(folder)
    return dtype


class TokenFile:
    """One file: ``ids`` (all ids, end ids included), ``numbers`` and ``bounds`` of its documents."""

    def __init__(self, path: str, content: bytes | None, dtype: np.dtype):
        raw = np.memmap(unquote(urlparse(path).path), np.uint8, "r") if content is None else np.frombuffer(content, np.uint8)
        last = len(raw) - dtype.itemsize
        count = int(raw[last - 8 : last].view("<i8")[0])
        index = raw[last - 8 - 16 * count : last - 8]
        self.ids = raw[: last - 8 - 16 * count].view(dtype)
        self.numbers = index[: 8 * count].view("<i8")
        self.bounds = np.r_[index[8 * count :].view("<i8"), len(self.ids)]


def read_token_files(spark: SparkSession, folder: str, dtype: np.dtype, with_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and ``ids_crc32`` (of the ids as little-endian 32-bit integers).

    ``with_ids`` adds the ids themselves.  Files in a folder that executors
    reach by path are memory-mapped; those in another store are read by Spark.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    example = found.select("path").first()
    mapped = example is None or urlparse(example.path).scheme in ("", "file")
    files = found.select("path", F.lit(None).cast("binary").alias("content") if mapped else "content")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TokenFile]]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                yield path.as_py(), TokenFile(path.as_py(), content.as_py(), dtype)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in opened(batches):
            yield pa.RecordBatch.from_pydict({"path": [path], "n": [len(file.ids)]})

    # One number for each file.
    total, base = 0, {}
    for path, n in sorted(files.mapInArrow(sizes, "path string, n long").collect(), key=lambda row: int(os.path.basename(row.path).split("-")[1])):
        base[path] = total
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in opened(batches):
            for low in range(0, len(file.numbers), 4096):
                bounds = file.bounds[low : low + 4097]
                wide = file.ids[bounds[0] : bounds[-1]].astype("<u4")
                texts = [wide[a:b] for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0])]
                numbers = file.numbers[low : low + 4096]
                columns = [
                    pa.array(numbers, mask=numbers == NO_ID),
                    pa.array(base[path] + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in texts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents to files and lists each document as the files hold it."""
    folder = scratch_folder(spark, "token-files")
    dtype = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, folder, dtype)
