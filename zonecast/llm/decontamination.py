"""Finding and cutting benchmark passages in training documents with an FM-index per shard of documents.

The benchmark gives windows of consecutive words.  Each shard of documents
becomes one sequence of word numbers: words that no window has cannot be part
of a match, so a run of them shrinks to a single separator.  The shard's
FM-index (suffix order, last column as a wavelet matrix, sampled positions)
answers a backward search for all windows at once, and the located matches
merge into spans.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.memory import thrifty
from zonecast.llm.texts import ALPHANUMERIC, pieces, words

WINDOW_WORDS = 10
#: Benchmark text held by a task at a time; a larger benchmark is searched in several blocks, with the same result.
BLOCK_BYTES = 8 << 20
_SAMPLE = 8
_HITS = "n_words long, spans array<struct<start: long, stop: long>>, item_ids array<string>"


@dataclass
class Windows:
    """Distinct windows of a benchmark block: word numbers (from 1, ends filled with 0), lengths and items."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str | None]


def benchmark_windows(names: pa.Array, texts: pa.Array, window_words: int = WINDOW_WORDS) -> Windows:
    """Every run of ``window_words`` words of each item; a shorter item is one window, one without words has none."""
    rows, owners = [np.zeros((0, window_words), np.uint64)], [np.zeros(0, np.int64)]
    for piece in pieces(texts):
        found = words(piece, ALPHANUMERIC)
        for i, (low, high) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
            own = found.hashes[low:high]
            if len(own):
                own = np.r_[own, np.zeros(max(0, window_words - len(own)), np.uint64)]
                rows.append(np.lib.stride_tricks.sliding_window_view(own, window_words))
                owners.append(np.full(len(own) - window_words + 1, piece.first_row + i))
    table, owner = np.concatenate(rows), np.concatenate(owners)
    distinct, inverse = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([inverse.ravel(), owner], 1), axis=0)
    vocabulary = np.unique(distinct[distinct != 0])
    symbols = np.where(distinct == 0, 0, np.searchsorted(vocabulary, distinct) + 1)
    return Windows(vocabulary, symbols, (symbols > 0).sum(1), np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1], names.cast(pa.string()).to_pylist())


class WaveletMatrix:
    """Counts a symbol before a position of a sequence, for arrays of symbols and positions."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = symbols >> bit & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            position = np.where(one, zeros + ones[position], position - ones[position])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return position - start

    def at(self, position: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = ones[position + 1] > ones[position]
            symbol |= one.astype(symbol.dtype) << bit
            position = np.where(one, zeros + ones[position], position - ones[position])
        return symbol


class FMIndex:
    """Full-text index of a sequence of word numbers in which 0 separates runs; the sequence ends in 0."""

    def __init__(self, text: np.ndarray, alphabet: int):
        order = self._suffix_order(text)
        last = text[order - 1]  # the first suffix follows the final separator
        self.column = WaveletMatrix(last, max(1, int(alphabet).bit_length()))
        self.before = np.searchsorted(np.sort(text), np.arange(alphabet + 2))
        sampled = (order % _SAMPLE == 0) | (last == 0)
        self.samples = np.zeros(len(text) + 1, np.int64)
        np.cumsum(sampled, out=self.samples[1:])
        self.positions = order[sampled]

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Sorts suffixes by doubling their compared length; separators differ by position, so runs end comparisons."""
        stops = text == 0
        rank = np.where(stops, np.cumsum(stops) - 1, text.astype(np.int64) + int(stops.sum()) - 1)
        step = 1
        while True:
            following = np.r_[rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)]
            key = rank * (len(text) + int(text.max()) + 2) + following[: len(rank)]
            order = np.argsort(key)
            new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
            rank = np.empty_like(rank)
            rank[order] = new
            if new[-1] == len(text) - 1:
                return order
            step *= 2

    def search(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each window, by backward search over its words."""
        low, high = np.zeros(len(symbols), np.int64), np.full(len(symbols), len(self.samples) - 1)
        for back in range(1, symbols.shape[1] + 1):
            rows = np.flatnonzero((lengths >= back) & (high > low))
            symbol = symbols[rows, lengths[rows] - back]
            low[rows] = self.before[symbol] + self.column.rank(symbol, low[rows])
            high[rows] = self.before[symbol] + self.column.rank(symbol, high[rows])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to the nearest sampled suffix."""
        rows, steps, place = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        left = np.arange(len(rows))
        while len(left):
            at = rows[left]
            known = self.samples[at + 1] > self.samples[at]
            place[left[known]] = self.positions[self.samples[at[known]]] + steps[left[known]]
            left, at = left[~known], at[~known]
            symbol = self.column.at(at)
            rows[left] = self.before[symbol] + self.column.rank(symbol, at)
            steps[left] += 1
        return place


def _matches(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Start word and window of every match in a shard's words."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(windows.vocabulary):
        return none
    at = np.searchsorted(windows.vocabulary, hashes).clip(max=len(windows.vocabulary) - 1)
    symbols = np.where(windows.vocabulary[at] == hashes, at + 1, 0)
    # Runs of benchmark words within a document; those shorter than any window hold no match.
    inside = symbols > 0
    begins = inside & ~np.r_[False, inside[:-1]]
    begins[first[:-1][first[:-1] < first[1:]]] = True
    run = np.cumsum(begins | ~inside) - 1
    size = np.bincount(run, inside)
    kept = np.flatnonzero(inside & (size[run] >= windows.lengths.min()))
    if not len(kept):
        return none
    new_run = np.flatnonzero(np.diff(run[kept])) + 1
    text = np.r_[np.insert(symbols[kept], new_run, 0), 0]
    source = np.r_[np.insert(kept, new_run, -1), -1]
    index = FMIndex(text, len(windows.vocabulary))
    low, high = index.search(windows.symbols, windows.lengths)
    count = high - low
    end = np.cumsum(count)
    rows = np.repeat(low - end + count, count) + np.arange(end[-1])
    return source[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def _merged_spans(start: np.ndarray, stop: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins word ranges that touch or overlap within a document."""
    change = np.bincount(start, minlength=first[-1] + 1) - np.bincount(stop, minlength=first[-1] + 1)
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0, False].astype(np.int8)))
    return _split_spans(edges[::2], edges[1::2], first)


def _search_batches(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of ``row``, ``id`` and ``text`` that lists matches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            for piece in pieces(batch.column(2)):
                found = words(piece, ALPHANUMERIC)
                start, window = _matches(found.hashes, found.first, windows)
                low, high = _merged_spans(start, start + windows.lengths[window], found.first)
                text = np.searchsorted(found.first, low, side="right") - 1
                rows = batch.slice(piece.first_row, len(piece))
                spans: list[list[dict]] = [[] for _ in range(len(piece))]
                for i, a, b in zip(text.tolist(), (low - found.first[text]).tolist(), (high - found.first[text]).tolist()):
                    spans[i].append({"start": a, "stop": b})
                items: list[set] = [set() for _ in range(len(piece))]
                owner = np.searchsorted(found.first, start, side="right") - 1
                for i, w in np.unique(np.stack([owner, window], 1), axis=0).tolist():
                    items[i].update(windows.names[k] for k in windows.items[windows.first_item[w] : windows.first_item[w + 1]])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(found.per_text()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                    ["row", "id", "n_words", "spans", "item_ids"],
                )

    return search


def _cut_batches(windows: Windows, column: int, marks: int | None, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches that cuts matches from a text column.

    With several blocks of windows, the bounds of matches travel in the list
    column ``marks`` from block to block, and the ``last`` one cuts them all.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            for piece in pieces(batch.column(column)):
                found = words(piece, ALPHANUMERIC)
                start, window = _matches(found.hashes, found.first, windows)
                stop = start + windows.lengths[window]
                rows = batch.slice(piece.first_row, len(piece))
                if marks is not None:
                    known = rows.column(marks)
                    bounds = known.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2)
                    sizes = np.diff(known.offsets.to_numpy()) // 2
                    base = np.repeat(found.first[:-1], sizes)
                    start, stop = np.r_[start, bounds[:, 0] + base], np.r_[stop, bounds[:, 1] + base]
                low, high = _merged_spans(start, stop, found.first)
                text = np.searchsorted(found.first, low, side="right") - 1
                if not last:
                    own = np.stack([low - found.first[text], high - found.first[text]], 1).ravel()
                    lists = pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(text, np.arange(len(piece) + 1)), pa.int32()), pa.array(own))
                    yield rows.set_column(marks, rows.schema.field(marks), lists.cast(rows.schema.field(marks).type))
                    continue
                texts = rows.column(column).to_pylist()
                for i in np.unique(text).tolist():
                    own, at, out = piece.data[piece.bounds[i] : piece.bounds[i + 1]].tobytes(), 0, []
                    for a, b in zip(low[text == i], high[text == i]):
                        out.append(own[at : found.start[a] - piece.bounds[i]])
                        at = found.end[b - 1] - piece.bounds[i]
                    texts[i] = b"".join([*out, own[at:]]).decode("utf-8")
                yield rows.set_column(column, rows.schema.field(column), pa.array(texts, rows.schema.field(column).type))

    return cut


def _split_spans(low: np.ndarray, high: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts word spans where a new document begins."""
    inner = first[1:-1]
    inner = inner[(np.searchsorted(low, inner, side="left") > np.searchsorted(high, inner, side="right"))] if len(low) else inner[:0]
    inner = np.unique(inner)
    return np.sort(np.r_[low, inner]), np.sort(np.r_[high, inner])


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, window_words: int) -> Iterator[Windows]:
    items = benchmark.select(F.col(item_column).cast("string").alias("name"), F.col(text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for block in range(count):
        own = (items if count == 1 else items.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == block)).toArrow()
        yield benchmark_windows(own.column(0).combine_chunks(), own.column(1).combine_chunks(), window_words)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: ``id``, ``n_words``, merged word ``spans`` inside matches, and the ``item_ids`` matched.

    Null and empty texts have no words and no match.  Items without an id
    count for spans only.  Repeated rows are searched each for itself.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"row long, id {dict(source.dtypes)['id']}, {_HITS}"
    blocks = list(_blocks(benchmark, item_column, item_text_column, window_words))
    numbered = source.select(F.monotonically_increasing_id().alias("row") if len(blocks) > 1 else F.lit(0).cast("long").alias("row"), "id", "text")
    found = [numbered.mapInArrow(_search_batches(windows), schema) for windows in blocks]
    if len(found) == 1:
        return found[0].drop("row")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    merged = F.aggregate(
        spans,
        F.array().cast("array<struct<start: bigint, stop: bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1).stop >= x.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).stop, x.stop).alias("stop")))),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return every.groupBy("row", "id").agg(F.max("n_words").alias("n_words"), merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")).drop("row")


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, item_column: str = "item_id", item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents with every benchmark passage cut from ``text``; all rows, other columns and clean texts stay as they are.

    All passages are found in the original text and cut together, however many
    blocks the benchmark has.
    """
    blocks, columns = list(_blocks(benchmark, item_column, item_text_column, window_words)), documents.columns
    text = columns.index("text")
    if len(blocks) == 1:
        return documents.mapInArrow(_cut_batches(blocks[0], text, None, True), documents.schema)
    marked = documents.toDF(*[f"c{i}" for i in range(len(columns))]).withColumn("marks", F.array().cast("array<bigint>"))
    for number, windows in enumerate(blocks, 1):
        marked = marked.mapInArrow(_cut_batches(windows, text, len(columns), number == len(blocks)), marked.schema)
    return marked.drop("marks").toDF(*columns)


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark matches of every document: words inside matches, and the matched items as a count and a digest."""
    hits = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x.stop - x.start)
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )
