"""Toxicity scores from a weighted finite-state grammar of insulting clauses.

One automaton finds insults and threats: a few known words and phrases, and
the words and word stems that labelled texts show to mark toxic ones.  Each
match is read within its clause, where a negation ("not a ..."), reported
speech ("they said ...") or an addressed person ("you ...") changes its weight.
The labels decide by how much.  A text's score combines its matched clauses.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.memory import thrifty
from zonecast.llm.scratch import stored
from zonecast.llm.texts import ALPHANUMERIC

#: Labelled rows that the grammar is fitted on, at most.
SAMPLE_ROWS = 50_000
THRESHOLD = 0.7
#: Candidate words and stems that are checked against the labels at a time.
CANDIDATES = 20_000
_LEAST_TEXTS, _LEAST_CONTEXTS, _LEAST_PRECISION = 6, 4, 0.9

INSULTS = "idiot moron stupid scum loser pathetic worthless imbecile dumbass bastard asshole bitch trottel vollidiot arschloch connard imbécile salaud estúpido imbécil gilipollas".split()
THREATS = ["kill you", "hurt you", "hunt you down", "find you and", "hope you die", "kill yourself", "you will pay for", "bring dich um", "te voy a matar", "vais te tuer"]
NEGATIONS = "not no never isn aren wasn nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
TARGETS = "you your he she they du dich ihr tu vous ils usted ustedes ellos".split()
#: How likely a match is toxic in each kind of clause before labels are seen, worth this many matches.
_PRIOR, _PRIOR_MATCHES = {"plain": 0.9, "target": 0.95, "negated": 0.4, "reported": 0.5}, 4

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if ALPHANUMERIC[c] else 32 for c in range(256))
_CLAUSE_END = re.compile(r"[.,;:!?\n]")
_WORD = re.compile("[^ ]+")
#: How likely a text with a known insult or threat is toxic before labels are seen, worth this many texts.
_KNOWN, _KNOWN_TEXTS = 0.9, 4


def _plain(text: str | None) -> tuple[str, str]:
    """The text's bytes as characters, and the same with only lower-case words left, each between spaces."""
    raw = (text or "").encode()
    return f" {raw.decode('latin-1')} ", f" {raw.translate(_TO_WORDS).decode('latin-1')} "


def _form(words: str) -> str:
    return words.encode().decode("latin-1")


_NEGATIONS, _REPORTS, _TARGETS = (frozenset(map(_form, words)) for words in (NEGATIONS, REPORTS, TARGETS))


class _Clause:
    """A clause of a text, read once for all matches in it."""

    def __init__(self, plain: str, start: int, end: int):
        found = [(m.start(), m[0]) for m in _WORD.finditer(plain, start, end)]
        self.starts, self.words = [at for at, _ in found], [word for _, word in found]
        self.report = next((at for at, word in found if word in _REPORTS), end)
        self.addressed = not _TARGETS.isdisjoint(self.words)

    def kind(self, start: int) -> str:
        """What the clause says about the match that begins at ``start``."""
        at = bisect_left(self.starts, start)
        if not _NEGATIONS.isdisjoint(self.words[max(0, at - 2) : at]):
            return "negated"
        return "reported" if self.report < start else "target" if self.addressed else "plain"


def _features(word: str) -> list[str]:
    """A word, and its stems of four to six characters marked with ``*``."""
    text = word.encode("latin-1").decode("utf-8", "replace")
    return [word, *(f"{_form(text[:n])}*" for n in (4, 5, 6) if len(text) > n)]


@dataclass
class Grammar:
    """Weights of words and stems (``*``), of kinds of clauses, and of texts without a match."""

    weights: dict[str, float]
    clauses: dict[str, float] = field(default_factory=lambda: dict(_PRIOR))
    unmatched: float = 0.02

    def automaton(self):
        import ahocorasick

        machine = ahocorasick.Automaton()
        for feature, weight in self.weights.items():
            pattern = f" {feature[:-1]}" if feature.endswith("*") else f" {feature} "
            machine.add_word(pattern, (len(pattern), weight))
        machine.make_automaton()
        return machine

    def matches(self, machine, text: str | None) -> list[tuple[str, float]]:
        """The kind of clause and the weight of each matched word; of several patterns on one word, the surest."""
        raw, plain = _plain(text)
        best: dict[int, float] = {}
        for end, (size, weight) in machine.iter(plain):
            start = end + 1 - size
            best[start] = max(weight, best.get(start, 0))
        if not best:
            return []
        edges = [0, *(m.end() for m in _CLAUSE_END.finditer(raw)), len(raw)]
        clauses: dict[int, _Clause] = {}
        out = []
        for start, weight in best.items():
            number = bisect_right(edges, start + 1, hi=len(edges) - 1) - 1
            if number not in clauses:
                clauses[number] = _Clause(plain, edges[number], edges[number + 1])
            out.append((clauses[number].kind(start + 1), weight))
        return out

    def score(self, machine, text: str | None) -> float:
        clean = 1 - self.unmatched
        for kind, weight in self.matches(machine, text):
            clean *= 1 - weight * self.clauses[kind]
        return 1 - clean


def fit_grammar(labelled: DataFrame) -> Grammar:
    """Fits word and clause weights to rows of ``text`` and ``toxic`` (0 or 1); null labels take no part.

    A word or stem joins the grammar if texts that have it are mostly toxic
    and if it follows several different words: copies of one toxic text thus
    cannot bring in all their words.  Known words and phrases keep their weight
    as far as labels don't speak against them; without labels they remain.
    """
    labelled = labelled.where("toxic is not null")

    def in_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in thrifty(batches):
            for text in batch.column(0).to_pylist():
                seen.update({f for word in set(_plain(text)[1].split()) for f in _features(word)})
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["feature", "n"])

    frequent = labelled.where("toxic = 1").select("text").mapInArrow(in_toxic, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= _LEAST_TEXTS)
    frequent = stored(frequent.select("feature"), "features")
    groups = 1 + frequent.count() // CANDIDATES
    known = {_form(word) for word in [*INSULTS, *THREATS]}
    phrases = {word for word in known if " " in word}

    def against_labels(candidates: set[str]):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, contexts = {0: Counter(), 1: Counter()}, defaultdict(set)
            for batch in thrifty(batches):
                for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                    plain = _plain(text)[1]
                    words = plain.split()
                    pairs = {(f, last) for last, word in dict.fromkeys(zip(["", *words], words)) for f in _features(word) if f in candidates}
                    texts[toxic].update({f for f, _ in pairs} | {phrase for phrase in phrases & candidates if f" {phrase} " in plain})
                    if toxic:
                        for f, last in pairs:
                            if len(contexts[f]) < _LEAST_CONTEXTS:
                                contexts[f].add(last)
            rows = [(f, texts[1][f], texts[0][f], list(contexts[f])) for f in {*texts[0], *texts[1]}]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())])], ["feature", "toxic", "clean", "contexts"])

        return count

    weights = dict.fromkeys(known, _KNOWN)
    for group in range(groups):
        candidates = {row.feature for row in frequent.where(F.pmod(F.xxhash64("feature"), F.lit(groups)) == group).collect()} | (known if group == 0 else set())
        counted = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(against_labels(candidates), "feature string, toxic long, clean long, contexts array<string>")
        totals = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.size(F.array_distinct(F.flatten(F.collect_list("contexts")))).alias("contexts"))
        for row in totals.where((F.col("toxic") >= _LEAST_TEXTS) | F.col("feature").isin(sorted(known))).collect():
            precision = (row.toxic + 0.5) / (row.toxic + row.clean + 1)
            if row.feature in known:
                weights[row.feature] = (row.toxic + _KNOWN * _KNOWN_TEXTS) / (row.toxic + row.clean + _KNOWN_TEXTS)
            elif precision >= _LEAST_PRECISION and row.contexts >= _LEAST_CONTEXTS:
                weights[row.feature] = precision
    grammar = Grammar(weights)

    def by_clause(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, seen = grammar.automaton(), Counter()
        for batch in thrifty(batches):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                kinds = {kind for kind, _ in grammar.matches(machine, text)}
                seen[next(iter(kinds)) if len(kinds) == 1 else "several" if kinds else "none", toxic] += 1
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in seen], pa.string()), pa.array([t for _, t in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], ["kind", "toxic", "n"])

    found: dict[str, Counter] = defaultdict(Counter)
    for row in labelled.select("text", F.col("toxic").cast("int")).mapInArrow(by_clause, "kind string, toxic int, n long").collect():
        found[row.kind][row.toxic] += row.n
    clauses = {kind: (found[kind][1] + prior * _PRIOR_MATCHES) / (found[kind].total() + _PRIOR_MATCHES) for kind, prior in _PRIOR.items()}
    return Grammar(weights, clauses, (found["none"][1] + 0.5) / (found["none"].total() + 25))


def score_toxicity(documents: DataFrame, grammar: Grammar, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts have the score of texts without a match."""
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = grammar.automaton()
        for batch in thrifty(batches):
            scores = np.fromiter((grammar.score(machine, x.as_py()) for x in batch.column(1)), np.float64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return source.mapInArrow(score, f"id {dict(source.dtypes)['id']}, score double")


def remove_toxic(documents: DataFrame, grammar: Grammar, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, all columns as they are; null and empty texts stay."""
    column = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = grammar.automaton()
        for batch in thrifty(batches):
            yield batch.filter(pa.array([grammar.score(machine, x.as_py()) < threshold for x in batch.column(column)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(number: str = "doc_id"):
    """True for the third of documents whose labels are kept for evaluation."""
    return F.crc32(F.col(number).cast("string")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``SAMPLE_ROWS`` labelled documents that are not held out, picked by hash."""
    chosen = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, from a grammar fitted to the labels that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    grammar = fit_grammar(labelled_sample(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(documents, grammar).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
