"""Exact duplicates, target sampling and collocations against plain Python; all texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from zonecast.llm import collocations, exact_duplicates, target_sampling
from zonecast.llm.double_array import DoubleArrayTrie

LONG = " ".join(f"Word{i % 97}, and{i % 31}." for i in range(3000))
TEXTS = [(1, "Same TEXT"), (2, "same text"), (3, "same text "), (4, None), (5, ""), (6, "ÉTÉ"), (7, "été"), (8, LONG), (9, LONG.upper()), (9, LONG.upper()), (10, "x" * 5000 + " end"), (None, "same text")]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeats, and columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, "x", i, "y") for i, t in TEXTS], "doc_id long, text string, id string, rank long, digest string")


def test_largest_id_of_equal_texts_stays(docs):
    texts = defaultdict(list)
    for number, text in TEXTS:
        texts[low(text)].append(number)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert len(got) == len(TEXTS)
    keep = {hashlib.sha256(t.encode()).digest(): (max(i for i in ids if i is not None), len(ids)) for t, ids in texts.items()}
    for row in got:
        assert (row.keep_id, row.group_size) == keep[bytes(row.digest)] and row.kept == (row.id == row.keep_id)
    assert sorted((r.id or 0) for r in got) == sorted((i or 0) for i, _ in TEXTS)
    assert exact_duplicates.exact_duplicates(docs.where("false")).count() == 0


def test_index_lasts_over_deliveries(spark, docs, tmp_path):
    index = exact_duplicates.open_index(spark, "lasting_digests", str(tmp_path / "index"), 4)
    first = exact_duplicates.new_documents(docs.where("doc_id <= 5"), index)
    assert first.columns == docs.columns and {r.doc_id for r in first.collect()} == {2, 3, 5}
    again = exact_duplicates.open_index(spark, "lasting_digests_again", str(tmp_path / "index"), 4)
    assert {r.doc_id for r in exact_duplicates.new_documents(docs, again).collect()} == {7, 6, 9, 10}
    spark.catalog.refreshTable("lasting_digests")
    assert exact_duplicates.new_documents(docs, index).count() == 0 and index.rows().count() == 7


def test_hot_texts_are_counted_like_others(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', concat('text ', id div 2)) as text")
    got = exact_duplicates.exact_duplicates(rows).groupBy("kept").count().collect()
    expected = len({"copy" if i % 3 == 0 else i // 2 for i in range(4000)})
    assert {r.kept: r["count"] for r in got} == {True: expected, False: 4000 - expected}


@pytest.mark.parametrize("most", [1, 3])
def test_target_sample_equals_plain_counts(spark, docs, most):
    target = spark.createDataFrame([(1, "word1 and1 word2"), (2, None), (3, "same text")], "item_id int, text string")
    features = target_sampling.Features(buckets=97, max_words=most)
    runs = lambda t: [" ".join(w[i : i + k]) for w in [words(t)] for k in range(1, most + 1) for i in range(len(w) - k + 1)]
    bucket = lambda run: zlib.crc32(run.encode()) % 97
    s = Counter(bucket(f) for _, t in TEXTS for f in runs(t))
    t = Counter(bucket(f) for text in ("word1 and1 word2", "same text") for f in runs(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97))))
    expected = {}
    for number, text in TEXTS:
        if number is not None:
            h = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
            weight = sum(gain(bucket(f)) for f in runs(text))
            expected[number] = (len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    got = target_sampling.draw_like_target(docs, target, percent=70, least_words=2, features=features).collect()
    assert len(got) == len(TEXTS)
    assert {r.id: (r.n_features, r.weight, r.score) for r in got if r.id is not None} == expected
    eligible = sorted((i for i, text in TEXTS if i is not None and len(words(text)) >= 2), key=lambda i: (-expected[i][2], i))
    drawn = sorted((r["rank"], r.id) for r in got if r["rank"] is not None)
    assert drawn == list(enumerate(eligible[: len(eligible) * 70 // 100], 1))
    assert target_sampling.draw_like_target(docs.where("false"), target).count() == 0
    assert target_sampling.draw_like_target(docs, target.where("false")).count() == len(TEXTS)


def test_trie_follows_exactly_its_paths():
    random = np.random.default_rng(1)
    paths = np.unique(random.integers(0, 40, (900, 3)), axis=0)
    trie = DoubleArrayTrie(paths)
    tried = random.integers(-3, 45, (20_000, 3))
    slots = np.zeros(len(tried), np.int64)
    for depth in range(3):
        slots = trie.step(slots, trie.codes_of(tried[:, depth]))
    known = {tuple(p): i for i, p in enumerate(paths.tolist())}
    assert [known.get(tuple(p), -1) for p in tried.tolist()] == np.where(slots == trie.dead, -1, trie.path_of[slots]).tolist()


def plain_collocations(rows, top, most, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for part in re.split(r"[.,;:!?\x0A-\x0D]", low(text)):
            w = re.findall(r"[^\x20\x09]+", part)
            total[lang or "und"] += len(w)
            for k in range(1, most + 1):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = (n for longer, n in f.items() if len(longer) > len(phrase) and n >= least and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer))))
            if any(100 * n >= 80 * a for n in inside):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_collocations_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", block)
    random = np.random.default_rng(2)
    tokens = ["New", "York", "été", "a", "b", "c,", "d.", "the", "\n", "\t", "so-called", "A"]
    rows = [((None, "en", "de")[i % 3], " ".join(tokens[k] for k in random.integers(0, 3 + i % 10, 60))) for i in range(60)] + [("en", None), ("fr", ""), (None, "a " * 3000)]
    docs = spark.createDataFrame([(l, t, "x", 1) for l, t in rows], "lang string, text string, key string, rank int")
    got = collocations.collocations(docs, top=25, most_words=4, least=6).collect()
    assert sorted((*r[:7], int(r.score)) for r in got) == plain_collocations(rows, 25, 4, 6)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_scores_stay_exact_for_very_large_counts(spark):
    big = 4 * 10**18
    phrases = spark.createDataFrame([([1], big + 1), ([2], big), ([1, 2], big - 1)], "words array<long>, n long")
    row = collocations.scored_phrases(phrases).first()
    assert int(row.score) == 2000000 * (big - 1) // (2 * big + 1) and Decimal(row.a) == big - 1
