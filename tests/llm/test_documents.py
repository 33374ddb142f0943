"""Document operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from itertools import combinations
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from zonecast.llm import context_tree, decontamination, licenses, near_duplicates, packing, pseudonyms, repeated_passages, token_files, toxicity
from zonecast.llm.components import connected_components
from zonecast.llm.scratch import stored, stored_alone

LONG = " ".join(f"word{i % 97} and{i % 31}." for i in range(3000))
BASE = " ".join(f"base{i}" for i in range(60))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("base7 ", "other ")), (4, None), (5, ""), (6, "  \n "), (7, "two words"), (8, "Two WORDS"), (9, LONG), (10, LONG + " end"),
    (11, "Prefix here. " + " ".join(f"w{i}." if i % 9 == 8 else f"w{i}" for i in range(54))), (12, "Another start with more words! " + " ".join(f"w{i}." if i % 9 == 8 else f"w{i}" for i in range(54))),
    (13, "été straße ΑΣ a b  c"), (14, "Released under the MIT License.\nAll rights reserved."), (15, "GNU General Public License, GNU general-public license"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeats, and columns that share names with the operators' own."""
    rows = [(i, t, "x", i) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits_equal_a_plain_search(spark, docs, none):
    items = [(1, " ".join(f"base{i}" for i in range(20, 33))), (2, "Two words"), (3, None), (4, "..."), (5, "two words"), (None, "mit license")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    got = {r.id: r for r in decontamination.benchmark_hits(docs, bench).collect()}
    for number, text in TEXTS:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        assert got[number].n_words == len(w)
        assert {k for s in got[number].spans for k in range(s.start, s.stop)} == hit
        assert got[number].item_ids == sorted(str(x) for x in found - {None})
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark(docs, bench).collect()}
    assert cut[7] == "" and cut[9] == LONG and cut[4] is None and "base25" not in cut[1] and "base40" in cut[1]
    assert decontamination.benchmark_hits(none, bench).count() == 0
    assert decontamination.benchmark_hits(docs, bench.where("false")).where("size(spans) > 0").count() == 0


def test_passages_of_several_benchmark_blocks_are_cut_together(spark, docs, monkeypatch):
    """Overlapping items end up in different blocks; a first cut must not hide the passage of a second."""
    items = [(i, " ".join(f"base{k}" for k in range(3 * i, 3 * i + 12))) for i in range(12)] + [(99, "two words")]
    bench = spark.createDataFrame(items, "item_id int, text string").repartition(3)
    expected = decontamination.remove_benchmark(docs, bench).collect()
    hits = {r.id: r for r in decontamination.benchmark_hits(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    got = decontamination.remove_benchmark(docs, bench)
    assert got.columns == docs.columns and sorted(got.collect(), key=lambda r: r.doc_id) == sorted(expected, key=lambda r: r.doc_id)
    assert {r.doc_id: r.text.split() for r in expected if r.doc_id == 1} == {1: [f"base{k}" for k in range(45, 60)]}
    assert {r.id: r for r in decontamination.benchmark_hits(docs, bench).collect()} == hits


def brute_groups(texts, percent=80):
    sets = {}
    for number, text in texts:
        w = words(text, r"[^\x20\x09-\x0D]+")
        sets[number] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_equal_all_pairs(docs, none):
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_groups(TEXTS)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, (_, g) in brute_groups(TEXTS).items() if i == g}


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(3, BASE, "first"), (5, BASE, "copy"), (5, LONG, "unique"), (7, "one two three", "twin"), (7, "one two three", "twin"), (None, "no id", "kept"), (None, None, "empty"), (8, "", "empty")]
    made = spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(3)
    assert sorted(r._row for r in near_duplicates.keep_one_of_each_group(made).collect()) == ["empty", "empty", "first", "kept", "twin", "unique"]


def test_tables_stored_on_the_way_are_removed(spark):
    steps = []

    def make():
        steps.append(stored(spark.range(10).repartition(2), "step"))
        return steps[0].where("id > 4")

    before = stored(spark.range(3), "before")
    kept = stored_alone(make, "kept")
    assert kept.count() == 5 and before.count() == 3
    assert not os.path.exists(os.path.dirname(urlparse(steps[0].inputFiles()[0]).path))


def test_large_blocks_are_joined_in_rings(spark, monkeypatch):
    """Edited copies of one text, more than a task takes, link in chains."""
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    random = np.random.default_rng(3)
    texts = []
    for i in range(150):
        w = [f"t{k}" for k in range(80)]
        for place in random.integers(0, 80, random.integers(0, 7)):
            w[place] = f"e{random.integers(0, 4)}"
        texts.append((i, " ".join(w)))
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == brute_groups(texts)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passage_is_found_inside_lines(docs, none):
    got = {r.id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert {11, 12} <= set(got) and {4, 5, 6, 7, 14}.isdisjoint(got)
    assert got[11].removed == [] and got[12].removed[0].start == 5 and got[12].removed[0].stop == 59
    assert repeated_passages.repeated_passages(none).count() == 0


def test_all_similar_passages_of_a_band_are_linked(spark):
    """Edited copies of one text meet in bands with unlike ones; similar ones must be linked whatever else met there."""
    random = np.random.default_rng(5)
    texts = []
    for i in range(60):
        w = [f"p{k}" for k in range(60)]
        for place in random.integers(0, 60, 1 + i % 5):
            w[place] = f"e{i // 2}x{place}" if i % 2 else f"f{i}"
        texts.append((i, " ".join(w)))
    met = {}
    for rows in repeated_passages._bands(iter([pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["id", "text"])])):
        for band, number in zip(rows["band"].to_pylist(), rows["id"].to_pylist()):
            met.setdefault(band, set()).add(number)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in texts}
    group = {i: i for i in sets}
    for together in met.values():
        for a, b in combinations(sorted(together), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.id: set(r.passages) for r in repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()}
    for first in set(group.values()):
        linked = [i for i, g in group.items() if g == first]
        assert len(linked) == 1 or set.intersection(*(got.get(i, set()) for i in linked))


def test_large_blocks_keep_all_links_when_cut(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TILE", 4)
    random = np.random.default_rng(3)
    sets = {}
    for node in range(60):
        own = set(range(100 * (node // 6), 100 * (node // 6) + 26)) - set(random.choice(26, 2) + 100 * (node // 6))
        sets[node] = own | {9_000, 9_001} | {10_000 + node}
    blocks = spark.createDataFrame([(0, n, sorted(x)) for n, x in sets.items() if n < 57] + [(57, n, sorted(sets[n])) for n in (57, 58, 59)], "block long, node long, shingles array<long>")
    cut = repeated_passages._closer(blocks, 80).collect()
    met = {}
    for r in cut:
        met.setdefault(r.block, set()).add(r.node)
    together = {pair for nodes in met.values() for pair in combinations(sorted(nodes), 2)}
    similar = {(a, b) for a, b in combinations(range(57), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= together
    assert all(block in nodes for block, nodes in met.items())
    assert len(together) < len(list(combinations(range(57), 2))) / 3


def test_every_copy_of_a_passage_in_a_document_is_listed(spark):
    passage = " ".join(f"w{i}" for i in range(40)) + "."
    fill = lambda name: " ".join(f"{name}{i}" for i in range(50)) + "."
    rows = [(1, f"{fill('a')} {passage}"), (2, f"{passage} {fill('b')} {passage} {fill('c')}")]
    got = {r.id: [tuple(s) for s in r.removed] for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(2, "doc_id")).collect()}
    assert got == {1: [], 2: [(0, 40), (90, 130)]}


def test_fifty_common_words_are_found_without_sentences(spark):
    """Every pair of documents shares 50 words in the midst of others, with no sentence mark and other line breaks."""
    rows = []
    for i in range(40):
        common = [f"c{i}x{k}" for k in range(50)] if i else ["same"] * 50
        for side in (0, 1):
            own = [f"o{i}x{side}x{k}" for k in range(80)]
            rows.append((2 * i + side, " ".join([*own[: 30 + i], *common[: 9 + side]]) + "\n" + " ".join([*common[9 + side :], *own[30 + i :]])))
    got = {r.id: r.repeated for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert set(got) == set(range(80))
    assert all(30 + i // 2 <= s.start and s.stop <= 80 + i // 2 for i, spans in got.items() for s in spans)


def test_license_scan_equals_a_plain_search(docs, none):
    got = {r.id: r for r in licenses.license_scan(docs).collect()}
    assert got[4].n_words == 0 and got[4].labels == "" and got[4].first_word is None
    assert (got[14].n_base, got[14].first_word, got[14].base_labels, got[14].labels) == (1, 3, "mit", "all-rights-reserved,mit")
    assert (got[15].n_base, got[15].first_word, got[15].last_word) == (2, 0, 4)
    assert licenses.license_scan(none).count() == 0


def test_notices_are_found_across_lines_and_not_from_scattered_words(spark):
    notices = [
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated documentation files"),
        ("lgpl", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General\nPublic License"),
        ("", " ".join(["all of us walk"] * 9 + ["human rights matter"] * 9 + ["a reserved seat"] * 9)),
    ]
    rows = [(i, f"{'some code before ' * 30}\n{text}\n{'and after ' * 30}") for i, (_, text) in enumerate(notices)]
    got = {r.id: r.labels for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: label for i, (label, _) in enumerate(notices)}


def test_notices_that_differ_in_a_word_name_one_license(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    work = "This work is licensed under a Creative Commons Attribution{} International License."
    notices = [
        ("bsd", "Released under the BSD license."), ("mit", "Released under the MIT license."), ("", "Released under the same license."),
        ("gpl", free.format("General Public License")), ("lgpl", free.format("Lesser General Public License")), ("agpl", free.format("Affero General Public License")),
        ("cc-by", work.format(" 4.0")), ("cc-by-nc", work.format("-NonCommercial 4.0")), ("cc-by-sa", work.format("-ShareAlike 4.0")), ("", work.format("-NonCommercial-NoDerivatives 4.0")),
        ("agpl,gpl", f"{free.format('General Public License')}. {'Other words stand between. ' * 9} {free.format('Affero General Public License')}"),
    ]
    got = {r.id: r.labels for r in licenses.license_scan(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")).collect()}
    assert got == {i: label for i, (label, _) in enumerate(notices)}


def test_license_phrases_equal_brute_force(spark):
    parts = ["GNU", "general", "Public", "license", "apache", "cc", "by", "mit", "x", "été", "Apache License", "CC-BY", "MIT\nlicense", "cc by cc by", "gnu general public license"]
    order = np.random.default_rng(5).integers(0, len(parts), (300, 12))
    rows = [(i, " ".join(parts[k] for k in own[: i % 13])) for i, own in enumerate(order)] + [(300, None), (301, " .,"), (302, "mit license " * 5000)]
    got = {r.id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        own = words(text)
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want = (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want


def test_pseudonyms_keep_formats_and_links(docs, none):
    assert sorted(pseudonyms.permute(i, 777, b"k", "x") for i in range(777)) == list(range(777))
    text = 'card 4111 1111 1111 1111, +1 (743) 555-3824, 10.20.30.40, 2020-02-29, 123-45-6789, ann.b1@mail.example.com, token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"'
    new, kinds = pseudonyms.replace_personal_data(text, b"k")
    assert kinds == ["card", "phone", "address", "date", "social", "mail", "key"] and new == pseudonyms.replace_personal_data(text, b"k")[0] != text
    shape = lambda t: re.sub("[0-9a-f]", "x", t[-42:]) + re.sub("[a-z]", "a", re.sub("[0-9]", "9", t[:-60]))
    assert shape(new) == shape(text) and pseudonyms.replace_personal_data(new, b"k")[1] == kinds
    for clean in ("4111 1111 1111 1112", "2021-02-29", "1.2.3.400", "version 3.11.2", "room 123", None, ""):
        assert pseudonyms.replace_personal_data(clean, b"k") == (clean, [])
    assert pseudonyms.pseudonymise(docs, b"k").exceptAll(docs).count() == 0 and pseudonyms.pseudonymise(none, b"k").count() == 0


def test_cards_beside_other_numbers_are_replaced():
    """The card and phone numbers are made up for the test."""
    card = "4111 1111 1111 1111"
    for text in (f"{card} 12/26", f"{card} 123", f"{card} 7 99", f"order 7 {card.replace(' ', '')}", f"2 x {card}", f"3 {card} 12/26", f"GB12 {card}", f"{card.replace(' ', '-')} 042"):
        new, kinds = pseudonyms.replace_personal_data(text, b"k")
        assert kinds == ["card"] and "1111 1111" not in new and "11111111" not in new and "1111-1111" not in new
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", text)
    assert pseudonyms.replace_personal_data("7 743 555 3824 12345", b"k")[1] == ["phone"]
    columns = "1 0 1 1 0 0 1 0 1 1 1 0 0 1 0 1 1 0 1 0 0 2"
    assert pseudonyms.replace_personal_data(columns, b"k") == (columns, [])


def test_accounts_phones_and_names_in_other_scripts_are_replaced():
    """All values are made up for the test or taken from format descriptions."""
    cases = {
        "GB82 WEST 1234 5698 7654 32": "account", "NL91ABNA0417164300": "account", "BE68 5390 0754 7034": "account", "DE89 3704 0044 0532 0130 00": "account",
        "7435553824": "phone", "+49 30 901820": "international", "+4930901820": "international", "+44 (0)20 7946 0958": "international", "+353 1 234 5678": "international",
        "müller.a@web.de": "mail", "жук7@почта.example.org": "mail",
    }
    for value, kind in cases.items():
        for text in (value, f"It is {value}, see", f"IBAN {value} BIC", f"({value})"):
            new, kinds = pseudonyms.replace_personal_data(text, b"k")
            assert kinds == [kind] and value not in new and len(new) == len(text), (text, new, kinds)
            assert pseudonyms.replace_personal_data(new, b"k")[1] == [kind]
    digits = lambda text: re.sub("[^0-9]", "", pseudonyms.replace_personal_data(text, b"k")[0])
    assert digits("+49 30 901820") == digits("+4930901820") and digits("+353 1 234 5678") == digits("+35312345678")
    assert "ü" not in pseudonyms.replace_personal_data("müller.a@web.de", b"k")[0]
    for clean in ("GB83 WEST 1234 5698 7654 32", "AB12 CDEF GHIJ KLMN", "1435553824", "1 + 12 = 13", "+5 points", "x² @ y"):
        assert pseudonyms.replace_personal_data(clean, b"k") == (clean, [])


def test_names_in_mail_addresses_never_meet():
    names = [a + b for a in "abcdefghijklmnopqrstuvwxyzäöüß" for b in "0123456789"]
    assert len({pseudonyms.replace_personal_data(f"{name}@example.org", b"k")[0] for name in names}) == len(names)


def test_a_session_without_a_key_draws_one(spark):
    spark.conf.unset("spark.zonecast.pseudonym.key")
    drawn = pseudonyms.secret_key(spark)
    assert len(drawn) == 64 and pseudonyms.secret_key(spark) == drawn
    spark.conf.unset("spark.zonecast.pseudonym.key")
    assert pseudonyms.secret_key(spark) != drawn


def test_toxicity_learns_stems_and_reads_clauses(spark, docs, none):
    rows = [(f"text {i} of {i % 7} has zorkling{'abcde'[i % 5]} inside", 1) for i in range(40)] + [(f"text {i} of {i % 7} has nothing inside", 0) for i in range(200)] + [(None, None)]
    grammar = toxicity.fit_grammar(spark.createDataFrame([(t.replace("has", f"has{i % 6}"), y) if t else (t, y) for i, (t, y) in enumerate(rows)], "text string, toxic int"))
    score = lambda text: grammar.score(grammar.automaton(), text)
    assert score("it is zorklingx") >= toxicity.THRESHOLD > score("a calm text") == score(None) == score("")
    assert score("you are an idiot") > score("he is not an idiot") and score("The idiotic") < toxicity.THRESHOLD
    assert toxicity.score_toxicity(docs, grammar).where("score >= 0.7").count() == 0 and toxicity.score_toxicity(none, grammar).count() == 0
    assert toxicity.remove_toxic(docs, grammar).count() == docs.count()
    toxicity.fit_grammar(spark.createDataFrame([], "text string, toxic int"))


def test_clauses_are_read_whole():
    grammar = toxicity.Grammar({"idiot": 0.9})
    machine = grammar.automaton()
    filler = "and after a while " * 40
    kinds = lambda text: [kind for kind, _ in grammar.matches(machine, text)]
    assert kinds(f"witnesses said that the man {filler} was an idiot") == ["reported"]
    assert kinds(f"an idiot {filler} like you") == ["target"] and kinds(f"an idiot. {filler} like you") == ["plain"]
    assert kinds("She said so. An idiot, not an idiot, elle a écrit idiot") == ["plain", "negated", "reported"] and kinds(None) == []


def test_every_word_is_checked_against_the_labels(spark, monkeypatch):
    """The labelled rows are made up: one known insult stands in clean texts only."""
    rows = [(f"w{i % 9} zork{'abcde'[i % 5]} x{i % 7}", 1) for i in range(60)] + [(f"w{i % 9} a stupid mistake x{i % 7}", 0) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    whole = toxicity.fit_grammar(labelled)
    monkeypatch.setattr(toxicity, "CANDIDATES", 3)
    assert toxicity.fit_grammar(labelled) == whole and "zork*" in whole.weights
    assert whole.weights["stupid"] < 0.1 and whole.weights["idiot"] == 0.9
    assert whole.score(whole.automaton(), "what a stupid mistake") < toxicity.THRESHOLD


def test_context_tree_is_a_probability_and_counts_words(docs, none):
    scores = {r.id: r for r in context_tree.score_texts(docs, docs.where("doc_id <> 10")).collect()}
    assert scores[4].n_tokens == 1 and scores[4].score == scores[5].score < 0
    assert scores[9].score > 10 * len(LONG) * -0.05 and scores[10].n_known == scores[10].n_tokens - 1
    assert context_tree.score_texts(docs, none).count() == docs.count() and context_tree.score_texts(none, docs).count() == 0


def test_context_tree_in_parts_scores_as_a_whole(docs, monkeypatch):
    def scores():
        return sorted((tuple(r) for r in context_tree.score_texts(docs, docs.where("doc_id not in (3, 10, 13)")).collect()), key=lambda r: r[0])

    whole = scores()
    monkeypatch.setattr(context_tree, "MOST_SEQUENCES", 800)
    for one, other in zip(whole, scores(), strict=True):
        assert other == pytest.approx(one, rel=1e-5)


@pytest.fixture(scope="module")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_files_round_trip(spark, docs, none, tokenizer_folder, tmp_path):
    file = os.path.join(tokenizer_folder, "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    for name, end in (("a", 1), ("b", 49407)):
        dtype = token_files.write_token_files(docs.repartition(4), str(tmp_path / name), file, end)
        got = token_files.read_token_files(spark, str(tmp_path / name), dtype, with_ids=True).orderBy("start").collect()
        start = 0
        for (number, text), row in zip(TEXTS, got, strict=True):
            ids = [*plain.encode(text or "", add_special_tokens=False).ids, end]
            assert (row.doc_id, row.start, row.ids, row.ids_crc32) == (number, start, ids, zlib.crc32(np.array(ids, "<u4")))
            start += len(ids)
    dtype = token_files.write_token_files(none, str(tmp_path / "c"), file)
    assert token_files.read_token_files(spark, str(tmp_path / "c"), dtype).count() == 0


def test_packing_fills_sequences_without_gaps(docs, none, tokenizer_folder):
    file = os.path.join(tokenizer_folder, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    rows = packing.pack(docs, file).collect()
    for number, text in TEXTS:
        ids, own = [*plain.encode(text or "", add_special_tokens=False).ids, 2], sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:]) and all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4")) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))] and sum(r.length for r in own) <= 1024
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) // 1024 + 2
    assert packing.pack(none, file).count() == 0


def test_digest_of_no_items():
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")
