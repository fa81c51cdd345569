"""Source divergence, line removal and spelling variants against plain Python versions, on given and made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from searchlens.llm import divergence, lines, rules, spellings

FOLD = str.maketrans(spellings.UPPER, spellings.LOWER)
DOCS = "doc_id bigint, text string, lang string, source string"

# Made-up documents: nulls, blank and repeated lines, repeated rows, letters outside ASCII, a very long line.
ODD = [
    (1, "Same long line here\n\n short \nSame long line here", "en", "a"),
    (2, " \tSAME long line here \x0b\nown words of this one\nshort", "en", "b"),
    (2, " \tSAME long line here \x0b\nown words of this one\nshort", "en", "b"),
    (3, None, None, None),
    (4, "", "", "a"),
    (5, "ÉTÉ ééééééééé\nété ééééééééé\n\n", "fr", "a"),
    (6, "été ééééééééé\n12345 --", "fr", "b"),
    (7, "words " * 30000 + "\nown words of this one", "en", None),
    (8, "words same own line\r\nshort", "en", "only here"),
    (None, "Same long line here", "en", "a"),
]


@pytest.fixture(params=["made up", "odd tables", "empty"])
def docs(spark, odd, request):
    if request.param == "odd tables":
        return spark.read.parquet(f"{odd}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "made up" else [], DOCS)


def _expected_divergence(rows, top: int) -> set:
    held, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(FOLD) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    want = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return [1 + 10**9 * (found[t] + 1) // total for t in kept]

        of = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(of[s], of[o])), o.encode()) for o in names - {s}]
            terms = [
                (-((p - q) ** 2 // q), t.encode())
                for p, q, t in zip(of[s], whole, kept) if p > q and counts[lang, s][t]
            ]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                want |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return want


@pytest.mark.parametrize("top", [200, 3])
def test_source_divergence_is_exact(docs, top, monkeypatch):
    monkeypatch.setattr(divergence, "_SHARD_ROWS", 5000)  # so that terms span several shards
    want = _expected_divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()], top)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=top).collect()} == want


def test_counts_are_merged_across_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "_SPLIT_CHARS", 40)
    monkeypatch.setattr(divergence, "_COUNTED_TERMS", 6)
    texts = ["Aa b c", "a a", "b", "d e f g h i j k l m n", "", "a b"] * 4
    batch = divergence.pa.record_batch([texts, ["x"] * 24, ["y", "z"] * 12], ["text", "lang", "source"])
    got = Counter()
    for part in divergence._count_batches(iter([batch])):
        for row in part.to_pylist():
            got[row["source"], row["term"]] += row["count"]
    want = Counter((s, t) for text, s in zip(texts, ["y", "z"] * 12) for t in text.lower().replace("aa", "aa").split())
    assert +Counter({k: n for k, n in got.items() if k[1]}) == want


def test_shares_of_very_large_counts():
    n = np.array([10**13, 0], np.int64)
    assert divergence.shares(n, np.array([10**13]), 2).tolist() == [1 + 10**9 * (x + 1) // (10**13 + 2) for x in n.tolist()]


def _expected_lines(rows) -> list:
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)

    first = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for line in map(key, (text or "").split("\n")):
                first[line] = min(first.get(line, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc_id is None or len(key(x)) < 10 or first[key(x)] == doc_id]
        want.append((doc_id, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(want, key=repr)


@pytest.mark.parametrize("shard", [1 << 20, 50])
def test_repeated_lines_stay_in_the_first_document(docs, shard, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", shard)
    clash = docs.selectExpr("*", "doc_id as n_lines", "lang as shard", "source as _id")
    got = lines.drop_repeated_lines(clash)
    assert got.columns == [*docs.columns, "shard", "_id", "n_lines", "n_dropped"]
    rows = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, rows), key=repr) == _expected_lines([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_every_line_has_its_own_place():
    rng = np.random.default_rng(1)
    halves = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    halves[:20, 0] = 7  # equal first halves
    levels = lines.build_levels(halves)
    assert sorted(lines.places(levels, halves)) == list(range(5000))
    assert lines.places([], halves[:3]).tolist() == [-1, -1, -1]


def test_a_crowded_shard_is_copied(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the same line again\nline number {i}") for i in range(300)], "doc_id bigint, text string")
    shard = lines.build_shard(lines.pa.table({"shard": [0], "line": [b"x" * 16], "first": [0], "docs": [5 * lines.SHARD_PROBES]}))
    assert shard["copies"].to_pylist() == [6]
    assert lines.repeated_lines(docs).count() == 299


def _expected_words(rows) -> dict:
    count = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(FOLD)
            check = zlib.crc32(f"{doc_id}:{run}".encode()) if doc_id is not None else 1
            at = check % len(run)
            count[run[:at] + run[at + 1 :] if check % 97 == 0 else run] += 1
    return {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}


def _expected_groups(words: dict) -> set:
    cuts = defaultdict(set)
    for word in words:
        cuts[word, -1].add(word)
        for i in range(len(word)):
            cuts[word[:i] + word[i + 1 :], i].add(word)
            cuts[word[:i] + word[i + 1 :], -1].add(word)
    near = defaultdict(set)
    for (left, i), group in cuts.items():
        for word in group:
            near[word] |= {other for other in group if other != word and (i >= 0 or left in (word, other))}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in form.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_word_counts_and_groups(docs):
    words = spellings.word_counts(docs)
    want = _expected_words([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert dict(map(tuple, words.collect())) == want
    assert {tuple(r) for r in spellings.group_spellings(words).collect()} == _expected_groups(want)


def test_groups_of_made_up_words(spark):
    """Chains of forms, ties, repeated letters, beginnings of other words, and words longer than the trie."""
    rng = random.Random(3)
    long = "abcdefghij" * 12
    words = {"aaaaa": 1, "aaaaaa": 2, "aaaaaaa": 4, "aaaaaaaa": 8, "aaaab": 3, "baaaa": 3, "éaaaa": 900, "x": 5}
    words |= {long: 10, long[:-1]: 3, long[1:]: 5, "z" + long: 2, long[:60] + "z" + long[61:]: 4, long[:30]: 4, long[:31]: 9}
    words |= {long[:32]: 1, long[:33]: 2, long[:32] + "z": 7, long[:31] + "y": 6, "q" * 5000: 2, "q" * 5001: 5, "q" * 2500 + "r" + "q" * 2500: 1}
    words |= {"".join(rng.choices("ab", k=rng.randint(1, 8))): rng.randint(1, 40) for _ in range(200)}
    frame = spark.createDataFrame(list(words.items()), "word string, n bigint")
    assert {tuple(r) for r in spellings.group_spellings(frame).collect()} == _expected_groups(words)


def test_log_ratios_match_plain_counts(docs, spark):
    """The target is exactly the trusted documents, repeated and unknown ids or not."""
    trusted = [2, 3, 5, 2, None, 99999, *range(40, 400, 3)]
    ratios = rules.fit_log_ratios(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id int"))
    counts = np.zeros((2, rules.BUCKETS))
    for doc_id, text in docs.select("doc_id", "text").collect():
        found = np.bincount(rules.ngram_buckets((text or "").encode().split()), minlength=rules.BUCKETS)
        counts[0] += found
        counts[1] += found * (doc_id is not None and doc_id in trusted)
    share = (counts + 1) / (counts.sum(1, keepdims=True) + rules.BUCKETS)
    assert np.allclose(ratios, np.log(share[1] / share[0]) if counts[1].any() else 0)
