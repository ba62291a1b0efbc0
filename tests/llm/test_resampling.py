"""Importance resampling against a plain version of its definition."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from sealroll.llm import resampling
from sealroll.llm.resampling import NgramHasher, importance_ranks, ngram_counts, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets_of(text, max_words=3, buckets=10_000):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_ranks(rows, target, percent=5, min_words=20):
    corpus = Counter(b for _, t in rows for b in buckets_of(t)[1])
    wanted = Counter(b for t in target for b in buckets_of(t)[1])
    s, t = corpus.total(), wanted.total()
    found = []
    for key, text in rows:
        n_words, runs = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append((key, n_words, len(runs), weight, weight + noise))
    able = sorted((x for x in found if x[1] >= min_words), key=lambda x: (-x[4], x[0]))
    ranks = {x[0]: i + 1 for i, x in enumerate(able) if i < percent * len(able) // 100}
    return [(*x, ranks.get(x[0])) for x in found]


@pytest.fixture
def mixed_texts(odd_texts):
    rows = dict(odd_texts)
    extra = ["\nA\n\nb\nc d\n", "x-y\tZ\nz", "É é\x00ß", "a\nb\nc\nd e f g h\ni", "w1 " * 30 + "\nw2", "," * 50]
    return list(rows.items()) + [(100 + i, t) for i, t in enumerate(extra)]


@pytest.mark.parametrize("percent", [5, 40])
def test_ranks_match_the_definition(make_documents, mixed_texts, percent):
    target = ["w1 w2 w3 The naïve word", None, "", "l1\nl2 é"]
    got = importance_ranks(make_documents(mixed_texts), make_documents(enumerate(target)), percent=percent)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(mixed_texts, target, percent))


def test_long_texts_are_cut_without_losing_runs(make_documents, mixed_texts, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", 7)
    monkeypatch.setattr(resampling, "CHUNK_WORDS", 5)
    texts = [(t or "").encode().translate(resampling.LOWERED) for _, t in mixed_texts]
    found, hashed = Counter(), NgramHasher(3)
    for words, _, back in resampling._word_chunks(iter(texts), 2):
        for n, runs in enumerate(hashed(words)):
            found.update(runs[back[n:] >= n].tolist())
    assert Counter(h % 10_000 for h in found.elements()) == Counter(b for _, t in mixed_texts for b in buckets_of(t)[1])


def test_hashes_of_runs_with_very_long_words():
    words = [b"a", b"b" * 300, "é".encode() * 40_000, b"c", b""]
    for n, runs in enumerate(NgramHasher(4)(words)):
        assert runs.tolist() == [zlib.crc32(b" ".join(words[i : i + n + 1])) for i in range(len(words) - n)]


@pytest.mark.parametrize("max_words", [1, 2, 3, 5])
def test_lines_and_crossing_runs_make_up_all_runs(make_documents, mixed_texts, max_words):
    got = {r.bucket: r.n for r in ngram_counts(make_documents(mixed_texts), max_words=max_words, buckets=97).collect()}
    assert got == Counter(b for _, t in mixed_texts for b in buckets_of(t, max_words, 97)[1])


def test_empty_tables_null_keys_and_repeated_rows(make_documents):
    none = make_documents([])
    assert importance_ranks(none, none).collect() == []
    rows = [(None, "a " * 20), (1, "a " * 20), (1, "a " * 20), (2, None)]
    got = importance_ranks(make_documents(rows), none, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got)[-1] == (2, 0)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]


def test_drawn_documents_keep_their_columns_and_resemble_the_target(make_documents):
    rows = [(i, " ".join(f"{'maths' if i % 10 == 0 else 'sport'}{(i * 7 + j) % 30}" for j in range(60))) for i in range(400)]
    docs = make_documents(rows)
    drawn = resample(docs, make_documents([(0, " ".join(f"maths{j}" for j in range(30)))]))
    assert drawn.columns == docs.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 20 and all(i % 10 == 0 for i in ids)
