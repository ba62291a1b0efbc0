"""Duplicate operators against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from sealroll.llm.line_runs import remove_repeated_lines
from sealroll.llm.passages import remove_repeated_passages
from sealroll.llm.simhash import fingerprint, golay_keys, one_per_group, simhash_groups, stars
from sealroll.llm.vectors import near_vectors

WORD = re.compile("[^\x20\x09-\x0d]+")


def components(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(make_documents, odd_texts):
    got = simhash_groups(make_documents(odd_texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in odd_texts}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = components(prints, links)
    assert len(got) == len(odd_texts)
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", roots[i]) for i in prints}


def test_golay_keys_reach_every_pair_within_three_bits():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for distance in (0, 1, 2, 3):
        errors = [sum(1 << int(b) for b in rng.choice(64, distance, replace=False)) for _ in values]
        for a, error in zip(values, errors, strict=True):
            rows, keys = golay_keys(np.array([a, a ^ np.uint64(error)]))
            assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_fingerprint_of_long_text_is_computed_in_parts():
    text = " ".join(f"w{i % 977}" for i in range(140_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_stars_connect_dense_groups():
    values = np.array([0, 7, 7 << 3, 63, 1 << 40, 0b11 << 40, 2**63], np.uint64)
    a, b = stars(values, 3)
    roots = components(values.tolist(), zip(a.tolist(), b.tolist(), strict=True))
    links = [(x, y) for x in values.tolist() for y in values.tolist() if (x ^ y).bit_count() <= 3]
    assert roots == components(values.tolist(), links)


def test_one_document_of_each_group_stays(make_documents, odd_texts):
    docs = make_documents([*odd_texts, (None, "no key")])
    roots = {r.doc_id: r.component_id for r in simhash_groups(make_documents(odd_texts)).collect()}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    want = [i for i, _ in odd_texts if roots[i] == i] + [None]
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(i or -1 for i in want)


def plain_passages(rows, size):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s : s + size]), (i, s))
    out = {}
    for i, w in words.items():
        gone = {p for s in range(len(w) - size + 1) if first[tuple(w[s : s + size])] != (i, s) for p in range(s, s + size)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_repeated_passages_match_all_windows(make_documents, odd_texts):
    want = plain_passages(odd_texts, 20)
    got = remove_repeated_passages(make_documents(odd_texts)).collect()
    assert len(got) == len(odd_texts)
    assert {r.doc_id: tuple(r[1:]) for r in got} == want
    assert sum(r.n_removed > 0 for r in got) > 8


def test_repeated_passages_of_few_words(make_documents, odd_texts):
    # Short passages from a small vocabulary repeat by chance, so factors end everywhere.
    rows = [(i, " ".join(w[:2] for w in WORD.findall(t or ""))) for i, t in odd_texts]
    for size in (7, 9):
        got = remove_repeated_passages(make_documents(rows), window_words=size).collect()
        assert {r.doc_id: tuple(r[1:]) for r in got} == plain_passages(rows, size)


def test_documents_without_key_keep_their_words(make_documents):
    text = " ".join(map(str, range(30)))
    got = remove_repeated_passages(make_documents([(None, text), (None, text), (5, text)])).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]


def plain_lines(rows, size, min_bytes=None):
    """Delete runs that start earlier too: of ``size`` lines, or of fewer with ``min_bytes`` bytes."""
    lines = {i: [] if t is None else t.split("\n") for i, t in rows}
    gone = {i: set() for i in lines}
    for n in range(1 if min_bytes else size, size + 1):
        first = {}
        for i in sorted(lines):
            for s in range(len(lines[i]) - n + 1):
                run = tuple(lines[i][s : s + n])
                if first.setdefault(run, (i, s)) != (i, s) and (n == size or sum(len(x.encode()) for x in run) >= min_bytes):
                    gone[i].update(range(s, s + n))
    out = {}
    for i, x in lines.items():
        kept = [line for p, line in enumerate(x) if p not in gone[i]]
        out[i] = (len(x), len(gone[i]), "\n".join(kept) if kept else None)
    return out


@pytest.mark.parametrize("size, min_bytes", [(1, None), (3, None), (4, None), (3, 4), (3, 5), (4, 100), (5, 1)])
def test_repeated_line_runs_match_all_runs(make_documents, odd_texts, size, min_bytes):
    lines = [(i, "" if i % 3 else None) for i in (200, 201)]
    lines += [(300 + i, "\n".join("abc é"[(i * j) % 5] * (j % 4) for j in range(i % 13))) for i in range(40)]
    got = remove_repeated_lines(make_documents(odd_texts + lines), min_lines=size, min_bytes=min_bytes).collect()
    assert len(got) == len(odd_texts + lines)
    assert {r.doc_id: tuple(r[1:]) for r in got} == plain_lines(odd_texts + lines, size, min_bytes)


def test_short_runs_of_long_lines_are_removed(make_documents):
    long, half = "a passage on one line " * 5, "half of a passage " * 3
    texts = [(1, f"x\n{long}\ny"), (2, long), (3, f"{half}\n{half}é\nz"), (4, f"q\n{half}\n{half}é\nx"), (5, f"{half}\nw\ny"), (6, f"{long}\n{long}"), (6, f"{long}\n{long}")]
    got = remove_repeated_lines(make_documents(texts), min_bytes=100).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in got if r.doc_id != 6) == [
        (1, 0, texts[0][1]), (2, 1, None), (3, 0, texts[2][1]), (4, 2, "q\nx"), (5, 0, texts[4][1]),
    ]
    assert [(r.n_removed, r.kept_text) for r in got if r.doc_id == 6] == [(2, None)] * 2
    three = "\n".join(f"{i} {half}" for i in range(3))
    got = remove_repeated_lines(make_documents([(1, three), (2, f"{three}\nend")]), min_lines=5, min_bytes=150).collect()
    assert {r.doc_id: r.kept_text for r in got} == {1: three, 2: "end"}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.28).tolist(), i % 2) for i in range(240)]
    rows += [(240 + i, rows[i][1], rows[i][2]) for i in range(9)]
    rows += [(260, [x * 5 for x in rows[0][1]], 0), (261, rows[0][1], None), (262, None, 0), (263, [], 0), (264, [0.0] * 16, 0), (265, [0.0] * 16, 0)]
    rows += [(266, [None] * 16, 0), (267, [float("nan")] * 16, 0), (268, [float("inf")] * 16, 0), (269, [1.0, 2.0], 0), (270, [1.0, 2.0], 0)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()

    def fits(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if k is not None and fits(v)]
    links = [(a, b) for a, v, k in usable for b, w, m in usable if a != b and k == m and len(v) == len(w) and v @ w >= 0.93]
    roots = components([r[0] for r in rows], links)
    count = {r[0]: sum(a == r[0] for a, _ in links) for r in rows}
    assert {tuple(r) for r in got} == {(i, count[i], roots[i], roots[i] == i) for i, _, _ in rows}
    assert 100 < len(links) < 240 * 239 / 4


def test_vector_tiles_meet_once(spark, monkeypatch):
    import sealroll.llm.vectors as vectors

    rng = np.random.default_rng(6)
    rows = [(i, (np.ones(8) + rng.normal(size=8) * 0.3).tolist(), 1) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    whole = sorted(near_vectors(table).collect())
    monkeypatch.setattr(vectors, "SLOT", 7)
    assert sorted(near_vectors(table).collect()) == whole


def test_fingerprint_tiles_find_the_same_groups(make_documents, monkeypatch):
    import sealroll.llm.simhash as simhash

    base = " ".join(f"v{i}" for i in range(300))
    rows = [(i, base.replace(f"v{i * 7} ", f"u{i} ")) for i in range(40)]
    whole = sorted(simhash_groups(make_documents(rows)).collect())
    monkeypatch.setattr(simhash, "TILE", 3)
    assert sorted(simhash_groups(make_documents(rows)).collect()) == whole


def test_empty_tables(spark, make_documents):
    none = make_documents([(1, "x")]).limit(0)
    assert simhash_groups(none).count() == one_per_group(none).count() == 0
    assert remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_kept_text_digest_is_that_of_utf8(make_documents):
    from pyspark.sql import functions as F

    got = remove_repeated_passages(make_documents([(1, "é  ß\nx"), (2, None)])).select("doc_id", F.sha2("kept_text", 256)).collect()
    assert dict(map(tuple, got)) == {1: hashlib.sha256("é ß x".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
