"""Language, licence, benchmark, mixture, shard and archive operators on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sealroll.llm.contamination import find_contained, without_contained
from sealroll.llm.languages import BUCKETS, fit_models, fit_text_model, identify_languages, keep_languages
from sealroll.llm.licenses import scan_licences
from sealroll.llm.mixing import sample_mix
from sealroll.llm.revisits import canonical_url, resolve_revisits
from sealroll.llm.shards import assign_shards, write_shards

SYLLABLES = {"en": ["the", "ing", "th", "wh", "ly", "sh"], "de": ["sch", "ung", "keit", "ß", "der", "ü"], "fr": ["eau", "é", "ment", "que", "oi", "ç"]}


def web_texts(rng, n):
    out = []
    for i in range(n):
        language = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60))]
        out.append((i, " ".join(words), language))
    return out


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = web_texts(rng, 400)
    # A third of the texts declare nothing, a tenth the wrong language.
    told = [None if i % 3 == 0 else "de-DE" if i % 10 == 1 else x for i, _, x in rows]
    hosts = [f"h{i % 5}.{x}" for i, _, x in rows]
    table = spark.createDataFrame([(i, t, d, h, "old") for (i, t, _), d, h in zip(rows, told, hosts, strict=True)], "doc_id long, text string, lang string, source string, language string")
    got = {r.doc_id: r.language for r in identify_languages(table).collect()}
    assert sum(got[i] == x for i, _, x in rows) >= 396
    assert keep_languages(table).columns == table.columns
    assert {r.language for r in keep_languages(table).collect()} == {"old"}
    assert keep_languages(table, ["fr"]).count() == pytest.approx(sum(x == "fr" for _, _, x in rows), abs=3)


def test_host_and_declaration_decide_short_texts(spark):
    rows = [(i, t, x, f"www.{x}.example") for i, t, x in web_texts(random.Random(2), 300)]
    rows += [(900, "a", None, "www.fr.example"), (901, "a", "de", None), (902, None, "de", "x"), (903, "", "de", "x"), (904, "12 !", "de", "x"), (904, "12 !", "de", "x")]
    got = {r.doc_id: r.language for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [got[i] for i in range(900, 905)] == ["fr", "de", None, None, None]


def test_rare_languages_are_learnt(spark):
    rows = [(i, t, "fr" if x == "fr" and i % 10 == 0 else "en") for i, t, x in web_texts(random.Random(4), 1500) if x == "en" or x == "fr" and i % 10 == 0]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fit_text_model(table, "text", "lang", max_texts=20).languages == ["en", "fr"]


def test_every_text_counts_in_the_model(spark):
    table = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "xyz").otherwise("abc").alias("text"), F.lit("en").alias("lang"))
    smoothed = 30_000 + 0.1 * BUCKETS
    for model in (fit_models(table, "text", "lang"), fit_models(table, "text", "lang").any_text):
        discount = 0 if model.any_text else 1
        found = np.sort(np.exp(model.table[0, :BUCKETS].astype(float)) * smoothed)[-3:]
        assert found == pytest.approx([0.1, 10_000.1 - discount, 20_000.1 - discount], rel=1e-5)


def test_languages_without_anything_to_learn(make_documents):
    assert identify_languages(make_documents([(1, "x")])).first().language == "und"
    assert keep_languages(make_documents([(1, "x")]).limit(0)).count() == 0


def test_noise_and_undeclared_languages_have_no_language(spark):
    rng = random.Random(9)
    known = web_texts(rng, 600)
    # Random characters and a Russian sentence, made up for the test.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 ", k=200)) for _ in range(50)]
    noise.append("Старый мост через реку закрыли на ремонт, и поезда теперь идут в обход. " * 2)
    rows = [(*x, "x") for x in known] + [(1000 + i, t, None, "x") for i, t in enumerate(noise)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in identify_languages(table).collect()}
    assert len([i for i in range(600) if found[i] in SYLLABLES]) >= 597
    assert {found[i] for i in range(1000, 1050)} == {None} and found[1050] in (None, "und")
    kept = {r.doc_id for r in keep_languages(table).collect()}
    assert len([i for i in kept if i < 1000]) >= 597 and not [i for i in kept if 1000 <= i < 1050]


def test_few_declarations_drop_no_documents(spark):
    rng = random.Random(12)
    texts = [x for x in web_texts(rng, 700) if x[2] != "fr"]
    noise = [(1000 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 ", k=200)), None) for i in range(20)]
    kept = []
    for declared in (0, 9, 10):
        german = [i for i, _, x in texts if x == "de"][:declared]
        rows = [(i, t, x if x == "en" or i in german else None) for i, t, x in texts] + noise
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("x"))
        kept.append({r.doc_id for r in keep_languages(table).collect()})
    assert kept[0] == kept[1] == kept[2]
    assert len(kept[0]) >= len(texts) - 3 and max(kept[0]) < 1000


def test_documents_stay_when_no_language_can_be_learnt(spark):
    rows = [(i, t, None) for i, t, _ in web_texts(random.Random(8), 30)] + [(90, "12 !", None), (91, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("x"))
    assert sorted(r.doc_id for r in keep_languages(table).collect()) == list(range(30))
    with pytest.raises(ValueError, match="no language"):
        keep_languages(table, ["en"])


def plain_contained(docs, items):
    def runs(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    found = {}
    for i, t in docs:
        for j, u in items:
            if runs(u) and len(runs(u) & runs(t)) / len(runs(u)) >= 0.8:
                found[i, j] = len(runs(u) & runs(t)) / len(runs(u))
    return found


def test_benchmark_items_match_all_pairs(spark, make_documents):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["red", "Blue", "tall", "é", "runs", "by", "old"]) + str(rng.randrange(9)) for _ in range(n))
    items = [(j, say(rng.choice([2, 5, 6, 9, 30, 60]))) for j in range(30)] + [(97, None), (98, ""), (None, "a b c d e f g")]
    docs = [(i, say(rng.randrange(300))) for i in range(20)] + [(50, None), (51, ""), (52, "a b c d e f g"), (52, "a b c d e f g")]
    for i in range(60, 160):  # whole items, and items with some words changed, in long texts
        words = items[i % 30][1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, say(80) + "\n" + "  ".join(words).upper() + " " + say(50)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_contained(make_documents(docs), bench).collect()
    want = plain_contained([d for d in docs], [x for x in items if x[0] is not None])
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in got} == want and len(got) == len(want) > 30
    left = without_contained(make_documents([*docs, (None, "a")]), bench)
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left.collect()) == sorted([i for i, _ in docs if i not in {d for d, _ in want}] + [-1])
    assert find_contained(make_documents(docs), bench.limit(0)).count() == 0
    assert find_contained(make_documents(docs).limit(0), bench).count() == 0


def test_mixture_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice("aaaab"), rng.choice(["x", "x", "y", None]), 7) for i in range(30_000)]
    rows += [(-1, None, "a", "x", 7), (-2, " ", "a", "x", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int")
    got = sample_mix(table, ["source", "lang"], targets={"source": {"a": 0.5, "b": 0.5}})
    assert set(got.columns) == {*table.columns, "probability"}
    rows = got.collect()
    total = sum(r.n_tokens for r in rows)
    assert sum(r.n_tokens for r in rows if r.source == "b") / total == pytest.approx(0.5, abs=0.02)
    shares = {x: 0.25**0.8 for x in ("y", None)} | {"x": 0.5**0.8}
    for x, share in shares.items():
        assert sum(r.n_tokens for r in rows if r.lang == x) / total == pytest.approx(share / sum(shares.values()), abs=0.02)
    assert min(r.doc_id for r in rows) >= 0 and max(r.probability for r in rows) == pytest.approx(1)
    assert sample_mix(table.limit(0), ["source"]).count() == 0


def test_rare_values_do_not_shrink_the_mixture(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice("aaaab"), rng.choice("xxy")) for i in range(20_000)]
    rows += [(-1, "w " * 20, "rare", "x"), (-2, "w " * 20, "a", "rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = sample_mix(table, ["source", "lang"]).collect()
    total = sum(t.count("w") for _, t, _, _ in rows)
    assert sum(r.n_tokens for r in got) / total == pytest.approx(0.4, abs=0.02)
    assert {r.doc_id: r.probability for r in got if r.doc_id < 0} == {-1: pytest.approx(1, abs=0.01), -2: pytest.approx(1, abs=0.01)}
    shares = {"a": 0.8**0.8, "b": 0.2**0.8}
    assert sum(r.n_tokens for r in got if r.source == "b") / sum(r.n_tokens for r in got) == pytest.approx(shares["b"] / sum(shares.values()), abs=0.02)
    assert sample_mix(table, ["source", "lang"], keep=1.0).count() == len(rows)


def test_sources_with_one_language_meet_their_shares(spark, recwarn):
    rng = random.Random(8)
    sizes = {("a", "x"): 40, ("b", "x"): 8, ("c", "y"): 20, ("d", "z"): 4, ("e", "z"): 10, ("f", "x"): 9, ("f", "y"): 9}
    cells = rng.choices(list(sizes), weights=list(sizes.values()), k=40_000)
    table = spark.createDataFrame([(i, "w " * 9, *c) for i, c in enumerate(cells)], "doc_id long, text string, source string, lang string")
    got = sample_mix(table, ["source", "lang"]).collect()
    shares = {c: (n / 100) ** 0.8 for c, n in sizes.items()}
    for by in (0, 1):
        for value in {c[by] for c in sizes}:
            want = sum(n for c, n in shares.items() if c[by] == value) / sum(shares.values())
            assert sum((r.source, r.lang)[by] == value for r in got) / len(got) == pytest.approx(want, abs=0.01)
    assert not [w for w in recwarn if "mix" in str(w.message)]
    with pytest.raises(ValueError, match="contradict"):
        sample_mix(table, ["source", "lang"], targets={"source": {"a": 0.9, "c": 0.1}, "lang": {"x": 0.1, "y": 0.9}}, keep=0.1)


def test_shards_fit_and_split_only_when_needed(make_documents, odd_texts, tmp_path):
    rows = [*odd_texts, *[(7, "copy of one document" * 3)] * 50, *[(None, "no key" * 9)] * 50]
    docs = make_documents(rows)
    for limit in (1, 500, 5000, 10**9):
        out = assign_shards(docs, max_bytes=limit)
        got = out.select("shard", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
        assert len(got) == len(rows) and out.columns[: len(docs.columns)] == docs.columns
        sizes, counts = defaultdict(int), defaultdict(int)
        for r in got:
            sizes[r.shard] += r.n
            counts[r.shard] += 1
        assert all(r.shard_bytes == sizes[r.shard] for r in got)
        assert all(sizes[s] <= limit or counts[s] == 1 for s in sizes)
        for s in sizes:  # the bucket that was split to make this one was too large
            inside = [t for t in sizes if s and t.startswith(s[:-1])]
            assert not s or sum(sizes[t] for t in inside) > limit
    write_shards(assign_shards(docs, max_bytes=5000), f"{tmp_path}/out")
    assert docs.sparkSession.read.parquet(f"{tmp_path}/out").count() == len(rows)
    assert assign_shards(docs.limit(0)).count() == 0


def test_large_directories_place_rows_alike(make_documents, odd_texts, monkeypatch):
    import sealroll.llm.shards as shards

    docs = make_documents([*odd_texts, *[(None, "no key" * 9)] * 50]).coalesce(1)
    whole = sorted(assign_shards(docs, max_bytes=500).select("shard", "shard_bytes", "n_chars").collect())
    monkeypatch.setattr(shards, "is_small", lambda table: False)
    assert sorted(assign_shards(docs, max_bytes=500).select("shard", "shard_bytes", "n_chars").collect()) == whole


def test_licences_are_found_and_inherited(spark):
    apache = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\n\ncode here'
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "some code"), ("a/LICENSE.txt", "prose before\n\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/y.py", "other code"), ("a/b/z.py", apache), ("ab/w.py", None), ("ab/COPYING", "nothing known"), (None, ""), ("a/x.py", "some code"),
    ]
    got = scan_licences(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, score int"))
    found = {r.path: (r.licence, r.inherited_from) for r in got.collect()}
    assert got.count() == len(files)
    assert found == {
        "LICENSE": ("MIT", None), "a/LICENSE.txt": ("GPL-3.0", None), "a/x.py": ("GPL-3.0", "a/LICENSE.txt"), "a/b/y.py": ("GPL-3.0", "a/LICENSE.txt"),
        "a/b/z.py": ("Apache-2.0", None), "ab/w.py": ("MIT", "LICENSE"), "ab/COPYING": ("MIT", "LICENSE"), None: (None, None),
    }
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_inside_longer_lines(spark):
    say = lambda n: " ".join(f"w{i}" for i in range(n))
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        "MIT": f'{grant} (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify and merge {say(30)}',
        "Apache-2.0": f"{say(9)} Licensed under the Apache License, Version 2.0. {say(8)}",
        "MPL-2.0": f"{say(9)} This Source Code Form is subject to\nthe terms of the Mozilla Public License, v. 2.0 {say(8)}",
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        "Zlib OR MIT": "/* SPDX-License-Identifier: Zlib OR MIT */",
        "none": say(60),
    }
    files = spark.createDataFrame([(f"{i}/x", t) for i, t in texts.items()], "path string, text string")
    assert {r.path[:-2]: r.licence for r in scan_licences(files).collect()} == {x: None if x == "none" else x for x in texts}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    rows = [
        (1, "http://Example.com/a/", at(1), 200, {"ETag": '"1"', "X": "old", "Content-Length": "3"}, "one"),
        (2, "https://www.example.com/a#top", at(3), 200, {"ETag": '"2"', "Date": "d2"}, "two"),
        (3, "http://example.com:80/a", at(2), 304, {"etag": 'W/"1"', "Content-Length": "0", "Date": "d3"}, None),
        (4, "http://example.com/a", at(3), 304, None, None),
        (5, "http://example.com/a", at(3, 5), 304, {"ETag": '"1"'}, None),
        (6, "http://example.com/a", at(9), 304, {"date": "d6"}, None),
        (7, "http://example.com/b", at(9), 304, {}, None),
        (8, None, at(9), 304, {}, None),
        (9, "http://example.com/a", None, 304, {}, None),
        (10, "http://example.com/a", at(8), 200, {"ETag": '"9"'}, None),
    ]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, address string")
    got = {r.record_id: (r.outcome, r.response_id, r.headers, r.body) for r in resolve_revisits(table).collect()}
    assert got == {
        3: ("resolved", 1, {"etag": 'W/"1"', "X": "old", "Content-Length": "3", "Date": "d3"}, "one"),
        4: ("resolved", 1, {"ETag": '"1"', "X": "old", "Content-Length": "3"}, "one"),
        5: ("validator_mismatch", 2, {"ETag": '"1"'}, None),
        6: ("resolved", 2, {"ETag": '"2"', "date": "d6"}, "two"),
        7: ("no_response", None, {}, None), 8: ("no_response", None, {}, None), 9: ("no_response", None, {}, None),
    }
    assert resolve_revisits(table.limit(0)).count() == 0


def test_canonical_addresses(spark):
    urls = ["HTTP://WWW.Ex.org:443/P/?q=A#f", "ex.org", "https://user@ex.org./", "//x", ""]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url("u")).collect()]
    assert got == ["ex.org/P?q=A", "ex.org", "ex.org", "//x", ""]
