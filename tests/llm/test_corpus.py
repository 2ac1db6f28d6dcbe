"""Corpus operators against brute-force versions, on small tables made here."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import extraction, identity, jaccard, licenses, mixing, pieces, quality, scoring, secrets, sharding

PROSE = "the cat sat on the mat and the dog of the house was with it for a while "


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, blank and null ones, a null id and clashing extra columns."""
    plain = " ".join(f"{w}{i}" if i % 3 else w for i, w in enumerate((PROSE * 12).split()))
    near = plain.split()
    near[100] = "changed"
    texts = [plain, plain.replace(" ", "\n\t", 5), " ".join(near), None, "", " \n", "A b", "a\tb", "x", PROSE * 8,
             "é|# line\nline\nline\n é", "same words " * 3000]
    rows = [(i, t, f"s{i % 3}" if i else None, 1, "x") for i, t in enumerate(texts)]
    rows += [(7, "a\tb", "s1", 1, "x"), (None, "x", "s1", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, words string")


def test_quality_measures(docs):
    for r in quality.measures(docs.dropDuplicates(["doc_id"])).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)


def test_secrets_known_forms_and_random_tokens(spark):
    # Made-up credentials.
    text = "é secret=token: abcdefgh AKIA" + "Q" * 16 + " key qJ8vX2mZ7LrT4nPw9KdYs3HbQ6fG1cVt " + "0a" * 12
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r[0]: r[1] for r in secrets.find_secrets(rows).select("doc_id", secrets.span_list(*secrets.KNOWN, "random")).collect()}
    assert got == {1: "access:25:45,random:50:82,hex:83:107", 2: ""}


def test_jump_shards_match_the_published_loop(spark):
    def jump(key, n):
        shard, ahead = -1, 0
        while ahead < n:
            shard, key = ahead, (key * 2862933555777941757 + 1) % 2**64
            ahead = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
        return shard

    keys = [0, 1, 2**64 - 1, *(i * 7919**4 % 2**64 for i in range(200))]
    rows = spark.createDataFrame([(str(k),) for k in keys], "key string")
    for n in (1, 2, 40, 1000):
        got = rows.select(sharding.jump_shard(F.col("key").cast("decimal(20,0)"), n)).collect()
        assert [r[0] for r in got] == [jump(k, n) for k in keys]


def test_shard_slots_have_no_gaps_and_growth_moves_only_to_the_new_shard(docs):
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, 3).collect():
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_every_target(spark):
    sizes = {"a": 1000, "b": 10, None: 400, "c": 3000, "d": 0}
    rows = [(f"{s}{i}", "w " * (n // 10), s) for s, n in sizes.items() for i in range(10)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    target, open_ = dict.fromkeys(order, 0.0), set(order)
    while open_:  # share, stop those above their limit, share again
        left = sum(sizes.values()) - sum(target[s] for s in order if s not in open_)
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in full} if full else share
        open_ = open_ - full if full else set()
    for s in order:
        rows = [r for r in mixed if r["source"] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["taken"] <= 3 * r["size"] for r in rows)
        assert sum(r["taken"] for r in rows) == pytest.approx(target[s], abs=1)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 64}, {"block_bytes": 64, "hash_of": lambda b: F.octet_length(b).cast("long") % 7}])
def test_exact_copies(docs, options):
    groups = defaultdict(list)
    for r in docs.collect():
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(r["doc_id"])
    want = Counter((i, min(x for x in g if x is not None), len(g), k) for k, g in groups.items() for i in g)
    got = identity.exact_copies(docs, **options).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_near_copies(docs):
    rows = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(docs, 5, 80).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (None, 8)} <= {(a, c) for a, _, c in rows}
    assert {n for a, n, _ in rows if a in (3, 4, 5)} == {0}


def test_licenses(spark):
    text = "cc by nc, CC BY-NC! Licensed under the Mozilla Public License, version 2.0"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan(rows, {"cc-by-nc": "cc by nc"}).collect()}
    assert (got[1]["n_places"], got[1]["first_word"], got[1]["last_word"]) == (2, 0, 3)
    assert got[1]["labels"] == ["cc-by-nc", "mpl-2"] and got[2]["labels"] == [] and got[2]["n_words"] == 0


def test_licenses_are_found_in_every_wording(spark):
    texts = {
        "Released under GPL v3": "gpl-3", "Distributed under the 3-clause BSD.": "bsd-3-clause",
        "available under CC0 1.0": "cc0", "published under the terms of the AGPL v3": "agpl-3",
        "governed by the Expat": "mit", "This work is covered by zlib/libpng": "zlib", "Released under pressure": "",
    }
    rows = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in licenses.scan(rows, {"cc-by-nc": "cc by nc"}).collect()}
    assert got == texts


def test_licences_are_known_by_their_own_sentences(spark):
    """Opening sentences of common licence texts and file headers."""
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
    granted = "Permission is hereby granted, free of charge, to any person obtaining a copy of "
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the conditions are met: 1."
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        gnu.format("General Public License", 3): "gpl-3", gnu.format("General Public License", 2): "gpl-2",
        gnu.format("Lesser General Public License", "2.1"): "lgpl-2.1", gnu.format("Affero General Public License", 3): "agpl-3",
        granted + 'this software and associated documentation files (the "Software")': "mit", granted + "the Font Software": "ofl-1.1",
        bsd: "bsd-2-clause", bsd + " Neither the name of X may be used to endorse or promote products derived from it": "bsd-3-clause",
        bsd + " All advertising materials mentioning features must say X. It may not be used to endorse or promote products derived from it": "bsd-4-clause",
        fee: "0bsd", fee + ", provided that the above copyright notice appear": "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "under a BSD-style license that can be found in the LICENSE file": "bsd", "the BSD 3-Clause License": "bsd-3-clause",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa", "http://creativecommons.org/licenses/by/3.0": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "the permission to use this road was granted": "",
    }
    rows = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    got = {r["doc_id"]: ",".join(r["labels"]) for r in licenses.scan(rows, {"cc-by-nc": "cc by nc"}).collect()}
    assert got == texts


def test_every_license_statement_has_its_own_place(spark):
    rows = spark.createDataFrame([(1, "LGPL v3 license or GPL v3 license, é GPL v3 license")], "doc_id long, text string")
    got = licenses.scan(rows, {"cc-by-nc": "cc by nc"}).first()
    assert got["labels"] == ["gpl-3", "lgpl-3"]
    assert [(s["start"], s["end"], s["label"]) for s in got["statements"]] == [
        (0, 15, "lgpl-3"), (19, 33, "gpl-3"), (36, 50, "gpl-3")]


def test_scores_form_a_distribution_and_prefer_known_text(spark):
    rows = [(i, PROSE * 3, False) for i in range(5)] + [(5, PROSE, True), (6, PROSE[::-1], True), (7, None, True)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = {r["doc_id"]: r for r in scoring.score(rows, F.col("held")).collect()}
    assert got[5]["score"] > got[6]["score"] and got[7]["n_tokens"] == 1 and got[5]["n_known"] == got[5]["n_tokens"]
    # After one context, the chances of all bytes add up to one.
    counts = spark.createDataFrame([(97 << 8 | b, 3 * (b in (98, 99))) for b in range(256)] + [(98 << 8 | 97, 5)], "key long, n long")
    assert scoring.byte_chances(counts, 1).where("key >> 8 = 97").agg(F.sum("chance")).first()[0] == pytest.approx(1, abs=0.02)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model, codec = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Codec(pieces.read_vocabulary(path))
    odd = ["", " ", "  a", "<s>▁é\x00中😀\n\t=", "a" * 99, "=-" * 40, " " * 40]
    for text in odd + [r["text"] or "" for r in docs.collect()]:
        ids = codec.encode(text)
        assert ids == model.encode(text) and codec.decode(ids) == model.decode(ids)
    for ids in ([0, 274], [35, 231], [239, 145, 2, 164], []):
        assert codec.decode(ids) == model.decode(ids)
    encoded = pieces.encode(docs, path)
    assert encoded.count() == docs.count() == pieces.decode(encoded, path).count()


def test_main_text_leaves_page_furniture_out():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class='cookie-notice'>We use cookies.</div><div id=content><h2>Real &amp; true</h2><p>First <a title="x>y">para</a>graph.
    <p>Two.<aside>See also</aside></div><section id="comments"><p>I think this is a really nice article.</section>
    <form>Mail</form><footer>(c)</footer><script>"</div>"</script>"""
    tree = extraction.train()
    assert extraction.main_text(page, tree) == "Real & true\nFirst paragraph.\nTwo."
    assert extraction.main_text(None, tree) == ""


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard.near_copies(none).isEmpty() and identity.exact_copies(none).isEmpty() and mixing.mix(none).isEmpty()
    assert quality.judge(none).isEmpty() and secrets.find_secrets(none).isEmpty() and scoring.score(none, F.lit(False)).isEmpty()


def test_scores_do_not_depend_on_blocks(spark):
    """Texts made up for the test, with null, empty and repeated ones, cut into one block or many."""
    texts = [None, "", "A cat sat", "a cat sat on a mat", "the dog", "a cat sat", "dogs and cats " * 40, " \t "]
    rows = [(i, text, i % 5 == 1) for i, text in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    one, many = [{r["doc_id"]: r for r in scoring.score(docs, F.col("held"), block_bytes=size).collect()} for size in (10**9, 60)]
    tokens = {i: (text or "").lower().split() + [None] for i, text, _ in rows}
    counts = Counter(token for i, _, held in rows if not held for token in tokens[i])
    total = sum(counts.values())
    for i, _, held in rows:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i])
        for got in (one[i], many[i]):
            assert (got["held_out"], got["n_tokens"], got["n_known"], got["train_tokens"]) == (
                held, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
            assert got["base_score"] == pytest.approx(base) and got["score"] == pytest.approx(one[i]["score"])
