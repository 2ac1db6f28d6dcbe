"""Filter audit, target resampling and fingerprint groups against brute-force versions, on small tables made here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wayfarer.llm import filter_audit, fingerprints, resampling

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of all lengths, with copies, symbols, capitals, blanks, nulls and a repeated row."""
    deal = random.Random(5)
    vocabulary = ["alpha", "Beta", "é中文", "GAMMA", "delta7", "a-b", "$5", "zeta|", "x" * 700] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "ONE"]
    texts += [" ".join(deal.choices(vocabulary, k=deal.choice((5, 25, 110, 400)))) for _ in range(120)]
    texts += [" ".join(f"u{i}-{j}" for j in range(150)) for i in range(10)]
    texts += deal.choices(texts, k=60)
    made = [(i, t, deal.choice(("en", "de", None)), "clash") for i, t in enumerate(texts)]
    deal.shuffle(made)
    return made + [made[3], (None, made[7][1], "en", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string").repartition(3)


def test_every_order_of_the_filters(spark, rows, docs):
    labels = [(i, i % 2, i % 3 == 0 or None) for i in range(150)] + [(4, 1, None), (None, 1, True)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    failed = []
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        fails += "E" * any(i is not None and j is not None and j < i and (t or "") == text for j, t, _, _ in rows)
        failed.append((lang or "", fails, i in good, i in toxic))
    assert {f for _, fails, _, _ in failed for f in fails} == set("ABCDE")
    want, removed = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            gone = []
            for step, own in enumerate(order, 1):
                here = [f for f in left if own in f[1]]
                redundant = sum(own in f[1] for f in gone)
                left = [f for f in left if own not in f[1]]
                gone += here
                removed[part, own] += len(here)
                want[part, order, step] = (len(left), len(here), redundant, sum(f[0] == part and f[1] == own for f in failed),
                                           sum(f[2] for f in here), sum(f[3] for f in here))
    assert got == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_words_have_one_number_in_all_shards(docs):
    matrix = filter_audit.term_matrix(docs.withColumnRenamed("lang", "part"), shard_entries=50).collect()
    assert len(matrix) > 20
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    numbers = {}
    for shard in matrix:
        for i, document in enumerate(shard["documents"]):
            span = slice(shard["starts"][i], shard["starts"][i + 1])
            counts = Counter(re.findall(WORD, texts[document["doc_id"]]))
            assert sorted(counts.values()) == sorted(shard["counts"][span])
            for term in shard["terms"][span]:
                numbers.setdefault(term, set(counts)).intersection_update(counts)
    assert all(numbers.values())


def test_checksums_equal_the_library():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    spans = [(0, 1), (3, 6), (2, 9), (0, 256), (0, 257), (7, 5000), (100, 612), (100, 613), (4999, 5000)]
    got = resampling.checksums(data, *np.array(spans).T)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_towards_a_target(spark, rows, docs, longest):
    target = [("w1 w2, alpha-w3 é中文",), (None,), ("w5 " * 30,)]

    def runs(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 500
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = Counter(b for r in rows for b in runs(r[1])[1]), Counter(b for r in target for b in runs(r[0])[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want = []
    for i, text, _, _ in rows:
        words, found = runs(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawn = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {r[0]: [] for r in drawn}
    for rank, r in enumerate(drawn[: 30 * len(drawn) // 100], 1):
        ranks[r[0]].append(rank)
    got = resampling.resample(docs, spark.createDataFrame(target, "text string"), 30, 20, 500, longest, 7).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    assert sorted((r["rank"], r["doc_id"] is None, r["doc_id"]) for r in got if r["rank"]) == sorted(
        (rank, i is None, i) for i, found in ranks.items() for rank in found)


def _reach(marks):
    """The least member of every fingerprint's component, by comparing all pairs."""
    root = {m: m for m in marks}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for a in marks:
        for b in marks:
            if bin(a ^ b).count("1") <= 3:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {m: top(m) for m in marks}


def test_fingerprint_groups(rows, docs):
    def mark(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(WORD, words)
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [(r[0], mark(r[1])) for r in rows]
    reach = _reach({m for _, m in marks})
    least = {}
    for i, m in marks:
        if i is not None:
            least[reach[m]] = min(i, least.get(reach[m], i))
    got = Counter((r["doc_id"], r["mark"] % 2**64, r["component_id"]) for r in fingerprints.near_copies(docs).collect())
    assert got == Counter((i, m, least[reach[m]]) for i, m in marks)


@pytest.mark.parametrize("group", [20_000, 20])
def test_no_close_fingerprint_is_missed(spark, group):
    """Made-up fingerprints, most of them a few bits from another; small groups force the way for crowded ones."""
    deal = random.Random(3)
    marks = {deal.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    crowd = sorted(marks)[:3]
    for i in range(360):
        mark = deal.choice(crowd if i % 2 else sorted(marks))
        for bit in deal.sample(range(64), deal.choice((1, 2, 3, 3, 3, 4))):
            mark ^= 1 << bit
        marks.add(mark)
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(group, 10_000)))
    try:
        found = fingerprints.close_pairs(spark.createDataFrame([(signed(m),) for m in marks], "mark long"), group)
        found = spark.createDataFrame(found.collect(), found.schema)
    finally:
        spark.conf.set(setting, before)
    crowded = found.where("b is null").select(F.col("a").alias("mark")).distinct()
    assert crowded.isEmpty() == (group > 20)
    links = found.where("b is not null").unionByName(fingerprints.common_neighbours(crowded)).collect()
    root = {m: m for m in marks}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert bin(a ^ b).count("1") <= 3
        x, y = sorted((top(a), top(b)))
        root[y] = x
    assert {m: top(m) for m in marks} == _reach(marks)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(none, labels).isEmpty() and fingerprints.near_copies(none).isEmpty()
    assert resampling.resample(none, none).isEmpty()
