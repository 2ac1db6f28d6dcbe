"""Random tokens among ordinary ones. All tokens are made up for the tests."""

import random

from wayfarer.llm import secrets


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["random"] for r in secrets.find_secrets(rows).collect()}
    return [[text[s["start"] : s["end"]] for s in got[i]] for i, text in enumerate(texts)]


def test_random_hexadecimal_tokens_are_found_among_numbers(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=n)) for n in (32, 40, 64) for _ in range(60)]
    short = ["".join(rng.choices(symbols, k=n)) for symbols in ("0123456789ABCDEF", "0123456789abcdef") for n in (20, 23) for _ in range(30)]
    plain = ["".join(rng.choices("0123456789", k=n)) for n in (20, 32, 64) for _ in range(60)] + ["DEADBEEF" * 4, "F" * 32, "0" * 30 + "1A"]
    got = found(spark, keys + short + plain)
    assert sum(map(bool, got[: len(keys)])) >= 0.97 * len(keys)
    assert sum(map(bool, got[len(keys) : len(keys) + len(short)])) >= 0.8 * len(short)
    assert not any(got[len(keys) + len(short) :])


def test_keys_in_paths_are_tested_apart(spark):
    key = "qJ8vX2mZ7LrT4nPw9KdYs3HbQ6"
    assert found(spark, [f"\u00e9 https://example.org/my-team/{key}/edit_page", "see /usr/share/my-team/some_long_file-name"]) == [[key], []]
