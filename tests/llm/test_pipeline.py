"""Every stage of the corpus pipeline on small made-up documents with nulls, repeats and clashing extra columns."""

import random

import pytest

import corpus_pipeline as pipeline

JOINS = ("the", "of", "and", "to", "in", "was", "that", "with")


def prose(seed):
    """Lines of invented words between common ones."""
    deal = random.Random(seed)
    word = lambda: "".join(deal.choice(("ka", "lo", "mi", "ren", "tas", "u", "vel")) for _ in range(deal.choice((2, 3))))
    return "\n".join(" ".join(f"{deal.choice(JOINS)} {word()}" for _ in range(8)) + "." for _ in range(15))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(8)]
    rows = [(i, text, "web" if i % 2 else None, "en", len(text), "x") for i, text in enumerate(texts)]
    near = texts[1].replace(texts[1].split()[60], "changed", 1)
    rows += [(20, texts[0].replace(" ", "  ", 9), "web", "en", 1, "x"), (21, near, "web", "en", 1, "x"), (22, None, None, None, 0, "x"),
             (23, "buy now " * 200, "web", "en", 1, "x"), (24, "", "web", "en", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, words string")


def ids(rows):
    return sorted(r["doc_id"] for r in rows.collect())


def test_each_stage_does_its_work(spark, docs):
    good = pipeline.keep_good(spark, docs, "")
    assert ids(good) == [0, 1, 2, 3, 4, 5, 6, 7, 20, 21] and good.columns == docs.columns
    single = pipeline.drop_copies(spark, good, "")
    assert ids(single) == [0, 1, 2, 3, 4, 5, 6, 7, 21] and single.columns == docs.columns
    apart = pipeline.drop_near_copies(spark, single, "")
    assert ids(apart) == [0, 1, 2, 3, 4, 5, 6, 7] and apart.columns == docs.columns
    mixed = pipeline.mix_sources(spark, apart, "")
    assert set(ids(mixed)) <= set(ids(apart)) and mixed.columns == docs.columns and 6 <= mixed.count() <= 10
    tokens = pipeline.to_tokens(spark, apart, "").collect()
    length = {r["doc_id"]: len(r["text"]) for r in apart.collect()}
    assert {r["doc_id"]: r["n_chars"] for r in tokens} == length and all(len(r["ids"]) == r["n_tokens"] for r in tokens)


def test_stages_take_empty_tables(spark, docs):
    rows = docs.limit(0)
    for _, stage in pipeline.STAGES:
        rows = stage(spark, rows, "")
        assert rows.isEmpty()
