"""Secret scanning: known credential forms plus a randomness test battery.

Known forms are found by pattern. Any other long token is tested for looking
random: its encoding is inferred, and chi-squared, runs and serial-correlation
statistics over that alphabet are computed. The chi-squared statistic is held
against what ordinary words would give at the token's length. Ordinary tokens in
hexadecimal symbols are numbers, so these are judged by their share of letters. A false-discovery
rate is controlled over the whole corpus within bands of equal length, so that many
short tokens don't hide or inflate the long ones. Null texts count as empty; every row
is scanned, repeated ones too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import match_spans, staged

#: Kinds of known credentials in reporting order: pattern, and what a match needs to count.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = {
    "assign": (ASSIGNMENT, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda hit: F.length(hit) >= 20),
    "hex": (r"[0-9a-f]{24,}", None),
}
#: Tokens worth testing: long runs of encoding characters.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: No encoding has '+' or '/' together with '-' or '_'. Such a token is a path or several tokens, tested part by part.
PART = r"[A-Za-z0-9+]{20,}={0,2}"
#: Encodings from the narrowest alphabet to the widest; a token has the first that fits.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: How far letter frequencies of words lie from uniform: sum of (p - 1/k)^2 * k is about k * 0.065 - 1.
WORD_REPEAT_RATE = 0.065
#: Share of the letters a to f in ordinary tokens of hexadecimal symbols, which are mostly decimal numbers.
NUMBER_LETTERS = 0.03


def normal_tail(z: Column) -> Column:
    """Probability that a standard normal value lies below z (logistic approximation, error under 0.0002)."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _p_number(digits: Column, letters: Column) -> Column:
    """Bound on the chance that a number has hexadecimal symbols as likely to be random.

    A likelihood ratio of r in favour of random symbols has a chance of 1/r at most.
    """
    ratio = letters * math.log(6 / 16 / NUMBER_LETTERS) + digits * math.log(10 / 16 / (1 - NUMBER_LETTERS))
    return F.exp(-F.least(F.greatest(ratio, F.lit(0.0)), F.lit(100.0)))


def candidates(text: Column) -> Column:
    """Places of the tokens worth testing: an array of (start, end, hit)."""

    def parts(t: Column) -> Column:
        inner = F.transform(
            match_spans(t["hit"], PART),
            lambda s: F.struct((t["start"] + s["start"]).alias("start"), (t["start"] + s["end"]).alias("end"), s["hit"].alias("hit")),
        )
        mixed = F.regexp_like(t["hit"], F.lit("[+/]")) & F.regexp_like(t["hit"], F.lit("[-_]"))
        return F.when(mixed, inner).otherwise(F.array(t))

    return F.flatten(F.transform(match_spans(text, TOKEN), parts))


def randomness(token: Column) -> Column:
    """Encoding, and how a token's symbols compare with random ones and with ordinary tokens.

    ``p_word`` is the chance that an ordinary token of this length looks as random;
    ``runs_z`` and ``serial_z`` are about standard normal for random tokens.
    """
    body = F.rtrim(token, F.lit("="))
    alphabet = F.coalesce(*[
        F.when(F.regexp_like(body, F.lit(f"^[{symbols.replace('-', '')}{'-' * ('-' in symbols)}]+$")), F.lit(symbols))
        for symbols in ENCODINGS.values()
    ])
    base = F.struct(body.alias("body"), alphabet.alias("alphabet"), F.length(alphabet).cast("double").alias("k"))

    def tested(x: Column) -> Column:
        values = F.transform(F.split(x["body"], ""), lambda c: F.instr(x["alphabet"], c).cast("double") - 1)
        return F.struct(x["alphabet"].alias("alphabet"), x["k"].alias("k"), x["body"].alias("body"), values.alias("v"))

    def scored(x: Column) -> Column:
        n, k, v = F.size(x["v"]).cast("double"), x["k"], x["v"]
        squares = F.aggregate(
            F.array_distinct(v), F.lit(0.0),
            lambda total, a: total + F.pow(n - F.size(F.array_remove(v, a)), F.lit(2.0)),
        )
        chi2 = squares * k / n - n
        far = k * WORD_REPEAT_RATE - 1
        p_word = normal_tail((chi2 - (k - 1 + n * far)) / F.sqrt(2 * (k - 1) + 4 * n * far))
        letters = F.size(F.filter(v, lambda a: a > 9)).cast("double")
        # Repeated patterns such as DEADBEEF are no numbers, but far from uniform.
        uneven = chi2 - (k - 1) > 3.5 * F.sqrt(2 * (k - 1))
        p_word = F.when(k > 16, p_word).when(uneven, 1.0).otherwise(_p_number(n - letters, letters))
        middle = (k - 1) / 2
        high = F.size(F.filter(v, lambda a: a > middle)).cast("double")
        pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))) + 1
        mixed = 2 * high * (n - high)
        spread = F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(0.01))
        runs_z = (runs - mixed / n - 1) / F.sqrt(spread)
        product = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - middle) * (p["b"] - middle))
        serial_z = product / ((k * k - 1) / 12) / F.sqrt(n)
        return F.struct(p_word.alias("p_word"), runs_z.alias("runs_z"), serial_z.alias("serial_z"),
                        n.cast("int").alias("length"), (k > 0).alias("encoded"))

    steps = F.transform(F.transform(F.array(base), tested), scored)
    return F.get(steps, F.lit(0))


def find_secrets(
    docs: DataFrame, false_share: float = 0.01, most_z: float = 3.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of secrets per document: an array of (start, end, kind) for each known kind and for random tokens.

    ``false_share`` bounds the expected share of ordinary tokens among those reported
    as random. Random tokens inside a known span are not reported again.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = [match_spans(F.col("text"), pattern, keep).alias(kind) for kind, (pattern, keep) in KNOWN.items()]
    rows = rows.select("doc_id", *known, candidates(F.col("text")).alias("tokens"))
    taken = F.concat(*KNOWN)
    loose = F.filter("tokens", lambda t: ~F.exists(taken, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    rows = rows.withColumn(
        "tokens",
        F.transform(loose, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness(t["hit"]).alias("is"))),
    )
    rows = staged(rows.select(
        "doc_id",
        *[F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind) for kind in KNOWN],
        F.transform(
            F.filter("tokens", lambda t: t["is"]["encoded"] & (F.abs(t["is"]["runs_z"]) < most_z) & (F.abs(t["is"]["serial_z"]) < most_z)),
            lambda t: F.struct(
                t["start"].alias("start"), t["end"].alias("end"),
                # Bands double in length; surprise is measured in tenths of a power of ten.
                F.floor(F.log2(t["is"]["length"].cast("double"))).cast("int").alias("band"),
                F.floor(-10 * F.log10(t["is"]["p_word"])).cast("int").alias("surprise"),
            ),
        ).alias("tokens"),
    ), "secrets")
    tested = rows.select(F.explode("tokens").alias("t")).select("t.band", "t.surprise")
    counts = tested.groupBy("band", "surprise").count()
    at_least = Window.partitionBy("band").orderBy(F.desc("surprise"))
    everything = Window.partitionBy("band")
    counts = counts.select(
        "band", "surprise", F.sum("count").over(at_least).alias("found"), F.sum("count").over(everything).alias("tests")
    )
    expected = F.col("tests") * F.pow(F.lit(10.0), -F.col("surprise") / 10)
    bars = counts.where(expected <= false_share * F.col("found")).groupBy("band").agg(F.min("surprise").alias("bar"))
    # One row for each doubling of token length, so a few dozen at most.
    bars = [(t["band"], t["bar"]) for t in bars.collect()]

    def reported(t: Column) -> Column:
        return reduce(lambda a, b: a | b, [(t["band"] == band) & (t["surprise"] >= bar) for band, bar in bars], F.lit(False))

    return rows.select(
        "doc_id", *KNOWN,
        F.transform(F.filter("tokens", reported), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("random"),
    )


def span_list(*kinds: str) -> Column:
    """Spans of the named columns as ``kind:start:end``, by start and then in the order named, comma-joined."""

    def placed(place: int, kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    every = F.sort_array(F.concat(*[F.transform(kind, placed(place, kind)) for place, kind in enumerate(kinds)]))
    return F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
