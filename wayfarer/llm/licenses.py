"""Licence detection with ordered signature rules.

A text is reduced to its words joined by single spaces. Signatures are of two kinds: the
licences' own sentences, as they stand in licence texts and file headers, and ways of naming
a licence, of which every licence in the table gives one pattern each. A pattern runs only on
texts that contain its keyword, and a detection inside a longer or preferred one is dropped.

Null and empty texts have no words and no labels. Repeated rows are scanned each; columns other
than the id and the text are not read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import match_spans

#: Characters that separate words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class License(NamedTuple):
    """A label, the keyword a text must contain, and a pattern of the licence's name."""

    label: str
    keyword: str
    name: str


LICENSES = (
    License("agpl-3", "affero", r"(?:gnu )?affero general public license(?: (?:version|v) ?3)?"),
    License("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:v ?)?3"),
    License("apache-1.1", "apache", r"apache (?:software )?license (?:version )?1 1"),
    License("apache-2", "apache", r"apache (?:software )?(?:license )?(?:version )?2(?: 0)?"),
    License("artistic-2", "artistic", r"artistic license(?: (?:version )?2(?: 0)?)?"),
    License("beerware", "beer", r"beer ?ware"),
    License("bsd", "bsd", r"bsd(?: (?:style|type|like))?"),
    License("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)"),
    License("bsd-3-clause", "bsd", r"(?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    License("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    License("bsl-1", "boost", r"boost software license(?: (?:version )?1 0)?"),
    License("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    License("cc-by", "cc by", r"cc by(?: \d \d)?"),
    License("cc-by", "commons", r"creative commons attribution(?: \d \d)?(?: international)?"),
    License("cc-by-nc", "cc by nc", r"cc by nc(?: \d \d)?"),
    License("cc-by-nc", "commercial", r"creative commons attribution non ?commercial(?: \d \d)?(?: international)?"),
    License("cc-by-nc-nd", "commercial",
            r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?(?: international)?"),
    License("cc-by-nc-sa", "commercial", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?(?: international)?"),
    License("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?(?: international)?"),
    License("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: \d \d)?"),
    License("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: \d \d)?"),
    License("cc-by-nd", "cc by nd", r"cc by nd(?: \d \d)?"),
    License("cc-by-sa", "cc by sa", r"cc by sa(?: \d \d)?"),
    License("cc-by-sa", "alike", r"creative commons attribution share ?alike(?: \d \d)?(?: international)?"),
    License("cddl-1", "common development", r"common development and distribution license(?: (?:version )?1 \d)?"),
    License("cpl-1", "common public", r"common public license(?: (?:version )?1 0)?"),
    License("ecl-2", "educational", r"educational community license(?: (?:version )?2 0)?"),
    License("epl-1", "eclipse", r"eclipse public license (?:version |v )?1(?: 0)?"),
    License("epl-2", "epl", r"epl ?(?:v ?)?2(?: 0)?"),
    License("epl-2", "eclipse", r"eclipse public license (?:version |v )?2(?: 0)?"),
    License("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:version |v )?1 2)?"),
    License("gfdl", "documentation", r"gnu free documentation license"),
    License("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version )?(?:v ?)?2(?: 0)?"),
    License("gpl-2", "general public", r"(?:gnu )?general public license (?:version |v )?2(?: 0)?"),
    License("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version )?(?:v ?)?3(?: 0)?"),
    License("gpl-3", "general public", r"(?:gnu )?general public license (?:version |v )?3(?: 0)?"),
    License("isc", "isc", r"isc"),
    License("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version )?(?:v ?)?2 1"),
    License("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license (?:version |v )?2 1"),
    License("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:version )?(?:v ?)?3(?: 0)?"),
    License("lgpl-3", "lesser", r"(?:gnu )?lesser general public license (?:version |v )?3(?: 0)?"),
    License("lppl-1.3c", "latex", r"latex project public license"),
    License("mit", "expat", r"expat"),
    License("mit", "mit", r"mit(?: x11)?"),
    License("mpl-1.1", "mozilla", r"mozilla public license (?:version |v )?1 1"),
    License("mpl-2", "mpl", r"mpl ?(?:v ?)?2(?: 0)?"),
    License("mpl-2", "mozilla", r"mozilla public license(?: (?:version |v )?2 0)?"),
    License("ms-pl", "microsoft", r"microsoft public license"),
    License("odbl-1", "database", r"open (?:data commons open )?database license"),
    License("ofl-1.1", "font", r"(?:sil )?open font license(?: (?:version )?1 1)?"),
    License("psf-2", "python", r"python software foundation license"),
    License("unlicense", "unlicense", r"unlicense"),
    License("wtfpl", "public license", r"do what the fuck you want to public license"),
    License("zlib", "zlib", r"zlib(?: libpng)?"),
)

PUBLISHED = r"general public license as published by the free software foundation (?:either )?version"
FOR_FREE = "permission is hereby granted free of charge to any person"
BSD_TERMS = r"redistribution and use in source and binary forms with or without modification are permitted"

#: Sentences of the licences themselves. A longer BSD text has the shorter one's terms and more.
TEXTS = (
    License("0bsd", "for any purpose with or without fee",
            r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    License("agpl-3", "as published by the free software", f"(?:gnu )?affero {PUBLISHED} 3"),
    License("agpl-3", "19 november 2007", r"gnu affero general public license version 3 19 november 2007"),
    License("apache-2", "january 2004", r"apache license version 2 0 january 2004"),
    License("bsd-2-clause", "redistribution and use in source", BSD_TERMS),
    License("bsd-3-clause", "redistribution and use in source", BSD_TERMS + r".{0,1500}? endorse or promote products"),
    License("bsd-4-clause", "all advertising materials",
            BSD_TERMS + r".{0,1500}? all advertising materials mentioning .{0,900}? endorse or promote products derived"),
    License("bsl-1", "any person or organization obtaining", f"{FOR_FREE} or organization obtaining a copy of the software"),
    License("cc-by", "creativecommons org", r"creativecommons org licenses by"),
    License("cc-by-nc", "creativecommons org", r"creativecommons org licenses by nc"),
    License("cc-by-nc-nd", "creativecommons org", r"creativecommons org licenses by nc nd"),
    License("cc-by-nc-sa", "creativecommons org", r"creativecommons org licenses by nc sa"),
    License("cc-by-nd", "creativecommons org", r"creativecommons org licenses by nd"),
    License("cc-by-sa", "creativecommons org", r"creativecommons org licenses by sa"),
    License("cc0", "creativecommons org", r"creativecommons org publicdomain zero"),
    License("cc0", "waived all copyright", r"to the extent possible under law .{1,200}? waived all copyright"),
    License("gpl-2", "as published by the free software", f"(?:gnu )?{PUBLISHED} 2"),
    License("gpl-2", "june 1991", r"gnu general public license version 2 june 1991"),
    License("gpl-3", "as published by the free software", f"(?:gnu )?{PUBLISHED} 3"),
    License("gpl-3", "29 june 2007", r"gnu general public license version 3 29 june 2007"),
    License("isc", "for any purpose with or without fee",
            r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
            r" provided that the above copyright notice"),
    License("lgpl-2", "as published by the free software", f"(?:gnu )?(?:library|lesser) {PUBLISHED} 2"),
    License("lgpl-2.1", "as published by the free software", f"(?:gnu )?lesser {PUBLISHED} 2 1"),
    License("lgpl-2.1", "february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    License("lgpl-3", "as published by the free software", f"(?:gnu )?lesser {PUBLISHED} 3"),
    License("lgpl-3", "29 june 2007", r"gnu lesser general public license version 3 29 june 2007"),
    License("mit", "free of charge to any person", f"{FOR_FREE} obtaining a copy of this software and associated documentation"),
    License("mpl-1.1", "mozilla public license version 1 1", r"subject to the mozilla public license version 1 1"),
    License("mpl-2", "this source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    License("ofl-1.1", "free of charge to any person", f"{FOR_FREE} obtaining a copy of the font software"),
    License("unlicense", "free and unencumbered", r"free and unencumbered software released into the public domain"),
    License("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    License("zlib", "without any express or implied", r"this software is provided as is without any express or implied warranty in no event will the authors"),
)

#: Ways of naming a licence, from the surest to the weakest: the pattern, words without which
#: it can't match, and the confidence it gives.
WORDINGS = (
    (r"spdx license identifier {}", r"licen[cs]e", 1.0),
    (r"(?:re)?(?:licensed|released|distributed|published) under (?:the )?(?:terms of )?(?:the |an? )?{}(?: license)?",
     r"(?:licensed|released|distributed|published) under", 1.0),
    (r"(?:available|provided|covered|governed) (?:under|by) (?:the )?(?:terms of )?(?:the |an? )?{}(?: license)?",
     r"(?:available|provided|covered|governed) (?:under|by)", 0.9),
    (r"(?:under|subject to) (?:the )?(?:terms of )?(?:the |an? )?{} license", r"licen[cs]e", 0.9),
    (r"licen[cs]e (?:is )?(?:the )?{}", r"licen[cs]e", 0.8),
    (r"{} licen[cs]ed?", r"licen[cs]e", 0.7),
)
#: What every text that names a licence contains.
STATED = "(?i)" + "|".join(dict.fromkeys(stem for _, stem, _ in WORDINGS))


def flat_words(text: Column) -> Column:
    """The words of a text, in their own case, joined by single spaces."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " "))


def _whole(pattern: str) -> str:
    return f"(?i)(?<![^ ]){pattern}(?![^ ])"


def phrase_places(flat: Column, phrases: dict[str, str]) -> Column:
    """Places where a phrase stands as whole words: an array of (start, end, label)."""

    def labelled(label: str):
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(label).alias("label"))

    found = [F.transform(match_spans(flat, _whole(phrase)), labelled(label)) for label, phrase in phrases.items()]
    return F.array_sort(F.flatten(F.array(*found)))


def _signatures() -> Column:
    rules = [
        F.struct(
            F.lit(x.label).alias("label"), F.lit(x.keyword).alias("keyword"),
            F.lit(_whole(wording.format(x.name))).alias("pattern"), F.lit(sure).alias("sure"),
        )
        for wording, _, sure in WORDINGS
        for x in LICENSES
    ]
    texts = [
        F.struct(F.lit(x.label).alias("label"), F.lit(x.keyword).alias("keyword"), F.lit(_whole(x.name)).alias("pattern"),
                 F.lit(1.0).alias("sure"))
        for x in TEXTS
    ]
    return F.array(*texts, *rules)


def stated(flat: Column) -> Column:
    """Whether a text can hold any signature at all."""
    lowered = F.lower(flat)
    return reduce(Column.__or__, [F.contains(lowered, F.lit(k)) for k in sorted({x.keyword for x in TEXTS})], F.regexp_like(flat, F.lit(STATED)))


def detections(flat: Column) -> Column:
    """Spans of licence statements: an array of (start, end, label, sure), contained ones dropped.

    Of equal spans the surer one stays, then the one that stands earlier in the
    alphabet.
    """
    lowered = F.lower(flat)
    rules = F.filter(_signatures(), lambda r: F.contains(lowered, r["keyword"]) & F.regexp_like(flat, r["pattern"]))

    def spans(rule: Column) -> Column:
        return F.transform(
            match_spans(flat, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"), (s["start"] - s["end"]).alias("shorter"), (-rule["sure"]).alias("doubt"),
                rule["label"].alias("label"),
            ),
        )

    found = F.array_sort(F.flatten(F.transform(rules, spans)))
    kind = "array<struct<start:int,end:int,label:string,sure:double>>"
    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast(kind).alias("kept"))

    def keep_outer(state: Column, x: Column) -> Column:
        end = x["start"] - x["shorter"]
        span = F.struct(x["start"].alias("start"), end.alias("end"), x["label"].alias("label"), (-x["doubt"]).alias("sure"))
        return F.when(end <= state["reach"], state).otherwise(
            F.struct(end.alias("reach"), F.array_append(state["kept"], span).alias("kept"))
        )

    return F.aggregate(found, nothing, keep_outer, lambda state: state["kept"])


def scan(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fixed phrases and licence statements of every text.

    ``phrases`` maps labels to phrases that always count. ``n_places`` counts them all,
    ``first_word`` and ``last_word`` are the word numbers (from 0) of the first and last.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), flat_words(F.col(text_col)).alias("flat"))
    rows = rows.select(
        "*",
        phrase_places(F.col("flat"), phrases).alias("places"),
        F.when(stated(F.col("flat")), detections(F.col("flat"))).alias("found"),
    )

    def word_number(place: Column) -> Column:
        before = F.substring("flat", F.lit(1), place["start"])
        return (F.length(before) - F.length(F.replace(before, F.lit(" ")))).cast("long")

    spaces = F.length("flat") - F.length(F.replace("flat", F.lit(" ")))
    fixed = F.array_sort(F.array_distinct(F.transform("places", lambda x: x["label"])))
    seen = F.coalesce(F.transform("found", lambda x: x["label"]), F.array().cast("array<string>"))
    sure = F.coalesce(F.array_max(F.transform("found", lambda x: x["sure"])), F.lit(0.0))
    return rows.select(
        "doc_id",
        F.when(F.col("flat") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_places"),
        F.when(F.size("places") > 0, word_number(F.get("places", F.lit(0)))).alias("first_word"),
        F.when(F.size("places") > 0, word_number(F.element_at("places", -1))).alias("last_word"),
        fixed.alias("phrase_labels"),
        F.array_sort(F.array_union(fixed, seen)).alias("labels"),
        F.greatest(sure, F.when(F.size("places") > 0, 0.9).otherwise(0.0)).alias("score"),
        F.col("found").alias("statements"),
    )
