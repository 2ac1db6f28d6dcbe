"""SentencePiece BPE encoding and decoding by a prefix table.

Every prefix of a text has one last token in the text's encoding. It is the only
vocabulary match ending there that is compatible with the last token of the prefix
before it; two tokens are compatible when merging their joined characters gives back
just these two. Filling the table from left to right takes time in proportion to the
text, and the ids are read off it backwards.

Null texts count as empty and have no ids. Repeated rows are encoded each; columns other than
the id and the text are not read. The model's file is read once where the job starts and its
vocabulary sent to the executors. Each Python worker keeps what it learns about the
vocabulary for its later tasks.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: The character that stands for a space in the vocabulary.
SPACE = "▁"
#: Encoded stretches remembered at a time, by each Python worker.
REMEMBERED = 500_000
#: This worker's codec, by the digest of its vocabulary.
_codecs: dict[str, "Codec"] = {}


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


def read_vocabulary(path: str) -> dict:
    """Pieces, scores and special ids of a SentencePiece BPE model with identity normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return {
        "pieces": {model.id_to_piece(i): (-model.get_score(i), i) for i in ids
                   if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))},
        "bytes": {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)},
        "silent": [i for i in ids if model.is_control(i)],
        "unknown": model.unk_id(),
        "digest": hashlib.sha256(model.serialized_model_proto()).hexdigest(),
    }


class Codec:
    """Encodes and decodes single texts with a vocabulary from ``read_vocabulary``."""

    def __init__(self, vocabulary: dict):
        self.pieces = vocabulary["pieces"]
        self.names = {i: p for p, (_, i) in self.pieces.items()}
        self.matches = ahocorasick.Automaton()
        for piece, (_, i) in self.pieces.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.byte_ids = vocabulary["bytes"]
        self.surface = {i: p.replace(SPACE, " ").encode() for p, (_, i) in self.pieces.items()}
        self.spaced = {i for p, (_, i) in self.pieces.items() if p.startswith(SPACE)}
        self.silent = set(vocabulary["silent"])
        self.surface |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.surface |= dict.fromkeys(self.silent, b"") | {vocabulary["unknown"]: " ⁇ ".encode()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        # No piece has a space after another character, or a line end with anything else,
        # so a text is encoded stretch by stretch.
        joined = {c for p in self.pieces if len(p) > 1 for c in p}
        apart = "".join(c for c in "\n\t\r" if c not in joined)
        self.stretches = re.compile(f"[{apart}]|{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """Characters joined pair by pair, best piece first and leftmost among equals."""
        parts = list(text)
        while True:
            pairs = [(self.pieces[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the characters of two tokens gives back just these two."""
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        names = [self.names[token] if token >= 0 else chr(~token) for token in pair]
        fits = self.compatible[pair] = self.merged("".join(names)) == names
        return fits

    def tokens(self, text: str) -> list[int]:
        """The ids of one stretch; a character outside the vocabulary is its inverted code point."""
        last = [~ord(c) for c in " " + text]
        sizes = [1] * len(last)
        known, done = self.compatible, -1
        for at, (size, token) in self.matches.iter(text):
            if at == done:
                continue
            start = at + 1 - size
            pair = last[start], token
            fits = not start or known.get(pair)
            if fits or (fits is None and self.fits(pair)):
                last[at + 1], sizes[at + 1], done = token, size, at
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= sizes[end]
        return found[::-1]

    def ids_of(self, stretch: str) -> tuple[int, ...]:
        ids = self.known.get(stretch)
        if ids is None:
            out: list[int] = []
            for token in self.tokens(stretch):
                if token >= 0:
                    out.append(token)
                else:
                    out += [self.byte_ids[b] for b in chr(~token).encode()]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            ids = self.known[stretch] = tuple(out)
        return ids

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        for stretch in self.stretches.findall(SPACE + text.replace(" ", SPACE)):
            ids += self.ids_of(stretch)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space put before every text is taken off again."""
        surface = self.surface
        runs = [ids] if self.silent.isdisjoint(ids) else [list(g) for silent, g in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join([b"".join([surface[i] for i in run]).decode("utf-8", "replace-each-byte") for run in runs])
        return text[bool(runs and runs[0] and runs[0][0] in self.spaced) :]


def codec_of(vocabulary: dict) -> Codec:
    """The codec of a vocabulary, made once per Python worker."""
    if vocabulary["digest"] not in _codecs:
        _codecs.clear()
        _codecs[vocabulary["digest"]] = Codec(vocabulary)
    return _codecs[vocabulary["digest"]]


def encode(docs: DataFrame, model_path: str, derive=None, schema: str = "ids array<int>",
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text, next to the document's id.

    With ``derive``, a function of (codec, ids), other columns are returned in their
    place, named and typed by ``schema``.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(model_path))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    columns = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            made = [derive(codec, codec.encode(t.as_py())) if derive else (codec.encode(t.as_py()),) for t in batch["text"]]
            arrays = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(columns.types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", *columns.names])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, {schema}")


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """The text of every row's ids, next to the document's id."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    rows = encoded.select("doc_id", F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            texts = pa.array([codec.decode(ids.as_py() or []) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text string")
