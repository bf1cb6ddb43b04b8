"""SentencePiece BPE encoding and decoding of whole texts.

A text is cut where no piece of the vocabulary can span, and each part is
encoded by backtracking: an Aho-Corasick automaton gives the longest pieces at
every position, a piece is taken if it and its left neighbour stay as they are
when their joint text is merged again, and positions from which no piece leads
on are marked in a bitfield.  A sequence of pairwise compatible pieces is the one that merging
the whole part gives, so ids equal those of the ``sentencepiece`` library,
which here only reads the model and normalises texts.
"""

import codecs
import os
import re
from array import array
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.words import map_batches
from tagtally.sources.tables import read_table

SPACE = "▁"
REMEMBERED = 400_000  # encoded parts a task keeps


def _one_each(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_each", _one_each)  # every invalid byte becomes its own replacement character


class PieceTokenizer(dict):
    """Encoder and decoder for one model; as a dict it maps parts to packed ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(sp)
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        self.rank = {p: (-sp.get_score(i), i) for i, p in enumerate(self.pieces) if not special[i]}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if sp.is_byte(i)}
        self.unknown, self.end = sp.unk_id(), sp.eos_id()
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in self.rank.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}  # by left << 20 | right
        self.single = {p for p in self.rank if len(p) == 1}
        self.parts = self._parts()
        shown = [sp.decode([i]) if sp.is_unknown(i) else "" if sp.is_control(i) else p.replace(SPACE, " ")
                 for i, p in enumerate(self.pieces)]
        for byte, i in self.bytes.items():
            shown[i] = chr(byte) if byte < 128 else None  # the others need their neighbours
        self.shown = shown
        self.prefixed = sp.normalize("a").startswith(SPACE)

    def _parts(self):
        """Cut a normalised text where no piece reaches across.

        Parts end before spaces, between a word and a sign after it, and
        around line ends, unless a piece of the vocabulary says otherwise."""
        text = "\n".join(self.rank)
        if re.search(f"[^{SPACE}\n]{SPACE}", text):
            return lambda whole: [whole]
        line = "" if any("\n" in p and len(p) > 1 for p in self.rank) else r"\n"
        sign = rf"[^\w{SPACE}{line}]"
        joins = "".join(sorted(set(re.findall(rf"(\w)[^\w{SPACE}\n]", text))))  # word characters with pieces that go on
        on = rf"(?:\w*[{re.escape(joins)}]{sign}+)*" if joins else ""
        return re.compile(rf"{line or '(?!)'}|{SPACE}*{sign}*{on}\w*").findall

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, best piece first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best = min(((self.rank[p][0], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.rank),
                       default=None)
            if best is None:
                break
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """True if merging the text of both pieces gives just these two (``left`` -1: none)."""
        pair = left << 20 | right
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            pieces = [self.pieces[i] for i in (left, right) if i >= 0]
            self.fits[pair] = self.merge("".join(pieces)) == pieces
        return self.fits[pair]

    def known(self, text: str, matches: list[list[tuple[int, int]]]) -> list[int]:
        """Ids of a text whose characters are all pieces; matches[i]: pieces from i, shortest first."""
        fits, compatible, size = self.fits, self.compatible, len(text)
        taken, left = [], []  # ids, and how many shorter pieces remain to be tried at each
        failed = bytearray(size + 1)
        at, choices = 0, len(matches[0])
        last = -1
        while at < size:
            here = matches[at]
            while choices:
                choices -= 1
                piece, length = here[choices]
                if failed[at + length]:
                    continue
                fit = fits.get(last << 20 | piece)
                if compatible(last, piece) if fit is None else fit:
                    taken.append(piece)
                    left.append(choices)
                    last, at = piece, at + length
                    choices = len(matches[at]) if at < size else 0
                    break
            else:
                failed[at] = 1
                last, choices = taken.pop(), left.pop()
                at -= len(self.pieces[last])
                last = taken[-1] if taken else -1
        return taken

    def __missing__(self, part: str) -> bytes:
        matches: list[list[tuple[int, int]]] = [[] for _ in part]
        for end, found in self.automaton.iter(part):
            matches[end - found[1] + 1].append(found)
        if self.single.issuperset(part):
            ids = self.known(part, matches) if part else []
        else:
            ids = self.partly_known(part)
        packed = array("i", ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = packed
        return packed

    def partly_known(self, part: str) -> list[int]:
        """Ids of a text with characters that are no pieces; no piece spans those."""
        ids: list[int] = []
        for known, run in groupby(part, self.single.__contains__):
            text = "".join(run)
            if known:
                ids += array("i", self[text])
            elif self.bytes:
                ids += [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")]
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers, with the end id."""
        return b"".join(map(self.__getitem__, self.parts(self.library.normalize(text)))) + np.int32(self.end).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ids; invalid bytes become U+FFFD."""
        shown = list(map(self.shown.__getitem__, ids))
        if None in shown:
            whole, i = [], 0
            while i < len(ids):
                if shown[i] is not None:
                    whole.append(shown[i])
                    i += 1
                    continue
                first = i
                while i < len(ids) and shown[i] is None:
                    i += 1
                whole.append(bytes(int(self.pieces[x][3:5], 16) for x in ids[first:i]).decode("utf-8", "one_each"))
            text = "".join(whole)
        else:
            text = "".join(shown)
        first = next((i for i in ids if not self.library.is_control(i)), None)
        leads = first is not None and self.pieces[first][:1] == SPACE
        return text[1:] if self.prefixed and leads else text


@lru_cache(maxsize=1)
def tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def read_model(path: str) -> bytes:
    """A model file as bytes, which tasks get with their code."""
    with open(path, "rb") as file:
        return file.read()


def encoded(own: PieceTokenizer, texts: pa.Array) -> pa.ListArray:
    """The ids of each text."""
    packed = [own.encode(t or "") for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decoded(own: PieceTokenizer, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids."""
    ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    return pa.array([own.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())


def parts_of(batches, rows: int = 200):
    """Cut Arrow batches into smaller ones, which bounds the ids held at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for every row: the ids of the whole text and an end id.

    A null text counts as an empty one, which has the end id alone."""

    def encode(batches):
        own = tokenizer(model)
        for part in parts_of(batches):
            yield pa.record_batch([part.column(0), encoded(own, part.column(1))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), encode, f"doc_id {kind}, ids array<int>")


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, decoded) for every row: the text of its ``ids`` (null: empty)."""

    def decode(batches):
        own = tokenizer(model)
        for part in parts_of(batches):
            yield pa.record_batch([part.column(0), decoded(own, part.column(1))], ["doc_id", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>"))), decode, f"doc_id {kind}, decoded string")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, decoded): :func:`encode_texts` and :func:`decode_texts` in one pass.

    A task then needs one Python worker with one tokenizer, not two."""

    def both(batches):
        own = tokenizer(model)
        for part in parts_of(batches):
            ids = encoded(own, part.column(1))
            yield pa.record_batch([part.column(0), ids, decoded(own, ids)], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), both, f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts.

    ``model_path`` is a SentencePiece BPE model, by default the 32k one in
    the folder that the environment variable TOKENIZER_DIR names."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return round_trip(read_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
