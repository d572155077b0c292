"""Encoding text into the pieces of a merge-type SentencePiece model, and back.

A piece sequence is the one that merging yields exactly when every adjacent
pair survives being merged anew.  So a word is covered left to right with the
longest pieces found by an Aho-Corasick automaton, each checked against the
piece before it; a position from which no piece fits is marked as failed in a
bitfield and the search steps back.  No word is merged from its characters.
"""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from sandlake.llm.texts import with_text_columns

GAP = "▁"
LETTER = re.compile(r"[^\W\d_]")
#: Words, and checked pairs of pieces, remembered per Python worker before the memory starts anew.
REMEMBERED = 200_000


class PieceEncoder:
    """Encodes like the library's own encoder, without begin and end ids; :meth:`decode` is the library's."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.ids = list(ids)  # one shared object per id keeps remembered words small
        self.texts = [str(i) for i in ids]
        self.pieces = {model.id_to_piece(i): i for i in ids if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.names = {i: p for p, i in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.reach = max(map(len, self.pieces), default=1)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.pieces:
            self.automaton.add_word(piece)
        self.automaton.make_automaton()
        self.longest: dict[str, int] = {}  # the longest piece that begins each path of the automaton
        for piece, i in sorted(self.pieces.items(), key=lambda x: len(x[0])):
            for k in range(1, len(piece)):
                self.longest.setdefault(piece[:k], self.longest.get(piece[:k - 1], -1))
            self.longest[piece] = i
        for path in sorted(self.longest, key=len):
            if path not in self.pieces:
                self.longest[path] = self.longest.get(path[:-1], -1)
        self.shorter = {i: self.longest.get(p[:-1], -1) for p, i in self.pieces.items()}
        self.lengths = {i: len(p) for p, i in self.pieces.items()}
        self.units = self._units()
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _units(self) -> re.Pattern:
        """Cuts text only where no piece of the vocabulary reaches across, so that each unit encodes alone."""
        inside = {(a, b) for p in self.pieces for a, b in zip(p, p[1:]) if a != GAP}
        if any(b == GAP for _, b in inside) or any("\n" in p for p in self.pieces):
            return re.compile(r"(?s).+")
        odd: set[str] = set()  # letters that share a piece with a following mark, and so count as marks
        while more := {a for a, b in inside if a not in odd and LETTER.match(a) and (b in odd or not LETTER.match(b))}:
            odd |= more
        odd = re.escape("".join(sorted(odd)))
        letter, mark = rf"[^\W\d_{odd}]", rf"(?:(?![{GAP}\n])[\W\d_{odd}])"
        return re.compile(rf"{GAP}+{letter}+|{letter}+|{GAP}*{mark}+{letter}*|{GAP}+|\n")

    def merge(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours, leftmost first, ends with."""
        parts = list(text)
        while True:
            score, at = max(((self.scores[p], -i) for i in range(len(parts) - 1)
                             if (p := parts[i] + parts[i + 1]) in self.scores), default=(0, 1))
            if at > 0:
                return parts
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text gives back these two pieces; ``left`` is -1 at the start of a unit."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs = {}
            parts = [self.names[right]] if left < 0 else [self.names[left], self.names[right]]
            known = self.pairs[left, right] = self.merge("".join(parts)) == parts
        return known

    def encode_unit(self, unit: str) -> tuple[int, ...]:
        reach, longest, shorter, lengths, pairs = (
            self.automaton.longest_prefix, self.longest, self.shorter, self.lengths, self.pairs)
        found: list[int] = []  # pieces so far; -1 stands for a character without one
        at, failed, end, last = 0, 0, len(unit), -1
        piece = longest.get(unit[:reach(unit[:self.reach])], -1)
        while at < end:
            while piece >= 0:
                if not failed >> (at + lengths[piece]) & 1:
                    fits = pairs.get((last, piece))
                    if self.compatible(last, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece < 0 and (unit[at] in self.pieces):  # nothing fits here: step back to a shorter piece
                failed |= 1 << at
                piece = found.pop()
                at -= lengths[piece]
                last, piece = found[-1] if found else -1, shorter[piece]
                continue
            found.append(piece)
            at += lengths[piece] if piece >= 0 else 1
            last = piece
            if at < end:
                rest = unit[at:at + self.reach]
                piece = longest.get(rest[:reach(rest)], -1)
        if -1 not in found:
            return tuple([self.ids[i] for i in found])
        spelled, at = [], 0
        for piece in found:
            spelled += [piece] if piece >= 0 else [self.bytes[b] for b in unit[at].encode("utf-8")]
            at += lengths[piece] if piece >= 0 else 1
        return tuple([self.ids[i] for i in spelled])

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of the whole text; none for a null or empty text."""
        if not text:
            return []
        if len(self.words) > REMEMBERED:
            self.older, self.words = self.words, {}
        units = self.units.findall(self.model.normalize(text))
        found = list(map(self.words.get, units))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    unit = units[i]
                    found[i] = ids = self.words.get(unit) or self.older.get(unit) or self.encode_unit(unit)
                    if len(unit) <= 64:
                        self.words[unit] = ids
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


class SharedEncoder:
    """An encoder of a shipped model file, built once per Python worker.

    It is broadcast, so it leaves a worker's memory, with the words it remembers, when later steps no longer use it.
    """

    def __init__(self, name: str):
        self.name, self.built = name, None

    def encoder(self) -> PieceEncoder:
        if self.built is None:
            self.built = PieceEncoder(SparkFiles.get(self.name))
        return self.built


def digest(text: str) -> str:
    return sha256(text.encode("utf-8")).hexdigest()


def encode_pieces(docs: DataFrame, model_file: str, keep=None, text: str = "text", ids: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if ``ids``, the ``ids`` themselves.

    ``model_file`` is read on the driver and shipped to the executors.  The
    digests are of the decimal ids joined by commas and of the text decoded
    from them.  A null text encodes like an empty one.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(model_file)
    shared = context.broadcast(SharedEncoder(model_file.rsplit("/", 1)[-1]))

    def make(texts):
        own = shared.value.encoder()
        found = [own.encode(t) for t in texts]
        columns = [[len(f) for f in found], [digest(",".join(map(own.texts.__getitem__, f))) for f in found],
                   [digest(own.decode(f)) for f in found]]
        return [*columns, found] if ids else columns

    return with_text_columns(docs, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                             + ", ids array<int>" * ids, keep, text)
