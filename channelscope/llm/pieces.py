"""SentencePiece encoding and decoding of texts of any length.

The vocabulary is a given byte-pair SentencePiece model; its file is read where
the job starts and sent to the workers.  Ids are exactly those of the model's
own encoder for the whole text.

Texts of up to a part go through that encoder as they are.  Longer ones are cut
into parts.  A sequence of pieces is the encoding of its text exactly if each piece
encodes to itself and so does each pair of neighbours.  So an encoding is a best
path in the max-plus algebra with weight 0 for neighbours that fit and minus
infinity for others.  Each part yields the transfer matrix from the pieces that can
lie across its first cut to those across its last one, kept as the list of its
entries that are 0.  Neighbouring matrices are multiplied in pairs, round by round,
up to one matrix per text; going back down the rounds, the pieces at the outer ends
of a pair settle the piece between its halves.  Then every part is encoded on its own
between these pieces.  Word starts, which no piece crosses, cut the matrices short
in ordinary prose.

Odd input: a null or empty text has no ids.  U+2581 decodes to a space, as it
does in the model's own decoder; all other texts come back unchanged.  Equal
texts get equal ids, repeated rows stay, an empty table gives an empty result,
and only the named columns are read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.session import cut_lineage

SPACE = "▁"
#: Code points of a part; longer texts are cut.
PART = 1 << 15
#: Pairs of pieces that a worker remembers.
REMEMBERED = 100_000
END = (-1, -1)


class Pieces:
    """A byte-pair SentencePiece model with ids for any stretch of a marked text (spaces as U+2581)."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        self.vocabulary = {self.model.id_to_piece(i) for i in every if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.vocabulary))
        self.words_apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.vocabulary)
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
                      else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        if len(self.model.encode("\n")) != 2 or self.model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError("the model must be a byte-pair model with byte fallback that leaves texts as they are")
        self.fits = lru_cache(maxsize=REMEMBERED)(self._fits)

    def _plain(self, stretches: list[str]) -> list[list[int]]:
        """Ids of stretches that need not begin with a space: a line break, which joins nothing, keeps the model's own space off."""
        return [ids[2:] for ids in self.model.encode(["\n" + s for s in stretches])]

    def _fits(self, first: str, second: str) -> bool:
        one, two, both = self._plain([first, second, first + second])
        return both == one + two and all(len(ids) == 1 or text not in self.vocabulary for ids, text in ((one, first), (two, second)))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int32)

    def encode_stretch(self, marked: str) -> list[int]:
        return self._plain([marked])[0] if marked else []

    def decode(self, ids) -> str:
        table = self.bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")[1:]

    def transfer(self, text: str, first: int, last: int, begins: bool, ends: bool) -> list[tuple[tuple[int, int], tuple[int, int]]]:
        """The 0 entries of a part's matrix: (piece across ``first``, piece across ``last``).

        A piece is named by how far before the cut it starts, and its length.
        ``text`` reaches one longest piece beyond each cut unless it begins or ends there.
        """
        def pieces(at: int) -> Iterator[int]:
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                if end == at + 1 or text[at:end] in self.vocabulary:
                    yield end

        starts = [first] if begins else range(max(0, first - self.longest + 1), first + 1)
        entries = [(p, q) for p in starts for q in pieces(p) if q > first]
        apart = [i for i in range(first + 1, last + 1) if text[i:i + 1] == SPACE != text[i - 1]] if self.words_apart else []

        def walk(sources: dict[tuple[int, int], set], goal: int, whole: bool) -> dict[tuple[int, int], set]:
            """Sources of every piece that reaches ``goal``: lies across it, or ends there if ``whole``."""
            at, found = defaultdict(dict), {}
            for (p, q), source in sources.items():
                at[q][p] = source
            for q in range(min(at, default=0), len(text) + 1):
                for p, source in at.pop(q, {}).items():
                    if q > goal or whole and q == goal:
                        if not whole or q == goal:
                            found[p, q] = source
                        continue
                    for r in pieces(q):
                        if self.fits(text[p:q], text[q:r]):
                            at[r][q] = at[r].get(q, set()) | source
            return found

        goal, own = (len(text), True) if ends else (last, False)
        name = lambda piece: END if ends else (last - piece[0], piece[1] - piece[0])
        if not apart:
            reached = walk({e: {e} for e in entries}, goal, own)
            pairs = {(e, name(piece)) for piece, sources in reached.items() for e in sources}
        else:  # all that enters meets at the first word start, all that leaves comes from the last
            alive = {e for e in entries if e[1] <= apart[0]}
            alive = set().union(*walk({e: {e} for e in alive}, apart[0], True).values())
            leaving = walk({(apart[-1], q): {0} for q in pieces(apart[-1])}, goal, own)
            pairs = {(e, name(piece)) for e in alive for piece in leaving}
        return [((first - p, q - p), out) for (p, q), out in pairs]


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def _mark(text: str | None) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


Piece = tuple[int, int]


def product(left: list[tuple[Piece, Piece]], right: list[tuple[Piece, Piece]]) -> list[tuple[Piece, Piece]]:
    """The 0 entries of the max-plus product of two matrices."""
    onwards = defaultdict(list)
    for middle, out in right:
        onwards[middle].append(out)
    return sorted({(entry, out) for entry, middle in left for out in onwards[middle]})


def between(left: list[tuple[Piece, Piece]], right: list[tuple[Piece, Piece]], entry: Piece, out: Piece) -> Piece:
    """The piece across the cut between two matrices, given the pieces at their outer ends."""
    return min({middle for start, middle in left if start == entry} & {middle for middle, end in right if end == out})


def _pairs(flat) -> list[tuple[Piece, Piece]]:
    return [((a, b), (c, d)) for a, b, c, d in np.reshape(flat, (-1, 4)).tolist()]


def _flat(pairs: list[tuple[Piece, Piece]]) -> list[int]:
    return [number for pair in pairs for piece in pair for number in piece]


MATRIX = "uid long, part long, entries array<int>"


def _settle(matrices: DataFrame) -> DataFrame:
    """``uid, part, entry, out``: the pieces across the first and the last cut of every part."""
    def multiply(batch: pd.DataFrame) -> pd.DataFrame:
        first, *second = map(_pairs, batch.sort_values("part")["entries"])
        return pd.DataFrame({"uid": batch["uid"][:1], "part": batch["part"][:1] // 2, "entries": [_flat(product(first, *second) if second else first)]})

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("part")
        entry, out = tuple(batch["entry"].iloc[0]), tuple(batch["out"].iloc[0])
        ends = [entry, between(*map(_pairs, batch["entries"]), entry, out), out] if len(batch) == 2 else [entry, out]
        return pd.DataFrame({"uid": batch["uid"], "part": batch["part"], "entry": ends[:-1], "out": ends[1:]})

    half = F.shiftright("part", 1).alias("half")
    rounds, parts = [matrices], (matrices.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        rounds.append(cut_lineage(rounds[-1].groupBy("uid", half).applyInPandas(multiply, MATRIX), "pieces"))
        parts = (parts + 1) // 2
    # the whole text's matrix has one way in and one way out
    settled = rounds.pop().select("uid", "part", F.slice("entries", 1, 2).alias("entry"), F.slice("entries", 3, 2).alias("out"))
    for halves in reversed(rounds):
        above = settled.withColumnRenamed("part", "half")
        settled = cut_lineage(halves.select("*", half).join(above, ["uid", "half"]).groupBy("uid", "half").applyInPandas(
            split, "uid long, part long, entry array<int>, out array<int>"), "pieces")
    return settled


def _giants(texts: DataFrame, model: bytes, part: int) -> DataFrame:
    """``key, ids`` of texts that are longer than a part."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = _loaded(model).longest
        for batch in batches:
            for uid, text in zip(batch["uid"], batch["text"]):
                marked = _mark(text)
                for no, at in enumerate(range(0, len(marked), part)):
                    low = max(0, at - reach)
                    yield pd.DataFrame({"uid": [uid], "part": [no], "first": [at - low], "last": [min(at + part, len(marked)) - low],
                                        "body": [marked[low:at + part + reach]], "begins": [at == 0], "ends": [at + part >= len(marked)]})

    def matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _loaded(model)
        for batch in batches:
            found = [own.transfer(*row) for row in batch[["body", "first", "last", "begins", "ends"]].itertuples(index=False)]
            yield batch[["uid", "part"]].assign(entries=list(map(_flat, found)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _loaded(model)
        for batch in batches:
            yield batch[["uid", "part"]].assign(ids=[own.encode_stretch(r.body[r.first - r.back:r.last - r.next_back]) for r in batch.itertuples()])

    texts = cut_lineage(texts.withColumn("uid", F.monotonically_increasing_id()), "pieces")
    parts = cut_lineage(texts.select("uid", "text").mapInPandas(
        cut, "uid long, part long, first long, last long, body string, begins boolean, ends boolean").repartition("uid", "part"), "pieces")
    settled = _settle(cut_lineage(parts.mapInPandas(matrix, MATRIX), "pieces"))
    # a piece is named by how far before its cut it starts; the text's own ends are no cuts
    back = lambda piece: F.greatest(F.col(piece)[0], F.lit(0))
    begins = settled.select("uid", "part", back("entry").alias("back"), back("out").alias("next_back"))
    ids = (parts.join(begins, ["uid", "part"]).mapInPandas(encode, "uid long, part long, ids array<int>")
           .groupBy("uid").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids")))
    return texts.select("uid", "key").join(ids, "uid").select("key", "ids")


def encode(documents: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", part: int = PART) -> DataFrame:
    """``key`` (under its own name) and ``ids`` of every row of ``documents``."""
    with open(model_path, "rb") as file:
        model = file.read()
    in_small_batches()
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = F.coalesce(F.length("text") >= part, F.lit(False))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _loaded(model)
        for batch in batches:
            yield batch[["key"]].assign(ids=[own.encode(one or "") for one in batch["text"]])

    kind = texts.schema["key"].dataType.simpleString()
    short = texts.where(~long).mapInPandas(whole, f"key {kind}, ids array<int>")
    return short.unionByName(_giants(texts.where(long), model, part)).withColumnRenamed("key", key)


def text_of(ids: Column | str, model_path: str) -> Column:
    """The text of a column of ids; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = file.read()

    in_small_batches()
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        own = _loaded(model)
        return pd.Series(["" if one is None else own.decode(one.tolist()) for one in column], dtype=object)

    return texts.asNondeterministic()(ids)
