"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths is planned, so the plan is as small for a
billion documents as for a thousand: best-fit decreasing over counts yields
ranges of places ("ranks 40 to 90 among the pieces of 700 tokens go to offset
1300 of sequences 12 to 62"). Each piece then takes the place of its own rank
among the pieces of its length.

A null or empty text is a document of one token, the separator.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, text_slices
from plantstar.session import fresh_dir

CAPACITY = 2048
SEPARATOR = 0
#: Parts of words whose ids a worker remembers; then it starts anew.
REMEMBERED = 1_000_000
#: Groups that share the ranking of one length.
RANK_GROUPS = 256

#: Composed Latin letters, digits and ASCII punctuation but for the apostrophe, which the tokenizer treats apart.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
PLAIN = re.compile(rf"[{LETTERS}0-9!-&(-/:-@\[-`{{-~]+")
ODD, LETTER, DIGIT, MARK = range(4)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def _kinds() -> np.ndarray:
    """The kind of each code point below 0x250. Some letters of the class have a small form outside it: they are odd."""
    letters = [chr(n) for n in range(0x250)]
    return np.array([ODD if not PLAIN.fullmatch(c) or not PLAIN.fullmatch(c.lower()) else
                     LETTER if c.isalpha() else DIGIT if c.isdigit() else MARK for c in letters], np.uint8)


KINDS = _kinds()


def word_parts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every part of every word, and whether its word is plain.

    A part is a run of letters, one digit or a run of punctuation; a word that is not plain is one part.
    """
    data, (start, end, _) = block.data, block.words
    if not len(start):
        return start, end, np.zeros(0, bool)
    kind = np.where(data < 128, KINDS[data & 127], np.uint8(ODD))
    lead = np.flatnonzero((data >= 0xC2) & (data <= 0xC9))
    point = (data[lead].astype(np.int64) & 31) << 6 | data[lead + 1] & 63
    kind[lead] = kind[lead + 1] = np.where(point < len(KINDS), KINDS[np.minimum(point, len(KINDS) - 1)], ODD)
    odd = (kind == ODD) & ~block.spaces
    odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))  # May begin a special token.
    word = np.searchsorted(start, np.flatnonzero(odd), "right") - 1
    plain = np.ones(len(start), bool)
    plain[word] = False
    begins = np.zeros(len(data), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    begins &= np.repeat(np.append(False, np.stack((plain, np.zeros_like(plain)), 1)),
                        np.diff(np.concatenate(([0], np.stack((start, end), 1).ravel(), [len(data)]))))
    begins[start] = True
    first = np.flatnonzero(begins)
    word = np.searchsorted(start, first, "right") - 1
    return first, np.minimum(np.append(first[1:], len(data)), end[word]), plain[word]


class WordEncoder:
    """Token ids of words, whose parts are remembered between texts by their hashes.

    The tokenizer splits at white space, between letters and punctuation and
    around each digit, so a text's ids are those of its words in order, and
    "word," has the ids of "word" and of ",". In words of plain Latin letters,
    digits and punctuation its normalisation only lowers letters, so their
    parts go straight to its merge table. All other words go through all of it.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.merge = self.tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each row's ids begin, their number last."""
        start, end, plain = word_parts(block)
        hashes, first, which = np.unique(block.run_hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        self._learn(block.data.tobytes(), *(x[first[new]].tolist() for x in (start, end, plain)))
        self.number = np.insert(self.number, at[new], len(self.known) + np.arange(new.sum()))
        self.known = np.insert(self.known, at[new], hashes[new])
        number = self.number[np.searchsorted(self.known, hashes)][which]
        sizes = self.ends[number + 1] - self.ends[number]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[number + 1] - ends, sizes) + np.arange(sizes.sum())]
        return ids, np.append(0, ends)[np.searchsorted(start, block.offsets)]

    def _learn(self, data: bytes, start: list[int], end: list[int], plain: list[bool]) -> None:
        ids, ends = [], []
        for a, b, simple in zip(start, end, plain, strict=True):
            part = data[a:b].decode()
            if simple:
                part = part.lower()
                stored = part if part.isascii() else part.encode().decode("latin1").translate(BYTE_LETTERS)
                ids += [token.id for token in self.merge(stored)]
            else:
                ids += self.tokenizer.encode(part, add_special_tokens=False).ids
            ends.append(len(ids))
        self.ids = np.append(self.ids, np.array(ids, np.uint32))
        self.ends = np.append(self.ends, self.ends[-1] + np.array(ends, np.int64))

    def _encode_word(self, word: str) -> list[int]:
        return self.encode(TextBlock(pa.array([word])))[0].tolist()


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids and a final separator, cut into pieces of at most ``capacity`` tokens.

    Per piece: its number and first token within the document, its length, and
    the CRC-32 of its ids as little-endian 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            ids, bounds = encoder.encode(block)
            bounds = bounds.tolist()
            rows = []
            for k, doc in enumerate(batch.column("doc_id").to_pylist()):
                text = np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(SEPARATOR)).astype("<u4")
                rows += [(doc, n, at, len(text[at:at + capacity]), zlib.crc32(text[at:at + capacity].tobytes()))
                         for n, at in enumerate(range(0, len(text), capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                              zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over the counts of each length.

    Returns ranges of places (length, first rank, ranks, first sequence, each,
    offset): the ranks go to consecutive sequences, ``each`` of them to a
    sequence, one after the other from ``offset``.
    """
    plan, sequences = [], 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r in free if r >= length and free[r]), default=None)
            if room is None:
                room, needed = capacity, -(-left // (capacity // length))
                free[room].append((sequences, needed))
                sequences += needed
            first, count = free[room].pop()
            each = min(room // length, left)
            used = min(count, left // each)
            if used < count:
                free[room].append((first + used, count - used))
            plan.append((length, rank, used * each, first, each, capacity - room))
            free[room - each * length].append((first, used))
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; a sequence has no gaps and at most ``capacity`` tokens.

    ``pieces`` is read several times, so pass a written table. Ranks are
    counted in groups by document, so that a length that many pieces share is
    ranked by many tasks.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS)).alias("rank_group")
    grouped = pieces.select("*", group)
    sizes = grouped.groupBy("length", "rank_group").count()
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "start")
    ranked = (grouped.withColumn("place", F.row_number().over(within) - 1)
              .join(sizes, ["length", "rank_group"])
              .withColumn("rank", F.col("place") + F.col("earlier")))
    # At most one row for each possible length.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(histogram, capacity),
                                 "length long, first_rank long, ranks long, first_sequence long, each long, at long")
    nth = F.col("rank") - F.col("first_rank")
    # The plan's size follows from the capacity alone.
    return (ranked.join(F.broadcast(plan), "length")
            .where((nth >= 0) & (nth < F.col("ranks")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("at") + nth % F.col("each") * F.col("length")).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack documents; the tokenizer defaults to the 49k word-end vocabulary in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    table = fresh_dir(spark, "token-pieces")
    tokenised_pieces(docs, Path(path).read_text(), capacity).write.parquet(table)
    return pack(spark.read.parquet(table), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place among the training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
