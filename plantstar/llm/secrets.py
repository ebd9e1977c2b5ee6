"""Secret scanning with a trigram inverted index in front of the patterns.

For each pattern, ``trigram_query`` derives which three-byte sequences every
match must hold, as a tree of ANDs and ORs. Each slice of documents gets an
inverted index from the trigrams that any rule asks for to the documents that
hold them. A rule then reads only the documents that its query selects, and
its pattern verifies them. A rule without mandatory trigrams reads them all.

The index is local to a slice, like a segment of a search index, so nothing is
shuffled. A null text counts as an empty one and holds no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.llm.blocks import SMALL_LETTERS, TextBlock, text_slices

MOST_STRINGS = 32

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

Query = tuple | int | None


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


#: From the BEGIN line of a private key to its END line. Where that is missing, to the end of the body: runs of 16 or
#: more base64 characters and one last run of any length, with white space, quotes or escaped line ends between them.
_GAP = r"""(?:\\[nrt]|[\s\\"'`,>#*|]|\+(?=\s))*+"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
               r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]{0,20}PRIVATE KEY-----"
               rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\s?\S+)*(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)+(?:{_GAP}[A-Za-z0-9+/=]+)?)?)")

#: The first three are the base kinds whose spans are also reported apart.
BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
RULES = BASE + (
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match holds, in lower case: a trigram, ("and" | "or", queries), or None for no demand."""
    strings, demands = _walk(parser.parse(pattern), {""}, [])
    return _all([*demands, _any_string(strings)])


def _walk(sequence: Iterable, strings: set[str], demands: list[Query]) -> tuple[set[str], list[Query]]:
    """Extend the literal strings that may end here; where a run of literals ends, its trigrams become a demand.

    A run without trigrams leaves None in ``demands``: the string before it and the one after it don't touch.
    """
    for kind, value in sequence:
        after = None
        if kind is kinds.AT:
            continue
        if kind is kinds.LITERAL:
            after = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            after = {chr(v).lower() for _, v in value}
        elif kind is kinds.SUBPATTERN:
            strings, demands = _walk(value[3], strings, demands)
            continue
        elif kind is kinds.BRANCH:
            ways = [_walk(way, {""}, []) for way in value[1]]
            if any(len(d) > 0 for _, d in ways):
                demands = [*demands, _any([_all([*d, _any_string(s)]) for s, d in ways])]
            else:
                after = set().union(*(s for s, _ in ways))
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            inner, inner_demands = _walk(value[2], {""}, [])
            after = None if inner_demands else inner | {""}
        elif kind is kinds.MAX_REPEAT and value[0] >= 1:
            strings, demands = _walk(value[2], strings, demands)
        if after and len(after) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, after)}
        else:
            demands, strings = [*demands, _any_string(strings)], {""}
    return strings, demands


def _any_string(strings: set[str]) -> Query:
    def grams(text: str) -> Query:
        raw = text.encode()
        return _all([int.from_bytes(raw[k:k + 3]) for k in range(len(raw) - 2)])

    return _any([grams(s) for s in sorted(strings)])


def _all(queries: list[Query]) -> Query:
    some = list(dict.fromkeys(q for q in queries if q is not None))
    return some[0] if len(some) == 1 else ("and", tuple(some)) if some else None


def _any(queries: list[Query]) -> Query:
    some = list(dict.fromkeys(queries))
    return None if None in some or not some else some[0] if len(some) == 1 else ("or", tuple(some))


def _grams(query: Query) -> set[int]:
    if query is None:
        return set()
    return {query} if isinstance(query, int) else set().union(*map(_grams, query[1]))


class TrigramIndex:
    """Inverted index of a block of texts: the sorted rows that hold each wanted trigram, letters in lower case."""

    def __init__(self, block: TextBlock, wanted: np.ndarray):
        low = SMALL_LETTERS[block.data].astype(np.uint32)
        grams = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        at = np.flatnonzero(wanted[grams])
        posting = np.unique((grams[at].astype(np.uint64) << np.uint64(32)) | block.row_of(at).astype(np.uint64))
        keys, first = np.unique(posting >> np.uint64(32), return_index=True)
        rows = (posting & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.rows, self.postings = block.rows, dict(zip(keys.tolist(), np.split(rows, first[1:]), strict=False))

    def search(self, query: Query) -> np.ndarray:
        """Rows that may match: every row for None."""
        if query is None:
            return np.arange(self.rows)
        if isinstance(query, int):
            return self.postings.get(query, np.zeros(0, np.int64))
        merge = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(merge, map(self.search, query[1]))


def _scanned(batches: Iterable[pa.RecordBatch],
             rules: tuple[Rule, ...]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple[int, int, int]]]]]:
    """Each slice with, per row, the sorted (start, number of the rule, end) of its secrets."""
    wanted = np.zeros(1 << 24, bool)
    wanted[list(set().union(*(_grams(rule.query) for rule in rules)))] = True
    for batch in text_slices(batches):
        index = TrigramIndex(TextBlock(batch.column("text")), wanted)
        texts = batch.column("text").to_pylist()
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, rule in enumerate(rules):
            for row in index.search(rule.query).tolist():
                found[row] += [(a, order, b) for a, b in rule.spans(texts[row] or "")]
        yield batch, [sorted(row) for row in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: ``doc_id`` and ``found``, an array of (kind, start, end) by start, then by the order of the rules.

    Positions are code points and the end is exclusive. Matches of one kind do
    not overlap; those of different kinds may.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scanned(batches, rules):
            spans = [[{"kind": rules[k].name, "start": a, "end": b} for a, k, b in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "found"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def without_spans(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with every run of overlapping spans replaced by one mark."""
    kept, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


def redact(docs: DataFrame, mark: str = "[removed]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by ``mark``, and ``n_chars`` counted anew where it exists."""
    def clean(texts: pa.Array) -> pa.Array:
        cleaned = []
        for batch, found in _scanned([pa.RecordBatch.from_arrays([texts], ["text"])], rules):
            cleaned += [text and without_spans(text, [(a, b) for a, _, b in spans], mark)
                        for text, spans in zip(batch.column("text").to_pylist(), found, strict=True)]
        return pa.array(cleaned, pa.string())

    cleaned = docs.withColumn("text", F.arrow_udf(clean, T.StringType())(F.col("text").cast("string")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kinds(rules: tuple[Rule, ...]) -> Column:
        return F.filter("found", lambda s: s.kind.isin([rule.name for rule in rules]))

    base = of_kinds(BASE)
    counts = [F.size(of_kinds((rule,))).cast("long").alias(f"n_{rule.name}") for rule in BASE]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
