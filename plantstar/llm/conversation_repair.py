"""The cheapest repair of broken conversations, by branch and bound over edits.

A conversation should be an optional system turn and then user and assistant
turns in alternation, or nothing. Its turns are read in order and each is kept,
given the other speaker (``R``, 1), or deleted (``D``, 2); an empty turn may be
inserted anywhere (``I``, 5). A blank turn and one that repeats an earlier turn
must go. A truncated turn, one that does not end a sentence, costs 5 if it stays.
The audit of a repair has one letter for each edit, in order. Among the cheapest
repairs the one whose audit comes first in ASCII order is taken.

The search runs depth first with an explicit stack. Letters are tried in ASCII
order, so the first repair of some cost is also the first in order. Each branch
is held against the cheapest way to finish from its turn and speaker, and against
the cheapest prefix that reached the same place before.

Only a symbol for each turn goes into the search, which takes some hundred bytes a
turn. The texts are then streamed in order past their audit, so no task holds the
texts of a conversation at once.

Turns are ordered by ``turn`` (null first), then ``role``, then a digest of the
text; a null role or text counts as one space. Rows without ``conv_id`` form one
conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.session import fresh_dir

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FOREVER = 1 << 60

#: What was said last, and what may follow: state -> {role initial: next state}. A repair ends in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The speaker that a changed or inserted turn gets in each state.
SPOKEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The role of a changed or inserted turn.
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A turn is one character: its role initial (``x`` for others), a capital if it is truncated, or ``-`` if it must go.
GONE = "-"
REMEMBERED_TURNS = 32

TURN = "conv_id long, turn long, role string, text string"


@lru_cache(maxsize=None)
def _edits(symbol: str | None, state: int) -> tuple[tuple[str, int, int, int], ...]:
    """Letter, cost, turns used up and next state of each edit at a turn (None behind the last), in ASCII order."""
    insert = ("I", INSERT, 0, SPOKEN[state])
    if symbol is None:
        return (insert,)
    edits = [("D", DELETE, 1, state), insert]
    if symbol != GONE:
        stays = TRUNCATED if symbol.isupper() else 0
        kept = FOLLOWS[state].get(symbol.lower())
        edits += [("K", stays, 1, kept)] if kept is not None else []
        edits.append(("R", REROLE + stays, 1, SPOKEN[state]))
    return tuple(edits)


def suffix_bounds(turns: str) -> list[list[int]]:
    """For each turn and state, the least that any repair of the turns from there on costs."""
    def with_insertions(costs: list[int]) -> list[int]:
        for _ in range(2):  # Two insertions lead back to the same speaker.
            costs = [min(costs[s], INSERT + costs[SPOKEN[s]]) for s in range(4)]
        return costs

    bounds = [with_insertions([0, FOREVER, FOREVER, 0])]
    for symbol in reversed(turns):
        ahead = bounds[-1]
        bounds.append(with_insertions([min(cost + ahead[then] for _, cost, used, then in _edits(symbol, state) if used)
                                       for state in range(4)]))
    return bounds[::-1]


def search_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation given as symbols."""
    bounds = suffix_bounds(turns)
    reached = [[FOREVER] * 4 for _ in bounds]
    best, best_trail = FOREVER, None
    # A node is (turn, state, cost, its last edit and the edits before it).
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        if cost + bounds[at][state] >= best or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        if at == len(turns) and state in (START, ASSISTANT):
            best, best_trail = cost, trail
            continue
        for letter, price, used, then in reversed(_edits(turns[at] if at < len(turns) else None, state)):
            if price + bounds[at + used][then] <= bounds[at][state]:
                stack.append((at + used, then, cost + price, (letter, trail)))
    letters = []
    while best_trail is not None:
        letter, best_trail = best_trail
        letters.append(letter)
    return best, "".join(reversed(letters))


remembered_repair = lru_cache(maxsize=1 << 16)(search_repair)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The same, remembered for short conversations, which often have equal symbols."""
    return remembered_repair(turns) if len(turns) <= REMEMBERED_TURNS else search_repair(turns)


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else "x"


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn once, without its text: ``copies``, and whether it is ``blank``, said ``before`` or ``truncated``."""
    body = F.rtrim(F.col("text"), F.lit(SPACES))
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    rows = turns.select("conv_id", "turn", "role", digest.alias("digest"), (body == "").alias("blank"),
                        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    distinct = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    # Turns of equal content meet only in this aggregate; the join is by turn too, so content said very often is no hot key.
    first = distinct.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("first_id"), F.col("digest").alias("first_digest"), F.col("first.turn").alias("first_turn"))
    same = (F.col("conv_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
            & F.col("turn").eqNullSafe(F.col("first_turn")))
    return distinct.join(first, same, "left").select(*distinct.columns, F.col("first_digest").isNull().alias("before"))


def _cleaned(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


REPAIR = [("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
          ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]


class _Conversation:
    """What one conversation's turns, read in order, add up to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.faults = conv_id, [], [0, 0, 0]
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.before = ""

    def add(self, turn: int | None, role: str, blank: bool, truncated: bool, before: bool, copies: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        initial = role[:1]
        self.illegal += bool(self.symbols) and self.before + initial not in ("su", "ua", "au")
        self.illegal += copies - 1  # A speaker never follows itself.
        self.before = initial
        again = copies if before else copies - 1
        if blank:
            self.faults[0] += copies
            self.symbols.append(GONE * copies)
            return
        self.faults[1] += again
        if not before:
            self.faults[2] += truncated
            self.symbols.append(_initial(role).upper() if truncated else _initial(role))
        self.symbols.append(GONE * again)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults, self.illegal, *cheapest_repair("".join(self.symbols))


def _repair_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition."""
    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip([n for n, _ in REPAIR], r, strict=True)) for r in rows],
                                          pa.schema(REPAIR))

    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.add(*turn)
        yield written(done)
    if current is not None:
        yield written([current.row()])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, the faults of its turns, and cost and audit of its best repair.

    Each turn counts for its first fault: ``blank``, ``duplicate`` (an earlier
    turn has its role and text) or ``truncated``. ``illegal`` counts neighbours
    that may not follow each other.
    """
    turns = marked_turns(_cleaned(conversations)).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "digest")
    return turns.select("conv_id", "turn", "role", "blank", "truncated", "before", "copies").mapInArrow(
        _repair_sorted, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                        "audit string")


def _apply_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of a sorted partition, in which each audit comes before the turns it belongs to."""
    names = ["conv_id", "turn", "role", "text"]
    conv_id, audit, at, state = None, "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            at, state = at + 1, SPOKEN[state]
            yield conv_id, None, ROLES[state], ""

    for batch in batches:
        out: list[tuple] = []
        for new_id, plan, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if plan is not None:
                conv_id, audit, at, state = new_id, plan, 0, START
                out += inserted()
                continue
            letter, at = audit[at], at + 1
            if letter == "K":
                state = FOLLOWS[state][role[:1]]
                out.append((conv_id, turn, role, text))
            elif letter == "R":
                state = SPOKEN[state]
                out.append((conv_id, turn, ROLES[state], text))
            out += inserted()
        columns = zip(*out, strict=True) if out else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id``, ``turn`` (null for inserted ones), ``role`` and ``text``.

    ``repairs`` comes from ``plan_repairs`` on the same conversations. The turns
    of a conversation lie together, in order, in one partition.
    """
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
    plans = repairs.select("conv_id", "audit", *nothing, F.lit(None).cast("string").alias("digest"))
    turns = _cleaned(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text",
                                           digest.alias("digest"))
    # Plans come first: theirs is the only digest that is null.
    ordered = plans.unionByName(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("digest").isNotNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "turn", "role", "text").mapInArrow(_apply_sorted, TURN)


def _hash_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    started, conv_id, digest = False, None, None
    for batch in batches:
        done = []
        for new_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if not started or new_id != conv_id:
                if started:
                    done.append((conv_id, digest.hexdigest()))
                started, conv_id, digest = True, new_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _hashes(done)
    if started:
        yield _hashes([(conv_id, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The repair of each conversation in ``conv_ids``, with the SHA-256 of its repaired ``role:text`` lines.

    A conversation without turns needs no repair: its counts are 0, its audit is
    empty and its digest is that of the empty text, as it is where nothing stays.
    """
    table = fresh_dir(conversations.sparkSession, "conversation-repairs")
    plan_repairs(conversations).write.parquet(table)
    repairs = conversations.sparkSession.read.parquet(table)
    digests = repaired_turns(conversations, repairs).mapInArrow(_hash_sorted, "conv_id long, repaired_sha256 string")
    wanted = conv_ids.select(F.col("conv_id").cast("long").alias("wanted_id")).distinct()

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "other_id")
        return left.join(right, F.col("wanted_id").eqNullSafe(F.col("other_id")), "left").drop("other_id")

    def filled(name: str) -> Column:
        empty = hashlib.sha256().hexdigest() if name == "repaired_sha256" else "" if name == "audit" else 0
        return F.coalesce(name, F.lit(empty)).alias(name)

    return beside(beside(wanted, repairs), digests).select(
        F.col("wanted_id").alias("conv_id"), *(filled(n) for n, _ in REPAIR[1:]), filled("repaired_sha256"))
