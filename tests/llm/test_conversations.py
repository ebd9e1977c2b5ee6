"""Conversation repair against a plain search over all edits. The turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from plantstar.llm.conversation_repair import cheapest_repair, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
LEGAL = re.compile(r"(s?(ua)+)?")


def _cheapest(turns: str) -> tuple[int, str]:
    """By trying every sequence of edits with up to two insertions in each gap."""
    gaps = ["", "u", "a", "ua", "au"]
    ways = []
    for symbol in turns:
        stays = 5 * symbol.isupper()
        ways.append([("D", 2, "")] + ([] if symbol == "-" else [
            ("K", stays, symbol.lower()), ("R", 1 + stays, "u"), ("R", 1 + stays, "a")]))
    best = (1 << 30, "")
    for inserted in itertools.product(gaps, repeat=len(turns) + 1):
        for chosen in itertools.product(*ways):
            said, audit, cost = inserted[0], "I" * len(inserted[0]), 5 * sum(map(len, inserted))
            for (letter, price, speaker), more in zip(chosen, inserted[1:], strict=True):
                said, audit, cost = said + speaker + more, audit + letter + "I" * len(more), cost + price
            if LEGAL.fullmatch(said):
                best = min(best, (cost, audit))
    return best


def test_search_finds_the_least_repair():
    some = ["".join(random.Random(k).choices("suaxUA-", k=3)) for k in range(12)]
    for turns in [*(x for n in range(3) for x in map("".join, itertools.product("suaxUA-", repeat=n))), *some]:
        assert cheapest_repair(turns) == _cheapest(turns), turns


def test_long_conversation():
    cost, audit = cheapest_repair("".join(random.Random(1).choice("uauaAs-x") for _ in range(20_000)))
    assert cost > 0 and len(audit) >= 20_000


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."),
            (1, 4, "user", "Thanks"), (2, None, None, None), (3, 0, "user", "Hm."), (3, 1, "user", "Yes!"),
            (4, 0, "assistant", "Hello."), (None, 0, "user", "Who?"), (None, 1, "assistant", "I.")]
    talks = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)
    plans = {r["conv_id"]: tuple(r)[1:] for r in plan_repairs(talks).collect()}
    assert plans == {1: (1, 0, 1, 1, 1, 4, "KKDKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 1, 1, "KR"),
                     4: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    kept = [tuple(r) for r in repaired_turns(talks, plan_repairs(talks)).collect() if r["conv_id"] == 3]
    assert kept == [(3, 0, "user", "Hm."), (3, 1, "assistant", "Yes!")]
    wanted = spark.createDataFrame([(3,), (3,), (9,)], "conv_id long")
    report = {r["conv_id"]: r for r in repair_report(talks, wanted).collect()}
    assert report[3]["repaired_sha256"] == hashlib.sha256(b"user:Hm.\nassistant:Yes!").hexdigest()
    assert tuple(report[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert plan_repairs(talks.limit(0)).count() == 0 and len(report) == 2
