"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from ratecraft.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, ID string"


def cheapest(turns):
    """Uniform-cost search over whole edit strings, in order of cost and then alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        state = roles[-1:]
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, letters
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        heapq.heappush(queue, (cost + 5, letters + "I", at, roles + due))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, roles))
            if fault != repair.GONE:
                more = 5 * (fault == repair.CUT)
                heapq.heappush(queue, (cost + 1 + more, letters + "R", at + 1, roles + due))
                if role == due or role == "s" and not roles:
                    heapq.heappush(queue, (cost + more, letters + "K", at + 1, roles + role))
    raise AssertionError


def test_search_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(3)
    for n in [*range(9)] * 60 + [31, 32, 33, 64, 65, 150] * 4:
        turns = [(rng.choice("uuuaaas t"), rng.choice(["", "", "", "", repair.GONE, repair.CUT])) for _ in range(n)]
        assert repair.cheapest_edits(turns) == cheapest(turns)


def test_long_sound_conversation_is_kept():
    assert repair.cheapest_edits([("s", ""), *[("u", ""), ("a", "")] * 5000]) == (0, "K" * 10001)


def test_repair_of_whole_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "assistant", "Two"),
            (3, None, None, None), (3, 2, "user", " \n"), (4, 1, "assistant", "Late."), (4, None, "user", "First!"), (None, 1, "user", "Who?")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = repair.find_repairs(turns)
    got = {r.id: tuple(r)[1:] for r in found.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 6, "DDD"), 3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "KK"),
                   None: (0, 0, 0, 0, 0, 2, "D")}
    repaired = repair.apply_repairs(turns, found)
    assert [(r.role, r.text) for r in repaired.where("id = 4").collect()] == [("user", "First!"), ("assistant", "Late.")]
    codes = {r.id: r.sha256 for r in repair.fingerprints(repaired).collect()}
    assert codes == {1: hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest(),
                     4: hashlib.sha256(b"user:First!\nassistant:Late.").hexdigest()}
    nothing = turns.limit(0)
    assert repair.find_repairs(nothing).count() == repair.apply_repairs(nothing, found.limit(0)).count() == 0


def test_inserted_and_renamed_turns(spark):
    turns = spark.createDataFrame([(1, i, "user", f"Part {i}.") for i in range(4)], "conv_id long, turn int, role string, text string")
    found = repair.find_repairs(turns)
    assert found.first()[-2:] == (2, "KRKR")
    assert [r.role for r in repair.apply_repairs(turns, found).collect()] == ["user", "assistant"] * 2
