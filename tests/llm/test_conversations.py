"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

from loglens.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(initials, faults):
    """Cheapest edits by exhaustive search, ties by the letters."""
    heap, n = [(0, "", 0, "")], len(initials)
    while heap:
        cost, audit, i, left = heapq.heappop(heap)
        if i == n and SOUND.fullmatch(left):
            # Equal costs leave the heap in the order of their letters, so this is the first.
            return cost, audit
        if len(audit) > 2 * n + 2:
            continue
        after = [(cost + 3, audit + "I", i, left + r) for r in "ua"]
        if i < n:
            extra = 3 if faults[i] == "truncated" else 0
            after.append((cost + 4, audit + "D", i + 1, left))
            if faults[i] not in ("blank", "duplicate"):
                after.append((cost + extra, audit + "K", i + 1, left + initials[i]))
                after += [(cost + 3 + extra, audit + "R", i + 1, left + r) for r in "ua"]
        for node in after:
            if re.fullmatch(r"s?(ua)*u?", node[3]):
                heapq.heappush(heap, node)
    raise AssertionError


def test_equals_a_search_over_all_edits():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randrange(6)
        initials = "".join(draw.choice("suuaa-") for _ in range(n))
        faults = [draw.choice(["none"] * 4 + ["blank", "duplicate", "truncated"]) for _ in range(n)]
        found = C.cheapest_repair(initials, faults)
        assert (found.cost, found.audit) == plain_repair(initials, faults), (initials, faults)
        assert SOUND.fullmatch(found.roles.replace("-", ""))


def test_repairs_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes."),
        (2, None, "system", "Be brief."), (2, 3, "assistant", "Cut of"), (2, 3, "assistant", "Cut of"), (2, 7, None, "Who?"),
        (3, 0, "user", " \n"), (3, 1, "user", None), (None, None, None, None), (None, 5, "", "x" * 100_000 + "!"),
        (4, 0, "user", "a. "),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, pos string").repartition(3)
    examined = C.examined_turns(turns)
    repairs = C.cheapest_repairs(examined)
    found = {r["conv_id"]: r for r in repairs.collect()}
    counts = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        # Deleting all but the system turn's successors costs more than moving roles.
        2: (3, 0, 1, 1, 3, *plain_repair("saa-", ["none", "truncated", "duplicate", "none"])),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 1, 0, 0, 1, *plain_repair("--", ["blank", "none"])),
        4: (0, 0, 0, 1, 0, 4, "D"),
    }
    turns = {}
    for r in C.repaired_turns(examined, repairs).orderBy("place").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns[1] == [("user", "Hello."), ("assistant", "Yes.")] and 3 not in turns
    for told in turns.values():
        assert SOUND.fullmatch("".join(role[0] for role, _ in told))
    assert C.cheapest_repairs(C.examined_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
