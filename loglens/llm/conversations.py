"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Each row is kept, given another role or deleted, and empty
turns may be inserted.  A repair is one whole number: its cost stands in the
high digits, and below them one digit for each edit, in order, zeros after the
last.  The smallest number is thus the cheapest repair, and of equally cheap ones
the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sequences import number_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of each truncated row that isn't deleted
DIGIT = {DELETE: 1, INSERT: 2, KEEP: 3, REROLE: 4}  # in alphabetical order
LETTER = {digit: letter for letter, digit in DIGIT.items()}
DIGIT_BITS = 3

#: What may follow: at the start, after a system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
NEW_ROLE = "uuau"  # of a turn that is inserted or given another role there
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

FAULTS = ("none", "blank", "duplicate", "truncated")
INITIALS = "sua-"
PIECE = 10_000  # rows whose codes are put together at a time


class Repair(NamedTuple):
    cost: int
    audit: str  # one letter for each edit
    roles: str  # the initial that each edit leaves; "-" for a deletion


def cheapest_repair(initials: str, faults: list[str]) -> Repair:
    """The cheapest repair of one conversation.

    Goes backwards over the rows, with one number for each state that the turns
    before may have left.  Numbers have a digit for each row and one for each
    inserted turn, so the time grows with the square of the number of rows.
    """
    n = len(initials)
    # Deleting all rows costs COST[DELETE] * n; a repair with more insertions than that pays for is never the cheapest.
    low = DIGIT_BITS * (n + COST[DELETE] * n // COST[INSERT] + 4)
    digits = (1 << low) - 1
    never = 1 << (low + 64)

    def then(edit: str, rest: int, extra: int = 0) -> int:
        """``edit`` followed by ``rest``."""
        if rest >= never:
            return never
        cost = (rest >> low) + COST[edit] + extra
        return (cost << low) + (DIGIT[edit] << (low - DIGIT_BITS)) + ((rest & digits) >> DIGIT_BITS)

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):  # one missing pair of turns at most
            best = [min(best[state], then(INSERT, best[NEXT[state][NEW_ROLE[state]]])) for state in range(4)]
        return best

    best = with_insertions([0 if state in ENDS else never for state in range(4)])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        options = [[then(DELETE, rest)] for rest in best]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            for state in range(4):
                options[state].append(then(REROLE, best[NEXT[state][NEW_ROLE[state]]], extra))
                if initial in NEXT[state]:
                    options[state].append(then(KEEP, best[NEXT[state][initial]], extra))
        best = with_insertions([min(of_state) for of_state in options])

    shifts = range(low - DIGIT_BITS, -1, -DIGIT_BITS)
    audit = "".join(LETTER.get((best[0] >> shift) & (1 << DIGIT_BITS) - 1, "") for shift in shifts)
    state, row, roles = 0, 0, []
    for edit in audit:
        role = "-" if edit == DELETE else initials[row] if edit == KEEP else NEW_ROLE[state]
        state = state if edit == DELETE else NEXT[state][role]
        row += edit != INSERT
        roles.append(role)
    return Repair(best[0] >> low, audit, "".join(roles))


def _repairs(codes: pd.Series) -> pd.DataFrame:
    """The repair of each conversation, given one letter for each of its rows."""
    out = []
    for letters in codes:
        numbers = [ord(letter) - 65 for letter in letters]
        initials = "".join(INITIALS[i % 4] for i in numbers)
        found = cheapest_repair(initials, [FAULTS[i // 4] for i in numbers])
        illegal = sum(initials[i : i + 2] not in SOUND_PAIRS for i in range(len(initials) - 1))
        row, left = 0, []
        for edit, role in zip(found.audit, found.roles):
            if edit != DELETE:
                left.append((None if edit == INSERT else row, role if edit in (INSERT, REROLE) else None))
            row += edit != INSERT
        out.append((illegal, found.cost, found.audit, [r for r, _ in left], [role and ROLES[role] for _, role in left]))
    return pd.DataFrame(out, columns=["illegal", "cost", "audit", "kept_rows", "new_roles"])


def examined_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault, pos)``: the rows in order, each with its first fault.

    Conversations follow each other, each by turn, missing ones first, then by
    role and text; ``pos`` numbers all rows.  A row is blank without any
    character but ASCII whitespace, a duplicate if its role and text came
    earlier, and truncated if it doesn't end a sentence.  NULL as role or text
    counts as one space.  Rows without ``conv_id`` are one conversation.  Other
    columns are ignored.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", FAULTS[1]).when(F.col("copy") > 1, FAULTS[2]).when(~last.isin(".", "!", "?"), FAULTS[3]).otherwise(FAULTS[0])
    )
    rows = rows.withColumn("copy", copies).withColumn("fault", fault)
    return number_rows(rows, [F.col(name) for name in ("conv_id", "turn", "role", "text", "copy")]).drop("copy")


def cheapest_repairs(examined: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`examined_turns`: its faults and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last one,
    ``illegal`` the neighbours whose roles may not follow each other.  ``audit``
    has the initials of the edits in order.  ``kept_rows`` and ``new_roles``
    describe the repaired turns: the place of the row that each comes from, NULL
    where inserted, and its role where that is new.  ``first_pos`` is the
    ``pos`` of the conversation's first row.
    """
    initial = F.array_position(F.array(*map(F.lit, INITIALS[:3])), F.substring("role", 1, 1))
    # From 1, the place of the initial comes to 0 for a system turn; other roles come last.
    number = F.when(initial == 0, 3).otherwise(initial - 1) + 4 * (F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1)
    coded = examined.select("conv_id", "turn", "pos", "fault", F.char(number + 65).alias("code"))

    def joined(values: str, order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, values))), lambda v: v[values]), "")

    faults = [F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in FAULTS[1:]]
    pieces = coded.groupBy("conv_id", F.floor(F.col("pos") / PIECE).alias("piece")).agg(
        joined("code", "pos").alias("code"), F.min("pos").alias("first_pos"), *faults
    )
    found = pieces.groupBy("conv_id").agg(
        joined("code", "piece").alias("code"), F.min("first_pos").alias("first_pos"), *(F.sum(fault).alias(fault) for fault in FAULTS[1:])
    )
    spans = coded.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), F.min("pos").alias("first_pos"))
    repair = F.pandas_udf(_repairs, "illegal long, cost long, audit string, kept_rows array<int>, new_roles array<string>")
    found = found.join(spans.drop("conv_id"), "first_pos").withColumn("repair", repair("code"))
    return found.select("conv_id", "first_pos", "gaps", *FAULTS[1:], "repair.*")


def repaired_turns(examined: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, first_pos, place, role, text)``: the turns of the repaired conversations, in the order of ``place``."""
    turns = repairs.select("conv_id", "first_pos", F.posexplode(F.arrays_zip("kept_rows", "new_roles")).alias("place", "edit"))
    turns = turns.select("conv_id", "first_pos", "place", (F.col("first_pos") + F.col("edit.kept_rows")).alias("pos"), F.col("edit.new_roles").alias("new_role"))
    kept = turns.where("pos IS NOT NULL").join(examined.select("pos", "role", "text"), "pos")
    kept = kept.select("conv_id", "first_pos", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = turns.where("pos IS NULL").select("conv_id", "first_pos", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.union(inserted)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``(first_pos, digest)``: for each conversation of :func:`repaired_turns` the SHA-256 of its ``role:text`` lines.

    The lines pass one by one, so a long conversation needs no more memory.
    """
    rows = turns.select("first_pos", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = rows.repartition("first_pos").sortWithinPartitions("first_pos", "place").select("first_pos", "line")
    return ordered.mapInPandas(_digests, "first_pos long, digest string")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for first_pos, line in zip(batch["first_pos"], batch["line"]):
            if first_pos == current:
                digest.update(b"\n")
            else:
                done.append((current, digest.hexdigest()))
                current, digest = first_pos, hashlib.sha256()
            digest.update(line.encode())
        yield pd.DataFrame([d for d in done if d[0] is not None], columns=["first_pos", "digest"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["first_pos", "digest"])
