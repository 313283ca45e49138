"""Repair the structure of conversations at the least cost.

A well-formed conversation has at most one system turn, first, and then user and assistant
turns that alternate from the first user to the last assistant.  What it takes to get there is
found by dynamic programming over a conversation's turns in order.  All turns of a conversation
go to one partition, sorted, and stream through the tasks in Arrow batches.  The first pass runs
from the last turn to the first and leaves on each turn the best way on from every state, in 16
bits; the second runs from the first turn to the last and follows them.  Between the passes
Spark's own sort holds the turns and spills them as needed, so a task only ever keeps the state
of one place in one conversation, however long that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# What can be done with a turn, what it costs, and the cost of keeping a turn that was cut off.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# States of a conversation so far: nothing, system, user or assistant last.  From each, the roles
# that may come next lead to these states.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
PROPER_PAIRS = ("su", "ua", "au")
# A plan holds one of these for each state: turns to insert first, then what to do with this one.
MOVES = [(inserts, edit) for inserts in range(3) for edit in (DELETE, KEEP, REROLE)]
# The end: no more is needed after an assistant or without any turn, else insertions.
ENDS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

WORD = r"[^\x20\x09-\x0D]"


def _inserted(state: int, times: int) -> tuple[list[str], int]:
    """The roles of ``times`` turns inserted at ``state``, and the state after them."""
    roles = []
    for _ in range(times):
        role = next(role for role in NEXT[state] if role in ROLES)
        roles.append(ROLES[role])
        state = NEXT[state][role]
    return roles, state


@lru_cache(maxsize=100_000)
def _step_back(ahead: tuple[tuple[int, int], ...], role: str, must_go: bool, truncated: bool) -> tuple[tuple[tuple[int, int], ...], int]:
    """The plan for one turn, and what lies ahead of it from each state.

    ``ahead`` holds, per state, the least cost of the turns after this one and the rank of
    their edits' initials among all states, in the order of strings.  Costs count from the
    cheapest state, so few different arguments ever occur.
    """
    best = []
    for state in NEXT:
        ways = []
        for code, (inserts, edit) in enumerate(MOVES):
            _, at = _inserted(state, inserts)
            if edit != DELETE:
                new_role = role if edit == KEEP else next(role for role in NEXT[at] if role in ROLES)
                if must_go or new_role not in NEXT[at]:
                    continue
                at = NEXT[at][new_role]
            cost = inserts * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if truncated and edit != DELETE else 0)
            ways.append((cost + ahead[at][0], INSERT * inserts + edit, ahead[at][1], code))
        best.append(min(ways))
    names = sorted({way[1:3] for way in best})
    least = min(way[0] for way in best)
    plan = sum(way[3] << 4 * state for state, way in enumerate(best))
    return tuple((way[0] - least, names.index(way[1:3])) for way in best), plan


def _with_plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in reverse order, each with its ``plan``."""
    end = tuple((COSTS[INSERT] * inserts, inserts) for inserts in ENDS.values())
    last, ahead = object(), end
    for batch in batches:
        plans = []
        for conversation, role, fault in zip(batch["conversation"], batch["role"], batch["fault"]):
            if conversation != last:
                last, ahead = conversation, end
            ahead, plan = _step_back(ahead, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
            plans.append(plan)
        yield batch.assign(plan=plans)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the plans of turns in order; inserted turns become rows of their own."""
    last, state = None, START
    for batch in batches:
        rows = []

        def insert(times: int) -> None:
            nonlocal state
            roles, state = _inserted(state, times)
            rows.extend((last[0], None, INSERT, role, "", None, None) for role in roles)

        for conversation, turn, given, text, fault, plan in zip(*(batch[c] for c in ("conversation", "turn", "role", "text", "fault", "plan"))):
            if last is None or conversation != last[0]:
                if last is not None:
                    insert(ENDS[state])
                last, state = (conversation,), START
            inserts, edit = MOVES[plan >> 4 * state & 15]
            insert(inserts)
            role = given
            if edit == REROLE:
                (role,), state = _inserted(state, 1)
            elif edit == KEEP:
                state = NEXT[state][given[:1]]
            rows.append((conversation, turn, edit, role, text, fault, given))
        yield pd.DataFrame(rows, columns=["conversation", "turn", "edit", "role", "text", "fault", "given_role"])
    if last is not None and ENDS[state]:
        roles, _ = _inserted(state, ENDS[state])
        rows = [(last[0], None, INSERT, role, "", None, None) for role in roles]
        yield pd.DataFrame(rows, columns=["conversation", "turn", "edit", "role", "text", "fault", "given_role"])


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, turn, edit, role, text, fault, given_role): every turn with its edit, and those inserted.

    ``edit`` is K (kept), R (given the role that fits), D (deleted) or I (inserted, without
    text); the repaired conversation is all but the deleted.  A turn's ``fault`` is ``blank``
    (no word), else ``duplicate`` (same role and text as an earlier turn), else ``truncated``
    (its last word lacks a final mark).  Blank and duplicate turns always go.  Of equally cheap
    repairs the first in the order of the edits' letters is taken.

    Turns are ordered by ``turn``, nulls first, then role and text, so ties have a fixed order
    and repeated rows stand side by side.  Null roles and texts count as one space, and a null
    ``key`` as a conversation of its own.  ``conversation`` and ``turn`` are given as text.
    The rows of a conversation lie in one partition in their order.  An empty table gives none.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(key).cast("string").alias("conversation"), F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # One shuffle serves the search for duplicates, both passes and their sorts.
    rows = rows.repartition("conversation")
    seen = F.row_number().over(W.partitionBy("conversation", "role", "text").orderBy(order[0])) > 1
    fault = F.when(~F.col("text").rlike(WORD), "blank").when(F.col("seen"), "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    rows = rows.withColumn("seen", seen).withColumn("fault", fault)
    backwards = [F.desc_nulls_first("conversation"), F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("seen")]
    planned = rows.sortWithinPartitions(*backwards).select("conversation", "turn", "role", "text", "fault", "seen")
    planned = planned.mapInPandas(_with_plans, f"conversation string, turn {dict(rows.dtypes)['turn']}, role string, text string, fault string, seen boolean, plan int")
    forwards = planned.sortWithinPartitions(F.asc_nulls_last("conversation"), *order, "seen")
    forwards = forwards.select("conversation", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "plan")
    result = "conversation string, turn string, edit string, role string, text string, fault string, given_role string"
    return forwards.mapInPandas(_repaired, result)


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, whose turns come in order; only its counts and its edits are kept."""
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    report = None

    def finish() -> list:
        first, last, distinct = report["turns"]
        gaps = last - first + 1 - distinct if distinct else 0
        counts = [report[name] for name in names[2:7]]
        return [report["conversation"], gaps, *counts, report["audit"].decode(), report["digest"].hexdigest()]

    for batch in batches:
        done = []
        for conversation, turn, edit, role, text, fault, given in zip(*(batch[c] for c in batch.columns)):
            if report is None or conversation != report["conversation"]:
                if report is not None:
                    done.append(finish())
                report = dict.fromkeys(names[2:7], 0) | {
                    "conversation": conversation, "turns": (0, 0, 0), "audit": bytearray(), "digest": hashlib.sha256(), "given": "", "begun": False,
                }
            if turn is not None and (not report["turns"][2] or int(turn) != report["turns"][1]):
                first, _, distinct = report["turns"]
                report["turns"] = (first if distinct else int(turn), int(turn), distinct + 1)
            if fault is not None:
                report[fault] += 1
            if given is not None:
                report["illegal"] += report["given"] != "" and report["given"] + given[:1] not in PROPER_PAIRS
                report["given"] = given[:1]
            report["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            report["audit"] += edit.encode()
            if edit != DELETE:
                report["digest"].update(("\n" * report["begun"] + f"{role}:{text}").encode())
                report["begun"] = True
        yield pd.DataFrame(done, columns=names)
    if report is not None:
        yield pd.DataFrame([finish()], columns=names)


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation of ``turns``: its faults, what their repair costs, and a digest of the result.

    (``key``, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): ``gaps``
    counts turn numbers missing between the first and the last, the next three the turns with
    that fault, and ``illegal`` neighbouring turns whose roles don't follow each other.
    ``audit`` is the letters of all edits in order, and the digest that of the repaired
    ``role:text`` lines.  See :func:`repair_conversations` for nulls and ties.
    """
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    report = repair_conversations(turns, key, turn, role, text).mapInPandas(
        _reported, f"conversation string, {counts}, audit string, repaired_sha256 string"
    )
    return report.withColumn("conversation", F.col("conversation").cast(turns.schema[key].dataType)).withColumnRenamed("conversation", key)
