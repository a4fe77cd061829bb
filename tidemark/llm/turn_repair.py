"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each row is kept, given another role or
deleted, and empty turns may be inserted; the cheapest edits win, and among
equally cheap ones the first in the order of their letters.

Both are one integer minimum. An edit weighs a whole number whose high digits
hold its cost and whose low digits hold its letters at the row's own place, with
zeros where a row has fewer letters. Sums of such weights compare first by cost,
then like the strings of letters, so the shortest path through the states of the
grammar is the answer, without any comparison of paths.

Null roles and texts count as one space, rows without a turn number come first,
and rows of the same turn stand in the order of role and text. Repeated rows are
duplicates like any other. A conversation is one row of the result, so it has to
fit into a task; the time is linear in its length.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What may follow: nothing yet, a system, a user and an assistant turn; only the first and last may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
# Letters of the edits in ASCII order; zero stands for no letter.
LETTERS = "\0DIKR"
DIGIT_BITS = 3
LETTERS_PER_ROW = 3
ROW_BITS = DIGIT_BITS * LETTERS_PER_ROW
# Rows whose letters share one number; what came before them shrinks to its rank among the four states.
BLOCK_ROWS = 64
RANK_BITS = 2

REPAIR = "struct<faults:string,cost:long,audit:string,turns:array<struct<row:int,role:string>>>"


def _letters_number(letters: str) -> int:
    number = 0
    for letter in letters.ljust(LETTERS_PER_ROW, "\0"):
        number = number << DIGIT_BITS | LETTERS.index(letter)
    return number


def _with_inserts(state: str) -> list[tuple[str, int, str]]:
    """States reached by inserting up to two turns, with the cost and letters."""
    reached = [(state, 0, "")]
    for _ in range(LETTERS_PER_ROW - 1):
        last, cost, letters = reached[-1]
        reached.append((FOLLOWS[last][-1], cost + INSERT_COST, letters + "I"))
    return reached


@lru_cache(maxsize=None)
def _edits(role: str, fault: str) -> list[tuple[str, str, int, int]]:
    """Cheapest edits of a row between any two states: from, to, cost and number of the letters."""
    best: dict[tuple[str, str], tuple[int, int]] = {}
    for start in FOLLOWS:
        for state, cost, letters in _with_inserts(start):
            ways = [(state, DELETE_COST, "D")]
            if fault not in ("b", "d"):
                left = TRUNCATED_COST if fault == "t" else 0
                ways += [(r, KEEP_COST + left, "K") for r in FOLLOWS[state] if r == role]
                ways += [(r, REROLE_COST + left, "R") for r in FOLLOWS[state] if r in ROLES]
            for end, more, letter in ways:
                weight = cost + more, _letters_number(letters + letter)
                best[start, end] = min(best.get((start, end), weight), weight)
    return [(*states, *weight) for states, weight in best.items()]


def _endings() -> list[tuple[str, str, int, int]]:
    return [(s, end, cost, _letters_number(letters)) for s in FOLLOWS for end, cost, letters in _with_inserts(s) if end in MAY_END]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best repair, for the first letters of the roles and one fault sign a row."""
    steps = [_edits(role, fault) for role, fault in zip(roles, faults)] + [_endings()]
    values, blocks = {"": 0}, []
    low = ROW_BITS * BLOCK_ROWS + RANK_BITS
    for first in range(0, len(steps), BLOCK_ROWS):
        # Only the order of the paths so far matters from here on.
        by_letters = sorted(values, key=lambda s: values[s] & ((1 << low) - 1))
        values = {s: values[s] >> low << low | rank << (low - RANK_BITS) for rank, s in enumerate(by_letters)}
        for place, step in enumerate(steps[first : first + BLOCK_ROWS], 1):
            shift = ROW_BITS * (BLOCK_ROWS - place)
            reached: dict[str, int] = {}
            for start, end, cost, letters in step:
                if start in values:
                    value = values[start] + (cost << low) + (letters << shift)
                    if end not in reached or value < reached[end]:
                        reached[end] = value
            values = reached
        blocks.append((by_letters, values))
    state = min(values, key=values.__getitem__)
    cost, audit = values[state] >> low, []
    for by_letters, reached in reversed(blocks):
        value = reached[state]
        shifts = range(ROW_BITS * BLOCK_ROWS - DIGIT_BITS, -1, -DIGIT_BITS)
        audit.append("".join(LETTERS[value >> shift & 7] for shift in shifts).replace("\0", ""))
        state = by_letters[value >> (low - RANK_BITS) & 3]
    return cost, "".join(reversed(audit))


def _edited(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Rows and new roles of the repaired turns; no row for an inserted turn, no role for a kept one."""
    turns, row, state = [], 0, ""
    for letter in audit:
        if letter != "D":
            state = roles[row] if letter == "K" else FOLLOWS[state][-1]
            turns.append((None if letter == "I" else row, None if letter == "K" else ROLES[state]))
        row += letter != "I"
    return turns


def _repair(initials: pd.Series, shapes: pd.Series, digests: pd.Series) -> pd.DataFrame:
    rows = []
    for roles, shape, keys in zip(initials, shapes, digests):
        seen, faults = set(), []
        for sign, key in zip(shape, keys):
            faults.append("d" if sign != "b" and key in seen else sign)
            seen.add(key)
        cost, audit = cheapest_edits(roles, faults)
        turns = [{"row": row, "role": role} for row, role in _edited(roles, audit)]
        rows.append(("".join(faults), cost, audit, turns))
    return pd.DataFrame(rows, columns=["faults", "cost", "audit", "turns"])


def _shape(text: Column) -> Column:
    """b for a blank text, t for one that doesn't end like a sentence, else a dot."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", "b").when(last.isin(".", "!", "?"), ".").otherwise("t")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    gaps counts the turn numbers that are missing between the first and the
    last; blank, duplicate and truncated count rows by their first fault;
    illegal counts neighbours whose roles may not follow each other. cost and
    audit tell the edits, repaired holds the turns after them.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("rows")
    )
    joined = lambda sign: F.array_join(F.transform("rows", sign), "")
    known = F.array_compact(F.col("rows.turn"))
    missing = F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known))
    digest = lambda r: F.sha2(F.encode(F.concat_ws(":", F.char_length(r["role"]).cast("string"), r["role"], r["text"]), "utf-8"), 256)
    read = chats.select(
        "conv_id",
        "rows",
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        joined(lambda r: F.rpad(F.substring(r["role"], 1, 1), 1, " ")).alias("initials"),
        joined(lambda r: _shape(r["text"])).alias("shapes"),
        F.transform("rows", digest).alias("digests"),
    ).withColumn("repair", F.pandas_udf(_repair, REPAIR)("initials", "shapes", "digests"))
    count = lambda sign: F.char_length(F.regexp_replace("repair.faults", f"[^{sign}]", "")).cast("long")
    # Every first letter of an allowed pair goes; the last row is no pair's first.
    illegal = F.char_length(F.regexp_replace("initials", "s(?=u)|u(?=a)|a(?=u)", "")) - 1
    turn = lambda t: F.struct(
        F.coalesce(t["role"], F.get("rows", t["row"])["role"]).alias("role"),
        F.coalesce(F.get("rows", t["row"])["text"], F.lit("")).alias("text"),
    )
    return read.select(
        "conv_id",
        "gaps",
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        illegal.cast("long").alias("illegal"),
        F.col("repair.cost").alias("cost"),
        F.col("repair.audit").alias("audit"),
        F.transform("repair.turns", turn).alias("repaired"),
    )
