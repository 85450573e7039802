"""Repairs the structure of conversations: turns must alternate between user and assistant, after an optional system turn.

Each turn is one symbol: its role and its first fault. A run of equal symbols is one step of a dynamic programme over the
four states of the wanted order. The costs of a symbol are a min-plus matrix, and its binary powers, which are kept, carry
costs back over a run of any length. The choices are then unrolled from the first turn on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
#: Costs of edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
KEPT, REROLED, DELETED, INSERTED = "K", "R", "D", "I"
#: Conversations returned together.
CONVERSATIONS = 1000

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_COMPLETE = (0, 3)
_STATES = range(4)
_NEVER = float("inf")

Matrix = tuple[tuple[float, ...], ...]
Symbol = tuple[str, str]  # the role's initial; the fault's name, or nothing

FOUND = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


def _ahead(costs: Matrix, left: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost from each state on, when ``left`` is the cost from the state that follows."""
    return tuple(min(costs[i][k] + left[k] for k in _STATES) for i in _STATES)


#: The state after an inserted turn; only one of user and assistant can follow in each state.
_INSERTED = {state: after for (state, role), after in _NEXT.items() if role in ROLES}


@lru_cache(maxsize=None)
def _insertions() -> Matrix:
    """Cost of reaching a state from another by inserted turns alone."""
    steps = tuple(tuple(0 if i == j else INSERT if _INSERTED[i] == j else _NEVER for j in _STATES) for i in _STATES)
    return _product(_product(steps, steps), _product(steps, steps))


@lru_cache(maxsize=None)
def _edits(symbol: Symbol, state: int) -> tuple[tuple[str, int, int], ...]:
    """What can be done with a turn in a state: the edit's letter, its cost and the state after it."""
    initial, fault = symbol
    edits = [(DELETED, DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if (state, initial) in _NEXT:
            edits.append((KEPT, extra, _NEXT[state, initial]))
        edits += [(REROLED, REROLE + extra, _NEXT[state, role]) for role in ROLES if (state, role) in _NEXT]
    return tuple(edits)


@lru_cache(maxsize=10_000)
def _power(symbol: Symbol, exponent: int) -> Matrix:
    """Costs of 2 ** ``exponent`` turns of one symbol, with insertions before each."""
    if exponent:
        return _product(_power(symbol, exponent - 1), _power(symbol, exponent - 1))
    turn = tuple(tuple(min((cost for _, cost, after in _edits(symbol, i) if after == j), default=_NEVER) for j in _STATES) for i in _STATES)
    return _product(_insertions(), turn)


@lru_cache(maxsize=50_000)
def cheapest_edits(symbols: tuple[Symbol, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that put turns in order; of equally cheap ones, the first in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = [_ahead(_insertions(), tuple(0 if state in _COMPLETE else _NEVER for state in _STATES))]
    for symbol, length in reversed(runs):
        left = costs[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                left = _ahead(_power(symbol, exponent), left)
        costs.append(left)
    total, state, letters = costs.pop()[0], 0, []
    for symbol, length in runs:
        left = [costs.pop()]
        for _ in range(length):
            left.append(_ahead(_power(symbol, 0), left[-1]))
        while len(left) > 1:
            after, here = left[-2:]
            choices = [(edit, to) for edit, cost, to in _edits(symbol, state) if cost + after[to] == here[state]]
            if INSERT + here[_INSERTED[state]] == here[state]:
                choices.append((INSERTED, _INSERTED[state]))
            letter, state = min(choices)
            letters.append(letter)
            if letter != INSERTED:
                left.pop()
    while state not in _COMPLETE:
        letters.append(INSERTED)
        state = _INSERTED[state]
    return int(total), "".join(letters)


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, or nothing."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def _repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that the edits leave."""
    rest, left = iter(turns), []
    for letter in audit:
        role, text = (None, "") if letter == INSERTED else next(rest)
        if letter != DELETED:
            wanted = "assistant" if left and left[-1][0][:1] == "u" else "user"
            left.append((role if letter == KEPT else wanted, text))
    return left


def _repair(rows: list[tuple]) -> tuple:
    """The values of ``FOUND`` for the rows of one conversation: its key, the turn's number, role and text."""
    turns = [row[2:] for row in rows]
    faults, initials = _faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    known = {row[1] for row in rows if row[1] is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, [{"role": role, "text": text} for role, text in _repaired(turns, audit)]


def repair_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that mend it, and the ``repaired`` turns.

    Turns are read in the order of ``turn``, null first, then role and text. A repaired conversation is empty, or user and
    assistant alternate in it from a user turn to an assistant turn, with at most one system turn before them; roles are told
    by their first letter. ``blank`` turns hold white space only, ``duplicate`` ones repeat an earlier role and text, and
    ``truncated`` ones do not end in ``SENTENCE_ENDS``; a turn counts for the first of these only. ``gaps`` are the numbers
    missing between the lowest and the highest turn, and ``illegal`` counts neighbours that may not follow each other.
    ``audit`` has a letter for each edit in order: keep, rerole, delete, or insert an empty turn. Blank and duplicate turns
    are always deleted.

    A null role or text counts as one blank. Rows that repeat a turn are turns of their own, and rows without a conversation
    form one. Other columns are ignored. An empty table gives no rows. A task holds one conversation at a time, as
    the result does.
    """
    named = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
        *(F.coalesce(F.col(name), F.lit(" ")).alias(alias) for name, alias in ((role, "role"), (text, "text"))),
    )
    kind = f"conversation {named.schema['conversation'].dataType.simpleString()}, {FOUND}"
    ordered = named.repartition("conversation").sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.types[0], *[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        repaired = ((key, *_repair(list(group))) for key, group in groupby(rows, itemgetter(0)))
        while found := list(islice(repaired, CONVERSATIONS)):
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*found), types)], names)

    names = [field.split()[0] for field in kind.split(", ")]
    return ordered.mapInArrow(repair, kind).withColumnRenamed("conversation", conversation)


def repair_digests(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """What ``repair_conversations`` finds, with the repaired turns as a digest of lines ``role:text``."""
    found = repair_conversations(turns, conversation, turn, role, text)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
