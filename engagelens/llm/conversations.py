"""Repair of conversations whose turns are missing, blank, repeated, cut off or misattributed.

A repaired conversation may open with one system turn; after it, user and assistant take
turns, the assistant last. The cheapest edits that lead there are a shortest path over a
lattice: one layer for each turn, and in each layer what may come next. Costs are whole
numbers.

The path is found by the auction algorithm. Every place has a price, at most the cost from
there to the end. A path is extended over an arc whose cost and far price add up to the
price of its last place; where there is none, the price rises to the least such sum and the
path contracts by one place. Starts are taken from the end of the conversation backwards,
so that prices behind each start have already converged and the work grows with the
number of turns. The converged prices show which arcs lie on cheapest paths, and following
those by the first letter gives the first of all cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a cut-off turn costs on top if it stays.
TRUNCATED_COST = 3

#: What may come next: anything, the first user turn, an assistant turn, or a user turn or the end.
_START, _OPENED, _ASKED, _ANSWERED = range(4)
_NEXT = {_START: ("u", _ASKED), _OPENED: ("u", _ASKED), _ASKED: ("a", _ANSWERED), _ANSWERED: ("u", _ASKED)}
_ROLES = {"u": "user", "a": "assistant"}

#: A turn is coded as its role's initial, in upper case if it is cut off, or as this if it must go.
_GONE = "-"
_OTHER = "o"

Place = tuple[int, int]


def _arcs(turns: str, place: Place) -> list[tuple[str, int, Place]]:
    """Edits that are possible at a place, by letter: letter, cost and where they lead."""
    at, state = place
    role, after = _NEXT[state]
    insert = (INSERT, _COSTS[INSERT], (at, after))
    if at == len(turns):
        return [insert]
    arcs = [(DELETE, _COSTS[DELETE], (at + 1, state)), insert]
    turn = turns[at]
    if turn == _GONE:
        return arcs
    more = TRUNCATED_COST if turn.isupper() else 0
    turn = turn.lower()
    if turn == role:
        arcs.append((KEEP, _COSTS[KEEP] + more, (at + 1, after)))
    elif turn == "s" and state == _START:
        arcs.append((KEEP, _COSTS[KEEP] + more, (at + 1, _OPENED)))
    if turn != role:
        arcs.append((REROLE, _COSTS[REROLE] + more, (at + 1, after)))
    return arcs


def _is_end(turns: str, place: Place) -> bool:
    return place[0] == len(turns) and place[1] in (_START, _ANSWERED)


def _prices(turns: str) -> list[list[int]]:
    """The cost from every place to the end, by the auction algorithm."""
    prices = [[0] * 4 for _ in range(len(turns) + 1)]
    settled = [[_is_end(turns, (at, state)) for state in range(4)] for at in range(len(turns) + 1)]
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            # No place is nearer to the end than the nearest one of the next layer.
            prices[at] = [min(prices[at + 1])] * 4
        for start in range(4):
            path = [(at, start)]
            while not settled[path[-1][0]][path[-1][1]]:
                here = path[-1]
                sums = [(cost + prices[to[0]][to[1]], to) for _, cost, to in _arcs(turns, here)]
                least, to = min(sums)
                if prices[here[0]][here[1]] < least:
                    prices[here[0]][here[1]] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(to)
            for layer, state in path:
                settled[layer][state] = True
    return prices


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of several, the first in ASCII order."""
    prices = _prices(turns)
    place, letters = (0, _START), []
    while not _is_end(turns, place):
        price = prices[place[0]][place[1]]
        for letter, cost, to in _arcs(turns, place):
            if cost + prices[to[0]][to[1]] == price:
                letters.append(letter)
                place = to
                break
    return prices[0][_START], "".join(letters)


#: Most conversations are short and alike in form, so that few have to be solved.
_short_edits = lru_cache(1 << 16)(cheapest_edits)


class _Repaired:
    """Hash of the repaired turns, fed with the original ones in order."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, _START
        self.hash, self.separator = sha256(), b""

    def _add(self, role: str, text: str) -> None:
        self.hash.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def inserts(self) -> None:
        while self.edits[self.at : self.at + 1] == INSERT:
            role, self.state = _NEXT[self.state]
            self._add(_ROLES[role], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.inserts()
        edit = self.edits[self.at]
        self.at += 1
        if edit == DELETE:
            return
        due, after = _NEXT[self.state]
        if edit == REROLE:
            role = _ROLES[due]
        elif self.state == _START and role[0] == "s":
            after = _OPENED
        self.state = after
        self._add(role, text)


_COLUMNS = ("conv", "part", "turn", "role", "fault", "digest", "text")
_RESULT = {
    "conv": None, "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


def _repair(rows: Iterator[tuple]) -> tuple:
    """The result for one conversation: first all its turns without texts, then all with them."""
    seen, codes = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    low = high = last = before = None
    turns = illegal = 0
    repaired = None
    for _, part, turn, role, fault, digest, text in rows:
        if part == 0:
            if turn is not None and turn != last:
                low, high, last, turns = turn if low is None else low, turn, turn, turns + 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = role[:1]
            if fault != "blank" and digest in seen:
                fault = "duplicate"
            seen.add(digest)
            if fault:
                faults[fault] += 1
            code = before if before in ("s", "u", "a") else _OTHER
            codes.append({None: code, "truncated": code.upper()}.get(fault, _GONE))
            continue
        if repaired is None:
            form = "".join(codes)
            cost, audit = (_short_edits if len(form) <= 32 else cheapest_edits)(form)
            repaired = _Repaired(audit)
        repaired.turn(role, text)
    repaired.inserts()
    gaps = 0 if low is None else high - low + 1 - turns
    return gaps, *faults.values(), illegal, cost, audit, repaired.hash.hexdigest()


def repaired_conversations(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """For each conversation its faults, the cheapest edits and a hash of the outcome.

    Turns are taken by number, nulls first; those with equal numbers by role and then by a
    hash of their text. A null role or text counts as one space. The first fault of a turn
    counts: ``blank`` (white space only), ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are the missing numbers between the
    smallest and the largest, and ``illegal`` counts neighbours whose roles don't follow
    each other. ``audit`` has a letter for each edit: D (delete) costs 4, I (insert an empty
    turn) 3, K (keep) 0, R (give it the role due) 3; blank and duplicate turns must go, and
    keeping or re-roling a truncated one costs 3 more. ``repaired_sha256`` is the hash of the
    outcome, ``role:text`` in lines. Other columns are left out; an empty table gives none.

    A conversation is read twice in order by one task, first without its texts, which
    are never gathered. Besides the edits, the task keeps a hash and a few prices a turn.
    """
    kind = turns.schema[conv].dataType.simpleString()
    rows = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    rows = rows.select("conv", "turn", "role", fault.alias("fault"), digest.alias("digest"), "text")
    rows = rows.withColumn("part", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = rows.withColumn("text", F.when(F.col("part") == 1, F.col("text"))).select(*_COLUMNS)
    rows = rows.repartition("conv").sortWithinPartitions("conv", "part", "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done = []
        for key, some in groupby(each, key=lambda row: row[0]):
            done.append((key, *_repair(some)))
            if len(done) == 1000:
                yield _batch(done)
                done = []
        if done:
            yield _batch(done)

    schema = (
        f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string"
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conv)


def _batch(done: list[tuple]) -> pa.RecordBatch:
    columns = zip(*done, strict=True)
    arrays = [pa.array(column, kind) for column, kind in zip(columns, _RESULT.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(_RESULT))
