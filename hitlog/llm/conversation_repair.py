"""Finding what is broken in conversations, and the cheapest edits that mend their structure.

A sound conversation has an optional system turn, then user and assistant turns in pairs.
Turns are read once, in order.  For each place at which a sound conversation can stand, the
cheapest list of edits that leads there is kept.  These lists share their beginnings: each is
a node that links to the list it extends.  Links to ancestors 1, 2, 4 ... steps away and a
rolling hash per node tell which of two equally cheap lists comes first, without writing out
either.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs if it stays.
TRUNCATED_COST = 1

#: Places in a sound conversation, named by the last role, and the roles that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

_BASE = 1_000_003


class AuditTree:
    """Strings of edits that share their beginnings; node 0 is the empty one."""

    def __init__(self, modulus: int = (1 << 61) - 1) -> None:
        self.modulus = modulus
        self.letter, self.depth, self.hash = [""], [0], [0]
        #: By node: its ancestors 1, 2, 4 ... steps away.
        self.up: list[list[int]] = [[]]

    def add(self, node: int, letter: str) -> int:
        """The node of ``node``'s string with one more letter."""
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % self.modulus)
        self.up.append(up)
        return len(self.up) - 1

    def cut(self, node: int, depth: int) -> int:
        """The node of the first ``depth`` letters."""
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def _same(self, x: int, y: int) -> bool:
        """Compare letter by letter, back to where both strings are one node."""
        while x != y and self.letter[x] == self.letter[y]:
            x, y = self.up[x][0], self.up[y][0]
        return x == y

    def before(self, a: int, b: int) -> bool:
        """True when the string of ``a`` sorts before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.cut(a, depth), self.cut(b, depth)
        if self.hash[x] == self.hash[y]:
            if self._same(x, y):
                return self.depth[a] < self.depth[b]
            return self.text(a) < self.text(b)
        # Climb while the hashes differ: what lies above the last step is the common beginning.
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self._same(self.up[x][0], self.up[y][0]):
            return self.letter[x] < self.letter[y]
        return self.text(a) < self.text(b)  # two beginnings with one hash


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: ``blank``, ``duplicate``, ``truncated`` or none ('')."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for role, text in turns:
        written = text.rstrip(BLANKS)
        if not written:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if written[-1] in SENTENCE_ENDS else "truncated")
        seen.add((role, text))
    return faults


def cheapest_edits(initials: list[str], faults: list[str], tree: AuditTree | None = None) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits; of equally cheap ones the first by ASCII."""
    tree = tree or AuditTree()
    best = {"": (0, 0)}

    def offer(found: dict[str, tuple[int, int]], place: str, cost: int, node: int, letter: str) -> bool:
        """Keep an edit if it is the best way to ``place`` so far."""
        if place in found and found[place][0] < cost:
            return False
        node = tree.add(node, letter)
        if place in found and found[place][0] == cost and not tree.before(node, found[place][1]):
            return False
        found[place] = (cost, node)
        return True

    def insert(found: dict[str, tuple[int, int]]) -> None:
        open_ = [*found]
        while open_:
            place = open_.pop()
            for role in NEXT[place]:
                if role in ROLES and offer(found, role, found[place][0] + COSTS[INSERT], found[place][1], INSERT):
                    open_.append(role)

    insert(best)
    for initial, fault in zip(initials, faults):
        found: dict[str, tuple[int, int]] = {}
        for place, (cost, node) in best.items():
            offer(found, place, cost + COSTS[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
            for role in NEXT[place]:
                if role == initial:
                    offer(found, role, stays + COSTS[KEEP], node, KEEP)
                if role in ROLES:
                    offer(found, role, stays + COSTS[REROLE], node, REROLE)
        insert(found)
        best = found
    ends = [best[place] for place in ENDS if place in best]
    cost = min(c for c, _ in ends)
    first, *others = [node for c, node in ends if c == cost]
    for node in others:
        first = node if tree.before(node, first) else first
    return cost, tree.text(first)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that the edits leave, with the roles and empty turns that they add."""
    left, out, place = iter(turns), [], ""
    for letter in audit:
        role, text = (None, "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter == KEEP:
            place = role[:1]
        else:
            place = next(r for r in NEXT[place] if r in ROLES)
            role = ROLES[place]
        out.append((role, text))
    return out


def repair_conversations(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the edits that mend it, and the mended turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text seen
    earlier) and ``truncated`` (no sentence end) count turns by their first fault;
    ``illegal`` counts neighbours whose roles can't follow each other.  ``audit`` has one
    letter per edit: keep, rerole (to user or assistant), delete, or insert an empty turn.
    Blank turns and duplicates always go.  ``repaired`` has the role and text of each turn.

    Turns are read in order of turn, role and text, null turns first.  A null role or text
    counts as empty; a turn whose role starts with none of s, u and a can't stay as it is.
    Rows with a null conversation form one.  A conversation is one row of the result and has
    to fit in memory.
    """
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    number = F.col(turn_col).cast("long")
    talks = df.groupBy(F.col(conv_col).alias("conv_id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
    )

    @F.pandas_udf(
        "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
    )
    def repair(column: pd.Series) -> pd.DataFrame:
        rows = []
        for talk in column:
            turns = [(t["role"], t["text"]) for t in talk]
            faults, initials = find_faults(turns), [role[:1] for role, _ in turns]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit = cheapest_edits(initials, faults)
            repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]
            rows.append((*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired))
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    # Declared so, Spark runs it once per conversation although many fields are read.
    return talks.select("conv_id", "gaps", repair.asNondeterministic()("turns").alias("made")).select("conv_id", "gaps", "made.*")
