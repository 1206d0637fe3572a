"""Repair of conversations against every possible list of edits.  All turns are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from hitlog.llm.conversation_repair import AuditTree, apply_edits, cheapest_edits, find_faults, repair_conversations

INSERTS = ["", "u", "a", "ua", "au", "uau"]


def _brute(initials, faults):
    """Try all edits of each turn and up to three inserted turns before each and at the end."""
    best = None
    options = []
    for initial, fault in zip(initials, faults):
        extra = fault == "truncated"
        stay = [] if fault in ("blank", "duplicate") else [("K", initial or "?", extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        options.append([("D", "", 3), *stay])
    for inserts in itertools.product(INSERTS, repeat=len(initials) + 1):
        if sum(map(len, inserts)) > 3:
            continue
        for edits in itertools.product(*options):
            roles = cost = 0
            audit, roles = "", ""
            for new, (letter, role, price) in zip(inserts, edits):
                audit, roles, cost = audit + "I" * len(new) + letter, roles + new + role, cost + 2 * len(new) + price
            audit, roles, cost = audit + "I" * len(inserts[-1]), roles + inserts[-1], cost + 2 * len(inserts[-1])
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 2])
def test_cheapest_edits_match_brute_force(modulus):
    """Also with a hash so small that it collides all the time."""
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 3):
        for _ in range(25):
            initials = rng.choices(["s", "u", "a", "", "x"], [2, 5, 5, 1, 1], k=n)
            faults = rng.choices(["", "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=n)
            assert cheapest_edits(initials, faults, AuditTree(modulus)) == _brute(initials, faults), (initials, faults)


def test_strings_of_the_tree_sort_like_text():
    rng = random.Random(4)
    for modulus in ((1 << 61) - 1, 3):
        tree = AuditTree(modulus)
        nodes = [0]
        for _ in range(300):
            nodes.append(tree.add(rng.choice(nodes[-20:]), rng.choice("DIK")))
        for a, b in itertools.product(rng.sample(nodes, 60), repeat=2):
            assert tree.before(a, b) == (tree.text(a) < tree.text(b))


def test_long_conversation_of_ties():
    """Wrong roles all the way: many lists of edits cost the same."""
    cost, audit = cheapest_edits(["a"] * 4000, [""] * 4000)
    assert cost == 4000 and audit == ("RK" * 2000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hi."),
        (1, 3, "assistant", "No end"),
        (1, 6, "assistant", " \n"),
        (2, None, None, None),
        (None, 1, "user", "Who?"),
        (3, 4, "system", "Be kind. " * 50_000),
        (3, 5, "tool", "42!"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("clash"))
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (7, "KDKD") and [(t.role, t.text) for t in one.repaired] == [("user", "Hi."), ("assistant", "No end")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 1, "D", [])
    assert got[None].audit == "KI" and [t.role for t in got[None].repaired] == ["user", "assistant"]
    assert (got[3].cost, got[3].audit) == (4, "KIR")
    assert repair_conversations(df.where("false")).count() == 0


def test_edits_apply():
    turns = [("assistant", "a."), ("user", "b"), ("user", "b")]
    assert find_faults(turns) == ["", "truncated", "duplicate"]
    assert apply_edits(turns, "IKKDI") == [("user", ""), ("assistant", "a."), ("user", "b"), ("assistant", "")]
