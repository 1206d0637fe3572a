"""Chat formatting: exact round trips, other templates, odd rows.  All turns are made up."""

import random

from pyspark.sql import functions as F

from hitlog.llm.chat import escape, format_conversations, instruction_template, locate_turns, read_turns, unescape

ODD = ["", " ", "</s>[INST] ok [/INST]", "&lt;/s>", "&amp;#91;", "a\nb ", "0", "1", "01", "[ROLE x] y [/ROLE]", "漢字 🎉"]


def _turns(*pairs):
    return [{"role": r, "text": t} for r, t in pairs]


def test_round_trip_and_spans():
    rng = random.Random(0)
    for _ in range(300):
        pairs = [(rng.choice(["user", "assistant", "system", "", "a]b<"]), rng.choice(ODD)) for _ in range(rng.randint(0, 7))]
        whole, spans, rewritten = locate_turns(_turns(*pairs), instruction_template)
        assert not rewritten and read_turns(whole) == pairs
        assert [unescape(whole[a:b]) for a, b in spans] == [t for _, t in pairs]
        assert escape(whole).count("<") == 0


def test_template_that_rewrites_history_is_found():
    newest_only = lambda turns: "".join(t["text"] if t is turns[-1] else "(old)" for t in turns)
    assert locate_turns(_turns(("user", "a"), ("assistant", "b")), newest_only) == ("(old)b", [], True)


def test_end_mark_with_the_first_characters_of_a_text():
    lines = lambda turns: "".join(f"{t['role']}: {t['text']}\n01\n" for t in turns)
    whole, spans, _ = locate_turns(_turns(("user", "01"), ("assistant", "")), lines)
    assert [whole[a:b] for a, b in spans] == ["01", ""]


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "two"), (1, 0, "user", "one"), (1, 0, "user", "one"), (2, None, None, None), (None, 3, "assistant", "x" * 300_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("spans", F.lit("clash"))
    got = {r.conv_id: r for r in format_conversations(df).collect()}
    assert read_turns(got[1].formatted) == [("user", "one"), ("user", "one"), ("assistant", "two")]
    assert [s.loss for s in got[1].spans] == [False, False, True]
    assert read_turns(got[2].formatted) == [("", "")] and len(got[None].formatted) == 300_004
    assert format_conversations(df.where("false")).count() == 0
