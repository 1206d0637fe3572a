"""Chat formatting by incremental rendering of a template that is a black box.

A template is any function from a list of turns to a string.  It is called with one turn
more each time; what a call adds is that turn's span.  Two renderings with a different
last text show where the text lies in the span.  If a call changes what was there before,
the template rewrites history, and no span of the conversation can be trusted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

#: Characters with which a control string can begin or end, and what texts hold instead.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "]": "&#93;"}
_MARKED = re.compile(r"\[INST\] ([^\[<]*) \[/INST\]|\[ROLE ([^\]]*)\] ([^\[<]*) \[/ROLE\]|([^\[<]*)</s>")


def escape(text: str) -> str:
    for plain, written in ESCAPES.items():
        text = text.replace(plain, written)
    return text


def unescape(text: str) -> str:
    for plain, written in reversed(ESCAPES.items()):
        text = text.replace(written, plain)
    return text


def instruction_template(turns: list[Turn]) -> str:
    """User turns in ``[INST]`` marks, assistant turns ended by ``</s>``, other roles by name.

    Texts and roles are escaped, so only the template's own marks are control strings.
    """
    out = []
    for turn in turns:
        role, text = turn["role"], escape(turn["text"])
        if role == "user":
            out.append(f"[INST] {text} [/INST]")
        elif role == "assistant":
            out.append(f"{text}</s>")
        else:
            out.append(f"[ROLE {escape(role)}] {text} [/ROLE]")
    return "".join(out)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts in what ``instruction_template`` has written."""
    out = []
    for m in _MARKED.finditer(formatted):
        if m[1] is not None:
            out.append(("user", unescape(m[1])))
        elif m[2] is not None:
            out.append((unescape(m[2]), unescape(m[3])))
        else:
            out.append(("assistant", unescape(m[4])))
    return out


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendered conversation, where each turn's text lies in it, and if history was rewritten."""
    whole, spans = "", []
    for i, turn in enumerate(turns):
        before, whole = whole, template(turns[: i + 1])
        if not whole.startswith(before):
            return template(turns), [], True
        one, two = (template([*turns[:i], turn | {"text": probe}]) for probe in "01")
        # What all renderings share is skipped at once, so only the new turn is compared.
        same = len(before) if one.startswith(before) and two.startswith(before) else 0
        head = same + len(os.path.commonprefix([one[same:], two[same:]]))
        tail = len(one) - head - 1
        spans.append((head, len(whole) - tail))
    return whole, spans, False


def format_conversations(
    df: DataFrame,
    template: Template = instruction_template,
    train_on: tuple[str, ...] = ("assistant",),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``spans`` and ``rewrites_history``.

    ``spans`` has the role of each turn, where its text begins and ends in ``formatted``
    (in characters), and if the loss counts it, which holds for the roles ``train_on``.  It
    is empty if the template rewrites history.

    Every row is a turn, in order of turn, role and text, repeated rows too.  A null role
    or text counts as empty, a null turn comes first, and rows with a null conversation
    form one.  A conversation is one row of the result and has to fit in memory.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    talks = df.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, spans array<struct<role:string,start:int,end:int,loss:boolean>>, rewrites_history boolean")
    def render(column: pd.Series) -> pd.DataFrame:
        rows = []
        for talk in column:
            turns = [{"role": t["role"], "text": t["text"]} for t in talk]
            whole, found, rewritten = locate_turns(turns, template)
            spans = [{"role": t["role"], "start": a, "end": b, "loss": t["role"] in train_on} for t, (a, b) in zip(turns, found)]
            rows.append((whole, spans, rewritten))
        return pd.DataFrame(rows, columns=["formatted", "spans", "rewrites_history"])

    return talks.select("conv_id", render.asNondeterministic()("turns").alias("made")).select("conv_id", "made.*")
