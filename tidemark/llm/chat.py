r"""Conversations as training text that can be read back exactly.

A turn is rendered as ``### role: text</turn>`` and a newline. The parser
splits at the end marks, takes the role up to the first free colon, and turns
``\x`` into ``x``. A text is first rendered as it is. Where the parser would
not give back the same turns, its content is escaped, so that no control
string is left in it, and it reads back identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
HEADER = r"^### ((?:[^\\:]++|\\[\s\S])*+): "


def _escape(value: Column) -> Column:
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(value, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit(":"), F.lit("\\:"))


def _unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"\\([\s\S])", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(": "), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    parts = F.filter(F.split(formatted, END, -1), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            _unescape(F.regexp_extract(p, HEADER, 1)).alias("role"),
            _unescape(F.regexp_replace(p, HEADER, "")).alias("text"),
        ),
    )


def _render_turn(turn: Column) -> Column:
    """Header and body of a turn: plain if that reads back, else with the text, and then the role too, escaped."""
    role, text = turn["role"], turn["text"]
    same = lambda r, t: parse(_render(r, t)) == F.array(F.struct(role.alias("role"), text.alias("text")))
    form = lambda r, t: F.struct(role.alias("role"), F.concat(F.lit("### "), r, F.lit(": ")).alias("header"), t.alias("body"))
    return (
        F.when(same(role, text), form(role, text))
        .when(same(role, _escape(text)), form(role, _escape(text)))
        .otherwise(form(_escape(role), _escape(text)))
    )


def format_chats(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` over it.

    Rows are ordered by turn, then role and text; repeated rows stay. Null
    roles and texts count as empty. ``loss_spans`` (code points, end
    exclusive) cover the texts of ``learned_role``, without marks.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rendered = chats.select("conv_id", F.transform("turns", _render_turn).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.char_length(t["header"])
        end = begin + F.char_length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(t["role"] == learned_role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    return rendered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, step, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask."""
    return F.array_join(
        F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )
