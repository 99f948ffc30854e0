"""Conversations as training text, with marks for what the model has to learn, and the way back."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.llm.batches import with_computed
from girder.llm.templates import Compiler

#: Marks begin with ``<``, and a text never holds one: it is escaped.
TEMPLATE = (
    "{% for turn in turns %}<turn role={{ turn.role | escape }}>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "\n</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn role=([^<>]*)>\n([^<]*)\n</turn>\n")
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
PLAIN = {escaped[1]: plain for plain, escaped in ESCAPES.items()}
TO_ESCAPED = str.maketrans(ESCAPES)


def escape(text: str) -> str:
    return text.translate(TO_ESCAPED)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: PLAIN[m[1]], text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conv_id: conv_id, n_turns, formatted and generated, the (start, end) of the marked parts in code points.

    Turns stand in the order of ``turn``, then role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Each row without a conv_id
    is a conversation of its own. A conversation is one value, so it has to fit in a task.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    whole = turns.select("conv_id", "turn", "role", "text", alone).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"), F.count("*").alias("n_turns"))

    def compute(conversations: pa.Array) -> dict[str, pa.Array]:
        render = Compiler({"escape": escape}).compile(template)
        outputs = [render({"turns": c}) for c in conversations.to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in o.generated] for o in outputs]
        return {"formatted": pa.array(["".join(o.parts) for o in outputs], pa.string()), "generated": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))}

    return with_computed(whole, "turns", compute, "formatted string, generated array<struct<start: long, end: long>>").select("conv_id", "n_turns", "formatted", "generated")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, read back from the text of the default template, and ``learned``, the plain text of each marked part."""

    def compute(rows: pa.Array) -> dict[str, pa.Array]:
        turns, learned = [], []
        for row in rows.to_pylist():
            turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(row["formatted"])])
            learned.append([unescape(row["formatted"][s["start"] : s["end"]]) for s in row["generated"]])
        return {"turns": pa.array(turns, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))), "learned": pa.array(learned, pa.list_(pa.string()))}

    both = formatted.withColumn("_both", F.struct("formatted", "generated"))
    return with_computed(both, "_both", compute, "turns array<struct<role: string, text: string>>, learned array<string>").drop("_both")
