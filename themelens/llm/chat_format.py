"""Conversations as training text, with the spans that a model learns to write.

Texts may contain the marks that a template puts around turns. Escaping breaks up
each mark with a backslash and doubles real backslashes, so a mark in the output is
always the template's own, and the turns can be read back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.llm.chat_template import compile_template
from themelens.llm.common import schema_with

START, SPEAKS, END = "<turn>", "<says>", "</turn>"
TURNS = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<says>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")


def escaping(marks: Iterable[str]) -> Callable[[str], str]:
    """A function that puts a backslash behind each backslash and behind the first character of each mark.

    No mark may contain a backslash, or be a single character.
    """
    starts = "|".join(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in marks)
    pattern = re.compile(rf"\\|{starts}")
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescaped(text: Column) -> Column:
    """The text that was given to an :func:`escaping` function."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: str = TURNS, marks: Iterable[str] = (START, SPEAKS, END)) -> DataFrame:
    """``conv_id, formatted, learned`` for each conversation in ``conv_id, turn, role, text``.

    The template gets the list ``turns`` of records with ``role`` and ``text``, in
    the order of ``turn``, null first; turns of one number are in the order of role
    and text. Null roles and texts are empty, repeated rows are repeated turns, and
    rows with a null ``conv_id`` form one conversation. ``learned`` lists the spans
    ``start, end`` inside the template's generation tags, counted in code points.
    Its ``escape`` filter escapes ``marks``. Other columns are ignored. One
    conversation has to fit in memory.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    schema = schema_with(conversations.select("conv_id"), "formatted string, learned array<struct<start: int, end: int>>")
    marks = tuple(marks)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template, {"escape": escaping(marks)})
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                texts, learned = zip(*(formatted({"turns": t}) for t in batch.column("turns").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), pa.array(texts, pa.string()),
                     pa.array([[{"start": a, "end": b} for a, b in s] for s in learned], spans)], names=schema.names)

    return conversations.mapInArrow(render, schema)


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) of a conversation that was formatted with :data:`TURNS`."""
    pieces = F.split(formatted, END + "\n", -1)

    def turn(piece: Column) -> Column:
        begin = F.instr(piece, SPEAKS)
        return F.struct(unescaped(F.substring(piece, F.lit(len(START) + 1), begin - len(START) - 1)).alias("role"),
                        unescaped(F.substring(piece, begin + len(SPEAKS), F.length(piece))).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the learned texts, read back from formatted conversations."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    span = lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join(F.transform("learned", span), ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    digest(F.array_join(turns, "")).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
