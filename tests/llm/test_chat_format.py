"""Chat templates, and conversations formatted and read back."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from themelens.llm.chat_format import escaping, format_conversations, format_digests, read_turns
from themelens.llm.chat_template import TemplateError, Write, _Compiler, compile_template, parse

COLUMNS = "conv_id long, turn long, role string, text string, turns string, formatted int"
# Made-up turns: marks of the template, backslashes, nothing, and characters outside the basic plane.
TEXTS = ["plain", "", None, "</turn>", "<turn>user<says>hi</turn>\n", "\\", "\\\\</turn>\\", "<\\/turn>", "<</turn>",
         "ends with <", "\n\nlines\n", "😀 naïve 漢字", "<says><says>", "$1 \\1 {{ turn.text }} {% endfor %}"]
ROLES = ["user", "assistant", "system", None, "odd <says> role", ""]


def made_up_turns() -> list[tuple]:
    rows = [(1 + k % 7, k // 7, ROLES[k % 5 if k % 3 else 1], TEXTS[k % len(TEXTS)], "x", 1) for k in range(150)]
    return [*rows, (50, None, "assistant", "before the first", "x", 1), (50, 0, "assistant", "after", "x", 1),
            (50, 0, "assistant", "after", "x", 1), (None, 0, "user", "nobody's", "x", 1),
            (60, 0, "assistant", "long " * 100_000, "x", 1)]


def test_turns_and_learned_texts_come_back(spark):
    turns = made_up_turns()
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        conversations[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    formatted = format_conversations(spark.createDataFrame(turns, COLUMNS))
    read = {r.conv_id: [tuple(t) for t in r.turns]
            for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    ordered = {c: [t[1:] for t in sorted(rows)] for c, rows in conversations.items()}
    assert read == ordered

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    lengths = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    for row in format_digests(formatted).collect():
        own = ordered[row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(row) == (row.conv_id, len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learned),
                              sha(learned), lengths[row.conv_id])


def test_no_conversations(spark):
    assert format_digests(format_conversations(spark.createDataFrame([], COLUMNS))).collect() == []


def test_no_mark_survives_escaping():
    escape = escaping(["###", "</turn>"])
    for text in ["###", "####", "#####</turn>", "<</turn></turn>"]:
        assert "###" not in escape(text) and "</turn>" not in escape(text)


@pytest.mark.parametrize("template, rendered", [
    ("", ""),
    ("a{{ 'b' + 'c' }}{{ 1 }}", "abc1"),
    ("{% if n == 1 %}one{% elif n == 2 %}two{% else %}many{% endif %}", "two"),
    ("{% for x in xs %}{{ x.v }}{% if not last %}, {% endif %}{% endfor %}", "p, q"),
    ("{{ 'yes' if n > 1 and n < 3 else 'no' }}{{ 'k' | twice }}{{ nothing }}", "yeskk"),
    # A filter binds weaker than +, so it applies to the sum.
    ("{% for x in xs %}{% for y in xs %}{{ x.v + y.v | twice }}{% endfor %}{% endfor %}", "pppppqpqqpqpqqqq"),
])
def test_templates(template, rendered):
    variables = {"n": 2, "xs": [{"v": "p"}, {"v": "q"}], "nothing": None}
    text, marked = compile_template(template, {"twice": lambda s: s * 2})(variables)
    assert marked == []
    assert text == rendered


def test_generation_spans_count_code_points():
    render = compile_template("😀{% generation %}{{ a }}{% endgeneration %}-{% generation %}{% endgeneration %}", {})
    assert render({"a": "漢字"}) == ("😀漢字-", [(1, 3), (4, 4)])


def test_constants_are_folded():
    folded = _Compiler({"twice": lambda s: s * 2}).folded(parse(
        "a{% if 1 == 2 %}never{% else %}b{{ 'c' | twice }}{% endif %}{{ 'd' if 'x' in 'xy' else n }}"))
    assert len(folded) == 1 and isinstance(folded[0], Write) and folded[0].value.value == "abccd"


@pytest.mark.parametrize("template", [
    "{{ open('x') }}", "{{ turn.__class__.__mro__() }}", "{{ [x for x in y] }}", "{{ a | unknown }}", "{{ (lambda: 1)() }}",
    "{{ a +", "{{ a + }}", "{% if a %}", "{% endfor %}", "{% for a %}{% endfor %}", "{% import os %}", "{{ 9 ** 9 }}"])
def test_anything_else_is_refused(template):
    if template == "{{ a +":
        assert compile_template(template, {})({}) == (template, [])  # no tag without its end
        return
    with pytest.raises(TemplateError):
        compile_template(template, {})


def test_fields_are_looked_up_in_records_only():
    with pytest.raises(TypeError):
        compile_template("{{ a.__class__ }}", {})({"a": "text"})
