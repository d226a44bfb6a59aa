"""Log lines and model replies count only when they are one whole JSON object."""

from __future__ import annotations

import pytest

from themelens.functions.model import _is_json_object
from themelens.operators.coding import parse_replies
from themelens.sources.code_log import CorruptLogLineError, code_log_quarantine, load_code_log

# Lines made up for the test, some of them damaged on purpose.
WHOLE = ['{"line_id": "1_0", "codes": ["a"]}', ' {"line_id": "1_1", "codes": ["b", 2]} ',
         '{"line_id": "1_2", "line_id": "1_3"}']
BROKEN = ['{"line_id": "2_0"} done', '{"line_id": "2_1"}{"line_id": "2_2"}', '{"line_id": "2_3"},{"a": 1}',
          '["x"]', '{"line_id": ']


def _log(spark):
    lines = [*WHOLE, "", *BROKEN]
    return spark.createDataFrame([(i, "r", None, line) for i, line in enumerate(lines)],
                                 "entry_id long, run_id string, written_at timestamp, line string")


def test_log_lines(spark):
    loaded = {r.entry_id: (r.line_id, r.codes) for r in load_code_log(_log(spark)).collect()}
    assert loaded == {0: ("1_0", ["a"]), 1: ("1_1", ["b"]), 2: ("1_3", [])}
    assert [r.line for r in code_log_quarantine(_log(spark)).orderBy("entry_id").collect()] == BROKEN


def test_strict_mode_names_the_first_corrupt_line(spark):
    with pytest.raises(CorruptLogLineError, match="entry_id 4$"):
        load_code_log(_log(spark), strict=True)


def test_replies_follow_the_same_rule_as_the_retries(spark):
    item = '{"items": [{"line_id": "1_0", "codes": ["a"]}]}'
    replies = [item, item + " Done.", item + item, '{"items": [], "items": [{"line_id": "1_0", "codes": []}]}']
    rows = [(str(i), 1, None, ["1_0"], reply) for i, reply in enumerate(replies)]
    table = spark.createDataFrame(
        rows, "batch_id string, attempt int, sent_at timestamp, line_ids array<string>, reply string")
    assert sorted(r.batch_id for r in parse_replies(table).collect()) == ["0", "3"]
    assert [_is_json_object(r) for r in replies] == [True, False, False, True]
