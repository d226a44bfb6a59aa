"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from themelens.llm.prefix_trie import conversation_trie, turn_sequences

COLUMNS = "conv_id long, turn long, role string, text string, depth int, ends_sha256 string"


def made_up_turns() -> list[tuple]:
    """Invented chat turns: shared beginnings, whole copies, one long conversation, and nulls."""
    random.seed(7)
    rows = []
    for conv_id in range(300):
        if conv_id % 3 == 0:
            texts = ["hello there", "how can I help", "thanks"]  # a third of all are the same
        elif conv_id % 3 == 1:
            texts = ["hello there", *(random.choice(["yes", "no way", "", None]) for _ in range(random.randint(0, 4)))]
        else:
            texts = [random.choice("ab") for _ in range(random.randint(1, 20))]
        rows += [(conv_id, turn, "user" if turn % 2 == 0 else "assistant", text) for turn, text in enumerate(texts)]
    for conv_id in (500, 501):
        rows += [(conv_id, turn, "user", f"word {turn}  more") for turn in range(100 + conv_id - 500)]
    rows += [(600, None, None, "first"), (600, 0, "user", "second"), (600, 0, "user", "second"), (-5, 1, "a", "bc"),
             (-4, 1, "ab", "c"), (None, 1, "user", "no conversation")]
    random.shuffle(rows)
    return [(*row, 1, "x") for row in rows]


def expected_nodes(turns: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            conversations[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        sequence = tuple(t[1:] for t in sorted(conversations[conv_id]))
        conversations[conv_id] = sequence
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix in members:
        words = len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(members[prefix]) - 1) * words
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in members[p] if conversations[c] == p).encode()).hexdigest()
    return {(ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p], digest(p))
            for p, ids in members.items()}


@pytest.mark.parametrize("turns_per_range", [1_000_000, 40])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, turns_per_range):
    # With small ranges, copies and long conversations reach over many of them.
    monkeypatch.setattr("themelens.llm.prefix_trie.TURNS_PER_RANGE", turns_per_range)
    turns = made_up_turns()
    found = conversation_trie(turn_sequences(spark.createDataFrame(turns, COLUMNS))).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_nodes(turns)


def test_few_or_no_conversations(spark):
    nodes = lambda rows: set(map(tuple, conversation_trie(turn_sequences(spark.createDataFrame(rows, COLUMNS))).collect()))
    assert nodes([]) == set()
    one = [(3, 0, "user", "a b", 1, "x")]
    assert nodes(one) == expected_nodes(one)


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = spark.createDataFrame([(10, []), (9, [])], "conv_id long, turns array<struct<id: binary, words: long>>")
    assert list(map(tuple, conversation_trie(sequences).collect())) == [
        (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
