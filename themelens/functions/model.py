"""Calling a caller-supplied language model from Spark tasks.

A model is a picklable factory that returns a ``str -> str`` function (the
request text to the reply text). Each Python worker builds one client per
partition and calls it once per request attempt; requests arrive in Arrow
batches through ``mapInPandas``.

:class:`StandInModel` is a deterministic model for tests and benchmarks: it
codes each request line by keeping the words of exactly six ASCII letters.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import re
import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so the model
# calls run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = ("batch_id string, attempt int, sent_at timestamp, model string, "
                "line_ids array<string>, reply string, error string")

_TOKEN_SPLIT = re.compile(r"[ ,.;!?]+")
_SIX_LETTERS = re.compile(r"[A-Za-z]{6}")
_INPUT_MARK = "\n\nInput:\n"


def parse_request_lines(request: str) -> list[tuple[str, str]]:
    """The ``(line_id, text)`` pairs after the request's ``Input:`` line."""
    body = request.split(_INPUT_MARK, 1)[1] if _INPUT_MARK in request else ""
    out = []
    for line in body.split("\n"):
        if not line:
            continue
        line_id, _, text = line.partition("\t")
        out.append((line_id, text))
    return out


def six_letter_codes(text: str) -> list[str]:
    """Words of exactly six ASCII letters, in order, case and repeats kept."""
    return [t for t in _TOKEN_SPLIT.split(text) if _SIX_LETTERS.fullmatch(t)]


class StandInModel:
    """Deterministic stand-in: one item per request line with six-letter words as codes."""

    name = "stand-in"

    def __call__(self, request: str) -> str:
        items = [{"line_id": lid, "sentence": text, "codes": six_letter_codes(text)}
                 for lid, text in parse_request_lines(request)]
        return json.dumps({"items": items}, ensure_ascii=False)


def stand_in_factory() -> Callable[[str], str]:
    return StandInModel()


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _is_json_object(text: str | None) -> bool:
    if text is None:
        return False
    try:
        return isinstance(json.loads(text, parse_constant=_no_constant), dict)
    except (ValueError, TypeError):
        return False


def call_model_partitions(factory: Callable[[], Callable[[str], str]], attempts: int = 2,
                          wait_seconds: float = 0.0, model_name: str = "model", with_texts: bool = False):
    """A ``mapInPandas`` function: one output row per attempt, in the replies table's shape.

    An attempt fails when the call raises or the reply is not a JSON object;
    a batch stops after its first success or after ``attempts`` attempts. ``with_texts``
    hands the request's ``texts`` on with the successful attempt, and adds the ``seconds`` that
    each attempt took with the pause after it.
    """
    import pandas as pd

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            rows = []
            texts_of = pdf["texts"] if with_texts else [None] * len(pdf)
            for batch_id, line_ids, request, texts in zip(pdf["batch_id"], pdf["line_ids"],
                                                          pdf["request"], texts_of):
                for attempt in range(1, attempts + 1):
                    sent_at, began = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), time.monotonic()
                    reply, error = None, None
                    try:
                        reply = model(request)
                    except Exception as exc:  # the model is caller code; keep its failure
                        error = f"{type(exc).__name__}: {exc}"
                    rows.append({"batch_id": batch_id, "attempt": attempt, "sent_at": sent_at,
                                 "model": model_name, "line_ids": list(line_ids),
                                 "reply": reply, "error": error, "texts": None,
                                 "seconds": time.monotonic() - began})
                    if error is None and _is_json_object(reply):
                        if with_texts:
                            rows[-1]["texts"] = list(texts)
                        break
                    if wait_seconds:
                        time.sleep(wait_seconds)
                        rows[-1]["seconds"] += wait_seconds
            yield pd.DataFrame(rows, columns=["batch_id", "attempt", "sent_at", "model", "line_ids",
                                              "reply", "error"] + ["texts", "seconds"] * with_texts)

    return run


def _section(request: str, heading: str) -> list[str]:
    """The non-empty lines after ``heading`` up to the next blank line."""
    mark = f"\n\n{heading}:\n"
    if mark not in request:
        return []
    body = request.split(mark, 1)[1].split("\n\n", 1)[0]
    return [line for line in body.split("\n") if line]


class StandInGrouper:
    """Deterministic stand-in for taxonomy induction.

    A proposal groups the listed items by their first word (title-cased),
    keeping the ``max_groups`` largest groups and putting the rest under
    ``Other``. An assignment puts each item under the listed group named by
    its first word, else ``Other`` when listed, else the first group.
    """

    name = "stand-in-grouper"

    def __init__(self, max_groups: int = 30):
        self.max_groups = max_groups

    @staticmethod
    def _key(line: str) -> tuple[str, str]:
        item = line.split("\t", 1)[0]
        words = item.split()
        return item, (words[0].strip(".,;:()").title() if words else "Other") or "Other"

    def __call__(self, request: str) -> str:
        items = [self._key(line) for line in _section(request, "Input")]
        groups = _section(request, "Groups")
        if groups:
            listed = set(groups)
            fallback = "Other" if "Other" in listed else groups[0]
            out = [{"item": item, "group": key if key in listed else fallback}
                   for item, key in items]
            return json.dumps({"assignments": out}, ensure_ascii=False)
        sizes: dict[str, int] = {}
        for _, key in items:
            sizes[key] = sizes.get(key, 0) + 1
        kept = sorted(sizes, key=lambda k: (-sizes[k], k))[: self.max_groups]
        members: dict[str, list[str]] = {}
        for item, key in items:
            members.setdefault(key if key in kept else "Other", []).append(item)
        return json.dumps({"groups": [{"name": k, "members": v} for k, v in members.items()]},
                          ensure_ascii=False)


class StandInThemes(StandInGrouper):
    """Groups items by the range of the alphabet that their first letter lies in."""

    @staticmethod
    def _key(line: str) -> tuple[str, str]:
        item = line.split("\t", 1)[0]
        initial = item.strip()[:1].upper()
        return item, next((f"Letters to {end}" for end in "DLR" if initial <= end), "Letters to Z")


class StandInInitials(StandInGrouper):
    """Groups items by their first letter."""

    @staticmethod
    def _key(line: str) -> tuple[str, str]:
        item = line.split("\t", 1)[0]
        return item, item.strip()[:1].upper()


class StandInFifths(StandInGrouper):
    """Groups items by the remainder of their first letter's place in the alphabet divided by 5."""

    @staticmethod
    def _key(line: str) -> tuple[str, str]:
        item = line.split("\t", 1)[0]
        initial = item.strip()[:1].upper()
        return item, initial if initial.isdigit() else str((ord(initial) - ord("A") + 1) % 5)


class StandInIndex(StandInGrouper):
    """Groups items like the index of a book: by the first letter in which they differ.

    An assignment goes to the longest group name that an item begins with, else to the first.
    """

    def __call__(self, request: str) -> str:
        items = [line.split("\t", 1)[0] for line in _section(request, "Input")]
        groups = sorted(_section(request, "Groups"), key=len, reverse=True)
        if groups:
            out = [{"item": item, "group": next((g for g in groups if item.strip().upper().startswith(g)), groups[-1])}
                   for item in items]
            return json.dumps({"assignments": out}, ensure_ascii=False)
        plain = {item: item.strip().upper() for item in items}
        letters = len(os.path.commonprefix(list(plain.values()))) + 1
        members: dict[str, list[str]] = {}
        for item, text in plain.items():
            members.setdefault(text[:letters].strip(), []).append(item)
        return json.dumps({"groups": [{"name": k, "members": v} for k, v in members.items()]}, ensure_ascii=False)


def stand_in_index_factory() -> Callable[[str], str]:
    return StandInIndex()


def stand_in_grouper_factory() -> Callable[[str], str]:
    return StandInGrouper()


def stand_in_theme_factory() -> Callable[[str], str]:
    return StandInThemes()


def stand_in_initials_factory() -> Callable[[str], str]:
    return StandInInitials()


def stand_in_fifths_factory() -> Callable[[str], str]:
    return StandInFifths()
