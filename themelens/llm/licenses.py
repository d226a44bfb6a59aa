"""Find licence texts and notices in documents.

Whole licences and longer notices are found by conditional compression: a text
that repeats a licence compresses to almost nothing when the licence serves as
the compressor's dictionary. The templates that save most are then aligned with
the text word by word, and the closest counts if hardly a word differs where
they meet; what stands before and after is no difference. Short notices are
found by the name of a licence after words such as "licensed under" or "License:", or
alone on its line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import read, schema_with
from themelens.llm.license_texts import NAMES, TEMPLATES

# Every wording has one of these; documents without any are not looked at further.
KEYWORDS = (r"(?i)licen[sc]|copyright|permission|redistribut|public domain|creative commons|\bcc\W?0\b"
            r"|(released|distributed|available|published|provided)\b[^.;]+\bunder\b")
MIN_SAVING = 0.4
# Words that may be missing or added, as a share of the template's.
MAX_DIFFERENCE = 0.15
# Fewer words than this are no whole licence or longer notice.
MIN_WORDS = 15
# Like another number, these make another licence of the same wording.
TITLE_WORDS = {"the", "version", "v", "universal", "international", "january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"}
TELLING = {"lesser", "library", "affero"}

WORD = re.compile(r"\w+(?:[.-]\w+)*")
LIST_NUMBER = re.compile(r"(?:^[^\w\n]*|(?<=[.:;])\s+)\(?(?:\d{1,2}|[a-z])[.)](?=\s)", re.M)
GRANT = re.compile(r"(?<!\bnot\s)(?<!\bnever\s)(?<!\blonger\s)\b(?:licen[sc]ed|released|distributed|available|published|"
                   r"provided|redistribute|modify)\b(?:[^\w.;]+\w+){0,4}?[^\w.;]+under\b"
                   r"|\b(?:SPDX-License-Identifier|licen[sc]e)[ \t]*:", re.I)
# The names of a notice stand in the same sentence.
SENTENCE_END = re.compile(r"[.;!?]\s|\n\s*\n")


def license_words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def license_like_runs(text: str, vocabulary: frozenset[str]) -> list[tuple[int, int]]:
    """Start and end of runs of sentences or lines in which four of five words occur in licences."""
    runs, start, end, at = [], None, 0, 0
    for gap in [*re.finditer(r"(?<=[.:;])\s+|\n", text), None]:
        stop = gap.start() if gap else len(text)
        words = license_words(text[at:stop])
        if words and sum(w in vocabulary for w in words) >= 0.8 * len(words):
            start, end = at if start is None else start, stop
        elif words and start is not None:
            runs.append((start, end))
            start = None
        at = gap.end() if gap else stop
    return runs if start is None else [*runs, (start, end)]


class LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]]):
        import zstandard

        level = {"level": 19, "write_content_size": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**level)
        self.given = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **level) for _, text in templates]
        self.names = [n for n, _ in templates]
        self.words = [license_words(LIST_NUMBER.sub(" ", t)) for _, t in templates]
        # Words of the longest wording that still counts.
        self.longest = int((1 + MAX_DIFFERENCE) * max(map(len, self.words))) + 1
        self.vocabulary = frozenset(w for words in self.words for w in words)
        self.called = [(n, re.compile(r"\b" + p.replace(" ", r"[\W_]+") + r"(?!\w|[.-]\d)", re.I)) for n, p in NAMES]

    def saved_bytes(self, text: str, k: int) -> tuple[int, float]:
        """Bytes that template ``k`` saves in compressing ``text``, and their share."""
        raw = text.encode()
        alone = len(self.plain.compress(raw))
        less = alone - len(self.given[k].compress(raw))
        return less, less / alone

    def identify(self, text: str, start: int, end: int) -> Iterator[tuple[int, int, dict]]:
        """The licences worded within a part of ``text``: start, end, and how they differ from the template.

        The part is looked at in windows of twice the longest wording, so each wording is whole in one of them.
        """
        places, at = [m.span() for m in WORD.finditer(text, start, end)], 0
        while len(places) - at >= MIN_WORDS:
            window = places[at:at + 2 * self.longest]
            closest = self.closest(text, window)
            if closest is None:
                at += self.longest
                continue
            first, last, found = closest
            if first:
                yield from self.identify(text, window[0][0], window[first - 1][1])
            if first < self.longest or at + len(window) == len(places):
                yield window[first][0], window[last - 1][1], found
                at += last
            else:  # The window may have cut it off.
                at += first

    def closest(self, text: str, places: list[tuple[int, int]]) -> tuple[int, int, dict] | None:
        """The closest licence among the words at ``places``: its first word, the one after it, the differences."""
        start, end = places[0][0], places[-1][1]
        words, best = [text[a:b].lower() for a, b in places], None
        savings = [self.saved_bytes(text[start:end], k)[0] for k in range(len(self.given))]
        for k in sorted((k for k, saved in enumerate(savings) if saved > 0), key=lambda k: -savings[k]):
            own = self.words[k]
            same = [m for m in SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks() if m.size]
            # Single words that happen to agree far from the rest do not belong to the wording.
            while len(same) > 1 and same[1].b - same[0].b - same[0].size > same[0].size:
                same.pop(0)
            while len(same) > 1 and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
                same.pop()
            if not same:
                continue
            first, last = same[0].b, same[-1].b + same[-1].size
            met = {i for m in same for i in range(m.a, m.a + m.size)}
            met_here = {i for m in same for i in range(m.b, m.b + m.size)}
            missing = [w for i, w in enumerate(own) if i not in met]
            added = [words[i] for i in range(first, last) if i not in met_here]
            a, b = places[first][0], places[last - 1][1]
            differing = len(missing) + len(added)
            closeness = len(met) - differing
            if (differing <= MAX_DIFFERENCE * len(own) and (best is None or closeness > best[0])
                    and not any(w in TELLING or any(c.isdigit() for c in w) for w in missing + added)
                    and (saving := self.saved_bytes(text[a:b], k)[1]) >= MIN_SAVING):
                best = closeness, first, last, {"license": self.names[k], "saving": saving, "missing": missing, "added": added}
        return best and best[1:]

    def notices(self, text: str) -> Iterator[tuple[int, int, dict]]:
        """The licences that sentences name as those they grant."""
        for grant in GRANT.finditer(text):
            end = SENTENCE_END.search(text, grant.end())
            stop, taken = end.start() if end else len(text), []
            for name, pattern in self.called:
                for m in pattern.finditer(text, grant.end(), stop):
                    if not any(a < m.end() and m.start() < b for a, b in taken):
                        taken.append(m.span())
                        between = license_words(text[grant.end():m.start()])
                        saving = max(self.saved_bytes(text[grant.start():m.end()], k)[1]
                                     for k in range(len(self.names)))
                        yield grant.start(), m.end(), {"license": name, "saving": saving, "missing": [],
                                                       "added": [w for w in between if w not in ("the", "a")]}

    def titles(self, text: str) -> Iterator[tuple[int, int, dict]]:
        """Lines that hold nothing but the name of a licence, its version and date."""
        for name, pattern in self.called:
            for m in pattern.finditer(text):
                line = text.rfind("\n", 0, m.start()) + 1, (text.find("\n", m.end()) + 1 or len(text) + 1) - 1
                around = license_words(text[line[0]:m.start()] + " " + text[m.end():line[1]])
                # A bare "mit" is a German word.
                if re.search(r"licen[sc]e|\d", m[0], re.I) and all(w in TITLE_WORDS or w[0].isdigit() for w in around):
                    saving = max(self.saved_bytes(m[0], k)[1] for k in range(len(self.names)))
                    yield m.start(), m.end(), {"license": name, "saving": saving, "missing": [], "added": around}

    def scan(self, text: str) -> list[dict]:
        """Every licence wording of a text, in order; one inside a longer wording of the same licence is left out."""
        plain = LIST_NUMBER.sub(lambda m: re.sub(r"\S", " ", m[0]), text)
        found = [x for a, b in license_like_runs(plain, self.vocabulary) for x in self.identify(plain, a, b)]
        for a, b, notice in [*self.notices(text), *self.titles(text)]:
            if not any(a < d and c < b and notice["license"] == x["license"] for c, d, x in found):
                found.append((a, b, notice))
        return [{"block": text[a:b], **x} for a, b, x in sorted(found, key=lambda x: x[:2])]


def license_blocks(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, block, license, saving, missing, added`` for each licence wording in ``doc_id, text``.

    ``block`` is the text found; ``missing`` and ``added`` are the words in which
    it differs from the template or, in a short notice, from the grant and the
    licence's name. A document may have several rows or none;
    null and empty texts have none. Rows that repeat an id are scanned each.
    """
    schema = schema_with(docs.select("doc_id"), "block string, license string, saving double, "
                                                "missing array<string>, added array<string>")
    arrow = pa.schema([("block", pa.string()), ("license", pa.string()), ("saving", pa.float64()),
                       ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                known = scanner.scan(text)
                rows += [row] * len(known)
                found += known
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *pa.RecordBatch.from_pylist(found, schema=arrow).columns], names=schema.names)

    return docs.select("doc_id", "text").where(F.col("text").rlike(KEYWORDS)).mapInArrow(scan, schema)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return license_blocks(read(spark, tables_dir, "documents"))
