"""Token ids of whole texts under a byte-level BPE tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from string import punctuation
from types import ModuleType

import numpy as np
import pyarrow as pa

# A worker forgets its words beyond this number; they are then tokenized again.
REMEMBERED_WORDS = 1_000_000
END_ID = 2


def byte_alphabet() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all other bytes in order
    for the characters from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


class LearnedWords(dict):
    """Ids by word; ``learn`` gives those of a word that is asked for the first time."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class ByteLevelEncoder:
    """Encode texts with the tokenizers library, each distinct word once.

    A byte-level tokenizer never joins a space to what stands before it, so in
    a text with single spaces every word can be encoded with its leading space
    alone. Words of letters with punctuation behind them go straight to the
    BPE model, also where a single line end joins them. Texts with runs of white space, or with white space at the end,
    are encoded whole. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        config = json.loads(tokenizer_json)
        split = config["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not config["normalizer"]
                        and not config["truncation"] and not config["padding"]
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                                    or t["content"].strip(punctuation).isalpha() and t["content"][0].isalpha()
                                    for t in config["added_tokens"]))
        self.irregular = re.compile(r"\s\s|\s\Z")
        self.alphabet, self.space = byte_alphabet(), chr(byte_alphabet()[ord(" ")])
        self.raw = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.tokenize = self.tokenizer.model.tokenize
        self.line_end = self._whole(["\n"])[0]
        self.words = LearnedWords(self._learn)
        self.endings = {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _plain(self, word: str, space: str) -> bytes | None:
        """Ids of letters with punctuation behind them, after ``space``; None for other words."""
        letters = word.rstrip(punctuation)
        if not letters.isalpha():
            return None
        tokenize, raw, ending = self.tokenize, self.raw, word[len(letters):]
        if ending not in self.endings:
            self.endings[ending] = b"".join([raw[t.id] for t in tokenize(ending)])
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.alphabet)
        return b"".join([raw[t.id] for t in tokenize(space + letters)]) + self.endings[ending]

    def _learn(self, word: str) -> bytes:
        if "\n" in word:
            first, *lines = word.split("\n")
            parts = [self._plain(first, self.space), *[self._plain(line, "") for line in lines]]
            ids = None if None in parts else self.line_end.join(parts)
        else:
            ids = self._plain(word, self.space)
        return self._whole([" " + word])[0] if ids is None else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if not self.by_word or self.irregular.search(t) else t.split(" ") for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.endings = {"": b""}
        # What stands before the first space, or the whole text.
        heads = self._whole([t if words is None else words[0] for t, words in zip(texts, split)])
        return [head if words is None else head + b"".join(map(self.words.__getitem__, words[1:]))
                for head, words in zip(heads, split)]


def worker_encoder(tokenizer_json: bytes) -> ByteLevelEncoder:
    """This worker's encoder for a tokenizer, with the words it learned in earlier tasks.

    Spark reuses its Python workers, but sends this module anew with each task,
    so the encoder is kept where all tasks of a worker find it.
    """
    kept = sys.modules.setdefault("themelens_worker_state", ModuleType("themelens_worker_state"))
    key = hashlib.sha256(tokenizer_json).hexdigest()
    if getattr(kept, "key", None) != key:
        kept.key, kept.encoder = key, ByteLevelEncoder(tokenizer_json)
    return kept.encoder


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: bytes, end_id: int = END_ID,
                    at_once: int = 500) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the ids of their ``text``, null as empty, each with ``end_id`` after it."""
    encoder = worker_encoder(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()
    for whole in batches:
        for k in range(0, whole.num_rows, at_once):
            batch = whole.slice(k, at_once)
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield batch, [ids + end for ids in encoder.encode(texts)]
