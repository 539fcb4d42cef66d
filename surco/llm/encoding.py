"""Token ids of texts, with each distinct word encoded only once.

Running a subword tokenizer over whole texts spends most of its time on words it
has seen before.  Where the tokenizer drops white space, the ids of a text are the
ids of its words one after the other, so a batch of texts is split into words and
only words that this worker has not met yet go through the library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surco.llm.words import batch_words

#: Texts that a tokenizer must encode word by word as it does whole.
PROBES = ("Ab c", "one,\ttwo\n\n3", " x  y ", "a\x0bb <|endoftext|> c")
#: A word ending in marks, which such a tokenizer encodes as the stem and then the marks.
STEM_AND_MARKS = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?#$%&*]+)$"


class TextEncoder:
    """Encodes batches of texts with a ``tokenizers`` definition given as JSON text."""

    def __init__(self, definition: str, max_known_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_known_words = max_known_words
        self.known: dict[str, bytes] = {}
        whole = self._encode(list(PROBES))
        self.by_word = all(w == b"".join(self._encode(p.split())) for p, w in zip(PROBES, whole))
        self.by_stem = self.by_word and self._encode(["ab,.", "é!"]) == [
            b"".join(self._encode(["ab", ",."])), b"".join(self._encode(["é", "!"]))]

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        missing = [w for w in words if w not in self.known]
        for at in range(0, len(missing), 20_000):
            part = missing[at : at + 20_000]
            self.known.update(zip(part, self._encode(part)))

    def _word_ids(self, words: pa.Array) -> list[bytes]:
        """Ids of distinct words; marks at a word's end are encoded apart, so that the stem is found again."""
        if len(self.known) > self.max_known_words:
            self.known.clear()
        if not self.by_stem:
            plain = words.to_pylist()
            self._learn(plain)
            return [self.known[w] for w in plain]
        parts = pc.extract_regex(words, STEM_AND_MARKS)
        marks = pc.fill_null(parts.field("marks"), "").to_pylist()
        stems = pc.if_else(parts.is_valid(), parts.field("stem"), words).to_pylist()
        self._learn(list(dict.fromkeys(stems)))
        self._learn(list(set(marks)))
        known = self.known
        return [known[s] + known[m] if m else known[s] for s, m in zip(stems, marks)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start."""
        if not self.by_word:
            ids = self._encode(pc.fill_null(texts, "").to_pylist())
            starts = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)))
            return np.frombuffer(b"".join(ids), "<u4"), starts
        words = batch_words(texts)
        ids = self._word_ids(words.distinct)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        sizes = lengths[words.codes]
        ends = np.cumsum(sizes)
        at = np.repeat((np.cumsum(lengths) - lengths)[words.codes] - ends + sizes, sizes)
        at += np.arange(len(at))
        return np.frombuffer(b"".join(ids), "<u4")[at], np.concatenate(([0], ends))[words.starts]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_word:
            return np.array([len(x) // 4 for x in self._encode(pc.fill_null(texts, "").to_pylist())], np.int64)
        words = batch_words(texts)
        ids = self._word_ids(words.distinct)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.diff(np.concatenate(([0], np.cumsum(lengths[words.codes])))[words.starts])


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """This worker process's encoder; it keeps the words it knows from task to task."""
    return TextEncoder(definition)


def read_definition(tokenizer_path: str) -> str:
    """The tokenizer file's JSON, read once by the caller and sent to the workers."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()
