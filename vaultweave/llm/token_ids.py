"""Token ids of whole documents, with each distinct word encoded once per worker.

A tokenizer that splits text into words before it merges characters gives a word
the same ids wherever it stands.  :class:`DocumentEncoder` uses this: it splits a
text at its spaces, looks the words up, and hands only new words to the
``tokenizers`` library.  Texts whose blanks are not plain single spaces, or that hold an
added token such as ``<|endoftext|>``, go to the library whole, and so does every text if the
tokenizer is of another kind than the two known here.  The ids are thus always those that the
library gives for the whole text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

# A blank between two blanks, or last after a blank: the library may join such
# blanks into one token, so the text can't be cut there.
_JOINED_BLANKS = re.compile(r"\s (?:\s|\Z)")
# Byte-level tokenizers that keep the space before a word.
_SPACED_WORDS = {
    "normalizer": None,
    "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
}
# Tokenizers that lower the case, drop all blanks and split into letters, single digits and signs.
_LOWER_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Words kept before the lookup table starts afresh; bounds a worker's memory.
_KNOWN_WORDS = 1_200_000
_KNOWN_CHARACTERS = 40_000_000


class _Slots(dict):
    """Maps a word to its slot; a new word gets the next slot and waits in ``new``."""

    def __init__(self, lower: bool) -> None:
        super().__init__()
        self.lower = lower
        self.new: list[str] = []
        self.next = 1

    def __missing__(self, word: str) -> int:
        if self.lower and word.isascii() and not word.islower():
            small = word.lower()
            if small != word:
                self[word] = slot = self[small]
                return slot
        self[word] = slot = self.next
        self.next += 1
        self.new.append(word)
        return slot


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file and ends each with ``end_id``.

    ``definition`` is the content of the tokenizer's JSON file.  An added token that stands
    in a text gets its own id, as the library does by default.
    """

    def __init__(self, definition: str, end_id: int = 1) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        settings = json.loads(definition)
        splitting = {part: settings.get(part) for part in _SPACED_WORDS}
        added = settings.get("added_tokens") or []
        self._added = [token["content"] for token in added]
        self._spaced, self._lower = splitting == _SPACED_WORDS, splitting == _LOWER_WORDS
        self._by_word = ((self._spaced or self._lower) and settings["model"].get("type") == "BPE"
                         and not settings["model"].get("dropout") and not settings.get("truncation")
                         and not settings.get("padding") and not any(token["normalized"] for token in added))
        self._forget()

    def _forget(self) -> None:
        self._slots = _Slots(self._lower)
        self._characters = 0
        self._flat = array("I", [self._end_id])
        self._starts = array("q", [0])
        self._sizes = array("q", [1])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words; one that starts with a null character follows no space.

        A word of plain letters is a single piece to the tokenizer, so its model alone
        gives the ids, at half the cost.
        """
        space, mark = (" ", "\u0120") if self._spaced else ("", "")
        tokenize, ids, others = self._tokenizer.model.tokenize, [], []
        for word in words:
            first = word.startswith("\0 ")
            text = word[2:] if first else word
            if text.isascii() and text.isalpha() and (self._spaced or text.islower()):
                ids.append([token.id for token in tokenize(text if first else mark + text)])
            else:
                ids.append(None)
                others.append(text if first else space + text)
        rest = iter(self._encode(others))
        return [next(rest) if own is None else own for own in ids]

    def _learn(self) -> None:
        """Encode the waiting words, each in the order of its slot."""
        slots, words = self._slots, self._slots.new
        # A closing comma or stop after a letter is a word of its own to the tokenizer.
        closed = {w for w in words if w[-1:] in (",", ".") and w[-2:-1].isalpha()}
        for word in closed:
            slots[word[:-1]]  # joins the waiting words unless it is known
        slots.new = []
        self._characters += sum(map(len, words))
        plain = [w for w in words if w not in closed]
        ids = dict(zip(plain, self._encode_words(plain), strict=True))
        marks = dict(zip(",.", self._encode([",", "."]), strict=True)) if closed else {}
        for word in closed:
            own = ids.get(word[:-1])
            if own is None:
                start = self._starts[slots[word[:-1]]]
                own = self._flat[start:start + self._sizes[slots[word[:-1]]]].tolist()
            ids[word] = own + marks[word[-1]]
        owns = [ids[word] for word in words]
        sizes = list(map(len, owns))
        self._starts.extend(accumulate(sizes[:-1], initial=len(self._flat)) if sizes else ())
        self._sizes.extend(sizes)
        self._flat.extend(chain.from_iterable(owns))

    def _needs_whole(self, text: str) -> bool:
        return (not self._by_word or any(token in text for token in self._added)
                or (self._spaced and _JOINED_BLANKS.search(text) is not None))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one more entry than texts).

        A null text counts as empty: its only id is the end id.
        """
        if len(self._slots) > _KNOWN_WORDS or self._characters > _KNOWN_CHARACTERS:
            self._forget()
        slots: list[np.ndarray] = []
        extra: dict[int, list[int]] = {}
        look_up = self._slots.__getitem__
        for row, text in enumerate(texts):
            if text and self._needs_whole(text):
                extra[row] = self._encode([text])[0]
                words = []
            else:
                words = text.split(" ") if text else []
            if self._spaced and words:
                if words[0]:
                    words[0] = "\0 " + words[0]  # no space before the first word
                else:
                    words = words[1:]
            slots.append(np.fromiter(map(look_up, words), np.int64, len(words)))
            slots.append(np.zeros(1, np.int64))  # slot 0 holds the end id
        self._learn()
        ids, ends = self._gather(slots)
        if extra:
            pieces, previous = [], 0
            for row, end in enumerate(ends):
                pieces.append(np.asarray(extra.get(row, ()), np.uint32))
                pieces.append(ids[previous:end])
                previous = end
            ids = np.concatenate(pieces)
            ends = ends + np.cumsum([len(extra.get(row, ())) for row in range(len(ends))])
        return ids, np.concatenate(([0], ends)).astype(np.int64)

    def _gather(self, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        if not slots:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        slot = np.concatenate(slots)
        size = np.frombuffer(self._sizes, np.int64)[slot]
        until = np.cumsum(size)
        source = np.repeat(np.frombuffer(self._starts, np.int64)[slot] - (until - size), size)
        source += np.arange(len(source))
        return np.frombuffer(self._flat, np.uint32)[source], until[slot == 0]


@lru_cache(maxsize=2)
def document_encoder(definition: str, end_id: int) -> DocumentEncoder:
    """One encoder per worker process, so later tasks know the words of earlier ones."""
    return DocumentEncoder(definition, end_id)


def tokenizer_definition(path: str) -> str:
    """The content of a tokenizer file, read where the job is planned and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")
