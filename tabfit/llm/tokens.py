"""Token ids of many texts, with the ids of words that come again kept in memory.

Tokenizers split a text at white space before they merge anything, so a text's
ids are the ids of its words joined. Looking words up is several times faster
than encoding them again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

LINE = re.compile(r"\n(?=\S)")
WORD = re.compile(r" (?=\S)")
#: A control character that parts words for tokenizers that drop white space.
MARK = "\x01"


class Encoder:
    """Encode texts as unsigned 32-bit ids, as the tokenizer file does without special tokens.

    Strings of special tokens inside a text are ordinary text. ``words_kept``
    bounds the memory; when it is reached, the lookup starts afresh.
    """

    def __init__(self, path: str, words_kept: int = 1_600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.border, self.border_id = next(
            (token.content, at) for at, token in self.tokenizer.get_added_tokens_decoder().items() if token.special
        )
        self.words_kept = words_kept
        # ids of words that stand alone, and of words after a space
        self.known: dict[str, bytes] = {}
        self.after: dict[str, bytes] = {}
        # tokenizers that drop white space give a word the same ids with and without it
        self.spaced = self._ids([" a"]) != self._ids(["a"])
        # ids of signs that always stand apart from the letter before them
        self.ends = dict(zip(",.", self._ids([",", "."]), strict=True))
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        # ids that begin with a space, and so begin a word
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        space = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        self.opens[[at for token, at in self.tokenizer.get_vocab().items() if self.spaced and token[0] == space]] = True
        # ordinary text that parts words without changing their ids
        self.mark = "\n" if self.spaced else f" {MARK} "
        self.mark_ids = self.tokenizer.encode(self.mark, add_special_tokens=False).ids

    def _ids(self, words: list[str], together: int = 20) -> list[bytes]:
        """Ids of each word. Many words go in one call, with a special token between them."""
        self.tokenizer.encode_special_tokens = False
        joined = [self.border.join(words[at : at + together]) for at in range(0, len(words), together)]
        return self._parted(joined, lambda ids: np.flatnonzero(ids == self.border_id), 4)

    def _parted(self, joined: list[str], borders: Callable[[np.ndarray], np.ndarray], skipped: int) -> list[bytes]:
        """Encode joined words and cut the ids at the borders, leaving out ``skipped`` bytes at each."""
        out: list[bytes] = []
        for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), (borders(ids) * 4).tolist()
            starts = [0, *(end + skipped for end in ends)]
            out += [data[start:end] for start, end in zip(starts, [*ends, len(data)], strict=True)]
        return out

    def _whole_ids(self, words: list[str], lead: str, together: int = 200) -> list[bytes]:
        """Ids of words without white space, alone or after a space (``lead``), parted by ordinary text."""
        self.tokenizer.encode_special_tokens = True
        parts = [words[at : at + together] for at in range(0, len(words), together)]
        if lead:
            return self._parted([" " + " ".join(p) for p in parts], lambda ids: np.flatnonzero(self.opens[ids])[1:], 0)
        return self._parted([self.mark.join(p) for p in parts], lambda ids: np.flatnonzero(ids == self.mark_ids[0]), 4)

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of words that may hold a special token's string, which is ordinary text here."""
        self.tokenizer.encode_special_tokens = True
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, words: set[str], known: dict[str, bytes], lead: str = "") -> None:
        """Add the ids of ``words`` to ``known``; a word before a comma or full stop is encoded without it."""
        missing = words.difference(known)
        ended = [word for word in missing if word[-1:] in self.ends and word[-2:-1].lower().isalpha()]
        if known and len(known) + len(missing) + len(ended) > self.words_kept:
            known.clear()
            self._learn(words, known, lead)
            return
        bare = [word[:-1] for word in ended]
        self._add(missing.difference(ended).union(bare).difference(known), known, lead)
        ends = self.ends
        known.update({word: known[start] + ends[word[-1]] for word, start in zip(ended, bare, strict=True)})

    def _add(self, missing: set[str], known: dict[str, bytes], lead: str) -> None:
        whole = list(missing)
        joined = " ".join(whole)
        if len(self.mark_ids) != 1:
            whole = []
        elif MARK in joined or joined.split() != whole:
            whole = [word for word in whole if word.split() == [word] and MARK not in word]
        known.update(zip(whole, self._whole_ids(whole, lead), strict=True))
        if len(whole) == len(missing):
            return
        missing = missing.difference(whole)
        marked = [word for word in missing if "<|" in word]
        clean = list(missing.difference(marked))
        known.update(zip(clean, self._ids([lead + word for word in clean]), strict=True))
        known.update(zip(marked, self._plain([lead + word for word in marked]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text."""
        alone, after = self.known.__getitem__, self.after.__getitem__
        if not self.spaced:
            if self.lowers:
                texts = [text.lower() if text.isascii() else text for text in texts]
            split = [text.replace("\n", " ").split(" ") for text in texts]
            self._learn(set().union(*split), self.known)
            return [b"".join(map(alone, words)) for words in split]
        # a line break before a character stands alone, a space before one belongs to its word
        lines = [[_spaced_words(line) for line in LINE.split(text)] for text in texts]
        self._learn({"\n"}.union(words[0] for text in lines for words in text), self.known)
        self._learn(set().union(*(words[1:] for text in lines for words in text)), self.after, " ")
        return [
            alone("\n").join([alone(words[0]) + b"".join(map(after, words[1:])) for words in text]) for text in lines
        ]


def _spaced_words(line: str) -> list[str]:
    """Parts of a line between spaces that a character follows."""
    words = line.split()
    return words if words and " ".join(words) == line else WORD.split(line)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for all tasks of a Python process."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
