"""Token ids for whole texts, with a cache of words.

Byte-level tokenizers never merge across a single space that stands between two
other characters. A text is therefore cut at such spaces, every distinct word is
encoded once, and the ids of a text are gathered from the cache.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache
from itertools import chain

import numpy as np

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_PLAIN = re.compile(r"\S+").fullmatch
#: The rank file's pattern matcher gives up on white space of a million characters; longer strings than this avoid it.
_MOST_CHARS = 100_000
#: Where a byte-level tokenizer splits text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Numbers(dict):
    """Gives each new word the next free number on its first look-up."""

    def __init__(self, before: str):
        super().__init__()
        self.before, self.new, self.free = before, [], 0

    def __missing__(self, word: str) -> int:
        self[word] = n = self.free + len(self.new)
        self.new.append(word)
        return n


class WordTokenizer:
    """Encodes batches of texts exactly as the tokenizer file does, word by word.

    ``ranks`` may name the same vocabulary as a rank file. Words are then merged by it, many
    at a time, which is quicker.
    """

    def __init__(self, path: str, ranks: str | None = None, cache_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge = None
        if ranks:
            from tiktoken import Encoding

            with open(ranks, "rb") as lines:
                table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
            self._merge = Encoding("words", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})
            self._line_feed = table[b"\n"]
        self._cache_words = cache_words
        self.clear()

    def clear(self) -> None:
        self._spaced = _Numbers(" ")  # of words that follow a space
        self._exact = _Numbers("")  # of strings as they stand
        self._starts = np.zeros(1 << 16, np.int64)
        self._lengths = np.zeros(1 << 16, np.int64)  # negative: white space at an edge, needs care
        self._pool = np.zeros(1 << 18, np.uint32)
        self._words = self._used = 0

    def make_room(self) -> None:
        """Empty a full cache. Word numbers from before are void afterwards."""
        if self._words > self._cache_words:
            self.clear()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return ids of all texts in a row, ids per text, word numbers in a row, words per text."""
        split, found = [], []
        for text in texts:
            head, *rest = text.split(" ")
            split.append(head)
            found.append(np.fromiter(map(self._spaced.__getitem__, rest), np.int64, len(rest)))
        self._learn(self._spaced)
        for i, numbers in enumerate(found):
            if not split[i] or split[i][-1].isspace() or (self._lengths[numbers] < 0).any():
                head, *rest = _SINGLE_SPACE.split(texts[i])  # white space beside a space
                split[i] = head
                found[i] = np.fromiter((self._exact[" " + w] for w in rest), np.int64, len(rest))
        heads = [[self._exact[head]] if head else [] for head in split]
        self._learn(self._exact)
        counts = np.array([len(a) + len(b) for a, b in zip(heads, found)], np.int64)
        numbers = np.concatenate([x for pair in zip(heads, found) for x in pair] or [[]]).astype(np.int64)
        lengths = self._lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._pool[np.repeat(self._starts[numbers] - ends + lengths, lengths) + np.arange(total)]
        edges = np.concatenate([[0], ends])
        at = np.concatenate([[0], np.cumsum(counts)])
        return ids, edges[at[1:]] - edges[at[:-1]], numbers, counts

    def _learn(self, numbers: _Numbers) -> None:
        """Encode the words that were looked up for the first time."""
        new, before = numbers.new, numbers.before
        plain = np.fromiter((self._merge is not None and _PLAIN(w) is not None for w in new), bool, len(new))
        if plain.any():
            lines = "".join(f"{before}{w}\n" for w, own in zip(new, plain) if own)
            ids = self._merge.encode_to_numpy(lines, disallowed_special=())
            ends = np.flatnonzero(ids == self._line_feed)
            self._add(ids[ids != self._line_feed], np.diff(ends, prepend=-1) - 1, np.flatnonzero(plain))
        if not plain.all():
            others = [w for w, own in zip(new, plain) if not own]
            self._add_lists(self._encode([before + w for w in others]), others, before, np.flatnonzero(~plain))
        self._close(numbers)

    def _encode(self, strings: list[str]) -> list[list[int]]:
        if self._merge and max(map(len, strings)) < _MOST_CHARS:
            return [self._merge.encode_ordinary(s) for s in strings]
        return [e.ids for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _add_lists(self, ids: list[list[int]], words: list[str], before: str, places: np.ndarray) -> None:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._add(np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths, places)
        edged = [bool(before) and (not w or w[0].isspace() or w[-1].isspace()) for w in words]
        self._lengths[self._words + places[np.array(edged, bool)]] = -1

    def _add(self, ids: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> None:
        """Append token ids to the pool; ``places`` numbers their words among the new ones."""
        n, end = self._words + int(places.max(initial=-1)) + 1, self._used + len(ids)
        while n > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
        while end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used:end] = ids
        self._starts[self._words + places] = self._used + np.cumsum(lengths) - lengths
        self._lengths[self._words + places] = lengths
        self._used = end

    def _close(self, numbers: _Numbers) -> None:
        """Go on numbering after the new words."""
        self._words += len(numbers.new)
        numbers.new = []
        self._spaced.free = self._exact.free = self._words


@cache
def tokenizer_for(path: str, ranks: str | None = None) -> WordTokenizer:
    """The tokenizer of this Python process for a file; tasks that follow reuse its cache."""
    return WordTokenizer(path, ranks)
