"""Whole-text subword encoding that encodes each distinct word once.

Subword vocabularies cut a text at spaces before they merge anything, so a word's ids do not
depend on its neighbours, and joining the ids of its words gives exactly the ids of the text.
Texts with unusual white space (runs, tabs, leading or trailing blanks) are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain


class WordEncoder:
    """Packed ids (little-endian unsigned 32-bit) of texts.

    ``encode`` gives the packed ids of each of a list of strings. ``encode_words`` does so for
    words as they stand in a text after a space, and for words that begin with a line break.
    At most ``2 * limit`` words are remembered, the most recently used ones.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], encode_words: Callable[[list[str]], list[bytes]],
        special: str = "", limit: int = 120_000,
    ):
        self.encode = encode
        self.encode_words = encode_words
        self.special = special
        self.limit = limit
        self.recent: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _plain(self, words: list[str]) -> bool:
        """Whether none of the words holds white space, beyond a first line break, or a special character."""
        bodies = [w[1:] if w[:1] == "\n" else w for w in words]
        joined = " ".join(bodies)
        return joined.split() == bodies and not any(c in joined for c in self.special)

    def _learn(self, words: set[str]) -> None:
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        new = words - self.recent.keys()
        if self.older:
            known = new & self.older.keys()
            self.recent.update((w, self.older[w]) for w in known)
            new -= known
        ordered = list(new)
        if not self._plain(ordered):
            odd = [w for w in ordered if not self._plain([w])]
            self.recent.update(dict.fromkeys(odd))  # joining None fails, and the text is encoded whole
            ordered = list(new.difference(odd))
        self.recent.update(zip(ordered, self.encode_words(ordered)))

    def texts(self, texts: Iterable[str | None], chars: int = 500_000) -> Iterator[bytes]:
        """The packed ids of each text, in order; null counts as empty. Works on about ``chars`` at a time."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= chars:
                yield from self._some(held)
                held, size = [], 0
        yield from self._some(held)

    def _some(self, texts: list[str]) -> Iterator[bytes]:
        cut = [text.replace("\n", " \n").split(" ") if text else [] for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        get = self.recent.__getitem__
        for text, words in zip(texts, cut):
            try:
                yield b"".join(map(get, words))
            except TypeError:
                yield self.encode([text])[0]
