"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair merging leaves every prefix of a word with one last token. A token
may follow that of a shorter prefix only if merging their joined bytes would
leave the two as they are. So one pass over a word, with all vocabulary
entries that end at each byte found by an Aho-Corasick automaton, stores each
prefix's last token, and the stored tokens followed backwards are the exact
ids, without one merge being carried out.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import regex

#: How byte-level vocabularies cut a text before merging.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words remembered with their ids; at most this many in each Python worker.
REMEMBERED = 1_000_000
NEVER = 1 << 60


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies print bytes as: printable
    Latin-1 stands for itself, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixEncoder:
    """Ids of one word, written as a string with one character per symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.texts = {i: t for t, i in vocabulary.items()}
        self.rank = {}
        self.parts = {}
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.automaton = ahocorasick.Automaton()
        for text, i in vocabulary.items():
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a token while it is merged, each with the
        rank of the merge that uses it up."""
        pieces = [(token, NEVER)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            pieces.append((token, rank))
        return pieces

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes gives back these two tokens: no
        merge across the border comes before those that use up its pieces. Of
        equal merges the leftmost is carried out first."""
        known = self.fits.get((left, right))
        if known is None:
            known = True
            ends = self._edge(left, 1)
            for b, used_b in self._edge(right, 0):
                for a, used_a in ends:
                    rank = self.rank.get((a, b))
                    if rank is not None and rank < used_a and rank <= used_b:
                        known = False
            if len(self.fits) >= 4 * REMEMBERED:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode(self, word: str) -> list[int]:
        last = [-1] * (len(word) + 1)
        size = [0] * (len(word) + 1)
        fits, end_before, found = self.fits, -1, False
        for end, (length, token) in self.automaton.iter(word):
            if end != end_before:
                end_before, found = end, False
            if found:
                continue
            start = end + 1 - length
            before = last[start]
            if start:
                if before < 0:
                    continue
                ok = fits.get((before, token))
                if not (self.compatible(before, token) if ok is None else ok):
                    continue
            last[end + 1], size[end + 1], found = token, length, True
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= size[at]
        ids.reverse()
        return ids


class ByteLevelTokenizer:
    """Encodes and decodes whole texts with a byte-level vocabulary file."""

    def __init__(self, path: str, content: str | None = None):
        if content is None:
            with open(path, encoding="utf-8") as file:
                content = file.read()
        spec = json.loads(content)
        to_byte = printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        as_bytes = {t: "".join(chr(to_byte[c]) for c in t) for t in plain}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.words = PrefixEncoder(
            {as_bytes[t]: i for t, i in plain.items()},
            [(as_bytes[a], as_bytes[b]) for a, b in merges],
        )
        self.bytes_of = {i: as_bytes[t].encode("latin-1") for t, i in plain.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.border = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
            for part in self.border.split(text)
        )

    def _plain(self, text: str) -> bytes:
        known, out = self.known, []
        for word in PRETOKEN.findall(text):
            ids = known.get(word)
            if ids is None:
                coded = self.words.encode(word.encode().decode("latin-1"))
                ids = b"".join(i.to_bytes(4, "little") for i in coded)
                if len(word) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteLevelTokenizer:
    """One tokenizer for each vocabulary file and Python worker."""
    return ByteLevelTokenizer(path)
