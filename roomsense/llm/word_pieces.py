"""Ids of lower-casing vocabularies with word ends.

Such a vocabulary drops white space, cuts a text into words, digits and runs of
other signs, and merges each of these with a word end behind it. Here the text
is normalised and cut in a few passes over the whole string, the word end
becomes a byte of its own, and one call merges all the words.
"""

from __future__ import annotations

import json
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from roomsense.llm.byte_pairs import printable_bytes

WORD_END = "</w>"
#: Stands for the word end among a word's bytes. Texts that hold it go to the
#: vocabulary's own pipeline.
MARK = "\0"
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: In texts without these, every word stands between blanks, full stops and commas.
UNUSUAL = regex.compile(r"[^\p{L}\p{White_Space}.,]|[.,][.,]")


class WordPieceTokenizer:
    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.full.no_truncation()
        self.full.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        to_byte, ranks = printable_bytes(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                whole = token.removesuffix(WORD_END)
                ranks[bytes(map(to_byte.__getitem__, whole)) + MARK.encode() * (whole != token)] = i
        self.words = tiktoken.Encoding(
            "words", pat_str=rf"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        if MARK in text or any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        # One character at a time, a capital sigma has one small form only.
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        if UNUSUAL.search(text):
            words = PRETOKEN.findall(text)
        else:
            words = text.replace(".", " . ").replace(",", " , ").split()
        if not words:
            return np.zeros(0, np.uint32)
        return np.array(self.words.encode_ordinary(MARK.join(words) + MARK), np.uint32)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordPieceTokenizer:
    """One tokenizer for each vocabulary file and Python worker."""
    return WordPieceTokenizer(path)
