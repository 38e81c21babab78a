"""Byte-pair vocabularies, read from the JSON files of public tokenizers."""

from __future__ import annotations

import json
from dataclasses import dataclass

import regex

# White space as Unicode defines it, in the form of a character class.
SPACE = r"\t-\r \x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merges of one file; `merges[left, right]` is (rank, merged id)."""

    tokens: list[str]
    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    word_end: str

    def special_pattern(self) -> regex.Pattern | None:
        """Strings that the tokenizer takes as one token wherever a text has them."""
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None


def load_vocabulary(content: str) -> Vocabulary:
    """Parse the content of a tokenizer's JSON file."""
    spec = json.loads(content)
    model = spec["model"]
    ids = dict(model["vocab"])
    end = model.get("end_of_word_suffix") or ""
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[ids[left], ids[right]] = rank, ids[left + right]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    return Vocabulary(tokens, ids, merges, special, end)


def without_model(content: str) -> str:
    """The same JSON file without tokens and merges: the rules for normalizing and splitting, in little memory."""
    spec = json.loads(content)
    model = {**spec["model"], "vocab": {}, "merges": [], "unk_token": None}
    return json.dumps({**spec, "added_tokens": [], "model": model})


class BoundedCache(dict):
    """A dictionary that fills itself through `compute` and starts anew when full.

    It is full at `most` entries, or when its keys have `most_letters` letters.
    """

    def __init__(self, compute, most: int, most_letters: int = 1 << 24):
        super().__init__()
        self.compute, self.most, self.most_letters, self.letters = compute, most, most_letters, 0

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.most or self.letters > self.most_letters:
            self.clear()
            self.letters = 0
        self.letters += len(key)
        self[key] = value
        return value
