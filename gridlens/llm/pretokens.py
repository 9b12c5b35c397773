"""Vocabulary files and the split of texts into pre-tokens."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import tiktoken

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank; one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _members(pattern: str, top: int) -> str:
    """Character class of all code points up to ``top`` that the tokenizer
    library itself counts as ``pattern``. Unicode versions differ between
    regular-expression engines, and with them the letters and digits."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    kept = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
                 .encode_ordinary(every)).decode()
    spans: list[list[int]] = []
    for c in map(ord, kept):
        if c > top:
            break
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


def split_patterns() -> tuple[str, str]:
    """The split as patterns for ``re``: for texts whose characters all lie in
    the basic plane (where ``re`` tests a class in constant time), and for
    any text. Both split alike."""
    out = []
    for top in (0xFFFF, 0x10FFFF):
        letter, number, space = (_members(p, top) for p in (r"\p{L}", r"\p{N}", r"\s"))
        out.append(f" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]+"
                   f"|[{space}]+(?![^{space}])|[{space}]+")
    return out[0], out[1]


def splitter(patterns: tuple[str, str]) -> Callable[[str], list[str]]:
    basic = re.compile(patterns[0]).findall

    def split(text: str) -> list[str]:
        if len(text.encode("utf-16-le")) == 2 * len(text):
            return basic(text)
        return re.compile(patterns[1]).findall(text)

    return split
