"""Byte-level BPE with the vocabularies of public tokenizers, for texts of any length."""

import base64
import json
import re
from collections.abc import Callable

import tiktoken

#: How these tokenizers part a text before they merge bytes.  Blanks before a word leave it their last one.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Longer runs of blanks are encoded apart, since the pattern remembers every blank that a word follows.
LONG_RUN = 10_000
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a tokenizer's JSON file, whose tokens write each byte as one character.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): n for token, n in content["model"]["vocab"].items() if token not in special}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """The function from a text to its token ids; the strings of special tokens are plain text."""
    encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(text: str) -> list[int]:
        found, at = [], 0
        for run in BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += encode(text[at:run.start()]) + encode(text[run.start():end])
            at = end
        return found + encode(text[at:])

    return ids
