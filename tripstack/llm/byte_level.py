"""Fast encoding by a byte-level tokenizer file.

The file's merges are listed in the order of their ids, so its vocabulary is a
table of ranks, which the tiktoken library encodes several times faster than the
library that the file is written for, with the same ids.
"""

from __future__ import annotations

import json
from functools import cache

import tiktoken

from tripstack.llm.bpe import byte_letters

# Contractions, then words, numbers and other signs with one leading space, then white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@cache
def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a tokenizer file and the bytes of every id; loaded once per Python worker."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(map(byte_of.__getitem__, label)): i for label, i in spec["model"]["vocab"].items() if label not in special
    }
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    labels = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for table in (ranks, {text.encode(): i for text, i in special.items()}):
        for label, i in table.items():
            labels[i] = label
    return encoding, labels
