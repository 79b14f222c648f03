"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's own tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Coarser pieces that end where that split ends too, so each can be looked up alone.
_CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Python takes these for white space and Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer(dict):
    """Texts to ids, as little-endian unsigned 32-bit numbers.

    Looks up the ids of words seen before; ``most`` bounds how many it keeps.
    The ids equal those of the ``tokenizers`` library without added special
    tokens: a text that spells a special token goes to that library whole.
    """

    def __init__(self, path: str, most: int = 300_000) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        special = {t["content"] for t in told["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in told["model"]["vocab"].items() if token not in special}
        self.most = most
        self.fallback = Tokenizer.from_file(path)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(chunk), dtype="<u4").tobytes()
        if len(chunk) <= 40:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.special.search(text) or _SEPARATORS.search(text):
            return np.array(self.fallback.encode(text, add_special_tokens=False).ids,
                            dtype="<u4").tobytes()
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


@lru_cache(maxsize=1)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each Python process."""
    return ByteTokenizer(path)
