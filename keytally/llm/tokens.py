"""Token ids of a byte-level BPE vocabulary, as little-endian uint32 bytes."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The look-ahead matters only in runs of white space and slows matching down.
_RUN_OF_SPACE = re.compile(r"\s\s")
_SPLIT_SINGLE_SPACES = SPLIT.replace(r"|\s+(?!\S)", "")


class ByteBpe:
    """Encodes texts with the vocabulary of a rank file (``token rank`` per line, tokens in base64).

    Strings that look like special tokens are ordinary text, but for those that ``special`` gives an id.
    """

    def __init__(self, path: str, special: dict[str, int] | None = None):
        self._special = special or {}
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._single = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=self._special)
            for name, pattern in (("any", SPLIT), ("single", _SPLIT_SINGLE_SPACES)))
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    def lengths(self) -> np.ndarray:
        """Number of bytes of each id's token."""
        return self._lengths

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, four bytes each."""
        encoding = self._any if _RUN_OF_SPACE.search(text) else self._single
        if any(token in text for token in self._special):
            return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(encoding.encode_ordinary(text), "<u4").tobytes()
