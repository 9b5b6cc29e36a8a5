"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
"""How this kind of tokenizer cuts a text before merging bytes, once texts are cut at ``BEFORE_LAST_BLANK``."""

BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_LAST_BLANK = re.compile(f"(?<=[{BLANKS}])(?=[{BLANKS}][^{BLANKS}])")
"""The last of several blanks belongs to what follows. Cutting there first spares a slow lookahead at every blank."""

LONG_BLANKS = re.compile(r"\s{100000}")


def _byte_of_letter() -> dict[str, int]:
    """Tokenizer files spell each byte as one letter: printable bytes as themselves, the others from U+0100 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids of texts, equal to those of the ``tokenizers`` library without special tokens added."""

    def __init__(self, spec: bytes):
        self.spec, self.library = spec, None
        model = json.loads(spec)
        letters = _byte_of_letter()
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                 if token not in special}
        self.special = special
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        return self.ids(text).tolist()

    def ids(self, text: str, runs: bool | None = True) -> np.ndarray:
        """The string of a special token in a text is that token, as in the library.

        The faster encoder fails on very long runs of blanks; the library takes those texts.
        ``runs`` may be false for a text without two blanks in a row.
        """
        if runs and len(text) >= 100_000 and LONG_BLANKS.search(text):
            self.library = self.library or Tokenizer.from_str(self.spec.decode())
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if any(s in text for s in self.special):
            parts = re.split(f"({'|'.join(map(re.escape, self.special))})", text)
            return np.concatenate([[self.special[p]] if p in self.special else self._plain(p) for p in parts]).astype(np.uint32)
        return self._plain(text) if runs else self.encoding.encode_to_numpy(text, disallowed_special=())

    def ids_of_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, none for null. Most texts have no run of blanks to cut at, which is faster to see for all at once."""
        runs = pc.match_substring_regex(texts, f"[{BLANKS}]{{2}}").to_pylist()
        return [self.ids(text or "", run) for text, run in zip(texts.to_pylist(), runs)]

    def _plain(self, text: str) -> np.ndarray:
        parts = BEFORE_LAST_BLANK.split(text)
        ids = [self.encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)


@lru_cache(1)
def encoder_of(spec: bytes) -> Encoder:
    """The encoder of a tokenizer file, built once in a process and not for each task."""
    return Encoder(spec)


def read_tokenizer(folder: str, name: str = "byte_bpe_50k.json") -> bytes:
    """The tokenizer file, read once by the driver; tasks get its bytes."""
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()
