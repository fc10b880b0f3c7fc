"""Byte-level byte-pair encoding inside tasks."""

from __future__ import annotations

import json

import numpy as np

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text; a few MB at most, so jobs send it to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that byte-level files write for each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    The ids are those that library gives without special tokens added, names of
    special tokens in a text included. The merges run in tiktoken, which takes
    a fifth of the time for the same ids.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a plain byte-level BPE file")
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"])
        # Merges go by rank, which is the place in this list; an id may be any number.
        pieces = list(dict.fromkeys([*letters, *merged]))
        ranks = {bytes(letters[c] for c in piece): rank for rank, piece in enumerate(pieces)}
        special = {t["content"]: len(pieces) + i for i, t in enumerate(spec["added_tokens"])}
        self._ids = np.array([vocabulary[p] for p in pieces] + [t["id"] for t in spec["added_tokens"]], np.int32)
        self._encode = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy
        self.n_ids = int(self._ids.max()) + 1

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One int32 array of ids per text; a null text has none."""
        return [self._ids[self._encode(text or "", allowed_special="all")] for text in texts]
