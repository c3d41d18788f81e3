"""Byte-level BPE vocabularies: rank tables read from public tokenizer files."""

from __future__ import annotations

import base64
import json

import tiktoken

# Splits a text before merging: contractions, words, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def ranks_of_json(path: str) -> dict[bytes, int]:
    """Token bytes -> id from a ``tokenizers`` file whose ids follow its merge order; added tokens left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"] for token in content.get("added_tokens", [])}
    letters = byte_of_letter()
    return {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in added}


def ranks_of_text(path: str) -> dict[bytes, int]:
    """Token bytes -> id from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
