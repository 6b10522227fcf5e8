"""Tokenizer files as values that travel to the tasks.

The driver reads a vocabulary file once and ships its bytes, so tasks need no path.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from importlib.metadata import version
from typing import NamedTuple


class TokenizerFile(NamedTuple):
    """The bytes of a vocabulary file and the library that reads it."""

    library: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls("sentencepiece" if path.endswith(".model") else "tokenizers", file.read())

    @property
    def digest(self) -> str:
        """Names this vocabulary and library version; counts of another one never match it."""
        return hashlib.sha256(f"{self.library} {version(self.library)} ".encode() + self.data).hexdigest()


@lru_cache(maxsize=2)
def load(file: TokenizerFile):
    """The library's tokenizer, built once in each worker process."""
    if file.library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=file.data)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(file.data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(file: TokenizerFile, texts: list[str]) -> list[list[int]]:
    """Token ids of whole texts, without added begin, end or special tokens."""
    if file.library == "sentencepiece":
        return load(file).encode(texts, num_threads=1)
    return [e.ids for e in load(file).encode_batch_fast(texts, add_special_tokens=False)]
