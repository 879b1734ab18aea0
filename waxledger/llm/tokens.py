"""Load a public byte-level BPE vocabulary once and broadcast it to the executors."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern: BPE merges are applied only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer can fail on very long runs of one character class, so text is encoded in chunks.
SLICE_CHARS = 1 << 14
UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks held in a broadcast variable. Ids from ``size`` upwards are available for special tokens."""

    ranks: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large for a vocabulary")
        lines = map(bytes.split, file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(spark.sparkContext.broadcast(ranks), max(ranks.values()) + 1)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer inside a task."""
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )
        return Tokenizer(encoding)


@dataclass(frozen=True)
class Tokenizer:
    """Encodes texts of any length, treating special-token strings as ordinary text."""

    encoding: tiktoken.Encoding

    def encode(self, text: str) -> list[int]:
        """Return the token ids for ``text``."""
        return [
            token
            for chunk in _chunk_text(text)
            for token in self.encoding.encode_ordinary(chunk)
        ]

    def count(self, text: str) -> int:
        """Return the number of tokens that ``encode(text)`` produces."""
        return sum(
            len(self.encoding.encode_ordinary(chunk)) for chunk in _chunk_text(text)
        )


def _chunk_text(text: str) -> Iterator[str]:
    """Split at word ends to preserve tokenization, falling back to the size limit if a chunk has none."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        match = UP_TO_LAST_WORD_END.match(text, start, start + SLICE_CHARS)
        end = match.end() if match else start + SLICE_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
