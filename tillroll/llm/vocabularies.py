"""Loaders for the public vocabulary files used by the built-in queries.

Files are read once from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment
variable, and their contents are shipped to the executors in task closures.
"""

import base64
import os
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillroll.llm.token_rollups import TokenCounter
from tillroll.llm.unigram import UnigramTokenizer

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits text into words before the ``BYTE_PAIR_RANKS`` merges.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern above treats a whitespace run as one word and overflows tiktoken's stack on huge runs.
_LONG_WHITESPACE_CHARS = 500_000
_LONG_WHITESPACE_PATTERN = rf"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}}(?![\S\x1c-\x1f]))"


def load_piece_tokenizer(directory: str | None = None) -> UnigramTokenizer:
    """Load a Unigram tokenizer with the 32,000 pieces of ``PIECE_MODEL``."""
    return UnigramTokenizer.from_model(str(_resolve_path(PIECE_MODEL, directory)))


def load_token_counters(directory: str | None = None) -> dict[str, TokenCounter]:
    """Load token counters for both vocabularies, keyed by tokenizer version."""
    piece_tokenizer = load_piece_tokenizer(directory)
    lines = map(
        bytes.split, _resolve_path(BYTE_PAIR_RANKS, directory).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    make_encoding = partial(
        tiktoken.Encoding, "byte_pairs", mergeable_ranks=ranks, special_tokens={}
    )
    bpe_encoding = make_encoding(pat_str=_WORD_PATTERN)

    def count_text_tokens(text: str) -> int:
        parts = (
            re.split(_LONG_WHITESPACE_PATTERN, text)
            if len(text) > _LONG_WHITESPACE_CHARS
            else [text]
        )
        whitespace_ids = [
            make_encoding(pat_str=r"\s+").encode_ordinary(run) for run in parts[1::2]
        ]
        return sum(
            map(len, [*whitespace_ids, *map(bpe_encoding.encode_ordinary, parts[::2])])
        )

    def count_bpe_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_text_tokens, texts.to_pylist()), pa.int64())

    def count_unigram_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(piece_tokenizer.encode(texts))

    return {"byte_bpe_50k": count_bpe_tokens, "unigram_32k": count_unigram_tokens}


def _resolve_path(filename: str, directory: str | None) -> Path:
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
