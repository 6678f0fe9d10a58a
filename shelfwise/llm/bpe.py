"""Byte-level BPE tokenization using tiktoken and a local rank file."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from shelfwise.llm.columns import named
from shelfwise.llm.per_text import decode_utf8, utf8, with_computed_columns

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens, which are encoded separately: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No pre-token crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
# The pattern only looks ahead after whitespace, so splitting there leaves pre-tokens unchanged.
_SEGMENT_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]|(?<=[\p{L}\p{N}])[,.;:、。，]")
_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
# tiktoken's regex engine overflows its stack on a run of about a million spaces.
_LONG_WHITESPACE = regex.compile(r"(?<!\s)\s{10000,}")
SEGMENT_CHARS = 1 << 15


def load_encoding(rank_file: str | None = None) -> tiktoken.Encoding:
    """Load an encoding, without special tokens, from a file with a base64 token and rank per line.

    Defaults to the multilingual file in ``TOKENIZER_DIR``. Only the driver reads the file;
    executors receive the vocabulary by broadcast.
    """
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    lines = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def split_into_segments(text: str, segment_chars: int = SEGMENT_CHARS) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SEGMENT_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_segment(encoding: tiktoken.Encoding, segment: str) -> Iterator[np.ndarray]:
    start = 0
    for run in (
        _LONG_WHITESPACE.finditer(segment) if len(segment) > 2 * SEGMENT_CHARS else ()
    ):
        pretoken = _PRETOKEN_PATTERN.match(segment, run.start())
        yield encoding.encode_to_numpy(
            segment[start : run.start()], disallowed_special=()
        )
        yield np.array(encoding._encode_single_piece(pretoken[0]), np.uint32)
        start = pretoken.end()
    yield encoding.encode_to_numpy(segment[start:], disallowed_special=())


def encode_text(
    encoding: tiktoken.Encoding, text: str, segment_chars: int = SEGMENT_CHARS
) -> np.ndarray:
    """Encode ``text`` segment by segment, producing the same ids as encoding it in one call."""
    segments = split_into_segments(text, segment_chars)
    id_arrays = [
        ids for segment in segments for ids in _encode_segment(encoding, segment)
    ]
    return np.concatenate(id_arrays).view(np.int32)


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray | None) -> bytes | None:
    """Decode ``ids`` to raw bytes. Return None unless all of them are in the vocabulary."""
    if ids is None or not ((ids >= 0) & (ids <= encoding.max_token_value)).all():
        return None
    try:
        return encoding.decode_bytes(ids.astype(np.int32, copy=False).tolist())
    except KeyError:
        return None


def encode(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, using a ``load_encoding`` result.

    With ``verify``, also add ``round_trip``: whether the ids decode back to the text's bytes.
    Unlike a separate ``decode`` call, this needs no second Python worker. Null and empty texts both
    encode to an empty list. Special-token strings are treated as ordinary text, and invalid UTF-8
    bytes as U+FFFD. No shuffle is required.

    Duplicate rows get identical results, empty input produces empty output, and existing columns
    with the output names are overwritten.
    """
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode_row(text_bytes: bytes | None) -> tuple:
        ids = encode_text(encoding_bc.value, decode_utf8(text_bytes))
        round_trip = (
            [decode_ids(encoding_bc.value, ids) == (text_bytes or b"")]
            if verify
            else []
        )
        return ids, len(ids), *round_trip

    ddl = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, utf8(text_col), ddl, encode_row)


def decode(
    df: DataFrame, encoding: tiktoken.Encoding, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the raw bytes of the token ids, which may end mid-character.

    The result is null if the id list is null or contains a null or out-of-vocabulary id.
    """
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)
    return with_computed_columns(
        df,
        named(ids_col),
        "decoded binary",
        lambda ids: (decode_ids(encoding_bc.value, ids),),
    )
