"""Byte-level BPE encoding of texts and decoding of token ids.

Texts up to one chunk are encoded where they lie.  Longer ones are cut where overlapping
chunks agree on a pre-token boundary, encoded piece by piece on all tasks and put together.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices
from quarry.llm.pieces import encode_parts, long_text_pieces

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Takes a string as a single pre-token.
WHOLE_PATTERN = r"(?s).+"


@functools.cache
def load_encoding(ranks_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), loaded once per process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _token_bytes(ranks_file: str) -> dict[int, bytes]:
    encoding = load_encoding(ranks_file)
    return {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}


def encode_text(text: str, ranks_file: str) -> list[int]:
    return encode_parts(text, load_encoding(ranks_file).encode_ordinary,
                        lambda run: load_encoding(ranks_file, WHOLE_PATTERN).encode_ordinary(run))


def pre_token_ends(text: str) -> list[int]:
    return [match.end() for match in regex.finditer(SPLIT_PATTERN, text)]


def _join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("piece")
    return pd.DataFrame({"doc_id": pieces["doc_id"].iloc[:1], "ids": [b"".join(pieces["ids"])]})


def encode(docs: DataFrame, ranks_file: str, chunk_chars: int = 50_000,
           overlap_chars: int = 200) -> DataFrame:
    """Token ids of every text of (doc_id, text): ``ids`` holds little-endian 32-bit integers.

    Special tokens are not recognised; a null text encodes as an empty one.  Repeated rows each
    give a row; other columns are ignored.  ``ranks_file`` is read by the executors.
    """
    def ids_of(texts):
        return [np.array(encode_text(text, ranks_file), "<u4").tobytes() for text in texts]

    def whole(doc_id, text):
        return {"doc_id": doc_id, "ids": ids_of(text)}

    def part(doc_id, row, piece, text):
        return {"doc_id": doc_id, "row": row, "piece": piece, "ids": ids_of(text)}

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = map_slices(texts.filter(F.length("text") <= chunk_chars), whole,
                       "doc_id bigint, ids binary")
    pieces = map_slices(long_text_pieces(texts, pre_token_ends, chunk_chars, overlap_chars), part,
                        "doc_id bigint, row bigint, piece int, ids binary")
    return short.unionByName(
        pieces.groupBy("row").applyInPandas(_join_pieces, "doc_id bigint, ids binary"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded`` to (doc_id, ids): the bytes of the tokens, one after another.

    The bytes need not be valid UTF-8 when ids were cut between tokens.  Null ids decode to
    no bytes; an id outside the vocabulary fails the job.
    """
    def run(doc_id, ids):
        token = _token_bytes(ranks_file).__getitem__
        return {"doc_id": doc_id, "ids": ids,
                "decoded": [b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist()))
                            for x in ids]}

    return map_slices(encoded.select("doc_id", "ids"), run,
                      "doc_id bigint, ids binary, decoded binary")
