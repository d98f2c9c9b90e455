"""Token counts of texts under a byte-level BPE tokenizer.json.

Huge texts are cut at token boundaries on which the tokenizer's offsets for two overlapping
chunks agree, and their pieces are counted on all tasks.
"""

from __future__ import annotations

import functools
import json

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import map_slices
from quarry.llm.byte_bpe import SPLIT_PATTERN, WHOLE_PATTERN
from quarry.llm.pieces import encode_parts, long_text_pieces


def _byte_of_character() -> dict[str, int]:
    """tokenizer.json writes bytes as characters: printable ones as themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return ({chr(byte): byte for byte in printable}
            | {chr(0x100 + i): byte for i, byte in enumerate(others)})


@functools.cache
def load_counter(tokenizer_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer.json in the encoder that is fastest at counting.

    Both libraries merge the pair that was learned first, so they give the same tokens when
    ids follow the order of the merges.  A file for which that does not hold is refused.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
              for pair in model.get("merges", [])]
    if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True)
            or split["add_prefix_space"] or spec["normalizer"] or merged != sorted(merged)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    byte = _byte_of_character()
    ranks = {bytes(byte[char] for char in token): rank for token, rank in model["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("counter", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens=special)


def encode_text(text: str, tokenizer_file: str) -> list[int]:
    """Token ids as the tokenizers library gives them, special strings inside the text included."""
    return encode_parts(text, lambda part: load_counter(tokenizer_file).encode(part, allowed_special="all"),
                        lambda run: load_counter(tokenizer_file, WHOLE_PATTERN).encode_ordinary(run))


@functools.cache
def _load_tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk_chars: int = 50_000,
                 overlap_chars: int = 200) -> DataFrame:
    """n_bytes (UTF-8) and n_tokens of every text of (doc_id, text).

    No begin, end or padding tokens are added; a special token's string inside a text counts as
    that token, as the tokenizers library has it by default.  A null text counts as an empty
    one.  Repeated rows each give a row; other columns are ignored.
    """
    def token_ends(text):
        encoding = _load_tokenizer(tokenizer_file).encode(text, add_special_tokens=False)
        return [end for _, end in encoding.offsets]

    def count(text, **keys):
        return {**keys, "n_tokens": [len(encode_text(x, tokenizer_file)) for x in text]}

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    short = map_slices(texts.filter(F.length("text") <= chunk_chars).select("doc_id", size, "text"),
                       count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    pieces = long_text_pieces(texts, token_ends, chunk_chars, overlap_chars)
    counts = map_slices(pieces.select("doc_id", "row", size, "text"), count,
                        "doc_id bigint, row bigint, n_bytes bigint, n_tokens bigint")
    return short.unionByName(
        counts.groupBy("doc_id", "row").agg(F.sum("n_bytes").alias("n_bytes"),
                                            F.sum("n_tokens").alias("n_tokens")).drop("row"))
