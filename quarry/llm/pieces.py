"""Cut long texts into pieces that tokenise on their own, for encoding in parallel.

Overlapping chunks are tokenised on either side of a planned cut.  Where both agree on a
token boundary and a word ends there, the tokens before and after do not depend on each
other, so the text is cut at that place; without one, the overlap is widened.  Very long white
space is one pre-token that the look-ahead of a split pattern can't take, so it stands alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices

# Unicode white space; Python's \s also holds four control characters that are none.
SPACE = r"[^\S\x1c-\x1f]"
WORD_END = re.compile(rf"(?<!{SPACE})(?={SPACE})")
# White space that is a pre-token of its own: all of a run but the one before the next word.
LONG_SPACE = re.compile(rf"({SPACE}{{50000,}}(?!\S|[\x1c-\x1f]))")


def encode_parts(text: str, encode: Callable[[str], list], encode_whole: Callable[[str], list]) -> list:
    """Tokens of ``text``; ``encode_whole`` takes very long white space as one pre-token."""
    parts = LONG_SPACE.split(text)
    if len(parts) == 1:
        return encode(text)
    return [token for i, part in enumerate(parts) for token in (encode_whole if i % 2 else encode)(part)]


def cut_points(text: str, token_ends: Callable[[str], Iterable[int]], chunk_chars: int,
               overlap_chars: int) -> list[int]:
    """Offsets, 0 first, at which ``text`` can be cut without changing any token.

    ``token_ends`` gives the end offset of every token (or pre-token) of a string.  A stretch
    with no safe place, such as one endless word, stays in one piece.
    """
    cuts, at, overlap = [0], chunk_chars, overlap_chars
    while at < len(text):
        left, right = max(cuts[-1], at - overlap), min(len(text), at + overlap)
        common = ({left + end for end in token_ends(text[left:right])}
                  & {at + end for end in token_ends(text[at:right])})
        safe = [end for end in common if at < end < right and WORD_END.match(text, end)]
        if safe:
            cuts.append(min(safe))
            at, overlap = cuts[-1] + chunk_chars, overlap_chars
        elif right == len(text):
            break
        else:
            overlap *= 2
    return cuts


def long_text_pieces(docs: DataFrame, token_ends: Callable[[str], Iterable[int]], chunk_chars: int,
                     overlap_chars: int) -> DataFrame:
    """Pieces (doc_id, row, piece, text) of the texts over ``chunk_chars``, spread over all tasks.

    ``row`` tells repeated rows of one doc_id apart; pieces count from 0 in text order.
    """
    def cut(doc_id, row, text):
        out = {"doc_id": [], "row": [], "piece": [], "text": []}
        for doc, key, whole in zip(doc_id, row, text):
            parts = []
            for i, part in enumerate(LONG_SPACE.split(whole)):
                cuts = [0] if i % 2 else cut_points(part, token_ends, chunk_chars, overlap_chars)
                parts += [part[start:end] for start, end in zip(cuts, [*cuts[1:], len(part)])]
            for i, part in enumerate(parts):
                for name, value in zip(out, (doc, key, i, part)):
                    out[name].append(value)
        return out

    rows = (docs.filter(F.length("text") > chunk_chars)
            .select("doc_id", F.monotonically_increasing_id().alias("row"), "text"))
    return (map_slices(rows, cut, "doc_id bigint, row bigint, piece int, text string", 32)
            .repartition("row", "piece"))
