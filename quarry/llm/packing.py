"""Pack tokenised texts into training sequences, keeping their order.

All texts of a partition form one stream of tokens.  Dynamic programming picks where to cut it: a
sequence costs its padding, and a cut costs more within a text, and yet more within a sentence.
The cheapest beginning of a sequence that ends at a given place lies in a window that only moves
forward, so a monotone queue has it at hand.
"""

from __future__ import annotations

import functools
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.token_counts import encode_text, load_counter

# Within a long sentence a cut is possible every so many tokens.
SENTENCE_STEP = 16
# Sequence ids count up from the partition's number times this.
SEQUENCES_PER_PARTITION = 1 << 40

SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Costs:
    """What cuts and sequences cost, in tokens of padding."""

    within_text: float = 1.0
    within_sentence: float = 6.0
    sequence: float = 16.0


@functools.cache
def _sentence_tables(tokenizer_file: str) -> np.ndarray:
    """Per token: whether a sentence ends with it, does so before a space, and it begins with one."""
    encoding = load_counter(tokenizer_file)
    table = np.zeros((3, encoding.n_vocab), bool)
    full_stops = tuple(x.encode() for x in "\n。！？")
    for token in encoding.token_byte_values():
        number = encoding.encode_single_token(token)
        table[:, number] = (token.endswith(full_stops), token.rstrip(b"\"')]").endswith((b".", b"!", b"?")),
                            token[:1].isspace())
    return table


def sentence_ends(ids: np.ndarray, tokenizer_file: str) -> np.ndarray:
    """Places in ``ids`` (numbers of tokens before them) at which a sentence has ended."""
    always, before_space, space = _sentence_tables(tokenizer_file)
    return np.flatnonzero(always[ids[:-1]] | (before_space[ids[:-1]] & space[ids[1:]])) + 1


def choose_cuts(places: list[int], prices: list[float], length: int, sequence_cost: float) -> list[int]:
    """The cheapest cuts of a stream, its begin and end included.

    ``places`` rise from 0 to the stream's end by at most ``length``; cutting there costs
    ``prices``.  A sequence is padded to ``length`` unless its own length is a power of two.
    """
    powers = [1 << i for i in range(length.bit_length()) if 1 << i <= length]
    # Very short sequences only pay at the end of the stream, where the rest has to go somewhere.
    usual, tail = [power for power in powers if 8 * power >= length], places[-1] - length
    best, before = [0.0], [0]
    at = {0: 0}
    queue = deque([(0.0, 0)])  # (cost up to a place plus the place, its number), rising
    for j in range(1, len(places)):
        end = places[j]
        while places[queue[0][1]] < end - length:
            queue.popleft()
        cost, begin = queue[0]
        cost += length - end
        for power in usual if end <= tail else powers:
            i = at.get(end - power)
            if i is not None and best[i] < cost:
                cost, begin = best[i], i
        cost += prices[j] + sequence_cost
        best.append(cost)
        before.append(begin)
        at[end] = j
        while queue and queue[-1][0] >= cost + end:
            queue.pop()
        queue.append((cost + end, j))
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = before[j]
        cuts.append(places[j])
    return cuts[::-1]


@dataclass
class _Part:
    """What is left of a text to pack: its tokens from ``start`` on, of ``total``."""

    doc_id: int
    start: int
    total: int
    ids: np.ndarray


def _places(parts: list[_Part], ids: np.ndarray, tokenizer_file: str, length: int, costs: Costs,
            last: bool) -> tuple[list[int], list[float]]:
    """Where the stream may be cut, and what that costs."""
    price = np.full(len(ids) + 1, np.inf)
    price[::SENTENCE_STEP] = costs.within_sentence
    if last:  # the rest of a stream may need cuts at any token to do without padding
        price[-length:] = costs.within_sentence
    price[sentence_ends(ids, tokenizer_file)] = costs.within_text
    price[np.cumsum([0, *(len(part.ids) for part in parts)])] = 0
    places = np.flatnonzero(price < np.inf)
    return places.tolist(), price[places].tolist()


def pack_parts(parts: list[_Part], tokenizer_file: str, length: int, costs: Costs,
               last: bool) -> tuple[list[tuple], list[_Part]]:
    """Rows (doc_id, start, ids, doc_tokens, number of the sequence, offset), and the parts that
    are left over for the next block unless this is the ``last`` one."""
    ids = np.concatenate([part.ids for part in parts])
    begins = np.cumsum([0, *(len(part.ids) for part in parts)])
    cuts = np.array(choose_cuts(*_places(parts, ids, tokenizer_file, length, costs, last), length, costs.sequence))
    edges = np.union1d(begins, cuts)
    part_of = (np.searchsorted(begins, edges[:-1], side="right") - 1).tolist()
    sequence_of = np.searchsorted(cuts, edges[:-1], side="right") - 1
    offsets = (edges[:-1] - cuts[sequence_of]).tolist()
    rows, rest = [], []
    for begin, end, number, sequence, offset in zip(edges[:-1].tolist(), edges[1:].tolist(), part_of,
                                                    sequence_of.tolist(), offsets):
        part = parts[number]
        start = part.start + begin - int(begins[number])
        if last or sequence < len(cuts) - 2:
            rows.append((part.doc_id, start, ids[begin:end].astype("<u4").tobytes(), part.total, sequence, offset))
        else:
            rest.append(_Part(part.doc_id, start, part.total, ids[begin:end]))
    return rows, rest


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = 1024,
               costs: Costs = Costs(), block_tokens: int = 1 << 18) -> DataFrame:
    """Pieces of the texts of (doc_id, text) in sequences of up to ``length`` tokens.

    Every text is followed by ``end_id``; a null text is an empty one.  A row is a piece: its
    tokens (little-endian 32-bit integers), their ``start`` in the text's ``doc_tokens``, and its
    ``offset`` in the sequence.  Each token lies in exactly one piece.  Sequences are meant to be padded to
    ``length`` unless their own length is a power of two.  Among equally cheap cuts the choice is
    fixed.  Repeated rows are packed each; other columns are ignored.

    Each partition is packed as it is read, in blocks of ``block_tokens``, so nothing is shuffled and a task holds one
    block and one text at a time.  Its rows must come in the same order when a task is repeated,
    as they do from files.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches):
        first = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        parts: list[_Part] = []

        def packed(last: bool):
            nonlocal first, parts
            rows, parts = pack_parts(parts, tokenizer_file, length, costs, last)
            columns = list(zip(*rows)) or [()] * len(schema)
            numbers = np.array(columns[4], np.int64) + first
            first = int(numbers.max(initial=first - 1)) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers if i == 4 else column, field.type) for i, (column, field) in
                 enumerate(zip(columns, schema))], schema=schema)

        held = 0
        for batch in batches:
            for doc_id, text in zip(*(batch[name] for name in ("doc_id", "text"))):
                ids = np.array([*encode_text(text.as_py() or "", tokenizer_file), end_id], np.int64)
                parts.append(_Part(doc_id.as_py(), 0, len(ids), ids))
                held += len(ids)
                if held >= block_tokens:
                    yield packed(last=False)
                    held = sum(len(part.ids) for part in parts)
        if parts:
            yield packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
