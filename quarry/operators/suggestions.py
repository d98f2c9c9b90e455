"""Counting friends of friends for many people at a time.

Somebody whom ten thousand people list and who lists a thousand others is on ten million paths
between friends of friends.  Such paths never leave the task that counts them: a block of people
gets every list that one of them refers to once, and numpy counts whole stretches of paths together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Paths counted at a time.
PATHS = 4_000_000


def name_codes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct names of the columns in ascending order, and every column as places among them."""
    chunks = [chunk.cast(pa.large_string()) for column in columns for chunk in column.chunks]
    coded = pa.chunked_array(chunks, pa.large_string()).combine_chunks().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    codes = place[coded.indices.to_numpy()]
    return coded.dictionary.take(pa.array(order)), np.split(codes, np.cumsum([len(column) for column in columns])[:-1])


def _best(keys: np.ndarray, via: np.ndarray, known: np.ndarray, names: int, k: int) -> tuple[np.ndarray, ...]:
    """Person, place, suggestion and via of the ``k`` most frequent keys of every person that aren't ``known``."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    new = known[at] != keys
    keys, via = keys[new], via[new]
    person = keys // names
    # The keys ascend, so a stable sort leaves equally frequent ones in the order of their names.
    order = np.lexsort((-via, person))
    keys, via, person = keys[order], via[order], person[order]
    pos = np.arange(len(keys)) - np.searchsorted(person, person) + 1
    top = pos <= k
    return person[top], pos[top], keys[top] % names, via[top]


def suggest(k: int, paths: int = PATHS) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Suggestions for a block of people, from their listings ``(person, friend)`` and the lists
    ``(friend, friends)`` of everybody in them."""
    def run(listings: pa.Table, lists: pa.Table) -> pa.Table:
        empty = np.empty(0, dtype=np.int64)
        found = [(empty,) * 4]
        names, (person, friend, owner, listed) = name_codes(
            listings["person"], listings["friend"], lists["friend"], pc.list_flatten(lists["friends"]))
        n = max(1, len(names))
        # Where each name's own list starts, and how long it is.
        length, start = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        length[owner] = pc.list_value_length(lists["friends"]).to_numpy()
        start[owner] = np.cumsum(length[owner]) - length[owner]
        known = np.sort(np.concatenate([person * n + friend, np.unique(person) * (n + 1)]))

        order = np.argsort(person, kind="stable")
        person, friend = person[order], friend[order]
        ends = np.cumsum(length[friend])
        keys, via, first = empty, empty, 0
        while first < len(person):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + paths, side="right")))
            size = length[friend[first:last]]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            more, times = np.unique(np.repeat(person[first:last] * n, size)
                                    + listed[np.repeat(start[friend[first:last]], size) + step], return_counts=True)
            keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
            via = np.bincount(at, np.concatenate([via, times]), len(keys)).astype(np.int64)
            # The next stretch may go on with the last person.
            done = np.searchsorted(keys, person[last] * n) if last < len(person) else len(keys)
            found.append(_best(keys[:done], via[:done], known, n, k))
            keys, via, first = keys[done:], via[done:], last

        people, pos, suggestion, via = (np.concatenate(column) for column in zip(*found))
        return pa.table({"person": names.take(pa.array(people)).cast(pa.string()), "pos": pa.array(pos, pa.int32()),
                         "suggestion": names.take(pa.array(suggestion)).cast(pa.string()), "via": pa.array(via, pa.int64())})
    return run
