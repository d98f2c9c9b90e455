"""Group near-duplicate texts: SuperMinHash signatures, banding, exact checks and union-find.

Texts with equal shingle sets are one class and are compared once.  Classes that share a band
of their signatures are candidates.  A class whose own shingles, found in no other candidate,
already rule out the wanted similarity is dropped.  In every band the most typical class, whose
bands hold the most others, is compared with the rest, and only then classes still apart.
Of those, only pairs are compared of which one has few shingles of its own, and whose shingle
counts by slot of a hash leave enough in common.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices, written

BANDS, BAND_ROWS = 30, 5
SIMILARITY_PERCENT = 80
SLOT_BITS = 6
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit codes of the distinct ``size``-word shingles; fewer words make one shingle."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(codes))
    shingles = np.full(len(codes) - span + 1 if span else 0, span, np.uint64)
    for i in range(span):
        shingles = _mixed(shingles + codes[i:i + len(shingles)] * STEP)
    return np.unique(shingles)


def super_minhash(elements: np.ndarray, owner: np.ndarray, n_sets: int, length: int) -> np.ndarray:
    """SuperMinHash signatures (n_sets x length) of the sets that own the elements.

    Every element has a random permutation of the places; in step j it offers j plus a random
    fraction to the place its permutation has there.  A set is done once all its places hold
    offers of earlier steps, which for large sets is after the first or second.
    """
    signature = np.full((n_sets, length), np.iinfo(np.uint64).max, np.uint64)
    permutation = np.zeros((0, length), np.uint8 if length <= 256 else np.int32)
    for step in range(length):
        random = _mixed(elements + np.uint64((step + 1) * int(STEP) % 2**64))
        pick = step + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(length - step) >> np.uint64(32)).astype(int)
        rows = np.arange(len(elements))
        place = permutation[rows, pick] if step else pick
        np.minimum.at(signature.reshape(-1), owner * length + place,
                      (np.uint64(step) << np.uint64(32)) | (random >> np.uint64(32)))
        open_sets = (signature >> np.uint64(32)).max(axis=1) > step
        left = np.flatnonzero(open_sets[owner])
        if not len(left):
            break
        if step == 0:
            permutation = np.tile(np.arange(length, dtype=permutation.dtype), (len(left), 1))
        else:
            permutation = permutation[left]
        rows, pick = np.arange(len(left)), pick[left]
        permutation[rows, pick] = permutation[:, step]
        elements, owner = elements[left], owner[left]
    return signature


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per text: the size and digest of its shingle set and one key per band of its signature."""
    def run(doc_id, text):
        sets = [shingle_set(value, shingle_words) for value in text]
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        signature = super_minhash(np.concatenate(sets), owner, len(sets), BANDS * BAND_ROWS)
        bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            bands = _mixed(bands * STEP + signature[:, row::BAND_ROWS])
        return {"doc_id": doc_id, "n_shingles": [len(x) for x in sets],
                "digest": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                "bands": list(bands.view(np.int64))}

    return map_slices(docs.select("doc_id", "text"), run,
                      "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), where root is the smallest node reached.

    Distributed union-find: every node takes the smallest root among its neighbours and itself,
    then its root's root, until nothing changes.
    """
    both = written(edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
                   .union(edges.select("b", "a")).distinct(), "components")
    roots = written(both.groupBy("node").agg(F.min("next").alias("next"))
                    .select("node", F.least("node", "next").alias("root")), "components")
    while True:
        offers = (both.join(roots.select(F.col("node").alias("next"), "root"), "next")
                  .select("node", "root").union(roots)
                  .groupBy("node").agg(F.min("root").alias("root")))
        parents = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        after = written(offers.join(parents, "root", "left")
                        .select("node", F.least("root", "top").alias("root")), "components")
        moved = after.join(roots, ["node", "root"], "left_anti").limit(1).count()
        roots = after
        if not moved:
            return roots


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
            .filter(F.col("common") * 100 >= SIMILARITY_PERCENT * (F.col("both") - F.col("common")))
            .select("a", "b"))


def _similar(common: Column, size_a: str, size_b: str) -> Column:
    """Whether two sets with (at most) so many elements in common are similar enough."""
    return common * 100 >= SIMILARITY_PERCENT * (F.col(size_a) + F.col(size_b) - common)


def _total(counts: str | Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def shared_by_slot(sets: DataFrame) -> DataFrame:
    """Per set, how many of its shingles other sets hold too, by the top bits of their codes.

    Two sets have at most the sum of the smaller counts in common.
    """
    slot = F.shiftrightunsigned("shingle", 64 - SLOT_BITS)
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
           .filter("n = 1").groupBy("doc_id")
           .agg(F.array(*(F.count_if(slot == i).cast("int") for i in range(1 << SLOT_BITS))).alias("own")))
    shared = F.zip_with("slots", "own", lambda count, alone: count - alone)
    return sets.join(own, "doc_id", "left").select("doc_id", F.coalesce(shared, "slots").alias("slots"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every text of (doc_id, text).

    Words are parted by ASCII white space and compared with A-Z in lower case.  Texts are linked
    when their sets of ``shingle_words``-word shingles have a Jaccard similarity of 0.8 or more;
    component_id is the smallest doc_id that links lead to.  A pair at exactly 0.8 has a chance of
    about one in 100,000 to share no band and be missed.  A text without words has no shingles
    and its own component.  Rows that repeat a doc_id count as one document if their texts are
    equal, and give a row each.
    """
    docs = docs.select("doc_id", "text")
    features = written(signatures(docs, shingle_words), "near_duplicates")
    classes = (features.filter("n_shingles > 0").groupBy("digest")
               .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
               .select("digest", "first.*"))
    classes = written(classes, "near_duplicates")
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n_members")).filter("n_members > 1")
    members = written(members.join(shared, "band"), "near_duplicates")

    def shingles(doc_id, text):
        found = [shingle_set(x, shingle_words) for x in text]
        slots = [np.bincount((x >> np.uint64(64 - SLOT_BITS)).astype(int), minlength=1 << SLOT_BITS)
                 for x in found]
        return {"doc_id": doc_id, "shingles": [x.view(np.int64) for x in found], "slots": slots}

    sets = written(map_slices(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
                              shingles, "doc_id bigint, shingles array<bigint>, slots array<int>")
                   .dropDuplicates(["doc_id"]), "near_duplicates")
    slots = written(shared_by_slot(sets), "near_duplicates")
    typical = members.groupBy("doc_id").agg(F.sum("n_members").alias("typical"))
    members = (members.join(slots, "doc_id").join(typical, "doc_id")
               .withColumn("others", _total("slots"))
               .filter(F.col("others") * 100 >= SIMILARITY_PERCENT * F.col("n_shingles"))
               .select("band", "doc_id", "n_shingles", "others", "typical"))
    members = written(members, "near_duplicates")

    hubs = (members.groupBy("band")
            .agg(F.max(F.struct("typical", (F.col("others") / F.col("n_shingles")).alias("share"),
                                (-F.col("doc_id")).alias("order"), "n_shingles", "others")).alias("hub"))
            .select("band", (-F.col("hub.order")).alias("hub"), F.col("hub.n_shingles").alias("hub_size"),
                    F.col("hub.others").alias("hub_others")))
    near_hubs = (members.join(hubs, "band").filter("doc_id <> hub")
                 .filter(_similar(F.least("others", "hub_others"), "n_shingles", "hub_size"))
                 .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = written(_verified(near_hubs, sets), "near_duplicates")

    groups = connected_components(links)
    placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    apart = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low < high").select("band"))
    placed = written(placed.join(apart, "band").join(classes.select("doc_id", "bands"), "doc_id")
                     .join(slots, "doc_id"), "near_duplicates")
    # Of two similar sets, one has few shingles of its own.  Only such sets look for partners, so
    # pages that merely share a template are not compared with each other.
    own = F.col("n_shingles") - F.col("others")
    placed = placed.withColumn("light", own * 2 * SIMILARITY_PERCENT <= F.col("others") * (100 - SIMILARITY_PERCENT))
    other = placed.select(*(F.col(name).alias(f"other_{name}") for name in placed.columns))
    once = F.when(F.col("other_light"), F.col("root") < F.col("other_root")).otherwise(
        F.col("root") != F.col("other_root"))
    # A pair is taken in the first band it shares, not once in each.
    first_shared = F.array_intersect("bands", "other_bands")[0]
    rest = (placed.filter("light").join(other, (F.col("band") == F.col("other_band")) & once
                        & _similar(F.least("others", "other_others"), "n_shingles", "other_n_shingles")
                        & (F.col("band") == first_shared)
                        & _similar(_total(F.zip_with("slots", "other_slots", lambda x, y: F.least(x, y))),
                                   "n_shingles", "other_n_shingles"))
            .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")))
    more = written(_verified(rest, sets), "near_duplicates")

    groups = connected_components(links.union(more)).select(F.col("node").alias("doc_id"), "root")
    roots = (classes.select("digest", "doc_id").join(groups, "doc_id", "left")
             .select("digest", F.coalesce("root", "doc_id").alias("root")))
    return (features.join(roots, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
