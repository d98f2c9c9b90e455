"""Link-graph ranking and friend-list analysis.

PageRank here is a fixed-round rule rather than textbook PageRank: every distinct
link source starts at 1.0; in each round a page's rank is 0.15 + 0.85 x the rank
it receives, where each link carries rank(src) / out(src)
and out(src) counts the source's links (repeats and self-links included).  A page
that receives nothing has no rank in that round and stops contributing; nothing
is normalised, so rank leaks at pages without out-links.

Friend lists: ``friend_lists(person, friends)`` with friends separated by white
space.  A person's rows are merged into one list without repeats or self-mentions;
ids compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import ASCII_WHITESPACE
from quarry.operators.suggestions import suggest
from quarry.session import committed_attempt, partitions_for, read_once, write_once

# ---------------------------------------------------------------- PageRank


def link_weights(links: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with one row per distinct link and w = copies / out(src).

    Repeated links are folded into one weighted row, so every round joins and
    sums fewer rows than the raw link table holds.
    """
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    return pairs.join(out, "src").select(
        "src", "dst", (F.col("copies") / F.col("out")).alias("w"))


def initial_ranks(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def pagerank_round(weights: DataFrame, ranks: DataFrame, heavy: DataFrame,
                   damping: float = 0.85) -> DataFrame:
    """One round: ``(node, rank)`` for every page that receives rank.

    The join is on the source page and its ``salt`` (see ``salted_weights``): each
    source's rank row is repeated once per piece of its links, so the links of a source
    with a huge out-degree are joined in several tasks.  The sum per destination is
    partially aggregated, so hub pages that receive a large share of links are combined
    inside each task.
    """
    pieces = F.coalesce(F.col("pieces"), F.lit(1))
    sent_ranks = (ranks.withColumnRenamed("node", "src").join(F.broadcast(heavy), "src", "left")
                  .select("src", "rank", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("salt")))
    sent = weights.join(sent_ranks, ["src", "salt"])
    return (sent.groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("received"))
            .select("node", ((1.0 - damping) + damping * F.col("received")).alias("rank")))


def heavy_sources(weights: DataFrame, piece_size: int) -> DataFrame:
    """``(src, pieces)`` for sources with more than ``piece_size`` distinct
    destinations; at most (links / piece_size) rows, so it is safe to broadcast."""
    return (weights.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > piece_size)
            .select("src", F.ceil(F.col("n") / piece_size).cast("int").alias("pieces")))


def salted_weights(weights: DataFrame, heavy: DataFrame) -> DataFrame:
    """Weights with ``salt``: 0 for ordinary sources, a hash of the destination over
    the source's pieces for heavy ones."""
    salt = F.when(F.col("pieces").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("dst"), F.col("pieces")).cast("int"))
    return (weights.join(F.broadcast(heavy), "src", "left")
            .select("src", "dst", "w", salt.alias("salt")))


def page_numbers(links: DataFrame) -> DataFrame:
    """``(node, id)`` with a number of its own for every page.  Numbers depend on how Spark deals
    the pages, so write the table before using it."""
    pages = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return pages.withColumn("id", F.monotonically_increasing_id())


def numbered_weights(weights: DataFrame, numbers: DataFrame) -> DataFrame:
    """Weights with the pages' numbers as ``src`` and ``dst``."""
    src = numbers.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    dst = numbers.select(F.col("node").alias("dst_node"), F.col("id").alias("dst_id"))
    return (weights.join(src, "src").join(dst, F.col("dst").eqNullSafe(F.col("dst_node")))
            .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "w"))


def pagerank_rounds(spark: SparkSession, links: DataFrame, state_dir: str,
                    iterations: int = 20, damping: float = 0.85,
                    piece_size: int = 1_000_000) -> DataFrame:
    """Run the rounds, writing each finished round under ``state_dir/ranks/iteration=r``.

    A round's table is read back before the next round starts, which cuts the
    lineage (plans stay one round deep) and makes the run resumable: committed
    rounds are not recomputed, so a stopped run continues from its last finished
    round with the same final ranks.  The link weights are computed once, in pieces of
    about ``piece_size`` destinations per source, and cached for all rounds in the
    partitions that the rounds join on, so only the ranks are shuffled.  Rounds know pages by
    number, since addresses would make up most of what they shuffle and write.  Returns every
    round as ``(iteration, node, rank)``.
    """
    base = f"{state_dir.rstrip('/')}/numbered"
    numbers = spark.read.parquet(write_once(page_numbers(links), f"{base}/pages"))
    weights = spark.read.parquet(write_once(numbered_weights(link_weights(links), numbers), f"{base}/weights"))
    heavy = spark.read.parquet(write_once(heavy_sources(weights, piece_size), f"{base}/heavy"))
    with partitions_for(spark, weights.count()) as partitions:
        salted = salted_weights(weights, heavy).repartition(partitions, "src", "salt").persist()
        ranks = initial_ranks(weights)
        paths = []
        for r in range(1, iterations + 1):
            path = write_once(pagerank_round(salted, ranks, heavy, damping),
                              f"{base}/ranks/iteration={r}")
            ranks = spark.read.parquet(path)
            paths.append(path)
    salted.unpersist()
    ranked = spark.read.option("basePath", f"{base}/ranks").parquet(*paths)
    return (ranked.withColumnRenamed("node", "id").join(numbers, "id")
            .select(F.col("iteration").cast("int").alias("iteration"), "node", "rank"))


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The k highest ranks, ties by node, numbered from 1."""
    top = ranks.orderBy(F.desc("rank"), "node").limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("rank"), "node")).cast("int")
    return top.select(pos.alias("pos"), "node", "rank")


def pagerank_sql(iterations: int = 20, damping: float = 0.85) -> str:
    """DuckDB statement for the rounds, unrolled as one CTE per round, over the view
    ``page_links``; returns ``(iteration, node, rank)`` for every round."""
    keep = 1.0 - damping
    ctes = [
        "w AS (SELECT p.src, p.dst, p.c::DOUBLE / o.out AS w FROM "
        "(SELECT src, dst, count(*) AS c FROM page_links GROUP BY src, dst) p JOIN "
        "(SELECT src, count(*) AS out FROM page_links GROUP BY src) o ON p.src = o.src)",
        "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM page_links)",
    ]
    for r in range(1, iterations + 1):
        ctes.append(
            f"r{r} AS (SELECT w.dst AS node, {keep!r}::DOUBLE + {damping!r}::DOUBLE * "
            f"sum(p.rank * w.w) AS rank FROM w JOIN r{r - 1} p ON w.src = p.node GROUP BY w.dst)")
    union = " UNION ALL ".join(
        f"SELECT {r}::INT AS iteration, node, rank FROM r{r}" for r in range(1, iterations + 1))
    return "WITH " + ",\n".join(ctes) + "\n" + union


PAGERANK_TRACE_SQL = pagerank_sql()
PAGERANK_SQL = f"SELECT node, rank FROM ({PAGERANK_TRACE_SQL}) WHERE iteration = 20"
PAGERANK_TOP_PAGES_SQL = (
    f"SELECT (row_number() OVER (ORDER BY rank DESC, node))::INT AS pos, node, rank "
    f"FROM ({PAGERANK_SQL}) ORDER BY rank DESC, node LIMIT 100")

# ---------------------------------------------------------------- friends


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """One row per listing ``(person, friend)``: lists split at white space, empty
    names and self-mentions dropped, a person's several rows merged without repeats."""
    names = F.split(F.coalesce(F.col("friends"), F.lit("")), ASCII_WHITESPACE, -1)
    listed = friend_lists.select("person", F.explode(names).alias("friend"))
    return (listed.filter((F.col("friend") != "") & (F.col("friend") != F.col("person")))
            .distinct())


def friend_lists_merged(edges: DataFrame) -> DataFrame:
    """``(person, friends)`` with each person's merged list sorted."""
    return edges.groupBy("person").agg(F.sort_array(F.collect_list("friend")).alias("friends"))


def friend_pairs(friend_lists: DataFrame, piece_size: int = 4096) -> DataFrame:
    """Every listing as an ordered pair ``(a, b)`` with the lister and the lister's
    whole sorted list.

    Each merged list is exploded against itself after one grouping by person, so no
    join is needed; the output holds each list once per friend in it.  A person
    whose list is long would emit the square of its length from one task, so lists
    are cut into pieces of ``piece_size`` friends spread over tasks by
    (person, piece), and each piece emits only its own friends' rows.
    """
    merged = friend_lists_merged(friend_edges(friend_lists))
    last_piece = F.floor((F.size("friends") - 1) / piece_size).cast("int")
    pieces = (merged.select("person", "friends",
                            F.explode(F.sequence(F.lit(0), last_piece)).alias("piece"))
              .repartition("person", "piece"))
    own = F.slice("friends", F.col("piece") * piece_size + 1, F.lit(piece_size))
    listed = pieces.select("person", "friends", F.explode(own).alias("friend"))
    return listed.select(F.least("person", "friend").alias("a"),
                         F.greatest("person", "friend").alias("b"),
                         F.col("person").alias("lister"), "friends")


def mutual_friends(friend_lists: DataFrame) -> DataFrame:
    """Friends common to both people of each listed pair ``a < b``.

    A pair listed from one side only gets an empty list even when the two lists
    overlap.  For a pair listed from both sides, the friends of the person with the
    shorter list are looked up, one row each, among the other's listings; a popular
    person's list never travels with each of that person's pairs.
    """
    edges = friend_edges(friend_lists)
    pairs = (edges.select(F.least("person", "friend").alias("a"),
                          F.greatest("person", "friend").alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sides")))
    sizes = edges.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    a_is_shorter = F.col("n_a") <= F.col("n_b")
    both = (pairs.filter(F.col("sides") == 2)
            .join(sizes.select(F.col("person").alias("a"), F.col("n").alias("n_a")), "a")
            .join(sizes.select(F.col("person").alias("b"), F.col("n").alias("n_b")), "b")
            .select("a", "b", F.when(a_is_shorter, F.col("a")).otherwise(F.col("b")).alias("person"),
                    F.when(a_is_shorter, F.col("b")).otherwise(F.col("a")).alias("other")))
    listed = edges.select(F.col("person").alias("other"), "friend")
    common = (both.join(edges, "person").join(listed, ["other", "friend"], "left_semi")
              .groupBy("a", "b").agg(F.sort_array(F.collect_list("friend")).alias("mutual")))
    none = F.array().cast("array<string>")
    return (pairs.join(common, ["a", "b"], "left")
            .select("a", "b", F.coalesce("mutual", none).alias("mutual")))


def friend_suggestions(friend_lists: DataFrame, k: int = 10, piece_size: int = 500_000) -> DataFrame:
    """The ``k`` people whom most of a person's friends list and the person doesn't:
    person, pos, suggestion and via (how many friends list them), ties to the lesser name.

    There are far more paths between friends of friends than listings, so they are counted where
    they arise: people are dealt into blocks of about ``piece_size`` listings, and everybody's list
    goes once to each block in which somebody lists them.
    """
    edges = friend_edges(friend_lists)
    listings = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-listings // piece_size), min(4 * cores, listings // 10_000))
    dealt = edges.select(F.pmod(F.xxhash64("person"), F.lit(blocks)).cast("int").alias("block"), "person", "friend")
    lists = friend_lists_merged(edges).withColumnRenamed("person", "friend")
    needed = (dealt.select("block", "friend").distinct().join(lists, "friend")
              .select("block", "friend", "friends").toDF("block", "friend", "friends"))
    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        suggest(k), "person string, pos int, suggestion string, via long")


def _write_measured(frame: DataFrame, base: str, figure: Column) -> tuple[DataFrame, int | None]:
    """Write ``frame`` once at ``base``; returns the table and its ``figure``, an aggregate.  That is
    taken while writing, so the table is only read for it if an earlier run has written it."""
    spark = frame.sparkSession
    if committed_attempt(spark, base):
        table = read_once(spark, base)
        return table, table.agg(figure).first()[0]
    seen = Observation()
    table = spark.read.parquet(write_once(frame.observe(seen, figure.alias("figure")), base))
    return table, seen.get["figure"]


def friend_cores(spark: SparkSession, friend_lists: DataFrame, state_dir: str) -> DataFrame:
    """Per person: number of mutual friends, and the largest k for which some group of people
    includes them and everyone in it has at least k friends within it.

    Everyone starts with their number of friends.  Each round lowers it to the largest k for
    which k friends still have k or more.  That never raises anybody's number, so the rounds end
    when the sum stays the same.  A popular person's friends are counted by value inside each
    task, so no task gathers them.  Rounds are written under ``state_dir`` and resumed from there,
    and each reads the one before once.  The friendships stay in the partitions that the rounds
    join on, and nothing is broadcast: that would pass everybody's core through the driver in
    every round.
    """
    base = state_dir.rstrip("/")
    # Listings are distinct, so two people with two of them list each other.
    mutual = (friend_edges(friend_lists)
              .groupBy(F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b"))
              .agg(F.count(F.lit(1)).alias("sides")).filter(F.col("sides") == 2))
    both = mutual.select(F.explode(F.array(
        F.struct(F.col("a").alias("person"), F.col("b").alias("friend")),
        F.struct(F.col("b").alias("person"), F.col("a").alias("friend")))).alias("x")).select("x.*")
    pairs, links = _write_measured(both, f"{base}/pairs", F.count(F.lit(1)))
    with partitions_for(spark, links) as partitions:
        by_friend = pairs.repartition(partitions, "friend").persist()
        friends, total = _write_measured(
            by_friend.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("core")),
            f"{base}/round=0", F.sum("core"))
        cores, before, rounds = friends, None, 0
        while total != before:
            before, rounds = total, rounds + 1
            of_friends = cores.select(F.col("person").alias("friend"), "core").hint("shuffle_hash")
            values = (by_friend.join(of_friends, "friend")
                      .groupBy("person", "core").agg(F.count(F.lit(1)).alias("n")))
            # So many friends have at least this value.
            reach = F.sum("n").over(Window.partitionBy("person").orderBy(F.desc("core")))
            lowered = (values.select("person", F.least("core", reach).alias("core"))
                       .groupBy("person").agg(F.max("core").alias("core")))
            cores, total = _write_measured(lowered, f"{base}/round={rounds}", F.sum("core"))
    by_friend.unpersist()
    friends = friends.select("person", F.col("core").alias("friends"))
    return (friend_lists.select("person").distinct().join(friends.hint("shuffle_hash"), "person", "left")
            .join(cores.select("person", "core").hint("shuffle_hash"), "person", "left")
            .select("person", F.coalesce("friends", F.lit(0)).alias("friends"),
                    F.coalesce("core", F.lit(0)).cast("int").alias("core")))


FRIEND_EDGES_SQL = """
SELECT DISTINCT person, friend FROM (
  SELECT person, unnest(regexp_split_to_array(coalesce(friends, ''), '[ \\t\\n\\x0B\\f\\r]+')) AS friend
  FROM friend_lists)
WHERE friend <> '' AND friend <> person
"""

FRIEND_PAIRS_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
l AS (SELECT person, list_sort(list(friend)) AS friends FROM e GROUP BY person)
SELECT least(e.person, e.friend) AS a, greatest(e.person, e.friend) AS b, e.person AS lister,
       l.friends
FROM e JOIN l ON e.person = l.person
"""

MUTUAL_FRIENDS_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
l AS (SELECT person, list(friend) AS friends FROM e GROUP BY person),
p AS (SELECT least(person, friend) AS a, greatest(person, friend) AS b, count(*) AS sides
      FROM e GROUP BY 1, 2)
SELECT p.a, p.b,
       CASE WHEN p.sides = 2 THEN list_sort(list_intersect(la.friends, lb.friends))
            ELSE []::VARCHAR[] END AS mutual
FROM p LEFT JOIN l la ON la.person = p.a LEFT JOIN l lb ON lb.person = p.b
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
c AS (SELECT a.person, b.friend AS suggestion, count(*)::BIGINT AS via FROM e a JOIN e b ON a.friend = b.person
      WHERE b.friend <> a.person AND (a.person, b.friend) NOT IN (SELECT (person, friend) FROM e) GROUP BY ALL)
SELECT person, (row_number() OVER (PARTITION BY person ORDER BY via DESC, suggestion))::INT AS pos,
       suggestion, via FROM c QUALIFY pos <= 10
"""
