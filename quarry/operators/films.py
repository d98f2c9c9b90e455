"""Reports on films and their raters: similar films, and ratings per catalogue entry.

Input: ``ratings(user_id, item_id, rating, ...)``, where repeated rows count each time, and
``films(item_id, title, ...)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.recommend import title_lookup
from quarry.session import partitions_for, work_dir, write_once


def similar_films(ratings: DataFrame, films: DataFrame, k: int = 10, min_common: int = 5,
                  piece_size: int = 1000) -> DataFrame:
    """The ``k`` films most alike by cosine similarity of their users' mean ratings: item_id, pos,
    similar_id, title, common (users who rated both) and similarity.

    Every pair of films that a user rated adds one product, summed up inside each task before the
    shuffle.  A user with very many films is split into pieces of about ``piece_size`` films, and
    each pair of pieces is multiplied on its own; the table of such users has at most
    ratings / piece_size rows, so it is safe to broadcast.  Pairs with fewer than ``min_common``
    users are left out; ties go to the lower id.

    A few megabytes of ratings make gigabytes of pairs, so the partitions follow the number of
    pairs rather than the size of the ratings, and the sums of each task fit its memory.
    """
    spark = ratings.sparkSession
    folder = work_dir(spark, "similar_films")
    values = spark.read.parquet(write_once(
        ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("value")).filter(F.col("value") != 0),
        f"{folder}/values"))
    rated = values.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = rated.filter("user_id IS NOT NULL").agg(F.sum(F.expr("n * (n + 1) div 2"))).first()[0] or 0
    with partitions_for(spark, pairs) as partitions:
        found = write_once(_most_alike(values, rated, films, k, min_common, piece_size, partitions),
                           f"{folder}/found")
    return spark.read.parquet(found)


def _most_alike(values: DataFrame, rated: DataFrame, films: DataFrame, k: int, min_common: int,
                piece_size: int, partitions: int) -> DataFrame:
    """``similar_films`` from each user's ``value`` for a film and number ``n`` of films."""
    heavy = (rated.filter(F.col("n") > piece_size)
             .select("user_id", F.ceil(F.col("n") / piece_size).cast("int").alias("pieces")))
    cells = (values.join(F.broadcast(heavy), "user_id", "left")
             .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("item_id"), "pieces").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    left = cells.select("user_id", F.col("own").alias("p"), F.col("other").alias("q"),
                        F.col("item_id").alias("a"), F.col("value").alias("value_a"))
    right = cells.select("user_id", F.col("other").alias("p"), F.col("own").alias("q"),
                         F.col("item_id").alias("b"), F.col("value").alias("value_b"))
    # A number of partitions that is given outright isn't lowered when the query runs.
    by_user = partitions, "user_id", "p", "q"
    pairs = (left.repartition(*by_user).join(right.repartition(*by_user), ["user_id", "p", "q"])
             .filter("a < b").groupBy("a", "b")
             .agg(F.sum(F.col("value_a") * F.col("value_b")).alias("product"),
                  F.count(F.lit(1)).alias("common")).filter(F.col("common") >= min_common))

    lengths = values.groupBy("item_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    scored = (pairs.join(lengths.select(F.col("item_id").alias("a"), F.col("length").alias("length_a")), "a")
              .join(lengths.select(F.col("item_id").alias("b"), F.col("length").alias("length_b")), "b")
              .withColumn("similarity", F.round(F.col("product") / (F.col("length_a") * F.col("length_b")), 6)))

    def seen_from(own: str, other: str) -> Column:
        return F.struct(F.col(own).alias("item_id"), F.col(other).alias("similar_id"))

    both = scored.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("x"),
                         "common", "similarity").select("x.*", "common", "similarity")
    pos = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id"))
    titles = title_lookup(films).withColumnRenamed("item_id", "similar_id")
    return (both.withColumn("pos", pos).filter(F.col("pos") <= k).join(titles, "similar_id", "left")
            .select("item_id", "pos", "similar_id", "title", "common", "similarity"))


def film_report(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per film of either input: title, ratings, raters and mean_rating.

    Unrated films have 0 ratings and no mean, films missing from the catalogue no title.  Ratings
    are first summed up per film and user, so a popular film reaches the last step as few rows.
    """
    by_user = ratings.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    rated = by_user.groupBy("item_id").agg(F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("raters"),
                                           (F.sum("total") / F.sum("n")).alias("mean_rating"))
    return (title_lookup(films).join(rated, "item_id", "full_outer")
            .select("item_id", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                    F.coalesce("raters", F.lit(0)).alias("raters"), "mean_rating"))


SIMILAR_FILMS_SQL = """
WITH v AS (SELECT user_id, item_id, avg(rating) AS v FROM ratings GROUP BY ALL),
l AS (SELECT item_id, sqrt(sum(v * v)) AS l FROM v GROUP BY item_id HAVING l > 0),
p AS (SELECT a.item_id, b.item_id AS similar_id, count(*)::BIGINT AS common, sum(a.v * b.v) AS product
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING common >= 5),
s AS (SELECT p.*, round(product / (a.l * b.l), 6) AS similarity
      FROM p JOIN l a ON p.item_id = a.item_id JOIN l b ON p.similar_id = b.item_id)
SELECT s.item_id, (row_number() OVER (PARTITION BY s.item_id ORDER BY similarity DESC, similar_id))::INT AS pos,
       similar_id, title, common, similarity
FROM s LEFT JOIN films f ON f.item_id = similar_id QUALIFY pos <= 10
"""

FILM_REPORT_SQL = """
WITH r AS (SELECT item_id, count(*)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS raters,
                  avg(rating) AS mean_rating FROM ratings GROUP BY item_id)
SELECT coalesce(f.item_id, r.item_id) AS item_id, regexp_replace(title, '[|\\r\\n]', ' ', 'g') AS title,
       coalesce(ratings, 0) AS ratings, coalesce(raters, 0) AS raters, mean_rating
FROM films f FULL JOIN r ON f.item_id = r.item_id
"""
