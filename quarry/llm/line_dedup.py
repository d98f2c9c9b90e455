"""Drop lines that recur across documents, also when only some of their fields vary.

Lines go down a tree of fixed depth, as log parsers do: by the number of their tokens and by
their leading tokens, where numbers count as variable.  The lines of a leaf vote for the token at
every place; lines close to that template are instances of it.  Templates of many documents stay
in the first document only, and the lines left in their leaf vote again.  All of it runs as
column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import written

VARIABLE = "<*>"
# Hexadecimal numbers that stand alone, and all other runs of digits.
NUMBER = "(?<![A-Za-z0-9])[A-Fa-f]*+[0-9][0-9A-Fa-f]*+(?![A-Za-z0-9])|[0-9]++"
# Dates, times and grouped digits are one number.
JOINED = r"<\*>(?:[.,:/-]<\*>)++"
LETTER = r"\p{L}"


def _general(text: Column) -> Column:
    numbers = F.regexp_replace(F.regexp_replace(text, NUMBER, VARIABLE), JOINED, VARIABLE)
    return F.when(text.rlike("[0-9]"), numbers).otherwise(text)


def _lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Lines with a token, their places and their leaves of the tree; single spaces part tokens.

    Lines without a letter, such as rows of numbers, are told apart by their numbers.
    """
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter("line <> ''"))
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    has_word = _general(F.col("line")).rlike(LETTER)
    leading = F.when(has_word, _general(F.substring_index("line", " ", leading_tokens))).otherwise(F.col("line"))
    return lines.select("doc_id", "line_no", F.xxhash64(n_spaces, leading).alias("leaf"),
                        F.when(has_word, _general(F.col("line"))).otherwise(F.col("line")).alias("general"))


def _in_full_leaves(lines: DataFrame, min_docs: int) -> DataFrame:
    # Once written, the size of the leaves is known, and few enough go to the lines instead of the reverse.
    full = written(lines.select("leaf", "doc_id").distinct().groupBy("leaf").count()
                   .filter(F.col("count") >= min_docs).select("leaf"), "line_dedup")
    return lines.join(full, "leaf").select("leaf", "doc_id", "line_no", "general",
                                           F.xxhash64("general").alias("variant"))


def _close(shared: Column, n_tokens: Column, similarity: float) -> Column:
    """Whether the tokens that a line shares with a template make it an instance.

    Numbers alone don't: a word must be among them, unless the whole line is the same.
    """
    return (F.size(shared) == n_tokens) | ((F.size(shared) >= similarity * n_tokens)
                                           & F.exists(shared, lambda token: token.rlike(LETTER)))


def _candidates(lines: DataFrame, min_docs: int, similarity: float) -> DataFrame:
    """(leaf, variant, template) of lines close to a template.

    Template 0 is the one that the whole leaf votes for.  The others consist of those tokens of a
    line that ``min_docs`` lines have in the same place, so other lines can't outvote them.
    """
    variants = (lines.groupBy("leaf", "general").count()
                .select("leaf", F.xxhash64("general").alias("variant"), "count",
                        F.split("general", " ").alias("tokens")))
    tokens = variants.select("leaf", "variant", "count", F.size("tokens").alias("n_tokens"),
                             F.posexplode("tokens").alias("place", "token"))
    votes = tokens.groupBy("leaf", "place", "token").agg(F.sum("count").alias("votes"))
    voted = (votes.groupBy("leaf", "place").agg(F.max(F.struct("votes", "token")).alias("top"))
             .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "top.token"))).alias("voted")))
    same = F.filter("tokens", lambda token, i: token == F.get(F.col("voted.token"), i))
    instances = (variants.join(voted, "leaf").filter(_close(same, F.size("tokens"), similarity))
                 .select("leaf", "variant", F.lit(0).cast("bigint").alias("template")))
    common = votes.filter(F.col("votes") >= min_docs).select("leaf", "place", "token")
    others = (tokens.join(common, ["leaf", "place", "token"]).groupBy("leaf", "variant", "n_tokens")
              .agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("common"))
              .filter(_close(F.col("common.token"), F.col("n_tokens"), similarity))
              .select("leaf", "variant", F.xxhash64("common").alias("template")))
    return instances.unionByName(others)


def recurring_lines(docs: DataFrame, min_docs: int = 10, leading_tokens: int = 3,
                    similarity: float = 0.7) -> DataFrame:
    """(doc_id, line_no) of lines whose template occurs in ``min_docs`` documents or more.

    The lines of the first of these documents, by doc_id, are left out, so that each template
    stays in the collection once.  Leaves are searched until no template in them is left.
    """
    left = written(_in_full_leaves(_lines(docs, leading_tokens), min_docs), "line_dedup")
    found = [left.select("doc_id", "line_no").limit(0)]
    while not left.isEmpty():
        candidates = written(_candidates(left, min_docs, similarity), "line_dedup")
        recurring = written(left.join(candidates, ["leaf", "variant"])
                            .groupBy("leaf", "template", "doc_id").agg(F.lit(1))
                            .groupBy("leaf", "template")
                            .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
                            .filter(F.col("n_docs") >= min_docs), "line_dedup")
        # The other templates of a leaf wait until its votes reach no more documents.
        voted = recurring.filter("template = 0")
        chosen = voted.unionByName(recurring.join(voted, "leaf", "left_anti"))
        taken = candidates.join(chosen, ["leaf", "template"]).select("leaf", "variant", "first_doc")
        found.append(left.join(taken, ["leaf", "variant"]).filter("doc_id <> first_doc")
                     .select("doc_id", "line_no"))
        rest = (left.join(recurring.select("leaf").distinct(), "leaf", "left_semi")
                .join(taken, ["leaf", "variant"], "left_anti"))
        left = written(_in_full_leaves(rest, min_docs), "line_dedup")
    return reduce(DataFrame.unionByName, found).distinct()


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, leading_tokens: int = 3,
                         similarity: float = 0.7) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and the columns n_lines and n_dropped.

    ``docs`` needs doc_id and text; all its other columns are kept, except any named n_lines or
    n_dropped, which are replaced.  Blank lines stay.  A null text has no lines and stays null.
    Rows that repeat a doc_id count as one document and lose the same lines.
    """
    drops = (recurring_lines(docs, min_docs, leading_tokens, similarity)
             .groupBy("doc_id").agg(F.collect_set("line_no").alias("__drops")))
    columns = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    split = docs.select(*columns).withColumn("__lines", F.split("text", "\n")).drop("text")
    n_lines = F.coalesce(F.size("__lines"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drops"))
    text = F.when(F.col("__drops").isNull(), F.array_join("__lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n"))
    out = split.join(drops, "doc_id", "left").withColumns({
        "text": text, "n_lines": F.when(F.col("__lines").isNull(), 0).otherwise(n_lines),
        "n_dropped": F.when(F.col("__drops").isNull(), 0).otherwise(F.size("__drops"))})
    return out.select(*columns, "n_lines", "n_dropped")
