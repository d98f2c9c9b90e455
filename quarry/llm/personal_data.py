"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything runs as column expressions: the text between two matches gives each match its
place and the words before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPTY = "array<struct<kind: string, before: int, context: string, value: string>>"
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap pattern that every text with a match satisfies.  ``score`` is given to
    a confirmed match, and ``bonus`` on top when a word of ``context`` stands shortly before it.
    """

    name: str
    pattern: str
    hint: str
    score: float
    bonus: float
    context: str


# A match may begin where the last one ended or where no character of the same run stands
# before it, so a long run is tried once and not from each of its characters.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, 0.1, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.7, 0.2,
         "ip|address|host|server"),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", "[0-9]", 0.8, 0.2, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, 0.2, "phone|tel|call|fax|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
         "[A-Z]{2}[0-9]{2}", 0.9, 0.1, "iban|account|bank|konto"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", 0.3, 0.5,
         "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def passes_luhn(digits: Column) -> Column:
    """The check of payment cards, for strings of at most 20 digits."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)),
                F.lit(0))
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The check of bank account numbers: letters count from 10, and the rest by 97 must be 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def _confirmed(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), passes_luhn(digits))
                  .otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .when(kind == "iban", passes_mod97(value))
            .otherwise(True))


def _matches(kind: Kind) -> Column:
    """Matches of a kind, each with the length and the end of the text since the last one."""
    text = F.col("text")
    found = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda before, value: F.struct(F.lit(kind.name).alias("kind"), F.length(before).alias("before"),
                                       F.right(before, F.lit(CONTEXT_CHARS)).alias("context"),
                                       value.alias("value")))
    return F.coalesce(F.when(text.rlike(kind.hint), F.filter(found, lambda x: x["value"].isNotNull())),
                      F.array().cast(EMPTY))


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Spans of personal data in every text of (doc_id, text).

    Per row: ``spans``, an array of (rank, start, end, kind, score) in the order of ``KINDS`` and
    then of the text, with code-point offsets and exclusive ends.  Matches of a kind do not
    overlap; ones that fail their check, or score under ``min_score``, are left out.  A null or
    empty text has no spans.  Repeated rows each give a row; other columns are ignored.
    """
    matches = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
               .select("doc_id", "row",
                       F.posexplode_outer(F.concat(*map(_matches, KINDS))).alias("i", "match"))
               .select("doc_id", "row", "i", "match.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("before") + F.length("value")).over(so_far)
    rank, score = F.lit(None).cast("int"), F.lit(None).cast("double")
    for i, kind in enumerate(KINDS):
        is_kind = F.col("kind") == kind.name
        near = F.lower("context").rlike(rf"\b(?:{kind.context})")
        rank = F.when(is_kind, i).otherwise(rank)
        score = F.when(is_kind, kind.score + F.when(near, kind.bonus).otherwise(0.0)).otherwise(score)
    span = F.struct(rank.alias("rank"), (F.col("end") - F.length("value")).cast("int").alias("start"),
                    F.col("end").cast("int").alias("end"), "kind", F.round(score, 2).alias("score"))
    kept = F.col("kind").isNotNull() & _confirmed(F.col("kind"), F.col("value")) & (score >= min_score)
    return (matches.withColumn("end", end).select("doc_id", "row", F.when(kept, span).alias("span"))
            .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("span")).alias("spans"))
            .drop("row"))
