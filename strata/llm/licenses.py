"""Licence scan by canonical digests.

Copies of a licence differ in case, punctuation, line breaks, copyright lines, a title line, list numbers and
spelling. All of that is normalised away, and the digest of what is left is looked up among the digests of known licences.
A document is looked up as a whole, and so is each of its lines, which finds one-line notices.

The known digests are a fixed list of the library (or a table of the caller's), broadcast after a
check of its size; the documents aren't shuffled, only the matches are.

Odd input: null and empty texts match nothing; repeated rows give one result each and the same one;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_texts import LICENSES, LONG_LICENSES, NOTICES

#: Spellings that licences treat as equal.
EQUIVALENT = {
    "licence": "license", "sub-license": "sublicense", "sub license": "sublicense", "non-infringement": "noninfringement",
    "non-commercial": "noncommercial", "copyright owner": "copyright holder", "and/or": "and or", "&": " and ",
    "https:": "http:", "favour": "favor", "merchantibility": "merchantability", "organisation": "organization",
}
COPYRIGHT_LINE = (r"(?m)^[ \t*#/]*(?:(?:portions )?(?:copyright\b(?=.*(?:\(c\)|©|[0-9]{4}|<year>)).*|©.*"
                  r"|\(c\) (?=.*[0-9]{4}).*|all rights reserved\.?[ \t]*)$)")
#: The numbers before items of a list, wherever lines break.
LIST_NUMBER = r"[0-9]{1,2}[.)](?=\s+[\p{L}\"(])"
#: A first line that only names a short licence.
TITLE = (r"^\s*(?:the )?(?:mit|isc|expat|zero-clause bsd|bsd zero[- ]clause|[0-3]-clause bsd|bsd [0-3]-clause)"
         r"(?: \"[^\"\n]*\")? licen[sc]e(?: \([a-z0-9]*\))?[ \t]*\r?\n")
#: Largest table of known digests to broadcast, in rows of about 100 bytes.
BROADCAST_ROWS = 100_000


def canonical(text: Column, whole: Column | None = None) -> Column:
    """The text without case, punctuation, copyright lines and differences of spelling.

    Whole texts also lose a title line and list numbers; where ``whole`` is false, the text is a single line.
    """
    plain = F.lower(text)
    unlisted = F.regexp_replace(F.regexp_replace(plain, TITLE, ""), LIST_NUMBER, " ")
    plain = F.regexp_replace(unlisted if whole is None else F.when(whole, unlisted).otherwise(plain), COPYRIGHT_LINE, " ")
    for spelling, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def license_digests(known: DataFrame) -> DataFrame:
    """license_id and digest of each text of ``known`` (license_id, text) in its canonical form."""
    return (known.select("license_id", canonical(F.col("text")).alias("plain")).where("plain != ''")
            .groupBy(F.sha2("plain", 256).alias("digest")).agg(F.min("license_id").alias("license_id"))
            .select("license_id", "digest"))


def known_digests(spark: SparkSession) -> DataFrame:
    """The library's own list: short licences and notices by their text, long licences by their digest."""
    texts = [*LICENSES.items(), *((name, notice) for notice, name in NOTICES.items())]
    return (license_digests(spark.createDataFrame(texts, "license_id string, text string"))
            .union(spark.createDataFrame(list(LONG_LICENSES.items()), "license_id string, digest string")))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, license_id if the whole text is a licence, and notices, those named on its lines.

    ``known`` (license_id, text) replaces the library's own list.
    """
    digests = known_digests(docs.sparkSession) if known is None else license_digests(known)
    if digests.count() <= BROADCAST_ROWS:
        digests = F.broadcast(digests)
    units = docs.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("unit"))),
        F.transform(F.split("text", "\n", -1), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit"))))).alias("u"))
    matches = (units.select("doc_id", "u.whole", F.sha2(canonical(F.col("u.unit"), F.col("u.whole")), 256).alias("digest"))
               .join(digests, "digest").groupBy(F.col("doc_id").alias("id"))
               .agg(F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
                    F.sort_array(F.collect_set("license_id")).alias("notices")))
    return (docs.select("doc_id").join(matches, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
