"""Licence scan by canonical digests.

A text is reduced to a canonical form: copyright lines go, case, punctuation and
spacing don't count, and equivalent spellings become one. Texts whose whole
canonical form has the digest of a known licence are that licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.licence_texts import DIGESTS, LICENCES, SPELLINGS, TITLES

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b(?! notice| holder)|\(c\)|©|all rights reserved)[^\n]*$"


def canonical_digest(text: Column | str) -> Column:
    """SHA-256 of a text's canonical form; null if nothing is left of it."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    words = F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")
    spellings = F.create_map(*[F.lit(w) for pair in SPELLINGS.items() for w in pair])
    same = F.transform(words, lambda w: F.coalesce(F.element_at(spellings, w), w))
    joined = F.array_join(same, "")
    return F.when(F.length(joined) > 0, F.sha2(joined, 256))


def _other_forms(licence: str, text: str) -> list[str]:
    """The text without its title line, and under each usual one."""
    title, _, rest = text.partition("\n\n")
    body = rest if title in TITLES[licence] else text
    return [body, *[f"{title}\n\n{body}" for title in TITLES[licence]]]


def known_licences(spark: SparkSession) -> DataFrame:
    """The bundled licences: licence, text, other_forms (the text under other titles) and
    digests. Long licences have digests only."""
    rows = [(name, text, _other_forms(name, text), []) for name, text in LICENCES.items()]
    rows += [(name, None, [], digests) for name, digests in DIGESTS.items()]
    return spark.createDataFrame(rows, "licence string, text string, other_forms array<string>, digests array<string>")


def match_licences(files: DataFrame, known: DataFrame) -> DataFrame:
    """``files`` (doc_id, text) with the licence whose whole text each one is.

    ``known`` holds licence and text, and may hold other_forms and digests as in
    ``known_licences``; where two have one digest, the first name counts. Returns doc_id, digest and licence (null if the text is no known
    licence). Null and empty texts have neither. Every row gives one row.
    """
    forms = known.select("licence", "text")
    if "other_forms" in known.columns:
        forms = forms.unionByName(known.select("licence", F.explode("other_forms").alias("text")))
    digests = forms.select("licence", canonical_digest("text").alias("known_digest"))
    if "digests" in known.columns:
        digests = digests.unionByName(known.select("licence", F.explode("digests").alias("known_digest")))
    digests = (digests.where("known_digest is not null")
               .groupBy("known_digest").agg(F.min("licence").alias("licence")))
    rows = files.select("doc_id", canonical_digest("text").alias("digest"))
    return rows.join(digests, rows.digest == digests.known_digest, "left").select("doc_id", "digest", "licence")
