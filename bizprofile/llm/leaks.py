"""Benchmark decontamination with spaced seeds.

A seed mask looks at some words of a window and ignores the others, so a copied
passage is still hit where single words were replaced. All windows of the
documents are hashed under a few fixed masks and joined with the hashes of the
benchmark's windows. Around each hit, both texts are compared word by word along
their alignment; the best stretch decides, where a word that differs costs as
much as two that agree.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.graph import broadcast_if_small
from bizprofile.session import stable
from bizprofile.sources.tables import read_table

# Word offsets that each mask looks at.
MASKS = [(0, 1, 2, 5, 6), (0, 1, 4, 6, 7), (0, 2, 3, 4, 7)]
SPAN = 8
SHORTEST = 5  # a shorter item says nothing
SHORT = 15  # an item below this length is judged as a whole
MIN_OVERLAP = 13
BLOCK_WORDS = 200_000


def plain_words(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _windows(rows: DataFrame) -> DataFrame:
    """One row per window and mask of ``words``: the word position and the masked hash."""
    starts = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    at = rows.select("*", F.explode(starts).alias("at"))
    hashes = [F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + step) for step in mask])
              for k, mask in enumerate(MASKS)]
    return at.select("*", F.explode(F.array(*hashes)).alias("hash"))


def _equal_words(laid: Column, skipped: Column, item: Column) -> Column:
    """How many words of an item, without its first ``skipped``, agree with the words it is laid over."""
    same = F.transform(item, lambda w, i: F.when(i >= skipped, F.get(laid, i - skipped).eqNullSafe(w)).otherwise(False))
    return F.size(F.filter(same, lambda agrees: agrees))


def _whole_items(rows: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Items too short for a mask that documents hold word for word, for each length."""
    short = items.where(F.size("item") < SPAN)
    found = []
    for (n,) in short.select(F.size("item")).distinct().collect():
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n))
        windows = (rows.select("*", F.explode(starts).alias("at"))
                   .select("doc_id", "row_key", F.slice("words", F.col("at") + 1, n).alias("item")))
        found.append(windows.join(broadcast_if_small(short.where(F.size("item") == n).select("item_id", "item")), "item").select(
            "doc_id", "row_key", "item_id", F.lit(n).alias("item_words"), F.lit(n).alias("overlap")))
    return found


def _best_stretch(laid: Column, skipped: Column, item: Column) -> Column:
    """Score of the best stretch of an item, without its first ``skipped`` words, over the words it is laid over."""
    same = F.zip_with(laid, F.slice(item, skipped + 1, F.size(laid)), lambda x, y: F.when(x == y, 1).otherwise(-2))
    score = F.aggregate(
        same, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda acc, x: F.struct(F.greatest(acc.now + x, F.lit(0)).alias("now"),
                                F.greatest(acc.best, acc.now + x).alias("best")))
    return score.best


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Returns doc_id, item_id, overlap (score of the best common stretch,
    at most the item's words), item_words and row_key (a hash of doc_id and text).
    A pair counts from an overlap of 13, or of four fifths of a shorter item.
    Of an item under 15 words, four fifths must agree in their places; one under
    eight must be there word for word. Items under five words are too short to tell
    a leak from chance and never match; null and empty texts don't either. Repeated
    rows give one pair.

    Benchmark windows are joined as broadcast tables of bounded size: a larger
    benchmark is worked through in blocks, each against all documents. Each hit carries
    only the words that its item is laid over: memory does not grow with hits times the
    length of a document.
    """
    items = stable(items.select("item_id", plain_words("text").alias("item"))
                   .where(F.size("item") >= SHORTEST).distinct()
                   .withColumn("item_key", F.xxhash64("item_id", "item")))
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_WORDS))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), plain_words("text").alias("words"))
    windows = _windows(rows)

    def in_block(k: int) -> DataFrame:
        part = items.where(F.pmod("item_key", F.lit(blocks)) == k)
        seeds = (_windows(part.select("item_key", F.col("item").alias("words"))).groupBy("hash")
                 .agg(F.collect_set(F.struct("item_key", F.col("at").alias("item_at"), F.size("words").alias("item_words"))).alias("hits")))
        hits = windows.join(F.broadcast(seeds), "hash").select("doc_id", "row_key", "words", "at", F.inline("hits"))
        start = F.col("at") - F.col("item_at")
        skipped = F.greatest(-start, F.lit(0))
        laid = hits.select("doc_id", "row_key", "item_key", skipped.alias("skipped"),
                           F.slice("words", start + skipped + 1, F.col("item_words") - skipped).alias("laid"))
        return laid.join(F.broadcast(part), "item_key").select(
            "doc_id", "row_key", "item_id", F.size("item").alias("item_words"),
            F.when(F.size("item") < SHORT, _equal_words(F.col("laid"), F.col("skipped"), F.col("item")))
            .otherwise(_best_stretch(F.col("laid"), F.col("skipped"), F.col("item"))).alias("overlap"))

    found = reduce(DataFrame.unionByName, [in_block(k) for k in range(blocks)] + _whole_items(rows, items))
    return (found.where(F.col("overlap") >= F.least(F.lit(MIN_OVERLAP), F.col("item_words") * 0.8))
            .groupBy("doc_id", "item_id", "item_words", "row_key").agg(F.max("overlap").alias("overlap"))
            .select("doc_id", "item_id", "overlap", "item_words", "row_key"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of any item."""
    leaked = broadcast_if_small(find_leaks(docs, items).select("row_key").distinct())
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(leaked, "row_key", "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                      read_table(spark, tables_dir, "benchmark")).drop("row_key")
