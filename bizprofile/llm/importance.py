"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are fitted: one on trusted target
texts, one on the raw collection. A document's importance weight is the ratio of
its probabilities under the two. Adding Gumbel noise to the log weights and
keeping the k largest draws k documents without replacement, in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.wordhash import hash_runs, hash_words, text_slices
from bizprofile.session import stable
from bizprofile.sources.tables import read_table

BUCKETS = 10_000
# The target model learns from at most so many texts, chosen by a hash of their doc_id.
TARGETS = 200_000
DIGITS = 12


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and where each text's begin.

    Runs of signs count as words. A word followed by itself is one and the same
    feature for every word.
    """
    words, bounds = hash_words(data, offsets, signs_apart=True)
    single = (words % np.uint64(BUCKETS)).astype(np.int64)
    double = np.zeros(len(words), dtype=np.int64)
    double[:-1] = (hash_runs(words, 2) % np.uint64(BUCKETS)).astype(np.int64)
    double[:-1][words[1:] == words[:-1]] = 1
    last = bounds[1:][np.diff(bounds) > 0] - 1
    double[last] = single[last]
    return np.stack([single, double], axis=1).ravel(), bounds * 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column("text")):
            features, bounds = _features(data, offsets)
            total[0] += np.bincount(features, minlength=BUCKETS)
            chosen = np.repeat(trusted[first:end], np.diff(bounds))
            total[1] += np.bincount(features[chosen], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])],
                                     names=["bucket", "raw", "target"])


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each n-gram bucket.

    ``docs`` has text and a boolean ``trusted`` that marks the target texts; all
    rows count as raw. Target counts are smoothed towards the raw ones. Without
    any target text, all ratios are zero.
    """
    counts = (docs.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
              .mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))).toPandas()
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket.to_numpy(int)] += counts.raw.to_numpy()
    target[counts.bucket.to_numpy(int)] += counts.target.to_numpy()
    raw /= raw.sum()
    prior = 0.01 * target.sum() + 1
    return np.log((target + prior * raw) / (target.sum() + prior)) - np.log(raw)


def _weigh(ratio: np.ndarray) -> Callable:
    def run(column: pa.Array) -> pa.Array:
        found = np.zeros(len(column))
        for first, end, data, offsets in text_slices(column):
            features, bounds = _features(data, offsets)
            full = np.flatnonzero(np.diff(bounds) > 0)
            if len(full):
                found[first + full] = np.add.reduceat(ratio[features], bounds[:-1][full])
        return pa.array(np.round(found, 6))
    return run


def log_weight(text: Column | str, ratio: np.ndarray) -> Column:
    """Log importance weight of a text; 0 for a null, empty or blank one."""
    run = _weigh(ratio)

    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        return run(column)

    return weigh(text)


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The k-th largest value of a one-column table of longs (None if k exceeds the rows).

    Each pass counts the rows of 4096 ranges and goes on within the one that
    holds the rank, so no task or driver ever holds the values.
    """
    name = values.columns[0]
    low, shift = None, 60
    while True:
        part = F.shiftright(name, shift)
        inside = values if low is None else values.where(F.shiftright(name, shift + DIGITS) == low)
        counts = inside.where(F.col(name).isNotNull()).groupBy(part.alias("part")).count().collect()
        for row in sorted(counts, key=lambda r: -r.part):
            if k <= row["count"]:
                low = row.part
                break
            k -= row["count"]
        else:
            return None
        if shift == 0:
            return low
        shift -= DIGITS


def resample(docs: DataFrame, trusted: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """Draw a ``share`` of the documents by importance, with all their columns and ``log_weight``.

    ``docs`` needs doc_id and text; ``trusted`` holds the doc_id values of target
    texts (nulls and repeats in it don't matter). The noise depends only on seed,
    doc_id and text, so a repeated run draws the same documents; rows equal in
    both columns stay or go together, and so do rows that tie with the last one.
    An existing log_weight column is replaced.
    """
    marks = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
                        .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TARGETS))
    ratio = fit_ratio(docs.select("doc_id", "text").join(marks, F.col("doc_id") == F.col("trusted_id"), "left")
                      .select("text", F.col("trusted_id").isNotNull().alias("trusted")))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    key = ((F.col("log_weight") - F.log(-F.log(uniform))) * 1e6).cast("long")
    weighed = docs.withColumn("log_weight", log_weight("text", ratio))
    keys = stable(weighed.select(key.alias("draw_key")))
    k = round(share * keys.count())
    bound = kth_largest(keys, k) if k > 0 else (1 << 63) - 1
    return weighed if bound is None else weighed.where(key >= bound)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep as large a share of ``docs`` as is labelled good, chosen by importance.

    The target texts are those labelled good and not toxic. Without labels,
    every document stays.
    """
    share = labels.where("quality is not null").agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return resample(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0"), 1.0 if share is None else share)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the importance draw keeps: doc_id and log_weight."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return good_documents(docs, read_table(spark, tables_dir, "labels")).select("doc_id", "log_weight")
