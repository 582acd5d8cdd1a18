"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. The join finds every such link:

1. Documents with equal sets form one class; only classes are compared.
2. Two sets that overlap enough must share several of their rarest elements.
   A small set is entered under every pair of its rarest shingles (few, very
   selective keys), a large one under each single one (an inverted list). The
   size at which one way takes over is the one with the lowest estimated cost
   over all documents; sets near the boundary are entered both ways.
3. Neighbours in each list are compared first. That connects most copies of a
   text without enumerating the pairs of a group. Then only pairs of a list
   that are still in different components are compared.
4. A parity bitmap bounds the overlap from above and drops most pairs; the
   rest are compared exactly on their full sets.

The order of shingles comes from a fixed-size frequency sketch over all
documents. It only decides which elements count as rare, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bizprofile.llm.graph import broadcast_if_small, components, staged
from bizprofile.llm.wordhash import hash_runs, in_parts, mix, shingle_sets
from bizprofile.session import stable
from bizprofile.sources.tables import read_table

SKETCH_BITS = 18
BITMAP_WORDS = 16


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _sketch(width: int) -> Callable:
    """Per task: how many sets hold a shingle of each bucket, and the set sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        sizes: dict[int, int] = {}
        waiting: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                step = int(math.log(max(len(shingles), 1), 1.1))
                sizes[step] = sizes.get(step, 0) + 1
                waiting.append(shingles)
                held += len(shingles)
                if held > 1 << 19:
                    counts += np.bincount(_bucket(np.concatenate(waiting)), minlength=len(counts))
                    waiting, held = [], 0
        if waiting:
            counts += np.bincount(_bucket(np.concatenate(waiting)), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([used, -1 - np.array(list(sizes), dtype=np.int64)])),
             pa.array(np.concatenate([counts[used], np.array(list(sizes.values()), dtype=np.int64)]))],
            names=["slot", "n"])
    return run


def _prefix(size: int, percent: int, shared: int) -> int:
    """How many of the rarest elements hold ``shared`` common ones for any partner."""
    return size - (-(-size * percent // 100)) + shared


def light_limit(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The largest set size entered by pairs of elements, by estimated cost.

    ``sizes`` maps a set size to its number of sets, ``list_length`` is the
    expected number of sets under a single element. A key costs one row, and
    a single element also one comparison for each other set in its list.
    """
    def cost(limit: int) -> float:
        total = 0.0
        for size, n in sizes.items():
            if 4 <= size <= limit:
                total += n * math.comb(_prefix(size, percent, 2), 2)
            if size >= 4 and size * 100 >= limit * percent:
                total += n * _prefix(size, percent, 1) * (1 + list_length)
        return total
    return min(sorted({0, *(s for s in sizes if s <= 200)}), key=cost)


def _entries(width: int, percent: int, ranks: np.ndarray, limit: int) -> Callable:
    """Per document: set size, fingerprint, join keys and parity bitmap."""
    def keys_of(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if size * (100 - percent) < percent:  # such a small set links only with an equal one
            return shingles[:0]
        order = np.argsort(ranks[_bucket(shingles)], kind="stable")
        found = []
        if size <= limit:
            rare = np.sort(shingles[order[:_prefix(size, percent, 2)]])
            i, j = np.triu_indices(len(rare), 1)
            found.append(mix(mix(rare[i]) + rare[j]))
        if size * 100 > limit * percent:
            found.append(shingles[order[:_prefix(size, percent, 1)]])
        return np.concatenate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, marks, keys, maps = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                total = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles)), len(shingles)],
                                 dtype=np.uint64)
                marks.append(hash_runs(total, 3).view(np.int64)[0])
                keys.append(keys_of(shingles).view(np.int64))
                maps.append(_parity(shingles) if len(keys[-1]) else keys[-1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()),
                 _lists(keys), _lists(maps)], names=["doc_id", "text_key", "n", "mark", "keys", "parity"])
    return run


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of at least two bits per shingle, each flipped by the shingles that fall on it."""
    size = max(BITMAP_WORDS * 64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _full_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("mark"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["mark", "shingles"])
    return run


def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its near-duplicate class.

    Returns doc_id, n_shingles (size of its shingle set), component_id (the
    smallest doc_id reachable over links of at least ``percent`` per cent,
    its own included), component (a hash that only its rows share) and row_key
    (a hash of doc_id and text). Null, empty and blank texts link with nothing. Rows with
    the same doc_id are documents of their own; a null doc_id never becomes a
    component_id unless its whole component has none. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = (texts.select("text").mapInArrow(_sketch(width), "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")))
    ranks, limit = _plan(counts, percent)
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    rows = staged(texts.mapInArrow(
        _entries(width, percent, ranks, limit),
        "doc_id long, text_key long, n long, mark long, keys array<long>, parity array<long>"), "shingle_join")

    classes = (rows.where("size(keys) > 0").groupBy("mark", "n")
               .agg(F.first("keys").alias("keys")))
    entries = classes.select("mark", "n", F.explode("keys").alias("key"))
    line = Window.partitionBy("key").orderBy(F.xxhash64("key", "mark"), "mark")
    listed = staged(entries.select("key", "mark", "n", F.lag("mark").over(line).alias("prev_mark"),
                                   F.lag("n").over(line).alias("prev_n"),
                                   F.lead("mark").over(line).alias("next_mark"))
                    .where("prev_mark is not null or next_mark is not null"), "shingle_lists")
    members = staged(rows.join(listed.select("mark").distinct(), "mark", "left_semi").groupBy("mark", "n")
                     .agg(F.first("parity").alias("parity"), F.min("text_key").alias("text_key")), "shingle_members")

    near = listed.where("prev_mark is not null").select(
        F.least("mark", "prev_mark").alias("a"), F.greatest("mark", "prev_mark").alias("b"),
        "n", "prev_n").where(f"100 * least(n, prev_n) >= {percent} * greatest(n, prev_n)").select("a", "b").distinct()
    links = stable(_verified(near, members, texts, width, percent))
    roots = components(links)

    # Lists whose members are still in several components: all pairs across them,
    # without pairing the members of a list's largest component with each other.
    placed = (listed.select("key", "mark", "n").join(roots, listed.mark == roots.node, "left")
              .select("key", "mark", "n", F.coalesce("root", "mark").alias("root")))
    groups = placed.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    open_lists = placed.join(groups.select("key", "largest"), "key")
    bits = members.select("mark", F.expr(_folded("parity")).alias("bits"))
    open_lists = stable(open_lists.join(bits, "mark"))
    a, b = open_lists.where("root <> largest").alias("a"), open_lists.alias("b")
    across = a.join(b, F.expr(
        "a.key = b.key and a.root <> b.root and (b.root = b.largest or a.mark < b.mark)"
        f" and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) and {_fits(percent)}"))
    pairs = across.select(F.least("a.mark", "b.mark").alias("a"), F.greatest("a.mark", "b.mark").alias("b")).distinct()
    more = _verified(pairs, members, texts, width, percent)
    roots = components(links.unionByName(more))

    rows = rows.select("doc_id", "text_key", "n", F.when(F.col("n") > 0, F.col("mark")).alias("mark"))
    labelled = (rows.join(roots, rows.mark == roots.node, "left")
                .select("doc_id", "text_key", "n", F.coalesce("root", "mark").alias("root")))
    lowest = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "text_key").alias("component"), F.col("text_key").alias("row_key"))


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that with the smallest doc_id.

    All columns are kept. Of rows equal in doc_id and text, one stays. Texts
    without words are copies of nothing else.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    classes = stable(jaccard_classes(docs, width, percent).select("component", "row_key", order.alias("place")))
    groups = classes.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    rest = broadcast_if_small(
        classes.join(groups, "component").groupBy("row_key")
        .agg(F.max(F.col("place") != F.col("first")).alias("copy"), F.count("*").alias("n")).where("copy or n > 1"))
    rows = docs.select(F.struct("*").alias("row"),
                       F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key"))
    unique = rows.join(rest, "row_key", "left_anti")
    repeated = rows.join(rest.where("not copy"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return unique.unionByName(repeated).select("row.*")


def _plan(counts: DataFrame, percent: int) -> tuple[np.ndarray, int]:
    """Frequency ranks of the sketch's buckets and the cheapest size boundary.

    The collected table has one row per bucket and size step, however large
    the input is.
    """
    found = counts.toPandas()
    hashed = found[found.slot >= 0]
    load = np.zeros(1 << SKETCH_BITS)
    load[hashed.slot.to_numpy()] = hashed.n.to_numpy()
    mean = max(float(np.median(load)), 1.0)
    excess = load - mean - 8 * math.sqrt(mean)
    ranks = np.where(excess > 0, np.log2(np.maximum(excess, 1)) + 1, 0).astype(np.uint8)
    calm = load[ranks == 0]
    list_length = max(float(calm.var() / max(calm.mean(), 1e-9)) - 1, 0.0)
    sizes = {math.ceil(1.1 ** (-1 - slot)): n for slot, n in found[found.slot < 0].itertuples(index=False)}
    return ranks, light_limit(sizes, list_length, percent)


def _fits(percent: int, a: str = "a", b: str = "b") -> str:
    """Whether the bitmaps allow enough overlap: each differing bit stands for at
    least one element that only one of the two sets has."""
    differ = " + ".join(f"bit_count({a}.bits[{k}] ^ {b}.bits[{k}])" for k in range(BITMAP_WORDS))
    return f"{100 - percent} * ({a}.n + {b}.n) >= {100 + percent} * ({differ})"


def _folded(parity: str) -> str:
    """A bitmap folded to the common width; bits that meet are flipped by both their shingles."""
    return (f"transform(sequence(0, {BITMAP_WORDS - 1}), i -> aggregate(sequence(i, size({parity}) - 1, {BITMAP_WORDS}), "
            f"cast(0 as long), (acc, k) -> acc ^ {parity}[k]))")


def _fits_closely(percent: int) -> str:
    """As ``_fits``, on the full bitmaps of ``one`` and ``two``; a wider one is folded in half."""
    half = "least(size(one.parity), size(two.parity))"
    bit = "if(size({0}.parity) > {1}, {0}.parity[i] ^ {0}.parity[i + {1}], {0}.parity[i])"
    differ = (f"aggregate(sequence(0, {half} - 1), 0, (acc, i) -> acc + "
              f"bit_count({bit.format('one', half)} ^ {bit.format('two', half)}))")
    return f"{100 - percent} * (one.n + two.n) >= {100 + percent} * {differ}"


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set fingerprints whose full sets are similar enough."""
    one = members.select(F.col("mark").alias("a"), F.struct("n", "parity", "text_key").alias("one"))
    two = members.select(F.col("mark").alias("b"), F.struct("n", "parity", "text_key").alias("two"))
    pairs = stable(pairs.join(one, "a").join(two, "b").where(_fits_closely(percent))
                   .select("a", "b", F.col("one.text_key").alias("a_key"), F.col("two.text_key").alias("b_key")))
    wanted = broadcast_if_small(pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("mark"), F.col("a_key").alias("text_key")),
        F.struct(F.col("b").alias("mark"), F.col("b_key").alias("text_key")))).alias("w")).select("w.*").distinct())
    sets = staged(texts.join(wanted, "text_key").select("mark", "text")
                  .mapInArrow(_full_sets(width), "mark long, shingles array<long>"), "shingle_sets")
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.select("a", "b").join(sets.select(F.col("mark").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("mark").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
            .where(f"100 * common >= {percent} * (total - common)").select("a", "b").distinct())


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table: doc_id, n_shingles, component_id."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return jaccard_classes(docs).select("doc_id", "n_shingles", "component_id")
