"""Compression of vectors into short codes by product quantization, in exact integers.

Each vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its codebook. The codebooks come from a few rounds of assigning all
parts and moving every entry to the mean of its parts.

Parts are kept in flat blocks, sorted along a Hilbert curve so that those of a block
lie close together. A block knows the box around its parts, and their sum. Its box
alone rules out most entries: one that is farther from every point of the box than
another one is from any. If a single entry is left, the sum stands for the whole
block; otherwise the parts are compared with the few entries left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizprofile.llm.graph import broadcast_if_small, staged
from bizprofile.llm.wordhash import in_parts
from bizprofile.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_PARTS = 256
CURVE_BITS = 60
EXACT = 1 << 53  # whole numbers below it are exact as doubles
LARGEST = (1 << 63) - 1
POINTS = "book int, row long, place long, point binary"
BLOCKS = "book int, rows binary, points binary, low binary, high binary, total array<string>"
TOTALS = "book int, entry int, n long, total array<string>"
Books = dict[int, np.ndarray]


def whole(numbers: np.ndarray, kind: type) -> np.ndarray:
    """Whole numbers as doubles, or as Python's integers where doubles would round."""
    if numbers.dtype == kind:
        return numbers
    return numbers.astype(float) if kind is float else np.array([int(x) for x in numbers.ravel()], dtype=object).reshape(numbers.shape)


def exact_kind(*arrays: np.ndarray) -> type:
    """The cheapest number type in which squared distances between such rows are exact."""
    largest = max((int(abs(a).max()) for a in arrays if a.size), default=0)
    return float if arrays[0].shape[-1] * (2 * largest) ** 2 < EXACT else object


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equal ones, and its squared distance."""
    kind = exact_kind(points, entries)
    points, entries = whole(points, kind), whole(entries, kind)
    distances = (points * points).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(points)), best]


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to some point of a box, in order."""
    kind = exact_kind(low, high, entries)
    low, high, entries = whole(low, kind), whole(high, kind), whole(entries, kind)
    under, over = low - entries, entries - high
    outside = np.maximum(np.maximum(under, over), 0)
    across = np.maximum(abs(under), abs(over))
    return np.flatnonzero((outside * outside).sum(axis=1) <= (across * across).sum(axis=1).min())


def curve_places(points: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Places of points along a Hilbert curve through the box of ``spread`` around ``centre``."""
    width = min(points.shape[1], CURVE_BITS)
    if not width:
        return np.zeros(len(points), dtype=np.int64)
    bits = min(CURVE_BITS // width, 8)
    cells = (points[:, :width] - centre[:width]) / np.maximum(spread[:width], 1) * 0.5 + 0.5
    return hilbert(np.clip(cells * (1 << bits), 0, (1 << bits) - 1).astype(np.int64).T, bits)


def hilbert(axes: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of cells given by one row of coordinates per axis."""
    axes = axes.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:  # turn and mirror the part of the curve inside each cell of this size
            far = (axis >> bit & 1).astype(bool)
            swap = np.where(far, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(far, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return place


def cut(vectors: list[list[float]], length: int) -> list[np.ndarray]:
    """The parts of each vector, in whole numbers; the first are longer where the length leaves a rest."""
    scaled = np.floor(np.array(vectors, dtype=float).reshape(len(vectors), length) * SCALE)
    return np.array_split(scaled, PARTS, axis=1)


def _points(books: Books) -> Callable:
    """One row per part of each vector, with its place along the curve of its codebook."""
    frames = {book: (entries.mean(axis=0), 2 * entries.std(axis=0)) for book, entries in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 4096):
            lengths = np.array(batch.column("length"))
            rows = np.array(batch.column("row"))
            for length in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == length)
                vectors = batch.column("vector").take(pa.array(chosen)).to_pylist()
                for part, points in enumerate(cut(vectors, length)):
                    book = length * PARTS + part
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([book] * len(chosen), pa.int32()), pa.array(rows[chosen]), pa.array(curve_places(points, *frames[book])),
                         pa.array([p.tobytes() for p in points], pa.binary())], names=["book", "row", "place", "point"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flat blocks of neighbouring parts, each with its box and its sum."""
    for batch in in_parts(batches, 16 * BLOCK_PARTS):
        books = np.array(batch.column("book"))
        found = []
        for book in np.unique(books).tolist():
            chosen = np.flatnonzero(books == book)
            for first in range(0, len(chosen), BLOCK_PARTS):
                part = batch.take(pa.array(chosen[first:first + BLOCK_PARTS]))
                points = np.frombuffer(b"".join(part.column("point").to_pylist())).reshape(part.num_rows, -1)
                kind = float if not points.size or abs(points).max() < EXACT / BLOCK_PARTS else object
                found.append((book, np.array(part.column("row")).tobytes(), points.tobytes(), points.min(axis=0).tobytes(),
                              points.max(axis=0).tobytes(), [str(int(x)) for x in whole(points, kind).sum(axis=0)]))
        if found:
            yield _batch(found, [pa.int32(), *[pa.binary()] * 4, pa.list_(pa.string())], BLOCKS)


def _batch(rows: list[tuple], kinds: list[pa.DataType], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in schema.split(", ")])


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Book, rows, points, box and sum of each block."""
    for batch in in_parts(batches, 16):
        for book, rows, points, low, high, total in zip(*(batch.column(c).to_pylist() for c in ("book", "rows", "points", "low", "high", "total"))):
            rows = np.frombuffer(rows, dtype=np.int64)
            yield book, rows, np.frombuffer(points).reshape(len(rows), -1), np.frombuffer(low), np.frombuffer(high), total


class Totals(dict):
    """Number and sum of the parts of each entry, in Python's integers."""

    def add(self, book: int, entry: int, n: int, total: np.ndarray) -> None:
        before = self.get((book, entry), (0, 0))
        self[book, entry] = before[0] + n, before[1] + total

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self:
            yield _batch([(*key, n, [str(x) for x in total]) for key, (n, total) in self.items()],
                         [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())], TOTALS)


def _sums(books: Books) -> Callable:
    """Per task: the totals of each entry after assigning all parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Totals()
        for book, rows, points, low, high, total in _stored_blocks(batches):
            near = shortlist(low, high, books[book])
            if len(near) == 1:
                totals.add(book, int(near[0]), len(rows), np.array([int(x) for x in total], dtype=object))
                continue
            best = near[nearest(points, books[book][near])[0]]
            for entry in np.unique(best).tolist():
                own = points[best == entry]
                kind = float if abs(own).max(initial=0) < EXACT / BLOCK_PARTS else object
                totals.add(book, entry, len(own), whole(whole(own, kind).sum(axis=0), object))
        yield from totals.batches()
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = Totals()
    for batch in batches:
        for row in batch.to_pylist():
            totals.add(row["book"], row["entry"], row["n"], np.array([int(x) for x in row["total"]], dtype=object))
    yield from totals.batches()


def _codes(books: Books) -> Callable:
    """The entry of each part and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for book, rows, points, low, high, _ in _stored_blocks(batches):
            near = shortlist(low, high, books[book])
            best, distances = nearest(points, books[book][near])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array([book % PARTS] * len(rows), pa.int32()), pa.array(near[best]),
                 pa.array([min(int(d), LARGEST) for d in distances], pa.int64())], names=["row", "part", "entry", "distance"])
    return run


def first_books(vectors: DataFrame) -> Books:
    """The codebooks to start with: the parts of the vectors with the smallest ids, for each length."""
    order = Window.partitionBy("length").orderBy("vec_id", "row")
    books: Books = {}
    rows = vectors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ENTRIES).orderBy("length", "rank")
    by_length: dict[int, list] = {}
    for length, vector in rows.select("length", "vector").collect():
        by_length.setdefault(length, []).append(vector)
    for length, first in by_length.items():
        for part, entries in enumerate(cut(first, length)):
            books[length * PARTS + part] = entries
    return books


def compress(embeddings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors (vec_id, embedding, label).

    A component x counts as floor(1024 * x). Left out are rows whose vector is null
    or holds null or non-finite components. Vectors of another length have codebooks
    of their own; a codebook has as many entries as there are vectors, 256 at most.
    Ties go to the entry that comes first. Each row counts for itself, also with an
    id that repeats.

    Returns vec_id, ``code`` (two hexadecimal digits a part), ``error`` (squared
    distance to what the code stands for), ``label_error`` (its sum over all rows of
    the label, null being one) and ``codebooks_sha256`` (a digest of the codebooks'
    numbers). Errors stop at the largest 64-bit number.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(embeddings.where(good).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.size("embedding").alias("length"),
        F.col("embedding").cast("array<double>").alias("vector")), "vectors")
    books = first_books(vectors)
    blocks = staged(vectors.select("row", "length", "vector").mapInArrow(_points(books), POINTS)
                    .repartitionByRange("book", "place", "row").sortWithinPartitions("book", "place", "row")
                    .select("book", "row", "point").mapInArrow(_blocks, BLOCKS), "vector_blocks")
    for _ in range(rounds):
        totals = blocks.mapInArrow(_sums(books), TOTALS).repartition("book", "entry").mapInArrow(_add_up, TOTALS)
        books = moved(books, totals)
    digests = {length: hashlib.sha256(",".join(
        str(int(x)) for part in range(PARTS) for x in books[length * PARTS + part].ravel()).encode()).hexdigest()
        for length in {book // PARTS for book in books}}
    sha = F.create_map(*[F.lit(x) for pair in digests.items() for x in pair]) if digests else F.create_map().cast("map<int,string>")
    codes = (blocks.mapInArrow(_codes(books), "row long, part int, entry long, distance long")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "entry"))).alias("entries"),
                                 F.sum(F.col("distance").cast("decimal(20,0)")).alias("error")))
    coded = staged(vectors.select("row", "vec_id", "label", "length").join(codes, "row").select(
        "vec_id", "label", F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e.entry), 2, "0")), "")).alias("code"),
        F.least("error", F.lit(LARGEST)).cast("long").alias("error"), F.element_at(sha, F.col("length")).alias("codebooks_sha256")),
        "vector_codes")
    by_label = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LARGEST)).cast("long").alias("label_error")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))


def moved(books: Books, totals: DataFrame) -> Books:
    """Each entry at the mean of its parts, rounded down; those without parts stay."""
    after = {book: whole(entries, object).copy() for book, entries in books.items()}
    for book, entry, n, total in totals.collect():
        after[book][entry] = [int(x) // n for x in total]
    return {book: whole(entries, exact_kind(entries)) for book, entries in after.items()}


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    return compress(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
