"""Packing documents into fixed-length training sequences by lexical similarity.

Documents are sorted by their most telling terms and dealt into shards of bounded
size. Each shard has a BM25 inverted index over its documents. A window starts
with a seed document; the index returns its nearest unused neighbours, which fill
the window in turn. A document that does not fit is cut, and its rest starts the
next window. So related texts share a context and no window inside a shard has
padding. Terms are the tokenizer's ids, and their document frequencies cover the
whole collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.graph import staged
from bizprofile.llm.tokens import WordTokenizer, tokenizer_file
from bizprofile.llm.wordhash import in_parts
from bizprofile.sources.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 16
K1, B = 1.2, 0.75


def _tokenize(definition: str, end: int) -> Callable:
    """The ids of each text, closed by ``end``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        last = np.array([end], dtype=tokenizer.dtype).tobytes()
        for batch in in_parts(batches):
            ids = [tokenizer.encode(text or "") + last for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
    return run


def _frequencies(dtype: str) -> Callable:
    """Per task: how many of its texts hold each id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                terms = np.unique(np.frombuffer(ids.as_buffer(), dtype=dtype))
                if int(terms[-1]) >= len(found):
                    found = np.pad(found, (0, int(terms[-1])))
                found[terms] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["term", "n"])
    return run


def _topics(dtype: str, idf: np.ndarray) -> Callable:
    """Adds the two terms that weigh most in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            tops = np.zeros((batch.num_rows, 2), dtype=np.int64)
            for k, ids in enumerate(batch.column("ids")):
                terms, counts = np.unique(np.frombuffer(ids.as_buffer(), dtype=dtype), return_counts=True)
                weights = idf[terms] * counts / (counts + K1)
                best = np.argsort(-weights, kind="stable")[:2]
                tops[k, :len(best)] = terms[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(tops[:, 0]), pa.array(tops[:, 1])],
                names=["doc_id", "ids", "topic", "subtopic"])
    return run


class ShardIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.idf = idf
        self.terms, counts = [], []
        for ids in docs:
            terms, n = np.unique(ids, return_counts=True)
            self.terms.append(terms)
            counts.append(n / (n + K1 * (1 - B + B * len(ids) / mean_length)))
        sizes = [len(t) for t in self.terms]
        terms, owners = np.concatenate(self.terms), np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], np.concatenate(counts)[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(docs), dtype=bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents by falling BM25 score for the seed's most telling terms.

        Those that share none of them follow in shard order, so that every
        document is returned at last.
        """
        terms = self.terms[seed]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.idf[terms], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms.tolist()]
        scores = np.bincount(np.concatenate([self.owners[s] for s in spans]),
                             np.concatenate([self.weights[s] * self.idf[t] for s, t in zip(spans, terms.tolist())]),
                             minlength=len(self.unused)) * self.unused
        near = min(16, len(scores) - 1)
        first = np.argpartition(-scores, near)[:near + 1]
        first = first[np.argsort(-scores[first], kind="stable")]
        yield from (int(d) for d in first if scores[d] > 0 and self.unused[d])
        rest = np.argsort(-scores, kind="stable")
        yield from (int(d) for d in rest if self.unused[d])


def fill_windows(docs: list[np.ndarray], index: ShardIndex, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); all but the last are full."""
    current: list[tuple[int, int, int]] = []
    room, waiting = window, 0
    seed, start = -1, 0
    while True:
        if seed < 0:
            while waiting < len(docs) and not index.unused[waiting]:
                waiting += 1
            if waiting == len(docs):
                break
            seed, start = waiting, 0
            index.unused[seed] = False
        anchor, queue = seed, None
        while seed >= 0:
            length = min(room, len(docs[seed]) - start)
            current.append((seed, start, length))
            room, start = room - length, start + length
            if start == len(docs[seed]):
                seed = -1
            if room == 0:
                yield current
                current, room = [], window
                break
            queue = queue or index.neighbours(anchor)
            seed, start = next(queue, -1), 0
            if seed >= 0:
                index.unused[seed] = False
    if current:
        yield current


def _pack(dtype: str, idf: np.ndarray, mean_length: float, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32

        def shards() -> Iterator[list[tuple[int | None, bytes]]]:
            shard, size = [], 0
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                    shard.append((doc_id, ids))
                    size += len(ids) // np.dtype(dtype).itemsize
                    if size >= SHARD_TOKENS:
                        yield shard
                        shard, size = [], 0
            if shard:
                yield shard

        for shard in shards():
            docs = [np.frombuffer(ids, dtype=dtype) for _, ids in shard]
            rows: list[tuple] = []
            for pieces in fill_windows(docs, ShardIndex(docs, idf, mean_length), window):
                offset, left = 0, sum(length for _, _, length in pieces)
                # The one window of a shard that is not full is cut into powers of two.
                limit = window if left == window else 1 << (left.bit_length() - 1)
                for doc, start, length in pieces:
                    while length:
                        part = min(length, limit - offset)
                        rows.append((shard[doc][0], start, part, len(docs[doc]), sequence, offset,
                                     docs[doc][start:start + part].astype("<u4").tobytes()))
                        start, length, offset, left = start + part, length - part, offset + part, left - part
                        if offset == limit:
                            sequence, offset = sequence + 1, 0
                            limit = 1 << (left.bit_length() - 1) if left else window
                if len(rows) > 2000:
                    yield _piece_rows(rows)
                    rows = []
            if rows:
                yield _piece_rows(rows)
    return run


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _piece_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=[c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW, end: int = END_OF_TEXT) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``window`` tokens.

    ``definition`` is the JSON of a tokenizer that drops white space; the id
    ``end`` closes each document. Returns one row per piece of a document:
    doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset (place in the sequence) and ids (little-endian 32-bit).
    Every id lies in exactly one piece. A null or empty text is just its end id.
    Rows with equal or null doc_id are documents of their own.
    """
    dtype = WordTokenizer(definition).dtype
    tokens = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_tokenize(definition, end), "doc_id long, ids binary"), "tokens")
    width = np.dtype(dtype).itemsize
    n_docs, n_ids = tokens.agg(F.count("*"), F.sum(F.octet_length("ids") / width)).first()
    # One row per vocabulary entry in use.
    terms = (tokens.select("ids").mapInArrow(_frequencies(dtype), "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n"))).toPandas()
    idf = np.zeros(int(max(terms.term.max() if len(terms) else 0, end)) + 1)
    idf[terms.term.to_numpy(int)] = np.log1p((n_docs - terms.n.to_numpy() + 0.5) / (terms.n.to_numpy() + 0.5))
    order = ["topic", "subtopic", F.xxhash64("doc_id", "ids"), "doc_id"]
    return (tokens.mapInArrow(_topics(dtype, idf), "doc_id long, ids binary, topic long, subtopic long")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_pack(dtype, idf, max((n_ids or 0) / max(n_docs, 1), 1.0), window), PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
