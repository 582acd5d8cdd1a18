"""Language identification by mixture inference.

A document is seen as a mixture of languages: each of its words comes from one
of them, with the letter trigrams that language uses. Trigram frequencies are
learned from labelled documents. For a new document, expectation-maximisation
estimates the share of each language from the words' likelihoods. The set of
languages is then the one with the best penalised likelihood, so that a few odd
words do not add a language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.llm.wordhash import text_slices
from bizprofile.sources.tables import read_table

GRAM_BITS = 15
STEPS = 12
UNDETERMINED = "und"


def _letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, where words begin among them, and each text's first word.

    Bytes other than ASCII letters and parts of non-ASCII characters are blanks;
    a word's first and last trigram include the blank beside it.
    """
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    padded = np.zeros(len(data) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(letter, data, 0)
    left, right = padded[:-2].copy(), padded[2:].copy()
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    left[inner] = 0
    right[inner - 1] = 0
    grams = (left * np.uint32(65599) + padded[1:-1]) * np.uint32(65599) + right
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    at = np.flatnonzero(letter)
    starts = np.flatnonzero(left[at] == 0)
    return grams[at], starts, np.searchsorted(at[starts], offsets)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: trigram counts of each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, end, data, offsets in text_slices(pc.utf8_lower(batch.column("text"))):
            grams, starts, bounds = _letter_grams(data, offsets)
            ends = np.append(starts, len(grams))[bounds]
            for k in range(end - first):
                total = counts.setdefault(langs[first + k], np.zeros(1 << GRAM_BITS, np.int64))
                total += np.bincount(grams[ends[k]:ends[k + 1]], minlength=len(total))
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         names=["lang", "gram", "n"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, from all rows of (text, lang).

    Rows without a text or language are skipped. What reaches the driver is one
    row per language and trigram bucket. Languages are assumed to be few (up to
    some hundreds).
    """
    found = (labelled.select("text", "lang").where("text is not null and lang is not null")
             .mapInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toPandas()
    langs = sorted(found.lang.unique())
    table = np.full((len(langs), 1 << GRAM_BITS), 0.5)
    table[found.lang.map({x: i for i, x in enumerate(langs)}).to_numpy(int), found.gram.to_numpy(int)] += found.n.to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(scores: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, by expectation-maximisation.

    ``scores`` holds each word's log-likelihood by language, ``starts`` the first
    word of each text (none is empty), ``allowed`` the languages each may use.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    peak = scores.max(axis=1, keepdims=True)
    odds = np.exp(scores - peak)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        joint = odds * np.repeat(shares, sizes, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    total = np.log(np.maximum((odds * np.repeat(shares, sizes, axis=0)).sum(axis=1), 1e-300)) + peak[:, 0]
    return shares, np.add.reduceat(total, starts)


def choose_languages(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares under the language set with the best penalised likelihood.

    Sets grow by the language with the next largest share. Each language costs
    as much as a factor of the text's word count. Only texts in which a second
    language has a noticeable share are fitted again.
    """
    n, count = len(starts), scores.shape[1]
    sizes = np.diff(np.append(starts, len(scores)))
    shares, _ = mixture(scores, starts, np.ones((n, count)))
    order = np.argsort(-shares, axis=1, kind="stable")
    best = np.zeros((n, count))
    best[np.arange(n), order[:, 0]] = 1.0
    mixed = np.flatnonzero(np.sort(shares, axis=1)[:, :-1].sum(axis=1) * sizes >= 2) if count > 1 else []
    if len(mixed):
        rows = np.concatenate([np.arange(starts[k], starts[k] + sizes[k]) for k in mixed])
        part, firsts = scores[rows], np.concatenate([[0], np.cumsum(sizes[mixed])[:-1]])
        value = np.full(len(mixed), -np.inf)
        for k in range(1, count + 1):
            allowed = np.zeros((len(mixed), count))
            np.put_along_axis(allowed, order[mixed][:, :k], 1.0, axis=1)
            fitted, likelihood = mixture(part, firsts, allowed)
            now = likelihood - k * np.log(sizes[mixed] + 1.0)
            better = now > value
            if not better.any():
                break
            best[mixed[better]] = fitted[better]
            value = np.maximum(value, now)
    return best


def _predict(langs: list[str], table: np.ndarray) -> Callable:
    def run(column: pa.Array) -> pa.Array:
        preds: list[str] = []
        scores: list[float] = []
        parts: list[list[tuple[str, float]]] = []
        has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(pc.utf8_lower(column)):
            grams, starts, bounds = _letter_grams(data, offsets)
            shares = np.zeros((end - first, len(langs)))
            full = np.flatnonzero(has_letter[first:end] & (np.diff(bounds) > 0))
            if len(starts) and len(langs) and len(full):
                words = np.stack([np.add.reduceat(row[grams], starts) for row in table], axis=1)
                keep = np.repeat(np.isin(np.arange(end - first), full), np.diff(bounds))
                sizes = np.diff(bounds)[full]
                shares[full] = choose_languages(words[keep].astype(np.float64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            for row in shares:
                top = int(row.argmax()) if len(langs) else 0
                known = len(langs) > 0 and row[top] > 0
                preds.append(langs[top] if known else UNDETERMINED)
                scores.append(float(min(row[top], 1.0)) if known else 0.0)
                parts.append([(langs[i], float(row[i])) for i in np.flatnonzero(row > 0.005)])
        return pa.StructArray.from_arrays(
            [pa.array(preds, pa.string()), pa.array(scores, pa.float64()), pa.array(parts, pa.map_(pa.string(), pa.float64()))],
            names=["lang_pred", "score", "shares"])
    return run


def language_column(text: Column | str, model: tuple[list[str], np.ndarray]) -> Column:
    """Struct of lang_pred, score (that language's share) and shares of all languages found."""
    run = _predict(*model)

    @F.arrow_udf("lang_pred string, score double, shares map<string,double>")
    def identify(column: pa.Array) -> pa.Array:
        return run(column)

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    A fixed quarter, chosen by a checksum of doc_id, is never learned from; it is
    marked ``held_out`` and shows how well the model does on new text. A null
    text, or one without a letter, gets ``und`` with score 0. Rows without a
    doc_id are predicted, not learned from.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = learn(docs.where(fold != 2))
    return docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                       language_column("text", model).alias("found")).select("doc_id", "held_out", "found.*")
