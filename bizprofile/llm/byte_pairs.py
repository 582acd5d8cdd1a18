"""Byte-pair encoding and decoding of whole document texts, in constant memory.

The encoder is a transducer: it reads a piece of text from left to right and emits
a token once no later letter can change it. How far it must look ahead for that
follows from the merge list alone. A merge at the end of what was read can free a
token that then merges to its left; each step of such a chain needs a later merge
of the list, so the longest chain bounds the distance.

The decoder turns ids into bytes and these into text as they come, holding back
only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bizprofile.llm.tokens import split_words, tokenizer_file
from bizprofile.llm.wordhash import in_parts
from bizprofile.sources.tables import read_table

CACHED_WORDS = 80_000
LONGEST_CACHED = 64  # characters
SLICE = 1 << 14  # characters split into pieces at once
NEVER = 1 << 30
# A Western European word without a compound character, and the signs that close it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """How many letters after a token's end decide whether it can still change.

    The tokens of a text and of the same text with more letters agree up to some
    border, which moves left when a merge happens in only one of them. The border
    then lies between that merge's two parts. It can move on only by a later merge
    whose right part is the left part of the one before, or begins with its
    result. The longest such way over the merge list is the answer.
    """
    def length(token: str) -> int:
        return len(token) - len(suffix) if suffix and token.endswith(suffix) else len(token)

    as_left: dict[str, int] = {}  # the farthest border at the start of a token that was such a left part
    at_start: dict[str, int] = {}  # the same for a token that begins with a merge's result
    farthest = 1
    for left, right in merges:
        if any(length(part) > 1 and part not in at_start for part in (left, right)):
            raise ValueError(f"the merge list uses {left!r} or {right!r} before it makes it")
        border = max(length(right), as_left.get(right, 0), at_start.get(right, 0))
        moved = border + length(left)
        as_left[left] = max(as_left.get(left, 0), moved)
        whole = left + right
        at_start[whole] = max(at_start.get(whole, 0), moved, at_start.get(left, 0))
        farthest = max(farthest, border)
    return farthest


class PairEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Reads the JSON definition of a byte-level BPE tokenizer. The dictionary keeps
    the ids of short words seen lately.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair tokenizers are supported")
        suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, suffix)
        self.window = 4 * self.lookahead
        self.inner = {c: vocabulary[c] for c in byte_letters()}
        self.final = {c: vocabulary[c + suffix] for c in byte_letters()}
        # A merge's rank by both of its tokens, and the token it makes.
        self.ranks = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocabulary[a + b] for a, b in merges]
        self.sizes = {i: len(t) - len(suffix) if suffix and t.endswith(suffix) else len(t) for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.by_word = [p for p, _ in self.split(self.normalize("a  b"))] == ["a", "b"]
        # Whether plain words are pieces of their own in lower case, which saves asking for each of them.
        self.plain = self.by_word and [p for p, _ in self.split(self.normalize("WordÉß?!"))] == ["wordÃ©ÃŁ", "?!"]
        self.spelt = {c: "".join(byte_letters()[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}
        self.older: dict[str, bytes] = {}

    def merged(self, letters: str, ended: bool) -> list[int]:
        """The tokens of a few letters; ``ended`` if the piece ends with them."""
        ids = [*map(self.inner.__getitem__, letters)]
        if ended:
            ids[-1] = self.final[letters[-1]]
        rank_of, made = self.ranks.get, self.made
        ranks = [rank_of(a << 32 | b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != NEVER:
            k = ranks.index(rank)
            ids[k] = made[rank]
            del ids[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank_of(ids[k - 1] << 32 | ids[k], NEVER)
            if k < len(ranks):
                ranks[k] = rank_of(ids[k] << 32 | ids[k + 1], NEVER)
        return ids

    def transduce(self, slices: Iterable[str]) -> Iterator[list[int]]:
        """Tokens of one piece of text that arrives in slices, as soon as they are stable."""
        waiting = ""
        for letters in slices:
            waiting += letters
            start = 0
            while len(waiting) - start > self.window:
                stable, end = [], start
                for token in self.merged(waiting[start:start + self.window], False):
                    if end + self.sizes[token] > start + self.window - self.lookahead:
                        break
                    stable.append(token)
                    end += self.sizes[token]
                yield stable
                start = end
            waiting = waiting[start:]
        if waiting:
            yield self.merged(waiting, True)

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text between which nothing merges, in letters for bytes.

        The text is split a slice at a time. The last pieces of a slice may go on
        behind it, so the next slice begins with them.
        """
        text = self.normalize(text)
        start, size = 0, SLICE
        while start < len(text):
            found = self.split(text[start:start + size])
            if start + size >= len(text):
                start = len(text)
            elif len(found) < 4:
                size *= 2
                continue
            else:
                start, size = start + found[-2][1][0], SLICE
                del found[-2:]
            yield from (piece for piece, _ in found)

    def fresh(self, text: str) -> bytes:
        """The ids of a text without looking at the words seen before."""
        ids = array("I")
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self.pieces(part):
                    if len(piece) <= self.window:
                        ids.extend(self.merged(piece, True))
                    else:
                        for stable in self.transduce([piece]):
                            ids.extend(stable)
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            plain = PLAIN.fullmatch(word) if self.plain and len(word) <= LONGEST_CACHED else None
            if not plain or plain[1] == "":
                ids = self.fresh(word)
            elif plain[2] or not word.islower():
                ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
            else:
                ids = array("I", self.merged(word if word.isascii() else word.translate(self.spelt), True)).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.fresh(text)
        if len(self) > CACHED_WORDS:  # words of the last generation stay if they are used again
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, split_words(text)))


class TextDecoder:
    """Text of token ids, as the tokenizer's definition asks for.

    With a byte-level decoder, the tokens' bytes are joined and read as UTF-8, a
    wrong sequence giving U+FFFD. Without any, the vocabulary's own spellings are
    joined by spaces. Ids outside the vocabulary give nothing.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        spellings = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        decoder = parts.get("decoder")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("only byte-level decoders are supported")
        self.gap = b"" if decoder else b" "
        codes = {letter: byte for byte, letter in enumerate(byte_letters())} if decoder else {}
        self.bytes = {i: bytes(codes[c] for c in t) if decoder and all(c in codes for c in t) else t.encode()
                      for i, t in spellings.items()}

    def transduce(self, slices: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of ids that arrive in slices; an unfinished character waits for its rest."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        between = b""
        for ids in slices:
            known = [self.bytes[i] for i in ids if i in self.bytes]
            if known:
                yield state.decode(between + self.gap.join(known))
                between = self.gap
        yield state.decode(b"", True)

    def decode(self, ids: bytes) -> str:
        numbers = memoryview(ids).cast("I")
        return "".join(self.transduce(numbers[k:k + SLICE] for k in range(0, len(numbers), SLICE)))


def _encode(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(definition)
        for batch in in_parts(batches):
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])
    return run


def _decode(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(definition)
        for batch in in_parts(batches):
            texts = [decoder.decode(ids or b"") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])
    return run


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document (doc_id, text): doc_id, token_ids.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A null text counts
    as empty and has none. Each row is encoded for itself, so repeated or null
    doc_id stay as they are; further columns are left out. The tokenizer's special
    tokens count where a text spells them.
    """
    return (docs.select("doc_id", F.col("text").cast("string"))
            .mapInArrow(_encode(definition), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary"))


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds the ``text`` that the ids of each row (doc_id, token_ids) stand for; null ids give an empty one."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return (encoded.select("doc_id", "token_ids")
            .mapInArrow(_decode(definition), f"doc_id {kind}, token_ids binary, text string"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of all ``documents``, to compare tokenizer releases by."""
    definition = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return decode_texts(encode_texts(docs, definition), definition).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
