"""Byte-pair encoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bizprofile.llm import byte_pairs
from bizprofile.llm.tokens import tokenizer_file

ODD = "aàéÉ'sS \n\t\x1c\x1f\x85\xa0İΣς漢字é😀12!?.<|ﬁ​\x00"


def made_up_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    odd = ["".join(rng.choices(ODD, k=rng.randint(0, 40))) for _ in range(300)]
    words = [" ".join("".join(rng.choices("abcdethin's", k=rng.randint(1, 12))) for _ in range(8)) for _ in range(200)]
    unbroken = ["".join(rng.choices(letters, k=30_000)) for letters in ("ab", "thean", "0123456789", "漢字é")]
    return [*odd, *words, *unbroken, "x<|endoftext|>y <|endoftext|>", "", " \t "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_equal_the_library(spark, name):
    definition = tokenizer_file(name)
    library = Tokenizer.from_str(definition)
    texts = made_up_texts(1)
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "one", 5), (3, "one", 5), (-1, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    decoded = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, definition), definition).collect()
    assert len(decoded) == len(rows)
    got = {r.doc_id: r for r in decoded if r.doc_id != 3}
    for i, text in enumerate(texts):
        if i != 3:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids, repr(text)
            assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert got[-1].token_ids == b"" and got[-1].text == ""
    assert library.decode(np.frombuffer(got[None].token_ids, "<u4").tolist(), skip_special_tokens=False) == got[None].text
    assert byte_pairs.encode_texts(docs.where("false"), definition).count() == 0


def test_tokens_are_stable_before_a_piece_ends():
    encoder = byte_pairs.PairEncoder(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(2)
    piece = "".join(rng.choices("aeinrsth", k=20_000))
    read = 0

    def letters():
        nonlocal read
        for k in range(0, len(piece), 50):
            read = k + 50
            yield piece[k:k + 50]

    emitted, size, held = [], 0, []
    for tokens in encoder.transduce(letters()):
        emitted += tokens
        size += sum(encoder.sizes[t] for t in tokens)
        held.append(read - size)
    assert emitted == encoder.merged(piece, True)
    assert max(held) <= encoder.window + 50  # what waits does not grow with the piece


def test_lookahead_follows_chains_of_merges():
    # "b" waits for "c": with it "bc" forms and frees "a", which then joins the "z" before it.
    merges = [("b", "c"), ("a", "b"), ("z", "a")]
    assert byte_pairs.sufficient_lookahead(merges[:1]) == 1
    assert byte_pairs.sufficient_lookahead(merges) == 3
    with pytest.raises(ValueError):
        byte_pairs.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_a_character_waits_for_its_last_byte():
    definition = tokenizer_file("byte_bpe_50k.json")
    ids = Tokenizer.from_str(definition).encode("a😀é").ids
    parts = list(byte_pairs.TextDecoder(definition).transduce([i] for i in ids))
    assert "".join(parts) == "a😀é" and "�" not in parts and "" in parts
