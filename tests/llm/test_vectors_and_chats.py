"""Vector search against brute force; preference rows and licences on made-up input."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from bizprofile.llm import licences, preferences, vector_graph
from bizprofile.llm.licence_texts import LICENCES
from bizprofile.llm.tokens import tokenizer_file


def test_links_between_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * 0.25 for c, n in zip(centres, rng.integers(1, 40, 60))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    result = vector_graph.near_duplicates(table).cache()
    got = {r.vec_id: r for r in result.collect()}
    want = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()
    assert all(got[10_000 + i].n_links == 0 and got[10_000 + i].kept for i in range(len(odd)))
    assert vector_graph.recall(table.where("vec_id < 10000"), result) >= 0.9


def test_equal_vectors_link_with_each_other(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)] + [(9, [2.0, -1.0])], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_graph.near_duplicates(table).collect()}
    assert got == {0: (4, 0, True), **{i: (4, 0, False) for i in range(1, 5)}, 9: (0, 9, True)}
    assert vector_graph.near_duplicates(table.where("false")).count() == 0


def test_preference_rows(spark):
    # Chat turns made up for this test.
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "No."), ("user", "Why?")
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(
        [(1, [ask, good, more, good], [ask, good, more, bad]), (2, [ask, good], [ask, good, more]), (3, None, [ask]), (4, [(None, None)], [])],
        f"pair_id long, chosen {turns}, rejected {turns}")
    definition = tokenizer_file("byte_bpe_50k.json")
    rows = {r.pair_id: r for r in preferences.format_preferences(pairs, definition).collect()}
    decode = Tokenizer.from_str(definition).decode
    assert [rows[i].prompt_turns for i in (1, 2, 3, 4)] == [3, 2, 0, 0]
    assert decode(rows[1].prompt_ids) == rows[1].prompt == "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    learned = [t for t, m in zip(rows[1].rejected_ids, rows[1].rejected_mask) if m]
    assert decode(learned) == "No.<|im_end|>\n"
    assert rows[2].chosen_ids == [] and set(rows[2].rejected_mask) == {0} and rows[3].chosen_ids == []


def test_licence_texts_match_in_any_dress(spark):
    mit, zlib_text = LICENCES["MIT"], LICENCES["Zlib"]
    files = spark.createDataFrame([
        (1, "Copyright (c) 2020 Someone\n\n" + mit.upper()), (2, zlib_text.replace("acknowledgment", "acknowledgement").replace(",", " ")),
        (3, mit + "\nOne more condition."), (4, None), (5, ""), (6, "(c) 2021 nobody")], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.match_licences(files, licences.known_licences(spark)).collect()}
    assert [got[i].licence for i in range(1, 7)] == ["MIT", "Zlib", None, None, None, None]
    assert got[3].digest and not got[4].digest and not got[6].digest


def test_licences_match_under_any_usual_title(spark):
    mit, bsd = LICENCES["MIT"].removeprefix("MIT License"), LICENCES["BSD-3-Clause"]
    texts = [mit, "The MIT License (MIT)\n" + mit, "BSD 3-Clause License\n\n" + bsd, "Some other title\n" + mit]
    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.match_licences(files, licences.known_licences(spark)).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: "BSD-3-Clause", 3: None}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="the system has no licence texts")
def test_long_licences_match(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    texts = [(k, open(f"/usr/share/common-licenses/{name}", encoding="utf-8").read()) for k, name in enumerate(names)]
    files = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.match_licences(files, licences.known_licences(spark)).collect()}
    assert got == dict(enumerate(names.values()))
