"""All stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bizprofile.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, scratch):
    """Good prose, junk, a near copy, a copied benchmark item, an address and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(100)}
    item = " ".join(rng.choices(words, k=30))
    texts |= {200 + i: " | ".join(rng.choices("qxz", k=60)) + " !!" for i in range(20)}
    texts |= {300: texts[0] + " end", 301: texts[1] + " " + item + " " + texts[2], 302: texts[3][::-1] + " " + texts[4] + " lea@chez.example", 303: None, 304: ""}
    tables = {"documents": ([(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()], SCHEMA),
              "labels": ([(i, int(i < 100), 0) for i in texts if i < 300 and i % 2], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch, texts


def test_decisions_of_every_stage_take_effect(spark, corpus):
    folder, texts = corpus
    docs, kept = corpus_pipeline.read_table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(100)) <= set(kept["quality"]) and not set(kept["quality"]) & set(range(200, 220))
    assert set(kept["quality"]) - set(kept["near copies"]) <= {300, 304} and 300 not in kept["near copies"]
    assert set(kept["near copies"]) - set(kept["benchmark leaks"]) == {301} & set(kept["near copies"])
    assert all(kept["personal data"][i] == texts[i] for i in range(100))
    if 302 in kept["personal data"]:
        assert kept["personal data"][302].endswith(" <EMAIL>")

    # The whole run packs exactly the texts that the stages leave.
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values(["doc_id", "start"])
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    packed = {doc: b"".join(rows.ids) for doc, rows in pieces.groupby("doc_id")}
    assert packed == {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
                      for i, t in kept["personal data"].items()}
