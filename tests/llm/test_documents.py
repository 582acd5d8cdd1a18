"""Document operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizprofile.llm import importance, language_mix, leaks, packing, personal_data, shingle_join
from bizprofile.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, mark string, found int, row_key int"


def made_up_texts(seed: int, count: int) -> list[str | None]:
    """Random word sequences, edited copies of some, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(400)]
    texts: list[str | None] = []
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 6, 9, 14, 40, 200]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy))
    return [*texts, None, "", " \t\n", "one", "ONE ", "é" * 3, "x " * 20_000]


def frame(spark, texts, ids=None):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "kept", 1, 2) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_classes(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("seed", [1, 2])
def test_shingle_join_equals_brute_force(spark, seed):
    texts = made_up_texts(seed, 150)
    got = shingle_join.jaccard_classes(frame(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute_classes(texts)


def test_one_copy_of_each_class_stays(spark):
    texts = made_up_texts(3, 60)
    docs = frame(spark, texts + texts[:5], [*range(len(texts)), *range(5)])
    kept = shingle_join.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, r in brute_classes(texts) if i == r]


def test_light_limit_follows_list_length():
    sizes = {6: 1000, 10: 10, 100: 100}
    assert shingle_join.light_limit(sizes, 0.0, 80) == 0
    assert shingle_join.light_limit(sizes, 50.0, 80) == 10


FORMATS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
           ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(FORMATS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), number, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


# Made-up personal data and a made-up credential.
PERSONAL = [
    "a@b.c_d@e.f a@b@c.d ..a@b.co.x@y.z", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1.2.3.256", None, "",
    "4111 1111 1111 1111 x 4111-1111-1111-1112", "+1 (555) 123-4567) +33123456789 +1++2 345678901",
    "é😀 a@b.cd 😀1.1.1.1", "9" * 50_000 + " " + "a" * 50_000 + " x@" + "b." * 500, "+1" + "(" * 5000,
    'token = "deadbeef00112233445566778899aabbccddeeff"',
]


def test_personal_data_equals_plain_expressions(spark, scratch):
    path = os.path.join(scratch, "documents.parquet")
    frame(spark, PERSONAL).write.parquet(path)
    got = {r.doc_id: r for r in personal_data.personal_data_report(spark, scratch).collect()}
    for i, text in enumerate(PERSONAL):
        assert got[i].base_sha256 == hashlib.sha256(brute_spans(text).encode()).hexdigest()
    assert got[9].spans == "secret:9:49"


def test_identifiers_behind_a_trusted_label_are_found(spark):
    seeds = [f'login key: "{hashlib.md5(bytes([i])).hexdigest()}"' for i in range(6)]  # made-up keys
    docs = frame(spark, [*seeds, 'login key: "ZZ-77-QQ-42"', 'room: "1234-5678"'])
    found = {(r.kind, r.start) for r in personal_data.find_spans(docs.where("doc_id >= 6").unionByName(docs.where("doc_id < 6"))).collect()}
    assert found == {("secret", 12)}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[6] == 'login key: "<SECRET>"' and clean[7] == 'room: "1234-5678"'


@pytest.mark.parametrize("label", ['password = "', "api_token: ", 'secret_key="', '{"token": "', '{"key_2024_main": "'])
def test_labels_of_any_length_and_quoted_ones_are_learned(spark, label):
    seeds = [f'login {label}{hashlib.md5(bytes([i])).hexdigest()}"' for i in range(6)]  # made-up keys
    docs = frame(spark, [*seeds, f'login {label}zz12-yy34-xx"', 'building: "1234-5678"'])
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[6] == f'login {label}<SECRET>"' and clean[7] == 'building: "1234-5678"'


def test_long_texts_with_many_spans(spark, scratch):
    # Made-up text of ten million characters: words, numbers and addresses in turn.
    part = "observation é 12345678 ab12cd34ef lea@chez.example "
    times = 200_000
    path = os.path.join(scratch, "long")
    spark.createDataFrame([(1, part * times, 0)], "doc_id long, text string, n_chars int").write.parquet(path)
    docs = spark.read.parquet(path)
    started = time.monotonic()
    clean = personal_data.redact(docs).select("n_chars", F.sha2("text", 256).alias("sha")).first()
    want = part.replace("lea@chez.example", "<EMAIL>") * times
    assert clean.n_chars == len(want) and clean.sha == hashlib.sha256(want.encode()).hexdigest()
    assert time.monotonic() - started < 120


def test_leaks_survive_substitutions(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(400)]
    item = words[100:130]
    edited = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [" ".join(words), " ".join(words[:50] + edited + words[200:]), " ".join(words[200:]), None, "", " ".join(item[:6])]
    items = spark.createDataFrame([(7, " ".join(item).upper() + "!"), (8, None), (9, "too short")], "item_id long, text string")
    docs = frame(spark, texts)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()} == {(0, 7), (1, 7)}
    kept = leaks.without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}


def test_a_long_document_full_of_a_passage_fits_in_memory(spark):
    # Each of its 30,000 hits once carried all of its words.
    passage = " ".join(f"w{k}" for k in range(30))
    text = " ".join(f"{passage} x{k}" for k in range(450)) + " y" * 200_000
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [tuple(r)[:4] for r in leaks.find_leaks(frame(spark, [text, "z"]), items).collect()] == [(0, 7, 30, 30)]


def test_short_items_are_found(spark):
    # Made-up benchmark questions of four to thirteen words.
    items = ["what is it called", "how many moons has the planet", "name the longest river of that old kingdom today please",
             "which of these four metals melts first when all are heated slowly"]
    wrong = items[3].replace("metals", "stones")
    texts = [f"intro {items[1]}? outro", items[0], f"a b {items[2].replace('old', 'new')}", f"{wrong} and so on", "how many moons has a planet", None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.overlap, r.item_words) for r in leaks.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(0, 1, 6, 6), (2, 2, 9, 10), (3, 3, 11, 12)}


def test_packing_is_an_exact_round_trip(spark):
    texts = [*made_up_texts(6, 120), "<|endoftext|> Été, 'tis 3.14!!", "a\x1cb \x1f c\x1d\x85d"]
    definition = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(frame(spark, texts), definition, window=256).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        want = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        assert b"".join(rows.ids) == want and list(rows.start) == [0, *rows.length.cumsum()[:-1]]
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        total = rows.length.sum()
        assert list(rows.offset) == [0, *rows.length.cumsum()[:-1]] and total <= 256 and total & (total - 1) == 0


def test_importance_draw_keeps_clean_texts(spark):
    rng = random.Random(7)
    clean = [" ".join(rng.choices(["sun", "moon", "river", "stone", "tree"], k=60)) for _ in range(80)]
    junk = [" | ".join(rng.choices("abcdef", k=60)) + " !!" for _ in range(20)]
    docs = frame(spark, [*clean, *junk])
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(0, 100, 2)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.good_documents(docs, labels).collect()}
    assert set(range(80)) <= kept and len(kept) <= 82
    values = spark.range(-500, 500).select((F.col("id") * 10**15).alias("v"))
    assert [importance.kth_largest(values, k) for k in (1, 500, 1000, 1001)] == [499 * 10**15, 0, -500 * 10**15, None]


def test_languages_of_held_out_and_mixed_texts(spark, sf001):
    got = language_mix.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    assert got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language_mix.learn(spark.createDataFrame([("aba bab abba " * 50, "x"), ("xyx yxy xyyx " * 50, "y")], "text string, lang string"))
    docs = frame(spark, ["abba bab", "yxy " * 9, None, "", "123 !?", "aba bab abba " * 9 + "xyx " * 9])
    rows = {r.doc_id: r.l for r in docs.select("doc_id", language_mix.language_column("text", model).alias("l")).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["x", "y", "und", "und", "und", "x"]
    assert abs(rows[5].shares["y"] - 0.25) < 0.05
