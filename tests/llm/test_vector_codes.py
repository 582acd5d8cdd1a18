"""Vector codes against plain product quantization with Python's integers."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from bizprofile.llm import vector_codes


def brute_force(rows, rounds=4):
    """Codes of (vec_id, vector, label) rows with vectors of one length, a multiple of four."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = {r[0]: [int(np.floor(float(x) * 1024)) for x in r[1]] for r in rows}
    width = len(rows[0][1]) // 4
    parts = [{i: v[p * width:(p + 1) * width] for i, v in whole.items()} for p in range(4)]
    books = [[part[i] for i in sorted(part)[:256]] for part in parts]

    def assign(part, book):
        found = {}
        for i, x in part.items():
            distances = [sum((a - b) ** 2 for a, b in zip(x, e)) for e in book]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        for part, book in zip(parts, books):
            homes = assign(part, book)
            for k in range(len(book)):
                own = [part[i] for i, (home, _) in homes.items() if home == k]
                if own:
                    book[k] = [sum(c) // len(own) for c in zip(*own)]
    final = [assign(part, book) for part, book in zip(parts, books)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    errors = {i: sum(f[i][1] for f in final) for i in whole}
    labels = {r[0]: r[2] for r in rows}
    return {i: ("".join(f"{f[i][0]:02x}" for f in final), errors[i], sum(errors[j] for j in whole if labels[j] == labels[i]), digest)
            for i in whole}


def made_up_vectors(seed, count, width=8, scale=1.0):
    """Vectors around a few centres, many equal ones, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width)) * scale
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, width)) * 0.1 * scale
    vectors[count // 2:] = vectors[0]
    rows = [(int(i), v.tolist(), None if k % 7 == 0 else k % 3) for k, (i, v) in enumerate(zip(rng.permutation(count * 3), vectors))]
    odd = [None, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] + [0.0] * (width - 1)]
    return rows + [(-1 - k, v, 1) for k, v in enumerate(odd)]


SCHEMA = "vec_id long, embedding array<double>, label int, code int, row int"


@pytest.mark.parametrize("seed, count, scale", [(1, 700, 1.0), (2, 90, 1.0), (3, 300, 1e12)])
def test_codes_equal_plain_quantization(spark, seed, count, scale):
    rows = made_up_vectors(seed, count, scale=scale)
    got = vector_codes.compress(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)).collect()
    top = vector_codes.LARGEST
    want = {i: (code, min(e, top), le, sha) for i, (code, e, le, sha) in brute_force(rows).items()}
    assert {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in got} == {i: (c, e, s) for i, (c, e, _, s) in want.items()}
    if scale == 1.0:
        assert {r.vec_id: r.label_error for r in got} == {i: le for i, (_, _, le, _) in want.items()}


def test_odd_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(table).count() == 0
    # Lengths of their own, one without a rest-free cut, one empty, and a repeated id.
    rows = [(1, [0.5] * 4, 1, 0, 0), (1, [0.5] * 4, 1, 0, 0), (2, [1.0] * 6, 1, 0, 0), (3, [], None, 0, 0)]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(1, "00000000", 0)] * 2 + [(2, "00000000", 0), (3, "00000000", 0)]


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = vector_codes.hilbert(cells.T, bits)
    way = cells[np.argsort(places)]
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(way, axis=0)).sum(axis=1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(4)
    for _ in range(50):
        points = np.floor(rng.normal(size=(40, 3)) * 30 + rng.normal(size=3) * 200)
        entries = np.floor(rng.normal(size=(60, 3)) * 200)
        near = vector_codes.shortlist(points.min(axis=0), points.max(axis=0), entries)
        best, distance = vector_codes.nearest(points, entries)
        assert len(near) < len(entries) and set(best) <= set(near)
        assert (near[vector_codes.nearest(points, entries[near])[0]] == best).all()
