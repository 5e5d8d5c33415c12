"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from routepulse.llm.vector_codes import code_text, nearest_entries, vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, error string, `a.b` int"


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    away = ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return away.argmin(axis=1), away.min(axis=1)


@pytest.mark.parametrize("spread", [1, 3, 500])
def test_search_finds_the_nearest_entry_and_the_lower_of_equals(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (90, 3)).astype(float)
    points = np.concatenate([rng.integers(-spread, spread + 1, (400, 3)), entries[:20]]).astype(float)
    for got, expected in zip(nearest_entries(points, entries), _nearest(points, entries), strict=True):
        assert (got == expected).all()


def _brute(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple], np.ndarray]:
    ids = sorted(vectors)
    whole = np.array([[math.floor(1024 * x) for x in vectors[k]] for k in ids], dtype=np.int64)
    cut = whole.reshape(len(ids), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            found, _ = _nearest(cut[:, p], books[p])
            for e in set(found.tolist()):
                books[p][e] = [math.floor(s / (found == e).sum()) for s in cut[found == e, p].sum(axis=0)]
    last = [_nearest(cut[:, p], books[p]) for p in range(parts)]
    return {k: (tuple(int(x[0][i]) for x in last), int(sum(x[1][i] for x in last))) for i, k in enumerate(ids)}, np.array(books)


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 8))
    good = {int(k): (centres[k % 9] + rng.normal(scale=0.2, size=8)).astype(np.float32).tolist() for k in rng.permutation(700)}
    good |= {1000 + k: good[5] for k in range(300)}
    bad = [(2000, None), (-3, [None] * 8), (-2, [float("nan")] + [0.0] * 7), (-1, [float("-inf")] + [0.0] * 7), (2001, [1.0]), (2002, [])]
    rows = [(k, v, None, "extra", k) for k, v in [*good.items(), *bad]]
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=32)
    expected, expected_books = _brute(good, 4, 32, 4)
    assert (books == expected_books).all()
    found = coded.select("*", code_text(coded["entry"]).alias("text")).collect()
    assert {r["vec_id"]: (tuple(r["entry"]), r["error"]) for r in found} == expected
    assert all(r["text"] == "".join(f"{e:02x}" for e in r["entry"]) and r["a.b"] == r["vec_id"] for r in found)


def test_few_and_no_vectors(spark):
    coded, books = vector_codes(spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 4)], "vec_id long, vector array<float>"))
    assert books.shape == (4, 2, 1) and [(r["entry"], r["error"]) for r in coded.collect()] == [([0] * 4, 0)] * 2
    coded, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
