"""Overlap groups against a comparison of all pairs. All texts are made up for these tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from routepulse.llm.overlap_search import overlap_groups, overlapping

SCHEMA = "doc_id long, text string, region string, `a.b` int"


def _groups(sets: dict[int, set], percent: int) -> dict[int, int]:
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_search_joins_what_is_similar(percent):
    rng = np.random.default_rng(percent)
    for _ in range(60):
        base = [rng.integers(0, 60, rng.integers(1, 40)) for _ in range(4)]
        sets = [np.unique(np.concatenate([rng.permutation(b)[: max(1, len(b) - int(rng.integers(0, 5)))], rng.integers(0, 60, rng.integers(0, 4))])).astype(np.uint64) for b in base for _ in range(8)]
        sets.append(np.zeros(0, dtype=np.uint64))
        pairs = overlapping(sets, np.arange(len(sets)), percent)
        expected = _groups({k: set(s.tolist()) for k, s in enumerate(sets)}, percent)
        links = {k: {k} | {x for p in pairs for x in p if k in p} for k in range(len(sets))}
        for _ in sets:
            links = {k: set().union(*(links[x] for x in near)) for k, near in links.items()}
        assert {k: min(near) for k, near in links.items()} == expected


def _texts() -> dict[int, str | None]:
    rng = np.random.default_rng(5)

    def prose(n: int) -> list[str]:
        return [f"w{k}" for k in rng.integers(0, 5000, n)]

    def edited(words: list[str], changes: int) -> str:
        out = list(words)
        for at in rng.choice(len(out), changes, replace=False):
            out[at] = f"Edit{rng.integers(10**9)}"
        return " ".join(out)

    # Copies that are similar to their original but not to each other, and pages around one template.
    original, template, licence = prose(200), prose(150), prose(60)
    texts: dict[int, str | None] = {900: " ".join(original)} | {k: edited(original, 4) for k in range(250)}
    texts |= {k: " ".join(template + prose(60)) for k in range(300, 380)} | {k: " ".join(licence + prose(int(rng.integers(5, 300)))) for k in range(400, 460)}
    texts |= {500: None, 501: "", 502: " \n\t ", 503: "one two", 504: "ONE\ttwo", 505: "again " * 500, 506: "again " * 90, 507: "é漢字😀 " * 40, 508: "x" * 20_000}
    return texts | {600: texts[3], 601: texts[3], 602: " ".join(prose(30_000))} | {603: f"{' '.join(prose(900))} more"}


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_groups_equal_a_comparison_of_all_pairs(spark, block_rows):
    texts, sets = _texts(), {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    documents = spark.createDataFrame([(k, t, "extra", 1) for k, t in texts.items()], SCHEMA).repartition(6)
    found = overlap_groups(documents, block_rows=block_rows).collect()
    assert len(found) == len(texts) and all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    assert {r["doc_id"]: r["component_id"] for r in found} == _groups(sets, 80)


def test_no_documents(spark):
    assert overlap_groups(spark.createDataFrame([], SCHEMA)).count() == 0
