"""Corpus operators against plain Python on small tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import math
import os
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from routepulse.llm.contamination import benchmark_signatures, contaminated, without_benchmark_items
from routepulse.llm.likelihood import Lattice, text_likelihoods
from routepulse.llm.mixing import apportion, capped_targets, mixed_documents, mixed_texts
from routepulse.llm.near_duplicates import near_duplicates, without_near_duplicates
from routepulse.llm.passages import without_repeated_passages
from routepulse.llm.quality import quality_report
from routepulse.llm.secrets import RULES, SecretRule, findings, scan_new_content, spelled
from routepulse.llm.sharding import shard_documents, stored_bytes
from routepulse.llm.ragged import Memory
from routepulse.llm.token_counts import PairMerger, token_counts
from routepulse.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, total string"


def _prose(rng: np.random.Generator, n: int) -> list[str]:
    return [f"w{k}" for k in rng.integers(0, 3000, n)]


def _texts() -> dict[int, str | None]:
    """Prose, exact and near copies, shared passages, and odd rows."""
    rng = np.random.default_rng(3)
    texts: dict[int, str | None] = {k: " ".join(_prose(rng, int(n))) for k, n in enumerate(rng.integers(5, 400, 60))}
    whole = _prose(rng, 300)
    for k in range(100, 130):
        copy = list(whole)
        copy[k] = "Changed"
        texts[k] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "one two", 204: "one\ttwo", 205: "again " * 500, 206: "é漢字😀 " * 40, 207: "x" * 20_000}
    return texts | {300: texts[1], 301: texts[1], 302: f"before {' '.join(whole[20:90])} after"}


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    # `size` and `total` clash with names that the operators use inside.
    rows = [(k, t, None if k == 206 else f"s{k % 3}", "extra", "extra") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _words(text: str | None, lower: bool = False) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or "")


def test_shards_are_contiguous_even_and_gapless(documents, nothing):
    rows = shard_documents(documents.where("doc_id <> 207"), 4).withColumn("bytes", stored_bytes()).collect()
    assert len(rows) == len(TEXTS) - 1 and {"size", "total"} <= set(rows[0].asDict())
    total, longest = sum(r["bytes"] for r in rows), max(r["bytes"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["bytes"] for r in own) - total / 4) <= longest
    assert shard_documents(nothing).count() == 0


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(0)
    for _ in range(200):
        targets, seats = rng.integers(0, 50, rng.integers(1, 8)).astype(float), int(rng.integers(0, 200))
        given = np.zeros(len(targets), dtype=int)
        for _ in range(seats if targets.max() > 0 else 0):
            given[np.argmax(targets / (2 * given + 1))] += 1
        assert apportion(targets, seats).tolist() == given.tolist()


def test_targets_stop_at_the_cap():
    assert capped_targets([10, 100, 5], [3, 1, 2], 1.5, 2).tolist() == [20, 142.5, 10]
    assert capped_targets([0, 0], [1, 1], 1.5, 2).tolist() == [0, 0]


def test_mix_meets_its_targets(documents, nothing):
    rows = mixed_documents(documents).select("document.source", "size", "target", "passes").collect()
    assert len(rows) == len(TEXTS) and all(sum(r["passes"]) <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(sum(r["passes"]) for r in own) - own[0]["target"]) <= 64
    texts = mixed_texts(documents).collect()
    assert all(r["text"] == TEXTS[r["doc_id"]] for r in texts)
    assert any(n < r["size"] for r in rows for n in r["passes"])
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        cut = [r["size"] for r in own if r["passes"] and r["passes"][-1] < r["size"]]
        mixed = sum(len(_words(r["text"])) for r in texts if r["source"] == source)
        assert len(cut) <= 1 and abs(mixed - sum(sum(r["passes"]) for r in own)) <= sum(cut) / 2
    assert mixed_texts(nothing).count() == 0


def test_quality_counts(documents, nothing):
    for r in quality_report(documents).collect():
        words, text = _words(TEXTS[r["doc_id"]]), TEXTS[r["doc_id"]] or ""
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r["base_failed"] and r["kept"])
    assert quality_report(nothing).count() == 0


def test_secrets_are_located_and_content_is_scanned_once(spark, scratch):
    # The credentials below are made up for this test.
    texts = {1: '😀é passwd="x1234567" secret=token:abcdefgh', 2: "AKIA" + "B" * 16 + " " + "0f" * 12, 3: None, 4: "", 5: "token=abc API_KEY : k12345", 6: "AKIA" + "B" * 16 + " " + "0f" * 12}
    versions = spark.createDataFrame(list(texts.items()), "path long, text string")
    scan_new_content(versions.where("path < 5")).write.parquet(f"{scratch}/ledger")
    first = spark.read.parquet(f"{scratch}/ledger")
    assert first.count() == 3
    scan_new_content(versions, first).write.mode("append").parquet(f"{scratch}/ledger")
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert ledger.count() == 4 and scan_new_content(versions, ledger).count() == 0
    found = {r["path"]: r["s"] for r in findings(versions, ledger).select("path", spelled(F.col("found")).alias("s")).collect()}
    assert found == {1: "assign:3:19", 2: "access:0:20,hex:21:45", 3: "", 4: "", 5: "assign:10:26", 6: "access:0:20,hex:21:45"}
    newer = (SecretRule("assign", "abc", version=2), *RULES[1:])
    again = scan_new_content(versions, ledger, newer)
    assert {s["kind"] for r in again.collect() for s in r["scans"]} == {"assign"}


def test_long_texts_of_near_matches_are_scanned_in_seconds(spark):
    # Made up for this test: beginnings of keys and tokens that never come to an end.
    token = "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + ".c"
    texts = ["-----BEGIN " + "A " * 500_000, "eyJ" * 350_000, "secret " * 150_000, "AKIA" * 250_000, "-----BEGIN RSA PRIVATE KEY----- " + token]
    start = time.monotonic()
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    found = {r["path"]: r["s"] for r in findings(versions, scan_new_content(versions)).select("path", spelled(F.col("found")).alias("s")).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "access:0:1000000", 4: f"private_key:0:31,web_token:32:{32 + len(token)}"}
    assert time.monotonic() - start < 60


def test_benchmark_items_are_found_in_long_documents(spark, nothing):
    rng = np.random.default_rng(9)
    item, other = _prose(rng, 40), _prose(rng, 30)
    long = _prose(rng, 20_000)
    edited = [*item[:2], "edited", *item[3:]]
    rows = [(1, " ".join(long[:9000] + item + long[9000:])), (2, " ".join(long)), (3, "... " + ", ".join(edited).upper()), (4, " ".join(item[:20])), (5, None), (6, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], round(r["containment"], 3)) for r in found} == {(1, 7, 1.0), (3, 7, round(33 / 36, 3))}
    assert benchmark_signatures(items, 5, 16).where("item_id = 7 and size(sample) > 8").count() == 1
    assert contaminated(nothing, items).count() == 0


def test_token_counts_equal_the_library(spark, model, documents, nothing):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["   a", " " * 777 + "the", "-" * 3001, "<s></s><unk><0x0A>", "▁▁ ▁a", "a\n \tb ", "\x00"]
    extra = spark.createDataFrame([(1000 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    texts = TEXTS | {1000 + k: t for k, t in enumerate(odd)}
    for r in token_counts(documents.select("doc_id", "text").union(extra), model).collect():
        assert r["n_tokens"] == len(processor.encode(texts[r["doc_id"]] or "")), r["doc_id"]
        assert r["n_bytes"] == len((texts[r["doc_id"]] or "").encode())
    assert token_counts(nothing, model).count() == 0


def test_filters_keep_columns_with_dots_in_their_names(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "a"), (2, text, "b"), (3, "nothing of the kind is in here", "c"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `meta.lang` string")
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    clean, single = without_benchmark_items(docs, items), without_near_duplicates(docs)
    assert clean.columns == single.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == [rows[2], rows[3]]
    assert sorted(map(tuple, single.collect()), key=str) == [rows[0], rows[2], rows[3]]


def test_tokens_of_very_long_words(model):
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    english = ["the", "quick", "running", "information", "of", "delivery", "Station", "é", "漢字", "42"]
    texts = [
        "".join(rng.choice(letters, 1_000_000)),
        "".join(rng.choice(english, 100_000)),
        "".join(rng.choice([*letters, *"ABCDEF0123456789+/"], 50_000)) + " end",
        "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 50_000))),
        "ing" * 30_000,
        " " * 300 + "ab" * 200,
    ]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    began = time.perf_counter()
    found = PairMerger(model).count_texts(pa.array(texts), Memory(np.int64))
    assert time.perf_counter() - began < 60
    assert found.tolist() == [len(processor.encode(t)) for t in texts]


def test_lattice_sums_over_all_segmentations():
    pieces = {b" ": -2.0, b" a": -1.5, b"a": -1.0, b"b": -1.2, b"ab": -0.7, b"bab": -0.9, b" abba": -3.0}

    def directly(word: bytes) -> float:
        text = b" " + word
        forward = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            forward[end] = sum(forward[end - len(p)] * math.exp(log) for p, log in pieces.items() if text[:end].endswith(p) and len(p) <= end)
        return math.log(forward[-1])

    rng = np.random.default_rng(5)
    words = [b"a", b"abba", b"ABBAbab", *(bytes(rng.choice([97, 98], n).tolist()) for n in (50, 199, 201, 400))]
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words])
    lattice = Lattice(pieces)
    assert lattice.log_marginals(data, np.append(0, ends[:-1]), ends) == pytest.approx([directly(w.lower()) for w in words])
    # A megabyte without a space takes seconds.
    long = np.tile(data, 1_000_000 // len(data))
    began = time.perf_counter()
    assert -math.inf < lattice.log_marginals(long, np.array([0]), np.array([len(long)]))[0] < 0
    assert time.perf_counter() - began < 60


def test_repeated_passages_are_removed(documents, nothing):
    words = {k: _words(t) for k, t in TEXTS.items()}
    often = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = without_repeated_passages(documents, bucket_bytes=20_000).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        w = words[r["doc_id"]]
        gone = {k + j for k in range(len(w) - 34) if often[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert (r["n_words"], r["n_removed"], r["kept_text"]) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert without_repeated_passages(nothing).count() == 0


def test_toxicity_learns_from_labels(spark, nothing):
    rng = np.random.default_rng(1)
    # "zorb..." stands for an insult of an unknown language; the texts are made up for this test.
    rows = [(k, " ".join(_prose(rng, 60) + ["zorbel", "zorbix", "Idiot", "idiot"] * (k % 4 == 0))) for k in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)] + [(9999, 1), (3, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels, trees=3).collect()}
    assert len(scores) == 1202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.3) == (k % 4 == 0) for k in range(800, 1200))
    # Without both kinds of labels, known insults alone tell.
    for useless in (labels.limit(0), labels.where("toxic = 1")):
        scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, useless).collect()}
        assert len(scores) == 1202 and all((scores[k] > 0.3) == (k % 4 == 0) for k in range(1200)) and scores[5000] == scores[5001] == 0
    assert toxicity_scores(nothing, labels).count() == 0


def test_toxicity_learns_from_ten_toxic_labels(spark):
    rng = np.random.default_rng(2)
    # Made up for this test: some texts hold a few insults, all have the odd shouted word.
    insults = ["stupid", "loser", "moron", "trash", "idiot"]
    rows = [(k, " ".join(rng.permutation(_prose(rng, 80) + ["WAIT!"] * int(rng.integers(0, 3)) + list(rng.choice(insults, 3)) * (k % 8 == 0)))) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(80)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels).collect()}
    toxic, clean = ([scores[k] for k in range(80, 240) if (k % 8 == 0) == kind] for kind in (True, False))
    assert min(toxic) > max(clean) and max(clean) < 0.3 <= min(toxic)


def test_likelihoods(documents, nothing, model):
    held_out = F.col("doc_id") % 3 == 0
    words = {k: [*_words(t, lower=True), None] for k, t in TEXTS.items()}
    counts = Counter(w for k, ws in words.items() if k % 3 for w in ws)
    total = sum(counts.values())
    for r in text_likelihoods(documents, held_out, model, bucket_bytes=30_000).collect():
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and -math.inf < r["score"] < 0
    assert text_likelihoods(nothing, held_out, model).count() == 0


def _shingle_sets(texts: dict[int, str | None], size: int) -> dict[int, set]:
    sets = {}
    for k, text in texts.items():
        w = _words(text, lower=True)
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    return sets


@pytest.mark.parametrize("block_rows", [1024, 60])
def test_copies_edited_independently_join_over_their_original(spark, block_rows):
    rng = np.random.default_rng(8)

    def edited(words: list[str], changes: int) -> list[str]:
        out = list(words)
        for at in rng.choice(len(out), changes, replace=False):
            out[at] = f"edit{rng.integers(10**9)}"
        return out

    original = _prose(rng, 200)
    variant = edited(original, 12)
    texts = {500: original, 501: variant} | {k: edited(original, 4) for k in range(400)} | {k: edited(variant, 4) for k in range(600, 700)}
    sets = _shingle_sets({k: " ".join(t) for k, t in texts.items()}, 3)
    for k in texts:
        centre = 500 if k <= 500 else 501
        assert 100 * len(sets[k] & sets[centre]) >= 85 * len(sets[k] | sets[centre])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = near_duplicates(docs, shingle_words=3, similarity=0.85, block_rows=block_rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: 0 if k <= 500 else 501 for k in texts}


def test_near_duplicates_are_grouped(documents, nothing):
    sets = _shingle_sets(TEXTS, 5)
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates(documents).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group and all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    assert {r["doc_id"] for r in without_near_duplicates(documents).collect()} == set(group.values())
    assert near_duplicates(nothing).count() == 0
