"""Likelihood of texts under a subword language model that sums over all segmentations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.buckets import in_buckets, summed_over_buckets
from routepulse.llm.ragged import Memory, SpanHasher, find, ranges, slices, span_hashes, words_of
from routepulse.runtime import checkpoint_root

#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0x5851F42D4C957F2D)
_LONG_WORD = 200
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTES = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64)


class Lattice:
    """All ways to cut words into the pieces of a vocabulary, weighted by the pieces' log probabilities."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        """pieces: natural log probability of each piece; one that starts a word begins with a space."""
        flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64)
        ends = np.cumsum(sizes)
        hashes = span_hashes(_BYTES[flat], ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], np.fromiter(pieces.values(), dtype=float)[order]
        self.sizes = np.unique(sizes).tolist()
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def log_marginals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word data[start:end], A-Z in lower case.

        A forward recursion over end positions, for many words together: longest words first, so that those
        which reach a position are always the first ones. Very long words go one by one.
        """
        out = np.zeros(len(starts))
        order = np.argsort(starts - ends, kind="stable")
        at = int(np.count_nonzero(ends - starts > _LONG_WORD))
        for row in order[:at].tolist():
            out[row] = self._along(data[starts[row] : ends[row]])
        while at < len(order):
            longest = int(ends[order[at]] - starts[order[at]])
            rows = order[at : at + max(1, 1_000_000 // (longest + 2))]
            out[rows] = self._forward(data, starts[rows], (ends - starts)[rows])
            at += len(rows)
        return out

    def _along(self, word: np.ndarray) -> float:
        """The same recursion over one word, piece by piece in the order of their ends."""
        text = np.append(np.uint8(0x20), _LOWER[word])
        hashes_of = SpanHasher(_BYTES[text])
        pieces = []
        for size in self.sizes:
            at = np.arange(max(len(text) - size + 1, 0))
            hashes = hashes_of(at, at + size)
            at = at[self.maybe[hashes >> np.uint64(42)]]
            found, there = find(hashes[at], self.hashes)
            pieces.append((at[there], at[there] + size, self.logs[found[there]]))
        starts, ends, logs = (np.concatenate(x) for x in zip(*pieces, strict=True))
        order = np.argsort(ends, kind="stable")
        forward = [0.0] + [-math.inf] * len(text)
        for start, end, log in zip(starts[order].tolist(), ends[order].tolist(), logs[order].tolist(), strict=True):
            less, more = sorted((forward[end], forward[start] + log))
            forward[end] = more + math.log1p(math.exp(less - more)) if less > -math.inf else more
        return forward[-1]

    def _forward(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sizes = lengths + 1
        begins = np.cumsum(sizes) - sizes
        text = np.full(int(sizes.sum()), 0x20, dtype=np.uint8)
        text[ranges(begins + 1, lengths)] = _LOWER[data[ranges(starts, lengths)]]
        hashes_of = SpanHasher(_BYTES[text])
        forward = np.full((int(sizes[0]) + 1, len(sizes)), -np.inf)
        forward[0] = 0
        for end in range(1, len(forward)):
            at = begins[: int(np.searchsorted(-sizes, -end, side="right"))] + end
            for size in self.sizes:
                if size > end:
                    break
                hashes = hashes_of(at - size, at)
                rows = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
                found, there = find(hashes[rows], self.hashes)
                rows = rows[there]
                forward[end, rows] = np.logaddexp(forward[end, rows], forward[end - size, rows] + self.logs[found[there]])
        return forward[sizes, np.arange(len(sizes))]


def _unique(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes, sorted, and the sum of n over each."""
    found, word = np.unique(hashes, return_inverse=True)
    return found, np.bincount(word, n, len(found)).astype(np.int64)


def piece_counts(training: DataFrame, model: bytes) -> DataFrame:
    """How often each piece of a sentencepiece vocabulary occurs in the training texts, A-Z in lower case.

    Rows (piece, n), at most one for each piece of the vocabulary; piece -1 counts the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        total, texts = np.zeros(processor.vocab_size(), dtype=np.int64), 0
        hashes, n, spelled = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), {}

        def cut() -> None:
            words = [spelled[h] for h in hashes.tolist()]
            for a in range(0, len(words), 50_000):
                ids = processor.encode(words[a : a + 50_000], num_threads=1)
                sizes = np.fromiter(map(len, ids), dtype=np.int64)
                flat = np.fromiter((i for word in ids for i in word), dtype=np.int64, count=int(sizes.sum()))
                np.add.at(total, flat, np.repeat(n[a : a + 50_000], sizes))

        for batch in batches:
            texts += len(batch)
            for piece in slices(batch, "text"):
                words = words_of(piece["text"], fold_case=True)
                found, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                new = ~find(found, hashes)[1]
                data = _LOWER[words.data].tobytes()
                spelled.update(
                    (h, data[a:b].decode()) for h, a, b in zip(found[new].tolist(), words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
                )
                hashes, n = _unique(np.concatenate([hashes, found]), np.concatenate([n, times]))
                if len(hashes) > 300_000:
                    cut()
                    hashes, n, spelled = hashes[:0], n[:0], {}
        cut()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], names=["piece", "n"])

    return training.select("text").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def piece_logs(model: bytes, counts: dict[int, int]) -> tuple[dict[bytes, float], float]:
    """Log probability of every piece by add-one counts, and that of the end of a text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(processor.vocab_size()) if not (processor.is_control(i) or processor.is_unknown(i))]
    total = sum(counts.values()) + len(ids) + 1
    shares: dict[bytes, float] = {}
    for i in ids:
        piece = processor.id_to_piece(i)
        spelled = bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        shares[spelled] = shares.get(spelled, 0) + (counts.get(i, 0) + 1) / total
    return {piece: math.log(share) for piece, share in shares.items()}, math.log((counts.get(-1, 0) + 1) / total)


def text_likelihoods(documents: DataFrame, held_out: Column, model: bytes, bucket_bytes: int = 16_000_000) -> DataFrame:
    """Score every whole text by two models that learn from the documents not `held_out`.

    The score is the log10 probability of the text's words and its end in a unigram model over the pieces of
    a sentencepiece vocabulary, where a word counts with the sum over all its segmentations. The base score
    counts whole words, with one added to each count.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (of them, those seen in training),
    train_tokens, base_score and score for each row of `documents`. Null and empty texts consist of their end
    alone. A-Z count as lower case. Word counts are exact and cover all training texts; words are told apart
    by 64-bit hashes. The time for a text grows with its length, also when it is one long word.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = {r["piece"]: r["n"] for r in piece_counts(marked.where("not held_out"), model).collect()}
    pieces, end_log = piece_logs(model, counts)
    dealt, tasks = in_buckets(marked, bucket_bytes)
    by_bucket = dealt.repartition(tasks, "bucket").groupBy("bucket")

    def count(key: tuple, texts: pa.Table) -> pa.Table:
        hashes, n = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in texts.to_batches():
            for piece in slices(batch, "text"):
                words = words_of(piece["text"], fold_case=True)
                train = ~np.asarray(piece["held_out"].to_numpy(zero_copy_only=False), dtype=bool)
                found, times = _unique(np.append(words.hashes, _END), np.append(np.repeat(train, words.counts), train.sum()))
                hashes, n = _unique(np.concatenate([hashes, found]), np.concatenate([n, times]))
        return pa.table({"bucket": pa.array(np.full(len(n), key[0].as_py(), dtype=np.int32)), "hash": hashes.view(np.int64), "n": n})

    def score(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["hash"].to_numpy().view(np.uint64))
        table, times = known["hash"].to_numpy().view(np.uint64)[order], known["total"].to_numpy()[order]
        new_words = int(np.count_nonzero(known["first"].to_numpy() & (known["total"].to_numpy() > 0)))
        lattice, memory, out = Lattice(pieces), Memory(float), []
        end_times = times[find(np.array([_END]), table)[0]][0]
        for batch in texts.to_batches():
            for piece in slices(batch, "text"):
                words = words_of(piece["text"], fold_case=True)
                found, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                logs = memory.look_up(found, lambda new, w=words, f=first: lattice.log_marginals(w.data, w.starts[f[new]], w.ends[f[new]]))
                seen = times[find(found, table)[0]]
                sums = [np.append(0, np.cumsum(x[word]))[words.first] for x in (logs, np.log10(seen + 1.0), seen > 0)]
                marginal, base, n_known = (np.diff(x) for x in sums)
                vocabulary = np.zeros(len(piece), dtype=np.int64)
                vocabulary[0], new_words = new_words, 0
                out.append(
                    pa.table(
                        {
                            "doc_id": piece["doc_id"],
                            "held_out": piece["held_out"],
                            "n_tokens": words.counts + 1,
                            "n_known": n_known + int(end_times > 0),
                            "log_counts": base + math.log10(end_times + 1),
                            "score": (marginal + end_log) / math.log(10),
                            "new_words": vocabulary,
                        }
                    )
                )
        return pa.concat_tables(out)

    totals = summed_over_buckets(by_bucket.applyInArrow(count, "bucket int, hash long, n long"))
    answers = totals.select("bucket", "hash", "total", (F.col("bucket") == F.min("bucket").over(Window.partitionBy("hash"))).alias("first"))
    scored = by_bucket.cogroup(answers.repartition(tasks, "bucket").groupBy("bucket")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, new_words long"
    ).checkpoint()
    sizes = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))).alias("n"), F.sum("new_words").alias("v")).first()
    tokens, words = sizes["n"] or 0, sizes["v"] or 0
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(tokens + words + 1)).alias("base_score"),
        "score",
    )
