"""Remove passages that occur more than once in a corpus, word by word."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.buckets import in_buckets, summed_over_buckets
from routepulse.llm.ragged import Words, find, ranges, slices, words_of

_COUNTS = "bucket int, hash long, n long"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each `size` neighbouring values, in steps of doubling width."""
    out, width = values, 1
    while width * 2 <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[: len(out) - (size - width)], out[size - width :]) if size > width else out


class _Phrases:
    """The phrases of `phrase` words that stand for the windows of `window` words in a batch of texts.

    A window is stood for by the phrase with the smallest hash among those in it, so equal windows anywhere
    have the same phrase. Numbers are word numbers; windows and phrases that cross two texts are left out.
    """

    def __init__(self, words: Words, window: int, phrase: int) -> None:
        self.words, self.span = words, window - phrase + 1
        self.at, self.window_hashes = words.windows(window)
        starts, hashes = words.windows(phrase)
        self.phrase_hashes = np.full(len(words.starts), np.iinfo(np.uint64).max, dtype=np.uint64)
        self.phrase_hashes[starts] = hashes
        self.smallest = self._least(self.phrase_hashes)

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.at):
            return np.zeros(0, dtype=np.uint64)
        return _sliding(hashes, self.span, np.minimum)[self.at]

    def chosen(self) -> np.ndarray:
        """Word numbers of the phrases that stand for at least one window."""
        bound = np.zeros(len(self.phrase_hashes) + self.span - 1, dtype=np.uint64)
        bound[self.at + self.span - 1] = self.smallest
        return np.flatnonzero((_sliding(bound, self.span, np.maximum) == self.phrase_hashes) & (self.phrase_hashes < np.iinfo(np.uint64).max))

    def windows_with(self, found: np.ndarray) -> np.ndarray:
        """Which windows are stood for by a phrase at one of the word numbers `found`."""
        hashes = np.full(len(self.phrase_hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
        hashes[found] = self.phrase_hashes[found]
        return self._least(hashes) == self.smallest


def _spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space before each and after the last, and where each word's space is."""
    lengths = words.ends - words.starts + 1
    at = np.cumsum(lengths) - lengths
    out = np.full(int(lengths.sum()) + 1, 0x20, dtype=np.uint8)
    out[ranges(at + 1, lengths - 1)] = words.data[ranges(words.starts, lengths - 1)]
    return out.tobytes(), at


def _spelled(words: Words, at: np.ndarray, size: int) -> pa.Array:
    """The texts of the sequences of `size` words that start at the word numbers `at`, with a space around each word."""
    text, starts = _spaced(words)
    edges = np.append(starts, len(text) - 1)
    lengths = edges[at + size] + 1 - edges[at]
    data = np.frombuffer(text, dtype=np.uint8)[ranges(edges[at], lengths)]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _counted(bucket: int, hashes: np.ndarray) -> pa.Table:
    found, n = np.unique(hashes, return_counts=True)
    return pa.table({"bucket": pa.array(np.full(len(found), bucket, dtype=np.int32)), "hash": found.view(np.int64), "n": n.astype(np.int64)})


def _hashes_of(table: pa.Table) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64))


def _pieces(documents: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in documents.to_batches():
        yield from slices(batch, "text")


def without_repeated_passages(documents: DataFrame, window: int = 35, phrase: int = 8, bucket_bytes: int = 8_000_000) -> DataFrame:
    """Remove every word that lies in a `window`-word sequence which also starts anywhere else.

    1. Each window is stood for by one short phrase in it. Phrases are counted over all documents, and those that
       occur more than once are confirmed: a repeated window has a recurring phrase.
    2. The recurring phrases are split over Aho-Corasick automata, one for each bucket of documents. All texts of
       the bucket stream through its automaton, which finds every occurrence. The windows around them are candidates.
    3. Candidate windows are counted over all documents; those found twice or more are removed, at once.

    Returns doc_id, n_words, n_removed and `kept_text` (the words left, joined by single spaces) for each row
    of `documents`. Null and empty texts have no words. Rows that repeat a text lose all windows of it, the
    first one too. Words and sequences are compared by 64-bit hashes. The largest unit of work is a bucket, or a
    single text that is longer.
    """
    dealt, tasks = in_buckets(documents.select("doc_id", "text"), bucket_bytes)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = words_of(piece["text"])
                known = _Phrases(words, window, phrase)
                at = known.chosen()
                if len(at):
                    owner = np.asarray(piece["bucket"])[np.searchsorted(words.first, at, side="right") - 1]
                    hashes = known.phrase_hashes[at]
                    # Summed here, so that a phrase found everywhere sends few rows.
                    order = np.lexsort((hashes, owner))
                    at, owner, hashes = at[order], owner[order], hashes[order]
                    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))
                    n = np.diff(np.append(first, len(at)))
                    columns = [pa.array(owner[first]), pa.array(hashes[first].view(np.int64)), pa.array(n), _spelled(words, at[first], phrase)]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "hash", "n", "phrase"])

    def locate(key: tuple, documents: pa.Table, recurring: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.uint64)]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text in recurring["phrase"]:
            automaton.add_word(text.as_py().decode("latin-1"), 1)
        if len(automaton):
            automaton.make_automaton()
            for piece in _pieces(documents):
                words = words_of(piece["text"])
                text, starts = _spaced(words)
                last = np.fromiter((end for end, _ in automaton.iter(text.decode("latin-1"))), dtype=np.int64)
                known = _Phrases(words, window, phrase)
                # The match ends on the space before the word that follows the phrase.
                at = np.searchsorted(np.append(starts, len(text) - 1), last) - phrase
                found.append(known.window_hashes[known.windows_with(at)])
        return _counted(key[0].as_py(), np.concatenate(found))

    def remove(key: tuple, documents: pa.Table, repeated: pa.Table) -> pa.Table:
        gone, out = _hashes_of(repeated), []
        for piece in _pieces(documents):
            words = words_of(piece["text"])
            at, hashes = words.windows(window)
            at = at[find(hashes, gone)[1]]
            edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + window, -1)
            kept = np.cumsum(edge)[:-1] == 0
            sums = np.append(0, np.cumsum(kept))[words.first]
            left = Words(words.data, words.starts[kept], words.ends[kept], sums, words.hashes[kept])
            text, starts = _spaced(left)
            cuts = np.append(starts, len(text) - 1)[sums]
            texts = [text[a + 1 : b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            out.append(
                pa.table({"doc_id": piece["doc_id"], "n_words": words.counts, "n_removed": words.counts - np.diff(sums), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})
            )
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()

    def repeated(counts: DataFrame, *carried: str) -> DataFrame:
        found = summed_over_buckets(counts, *carried).where("total > 1").select("bucket", "hash", *carried)
        return found.repartition(tasks, "bucket").groupBy("bucket")

    by_bucket = dealt.repartition(tasks, "bucket").groupBy("bucket")
    recurring = repeated(dealt.mapInArrow(phrases, f"{_COUNTS}, phrase binary"), "phrase")
    candidates = by_bucket.cogroup(recurring).applyInArrow(locate, _COUNTS)
    return by_bucket.cogroup(repeated(candidates)).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
