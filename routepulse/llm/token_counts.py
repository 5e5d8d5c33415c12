"""Count the tokens of texts under a byte-pair vocabulary, many words at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from routepulse.llm.ragged import Memory, SpanHasher, find, mixed, ranges, slices, span_hashes

_SPACE = 0x2581
_NEVER = np.iinfo(np.int32).max
_LONG_WORD = 200


def _char_values(chars: np.ndarray) -> np.ndarray:
    return mixed(chars.astype(np.uint64) + np.uint64(1))


class PairMerger:
    """Byte-pair merging of many symbol sequences at once.

    A sentencepiece model of byte-pair type gives the pieces and their order. Sequences lie one after the
    other in flat arrays; in every round each unfinished sequence merges its best-ranked pair, the leftmost
    if it occurs twice. All occurrences go in one round if no merge that they make possible could come first.
    Characters outside the vocabulary count as their UTF-8 bytes.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        if any(chr(_SPACE) in piece.lstrip(chr(_SPACE)) for piece in scores):
            raise ValueError("words can't be told apart: a piece has a space after another character")
        self.longest_space = max((len(p) for p in scores if not p.strip(chr(_SPACE))), default=1)
        number = {piece: k for k, piece in enumerate(dict.fromkeys([*scores, *(c for piece in scores for c in piece)]))}
        self.of_char = np.full(0x110000, -1, dtype=np.int64)
        self.known_char = np.zeros(0x110000, dtype=bool)
        for piece, k in number.items():
            if len(piece) == 1:
                self.of_char[ord(piece)], self.known_char[ord(piece)] = k, piece in scores
        order = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.size = len(number)
        pairs = sorted(
            (number[piece[:k]] * self.size + number[piece[k:]], order[score], number[piece])
            for piece, score in scores.items()
            for k in range(1, len(piece))
            if piece[:k] in number and piece[k:] in number
        )
        self.keys, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self._short(self.keys)] = True
        best_use = np.full(self.size, _NEVER, dtype=np.int64)
        np.minimum.at(best_use, self.keys // self.size, self.ranks)
        np.minimum.at(best_use, self.keys % self.size, self.ranks)
        self.all_at_once = best_use[self.merged] > self.ranks
        several = [piece for piece in scores if len(piece) > 1]
        sizes = np.fromiter(map(len, several), dtype=np.int64)
        ends = np.cumsum(sizes)
        flat = np.frombuffer("".join(several).encode("utf-32-le"), dtype=np.uint32)
        self.piece_sizes, self.piece_hashes = np.unique(sizes).tolist(), np.sort(span_hashes(_char_values(flat), ends - sizes, ends))

    @staticmethod
    def _short(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of each pair in the vocabulary's list, or -1."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        out = np.full(len(keys), -1, dtype=np.int64)
        at = np.flatnonzero((keys >= 0) & self.maybe[self._short(keys)])
        found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        out[at] = np.where(self.keys[found] == keys[at], found, -1)
        return out

    def count(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each sequence of code points; no sequence is empty."""
        symbols = self.of_char[chars]
        cost = np.where(self.known_char[chars], 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        counts, owner = np.zeros(len(lengths), dtype=np.int64), np.repeat(np.arange(len(lengths)), lengths)
        pairs = np.full(len(symbols), -1, dtype=np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            rank = np.where(pairs >= 0, self.ranks[pairs], _NEVER)
            best = np.minimum.reduceat(rank, starts)
            done = best == _NEVER
            sizes = np.diff(np.append(starts, len(symbols)))
            if done.any():
                counts[owner[starts[done]]] = np.add.reduceat(cost, starts)[done]
                stay = np.repeat(~done, sizes)
                symbols, cost, owner, pairs, rank = symbols[stay], cost[stay], owner[stay], pairs[stay], rank[stay]
                best, sizes = best[~done], sizes[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.append(True, owner[at[1:]] != owner[at[:-1]])
            run = np.flatnonzero(first | np.append(True, np.diff(at) > 1))
            in_run = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[first | (self.all_at_once[pairs[at]] & (in_run % 2 == 0))]
            symbols[at], cost[at] = self.merged[pairs[at]], 1
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, cost, owner, pairs = symbols[keep], cost[keep], owner[keep], pairs[keep]
            for left in (at, at[at > 0] - 1):
                inside = left[left + 1 < len(symbols)]
                pairs[left] = -1
                inside = inside[owner[inside] == owner[inside + 1]]
                pairs[inside] = self._pairs(symbols[inside], symbols[inside + 1])
        return counts

    def count_texts(self, texts: pa.Array, known: Memory) -> np.ndarray:
        """Tokens of each text. Words are counted once; `known` keeps their counts for the next call."""
        texts = texts.cast(pa.large_string()).fill_null("")
        size = np.asarray(pc.utf8_length(texts), dtype=np.int64)
        full = np.flatnonzero(size)
        if not len(full):
            return np.zeros(len(size), dtype=np.int64)
        # Every text gets a space in front; each word begins with the spaces before it.
        chars = np.frombuffer("".join([f" {t}" for t in texts.to_pylist() if t]).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        chars[chars == 0x20] = _SPACE
        begins = np.cumsum(size[full] + 1) - size[full] - 1
        space = chars == _SPACE
        cut = np.append(True, space[1:] & ~space[:-1])
        cut[begins] = True
        self._cut_long_spaces(space, cut)
        self._cut_long_words(chars, cut)
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(chars)))
        hashes, index, word = np.unique(
            span_hashes(_char_values(chars), starts, starts + lengths), return_index=True, return_inverse=True
        )
        counts = known.look_up(hashes, lambda new: self.count(chars[ranges(starts[index[new]], lengths[index[new]])], lengths[index[new]]))
        out = np.zeros(len(size), dtype=np.int64)
        out[full] = np.add.reduceat(counts[word], np.searchsorted(starts, begins))
        return out

    def _cut_long_spaces(self, space: np.ndarray, cut: np.ndarray) -> None:
        """Pieces of spaces rank equally, so a long run fills up from the left with the longest piece."""
        edges = np.flatnonzero(cut | np.append(True, space[1:] != space[:-1]))
        ends = np.append(edges[1:], len(cut))
        for k in np.flatnonzero(space[edges] & (ends - edges > 8 * self.longest_space)):
            cut[edges[k] : ends[k] - 4 * self.longest_space : self.longest_space] = True

    def _cut_long_words(self, chars: np.ndarray, cut: np.ndarray) -> None:
        """Merging never crosses a place that no piece spans where it occurs, so long words are cut there."""
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(cut))
        long = ends - starts > _LONG_WORD
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            hashes_of = SpanHasher(_char_values(chars[a:b]))
            spans = np.zeros(b - a + 1, dtype=np.int64)
            for size in self.piece_sizes:
                at = np.arange(max(b - a - size + 1, 0))
                at = at[find(hashes_of(at, at + size), self.piece_hashes)[1]]
                spans[at + 1] += 1
                spans[at + size] -= 1
            cut[a:b] |= np.cumsum(spans)[:-1] == 0


def token_counts(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text under a sentencepiece byte-pair model, without begin and end tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for each row of `documents`.
    Null and empty texts have no tokens. The time for a text grows with its length, also when it is one long word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = PairMerger(model), Memory(np.int64)
        for batch in batches:
            for piece in slices(batch, "text", 1_000_000):
                n = merger.count_texts(piece["text"], known)
                size = pc.binary_length(piece["text"]).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([piece["doc_id"], size, pa.array(n), pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
