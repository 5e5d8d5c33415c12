"""Repair the order of roles in conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
#: What has been said so far: nothing, a system turn, a question, or a question and its answer.
_NOTHING, _SYSTEM, _ASKED, _ANSWERED = range(4)
_SPEAKER = {_NOTHING: "user", _SYSTEM: "user", _ASKED: "assistant", _ANSWERED: "user"}
_AFTER = {"user": _ASKED, "assistant": _ANSWERED}
#: Turns that are solved at a time; longer conversations go on from the best repair to each state.
_SPAN = 512
#: The order of turns; Spark puts nulls first.
_ORDER = ("turn", "role", "content")
Entries = dict[int, tuple[int, str]]


def lightest_repairs(turns: list[tuple[str, str]], entries: Entries, whole: bool = True) -> Entries:
    """The cheapest way from `entries` (state: cost, edits) over some turns (role initial, fault) to each state.

    Knuth's agenda: an item says that some turns are repaired and leave one state. Its weight is (cost, edits),
    the edits as text, and every deduction makes it heavier. So the lightest item on the agenda is final, and
    the first item over all turns that is allowed as an end is the best repair. With `whole`, only that one
    is returned.

    Edits: K keeps a turn if its role may come here, R (2) gives it the role that may, D (3) deletes it, I (2)
    inserts an empty turn of that role. Blank and duplicate turns must go; a truncated turn that stays costs 1.
    """
    agenda = [(cost, edits, 0, state) for state, (cost, edits) in entries.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    ends: Entries = {}
    while agenda:
        cost, edits, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            if not whole:
                ends[state] = cost, edits
            elif state in (_NOTHING, _ANSWERED):
                return {state: (cost, edits)}
        speaker = _SPEAKER[state]
        heapq.heappush(agenda, (cost + 2, edits + "I", at, _AFTER[speaker]))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(agenda, (cost + 3, edits + "D", at + 1, state))
            if fault in ("", "truncated"):
                stays = cost + (fault == "truncated")
                heapq.heappush(agenda, (stays + 2, edits + "R", at + 1, _AFTER[speaker]))
                if initial == speaker[0]:
                    heapq.heappush(agenda, (stays, edits + "K", at + 1, _AFTER[speaker]))
                elif initial == "s" and state == _NOTHING:
                    heapq.heappush(agenda, (stays, edits + "K", at + 1, _SYSTEM))
    return ends


def best_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation of any length; among equals the first by text."""
    turns, entries = iter(turns), {_NOTHING: (0, "")}
    span = list(islice(turns, _SPAN))
    while True:
        following = list(islice(turns, _SPAN))
        # All entries have edited the same turns, so their edits differ before the last inserts or only there.
        # One sign in place of what comes before keeps their order and makes weights short.
        known = sorted({edits.rstrip("I") for _, edits in entries.values()})
        short = {state: (cost, str(known.index(edits.rstrip("I"))) + edits[len(edits.rstrip("I")) :]) for state, (cost, edits) in entries.items()}
        found = lightest_repairs(span, short, whole=not following)
        entries = {state: (cost, known[int(edits[0])] + edits[1:]) for state, (cost, edits) in found.items()}
        if not following:
            return next(iter(entries.values()))
        span = following


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _clean(turns: DataFrame) -> DataFrame:
    """The columns used, in an order that is the same each time; a null role or text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("content"))


def fault(text: Column, times: Column) -> Column:
    """The first fault of a turn: blank, duplicate (from its second time on), truncated (no end mark), or none."""
    said = F.rtrim(text, F.lit(_SPACE))
    return F.when(said == "", "blank").when(times > 1, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation (conv_id, turn, role, text) and the cheapest edits that mend it.

    A good conversation has an optional system turn first, then questions and answers in turns; roles are told
    by their initials. Turns come in the order of `turn`, nulls first, then by role and content.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated
    (turns by their first fault), illegal (neighbours that may not follow each other), cost and edits (see
    `lightest_repairs`). Null roles and texts count as empty. The rows of a conversation, without their texts,
    go through one task as a stream, however many there are. An empty table gives no rows.
    """
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy("turn"))
    # Blank and truncated texts are told before the shuffle, so that no text goes through it.
    slim = _clean(turns).select("conv_id", "turn", "role", "content", fault(F.col("text"), F.lit(1)).alias("alone"))
    told = F.when((F.col("alone") != "blank") & (again > 1), "duplicate").otherwise(F.col("alone")).alias("fault")
    rows = slim.repartition("conv_id").select("*", told).sortWithinPartitions("conv_id", *_ORDER)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("edits", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                seen = dict.fromkeys(("", "blank", "duplicate", "truncated", "illegal", "numbered"), 0)
                ends: list[int] = []

                def read(own: Iterator[tuple] = own, seen: dict = seen, ends: list = ends) -> Iterator[tuple[str, str]]:
                    before = None
                    for _, turn, role, wrong in own:
                        seen[wrong] += 1
                        seen["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                        if turn is not None and turn not in ends[-1:]:
                            seen["numbered"] += 1
                            ends[:] = [*ends[:1], turn]
                        before = role[:1]
                        yield before, wrong

                cost, edits = best_repair(read())
                gaps = ends[-1] - ends[0] + 1 - seen["numbered"] if ends else 0
                yield conv_id, gaps, *(seen[c] for c in counts[1:-1]), cost, edits

        yield from _batches(solved(), schema)

    return rows.select("conv_id", "turn", "role", "fault").mapInArrow(repair, "conv_id long, " + "".join(f"{c} long, " for c in counts) + "edits string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits of `repairs`: conv_id, place (from 0), role and text.

    The turns of a conversation stay together and in order in one partition. They pass as a stream behind
    their edits, so memory does not grow with a conversation's texts.
    """
    none = F.lit(None)
    edits = repairs.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.col("edits").alias("text"), F.lit("").alias("content"))
    rows = _clean(turns).select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), "role", "text", "content")
    stream = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mended() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                place, state = 0, _NOTHING
                for edit in next(own)[3]:
                    role, text = (_SPEAKER[state], "") if edit == "I" else next(own)[2:4]
                    if edit == "D":
                        continue
                    role = _SPEAKER[state] if edit == "R" else role
                    yield conv_id, place, role, text
                    state = _SYSTEM if state == _NOTHING and role[:1] == "s" else _AFTER[_SPEAKER[state]]
                    place += 1

        yield from _batches(mended(), schema)

    return stream.select("conv_id", "part", "role", "text").mapInArrow(edited, "conv_id long, place long, role string, text string")


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines role:text, for turns that stand together as `repaired_turns` leaves them."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                digest = hashlib.sha256()
                for _, place, role, text in own:
                    digest.update((f"\n{role}:{text}" if place else f"{role}:{text}").encode())
                yield conv_id, digest.hexdigest()

        yield from _batches(digests(), schema)

    return turns.select("conv_id", "place", "role", "text").mapInArrow(checksums, "conv_id long, sha256 string")
