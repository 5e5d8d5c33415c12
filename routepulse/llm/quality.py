"""Rule-based quality filter: a table of thresholds, evaluated as one projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was it that for on as with be by at are this from or an "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch "
    "le la les et des est un une du en que qui dans pour au sur par pas ce plus "
    "el los las y de que es por con para una se no su al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if `least` <= measure <= `most` (None: no bound)."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Lengths are in code points, the other measures are shares.
RULES = (
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.06, None),
    Rule("capitals_share", None, 0.4),
    Rule("bar_share", None, 0.1),
    Rule("duplicate_line_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.3),
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are hashed. Only a text with a repeated hash is looked at more closely: its window numbers take
    the place of the hashes' low bits, so that a plain sort brings equal windows together; the full hashes
    then decide.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(hashes: Column, low: Column) -> Column:
        def equal(x: Column, y: Column) -> Column:
            near = x.bitwiseOR(low) == y.bitwiseOR(low)
            return near & (F.get(hashes, x.bitwiseAND(low).cast("int")) == F.get(hashes, y.bitwiseAND(low).cast("int")))

        places = F.sort_array(F.transform(hashes, lambda h, i: (h.bitwiseOR(low) - low).bitwiseOR(i)))
        repeated = _with(places, lambda s: F.filter(s, lambda x, k: equal(x, F.get(s, k + 1)) | equal(x, F.get(s, k - 1))))
        starts = F.transform(repeated, lambda x: x.bitwiseAND(low))
        return _with(
            starts,
            lambda r: F.size(F.array_distinct(F.concat(r, F.transform(r, lambda i: i + 1), F.transform(r, lambda i: i + 2)))),
        )

    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    count = _with(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _with(low_bits, lambda low: covered(h, low))).otherwise(0),
    )
    return count.cast("long")


def quality_measures(text: Column) -> Column:
    """All counts and shares that rules can name, as one struct (null text: like an empty one)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        lines.alias("lines"),
    )

    def measured(p: Column) -> Column:
        text, words, lines = p["text"], p["words"], p["lines"]
        n = F.size(words)
        per_word = F.greatest(n, F.lit(1))
        per_line = F.greatest(F.size(lines), F.lit(1))
        word_chars = F.length(F.array_join(words, "")).cast("long")
        symbols = _count(text, r"[#*$%&|<>]")
        repeated_lines = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
        stop_words = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        return F.struct(
            n.cast("long").alias("n_words"),
            word_chars.alias("word_chars"),
            symbols.alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            (word_chars / per_word).alias("mean_word_length"),
            (symbols / per_word).alias("symbols_per_word"),
            (stop_words / per_word).alias("stop_word_share"),
            (_count(text, r"\p{Lu}") / F.greatest(word_chars, F.lit(1))).alias("capitals_share"),
            (_count(text, r"\|") / per_word).alias("bar_share"),
            (repeated_lines / per_line).alias("duplicate_line_share"),
            (F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))) / per_line).alias("ellipsis_line_share"),
        )

    return _with(parts, measured)


def failed_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures whose rule a document breaks, in the order of the rules."""
    broken = [
        F.when(
            (measures[r.measure] < (float("-inf") if r.least is None else r.least))
            | (measures[r.measure] > (float("inf") if r.most is None else r.most)),
            r.measure,
        )
        for r in rules
    ]
    return F.array_compact(F.array(*broken))


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Measure every document and judge it by the rules.

    `base_failed`: fewer than `least_words` words, or more than `most_repeated` percent of them in repeated
    three-word windows. `kept`: neither that nor a broken rule; `broken` names the broken ones. Null and
    empty texts have no words and fail. One row for each row of `documents`; other columns are left out.
    """
    measured = documents.select("doc_id", quality_measures(F.col("text")).alias("m"))
    judged = measured.select("doc_id", "m", failed_rules(F.col("m"), rules).alias("broken"))
    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    return judged.select("doc_id", "m.*", "broken").withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)
    )
