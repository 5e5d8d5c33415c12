"""Find secrets in every version of a set of files, scanning no content twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count if `group` has at least `least` characters.

    A rule's `version` must change with its pattern or bounds, so that known content is scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    # Repeats of a group, and tries at every letter of a long run, would overrun the stack or take forever.
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", version=2),
    SecretRule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++", version=2),
)


def content_address(text: str = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes (null: of an empty text)."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _spans(text: Column, rule: SecretRule) -> Column:
    """Start and end of the rule's matches, leftmost first and not overlapping, in code points.

    Positions follow from the lengths of the matches and of the text between them.
    """
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        # The text after the last match is a gap without a match.
        return F.struct(end.alias("at"), F.when(match["part"] >= rule.least, F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_new_content(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan the texts in `versions` that the ledger does not know, with the rules it has not seen on them.

    Texts are known by their content address, so a text that occurs in many files or versions is scanned
    once. Returns rows to append to the ledger: blob, and `scans`, one (kind, version, spans) for each rule
    that was run, whether it matched or not. Null texts count as empty ones.
    """
    texts = versions.select(content_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    done = F.array().cast("array<string>")
    if ledger is not None:
        known = ledger.select("blob", F.explode("scans").alias("scan")).groupBy("blob")
        texts = texts.join(known.agg(F.collect_set(F.concat_ws(":", "scan.kind", "scan.version")).alias("known")), "blob", "left")
        done = F.coalesce("known", done)
    wanted = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    unseen = texts.withColumn("known", done).where(F.size(F.array_except(wanted, "known")) > 0).dropDuplicates(["blob"])
    scans = [
        F.when(
            ~F.array_contains("known", f"{r.kind}:{r.version}"),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ]
    return unseen.select("blob", F.array_compact(F.array(*scans)).alias("scans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Join what the ledger knows back to every file and version with that content.

    Returns the columns of `versions` but the text, with `found`: all (start, place, kind, end) by start, then
    by the rule's place in the list; empty if there are none. Only matches of the rules' current versions count.
    """
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(k).alias("place")) for k, r in enumerate(rules)))

    def named(scan: Column) -> Column:
        rule = F.filter(current, lambda r: (r["kind"] == scan["kind"]) & (r["version"] == scan["version"]))
        return F.flatten(
            F.transform(rule, lambda r: F.transform(scan["spans"], lambda s: F.struct(s["start"].alias("start"), r["place"].alias("place"), r["kind"].alias("kind"), s["end"].alias("end"))))
        )

    hits = (
        ledger.where(F.exists("scans", lambda s: F.size(s["spans"]) > 0))
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list(F.transform("scans", named)))))).alias("found"))
        .withColumnRenamed("blob", "ledger_blob")
    )
    others = [F.col(f"`{c}`") for c in versions.columns if c.lower() not in ("text", "found")]
    addressed = versions.select(F.struct(*others).alias("version"), content_address().alias("blob"))
    empty = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return addressed.join(hits, F.col("blob") == F.col("ledger_blob"), "left").select("version.*", F.coalesce("found", empty).alias("found"))


def spelled(found: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
