"""Find benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.columns import own_columns


def shingles(text: Column, size: int) -> Column:
    """Hashes of a text's sequences of `size` words, repeats included.

    Words are runs of letters and digits in lower case, so marks and spacing make no difference. A text with
    fewer words is one sequence; a text without words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))

    return F.transform(F.array(words), hashed)[0]


def benchmark_signatures(items: DataFrame, shingle_words: int, hashes: int) -> DataFrame:
    """Each item's number of distinct shingles and its MinHash sample of them.

    Returns item_id, n_shingles, shingles (sorted), and sample: for each of `hashes` hash functions the
    shingle with the smallest value. Items without words are left out; items that share an id are one item.
    """
    found = (
        items.select("item_id", F.explode(shingles(F.col("text"), shingle_words)).alias("shingle"))
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
    )

    def smallest(function: int) -> Column:
        values = F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(function)).alias("value"), s.alias("shingle")))
        return F.array_min(values)["shingle"]

    return found.select("item_id", F.size("shingles").alias("n_shingles"), "shingles", F.array_distinct(F.array(*map(smallest, range(hashes)))).alias("sample"))


def contaminated(documents: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8, hashes: int = 16) -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles it holds at least the share `containment`.

    An item's MinHash sample is looked up among all shingles of the documents, not among MinHash values of
    theirs: each sampled shingle lies in a document with just the probability that the item is contained in
    it, however long the document is. An item contained by 0.8 is missed with probability 0.2 ** 16 at most.
    Documents are parted by size: one that has too few words for an item is never compared with it. Every
    candidate pair is then decided on all shingles of both.

    Returns doc_id, item_id and containment. Nothing is returned for null or empty texts. An item of fewer than
    `shingle_words` words is found only in documents that consist of just these words: inside a longer text, so
    few words in a row tell nothing about where they come from.
    """
    known = benchmark_signatures(items, shingle_words, hashes).withColumn("size_class", F.floor(F.log2("n_shingles")).cast("int"))
    sampled = known.select("item_id", "size_class", F.explode("sample").alias("shingle")).groupBy("shingle").agg(F.min("size_class").alias("least_class"))
    hashed = documents.select("doc_id", shingles(F.col("text"), shingle_words).alias("all"))
    # An item of class c has 2 ** c shingles or more, and a document needs that share of them.
    largest = F.floor(F.log2(F.size("all") / F.lit(containment)) + 1e-9).cast("int")
    probes = hashed.where(F.size("all") > 0).select("doc_id", largest.alias("largest"), F.explode("all").alias("shingle"))
    touched = probes.join(sampled, "shingle").where("least_class <= largest").select("doc_id").distinct()
    texts = documents.select("doc_id", "text").join(touched, "doc_id", "left_semi")
    whole = texts.select("doc_id", F.explode(F.array_distinct(shingles(F.col("text"), shingle_words))).alias("shingle")).distinct()
    full = known.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    return (
        whole.join(full, "shingle")
        .groupBy("doc_id", "item_id")
        .agg((F.count("*") / F.first("n_shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
    )


def without_benchmark_items(documents: DataFrame, items: DataFrame, **how) -> DataFrame:
    """The rows of `documents` that contain no benchmark item."""
    return documents.join(contaminated(documents, items, **how).select("doc_id").distinct(), "doc_id", "left_anti").select(*own_columns(documents))
