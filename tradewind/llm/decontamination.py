"""Benchmark decontamination with a positional inverted index.

The index stores, for every term that the test items use, its postings in the
training documents: which document, at which word, and which word comes next. A test
passage is looked up by its rarest terms. Each posting of such a term that is followed by
the term's own neighbour, shifted by the term's offset in the item, is a place where the
passage may start. The postings of the other terms at their own offsets then confirm or
refute it. Common words are therefore only looked at next to a rare one.

A passage window whose words all stand at their offsets is an exact phrase match;
one with most of its words there is a proximity match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import ascii_lower, read_documents, stored

# Words of a passage window; an item with fewer words is one window.
WINDOW_WORDS = 10
# Share of a window's words that must stand at their offsets for a proximity match.
NEAR_SHARE = 0.8
# Everything in ASCII but digits and letters parts two words.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pieces(text: Column) -> Column:
    """The text cut at its breaks; only the first and last piece can be empty."""
    return F.split(F.coalesce(text, F.lit("")), BREAK)


def _terms(table: DataFrame, key: str) -> DataFrame:
    """(key, pos, term, following) of every word of ``table`` (key, text).

    ``following`` keeps 31 bits of the next word: enough to refute most places, and the rest
    is confirmed in full.
    """
    terms = table.select(key, F.transform(_pieces(F.col("text")), lambda w: F.xxhash64(ascii_lower(w))).alias("_terms"))
    pairs = F.arrays_zip(F.col("_terms").alias("term"), F.slice("_terms", F.lit(2), F.size("_terms")).alias("following"))
    return terms.select(key, F.posexplode(pairs).alias("pos", "_pair")).select(
        key, "pos", "_pair.term", F.col("_pair.following").bitwiseAND((1 << 31) - 1).cast("int").alias("following")
    ).where(F.col("term") != F.xxhash64(F.lit("")))


def index_items(items: DataFrame, window: int) -> DataFrame:
    """(item, i, term, following, width, n) of every word of every test item; ``width`` is the item's window."""
    words = _terms(items, "item")
    first = F.min("pos").over(Window.partitionBy("item"))
    n = F.count(F.lit(1)).over(Window.partitionBy("item"))
    return words.select(
        "item", (F.col("pos") - first).alias("i"), "term", "following",
        F.least(n, F.lit(window)).cast("int").alias("width"), n.cast("int").alias("n"))


def index_documents(docs: DataFrame, item_terms: DataFrame) -> DataFrame:
    """The inverted index: (term, doc, pos, following) for every training word that some item uses."""
    used = stored(item_terms.select("term").distinct(), "test-terms")
    return stored(_terms(docs, "doc").join(used, "term", "left_semi"), "postings")


def rarest_terms(item_terms: DataFrame, postings: DataFrame, near_share: float) -> DataFrame:
    """(item, i, term, following, agreeing): for every window of every item, the terms to look it up by.

    A differing word spoils at most two pairs of neighbours. So two pairs more than twice the
    words that may differ are looked up, rarest first, and ``agreeing`` = 2 of them always
    stand; a window with one pair less relies on one. Where there are still fewer, single words
    are looked up, one more than may differ, and ``following`` is null. A word without postings
    counts, though it leads nowhere.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("postings"))
    counted = item_terms.join(frequency, "term", "left").withColumn("postings", F.coalesce("postings", F.lit(0.0)))
    after = F.lead("postings").over(Window.partitionBy("item").orderBy("i"))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("i") - F.col("width") + 1), F.least(F.col("i"), F.col("n") - F.col("width")))
    differing = (F.col("width") - F.ceil(F.col("width") * F.lit(near_share))).cast("int")
    pairs = F.least(2 * differing + 2, F.col("width") - 1)
    paired = pairs > 2 * differing
    agreeing = F.when(paired, pairs - 2 * differing).otherwise(1)
    last_of_window = F.col("i") == F.col("_start") + F.col("width") - 1
    return (
        counted.withColumn("_after", after).withColumn("_start", F.explode(starts))
        .where(~paired | ~last_of_window)
        .withColumn("_rarity", F.when(paired, F.col("postings") * F.col("_after")).otherwise(F.col("postings")))
        .groupBy("item", "_start", "width")
        .agg(F.array_sort(F.collect_list(F.struct(
            "_rarity", "i", "term", F.when(paired, F.col("following")).alias("following")))).alias("_words"))
        .select("item", agreeing.alias("agreeing"), F.explode(F.slice(
            "_words", F.lit(1), F.when(paired, pairs).otherwise(differing + 1))).alias("_rare"))
        .where(F.col("_rare._rarity") > 0)
        .select("item", "_rare.i", "_rare.term", "_rare.following", "agreeing").distinct()
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  near_share: float = NEAR_SHARE) -> DataFrame:
    """(doc, item, end, width, exact) for every window of an item found in a document.

    ``docs`` is (doc, text) and ``items`` (item, text); ``end`` is the position of
    the window's last word. With ``exact`` false most but not all words match.
    """
    item_terms = stored(index_items(items, window), "item-terms")
    postings = index_documents(docs, item_terms)
    anchors = stored(rarest_terms(item_terms, postings, near_share), "anchors")
    # where the item would start in the document, seen from each posting of a rarest term
    stands = F.col("rare.following").isNull() | (F.col("rare.following") == F.col("posting.following"))
    places = stored(
        postings.alias("posting").join(anchors.alias("rare"), (F.col("posting.term") == F.col("rare.term")) & stands)
        .groupBy("doc", "item", (F.col("pos") - F.col("i")).alias("shift"), "agreeing")
        .agg(F.min("i").alias("_first"), F.max("i").alias("_last"))
        .where((F.col("agreeing") == 1) | (F.col("_first") < F.col("_last"))),
        "places")
    neighbours = item_terms.select(F.col("item").alias("_item"), "i", "term", "width")
    wanted = places.join(
        neighbours,
        (F.col("item") == F.col("_item")) & (F.col("i") > F.col("_first") - F.col("width"))
        & (F.col("i") < F.col("_last") + F.col("width")),
    ).select("doc", "item", "shift", "i", "width", "term", (F.col("shift") + F.col("i")).alias("pos"))
    # only documents with such a place have their postings shuffled
    placed = stored(places.select("doc").distinct(), "placed-documents")
    found = wanted.join(postings.join(placed, "doc", "left_semi"), ["doc", "pos", "term"], "left_semi")
    span = Window.partitionBy("doc", "item", "shift").orderBy("i")
    matched = F.greatest(*[
        F.when(F.col("width") == w, F.count(F.lit(1)).over(span.rangeBetween(1 - w, 0))).otherwise(0)
        for w in range(1, window + 1)
    ])
    return (
        found.withColumn("_matched", matched)
        .where(F.col("_matched") >= F.col("width") * F.lit(near_share))
        .select("doc", "item", F.col("pos").alias("end"), "width", (F.col("_matched") == F.col("width")).alias("exact"))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items).

    ``n_hit`` counts the words inside exact matches and ``n_items`` the items with
    one; ``items_sha256`` is the digest of their sorted, comma-joined ids.
    ``n_near_items`` counts the items with proximity matches only. Null and
    wordless texts match nothing, and neither do wordless items. An item without
    an id is named by the empty string. Documents are told apart by id and text, so
    repeated rows get equal results. Without items or documents nothing matches.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        "text").distinct()
    passages = stored(find_passages(keyed.select("doc", "text"), items.select("item", "text"), window), "passages")
    exact = passages.where("exact")
    hit = exact.select(
        "doc", F.explode(F.sequence(F.col("end") - F.col("width") + 1, F.col("end"))).alias("pos")
    ).distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    named = passages.groupBy("doc", "item").agg(F.max("exact").alias("exact")).join(items.drop("text"), "item")
    ids = F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id"))))
    by_doc = named.groupBy("doc").agg(
        ids.alias("_ids"), F.count_if(~F.col("exact")).alias("n_near_items")
    ).join(hit, "doc", "left")
    pieces = _pieces(F.col("text"))
    outer_empty = (F.element_at(pieces, 1) == "").cast("int") + (F.element_at(pieces, -1) == "").cast("int")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("_ids", F.array().cast("array<string>"))
    return keyed.select(
        "doc_id", "doc", F.greatest(F.lit(0), F.size(pieces) - outer_empty).cast("long").alias("n_words")
    ).join(by_doc, "doc", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents hold passages of the stored benchmark."""
    return decontaminate(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
