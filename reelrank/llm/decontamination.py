"""Find documents that repeat passages of a benchmark: an exact, prefix-filtered join of word windows.

A window is 13 consecutive words of a benchmark item (a shorter item is one window). A document holds a
window only if it holds the window's rarest word at the matching place, so only that word is joined: the
corpus counts order each window's words by rarity, occurrences of the rarest ones are the candidates,
those without room for the whole window are dropped, and the words around the rest are compared in full.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import numbered, settle

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in this many on.
WORDS_PER_HIT = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and non-ASCII characters, in their own case; none for null."""
    return F.coalesce(F.array_remove(F.split(text, _SEPARATORS), ""), F.array().cast("array<string>"))


def _plain(words_: Column) -> Column:
    return F.translate(F.array_join(words_, " "), _UPPER, _LOWER)


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of every item: item_id, window (lower-case words joined by blanks), n."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    at = items.select("item_id", "w", F.explode(starts).alias("at"))
    return at.select("item_id", _plain(F.slice("w", F.col("at"), F.lit(size))).alias("window"), F.least(F.size("w"), F.lit(size)).alias("n")).distinct()


def window_keys(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """For every distinct window that can occur at all: its rarest word in the corpus, and where it stands."""
    word = F.lower("word").alias("word")
    texts = windows.select("window").distinct()
    placed = settle(texts.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word")).select("window", "offset", word), "windows")
    vocabulary = settle(placed.select("word").distinct(), "vocabulary")
    corpus = documents.select(F.explode(words(F.col("text"))).alias("word")).select(word)
    counted = corpus.join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("found"))
    # A word that no document holds rules its windows out.
    rarity = placed.join(settle(counted, "rarity"), "word", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    rarest = rarity.groupBy("window").agg(F.min(F.struct("found", "word", "offset")).alias("key"))
    return rarest.where("key.found > 0").select("window", "key.word", "key.offset")


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows in documents: doc_id, text_key, item_id, start, n."""
    keys = settle(window_keys(windows, documents).join(windows, "window"), "keys")
    joined = settle(keys.select("word").distinct(), "rare-words")
    span = 2 * WINDOW_WORDS - 1
    text = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    at = text.select("doc_id", "text_key", "w", F.posexplode("w").alias("position", "word")).withColumn("word", F.lower("word"))
    from_ = F.greatest(F.col("position") - WINDOW_WORDS + 1, F.lit(0))
    near = at.join(joined, "word", "left_semi").select(
        "doc_id", "text_key", "word", "position", F.size("w").alias("n_words"), from_.alias("from"),
        F.slice("w", from_ + 1, F.lit(span)).alias("around"),
    )
    start = F.col("position") - F.col("offset")
    fits = (start >= 0) & (start + F.col("n") <= F.col("n_words"))
    first = F.greatest(start - F.col("from") + 1, F.lit(1))
    return (
        near.join(keys, "word")
        .where(fits)
        .where(_plain(F.slice("around", first, F.col("n"))) == F.col("window"))
        .select("doc_id", "text_key", "item_id", start.alias("start"), "n")
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    n_hit counts the words inside any occurring window, n_items the items with one, and items_sha256 is
    the digest of their ids, sorted as strings and joined by commas. A document is contaminated if at
    least one word in 20 is hit. A null or empty text has no words and is clean. Repeated rows and ids
    each keep their row, judged by their own text. An item without id marks words but is not listed.
    Other columns are ignored; an empty table on either side gives no hits.
    """
    found = settle(find_windows(documents, item_windows(benchmark)), "found")
    document = ["doc_id", "text_key"]
    spans = found.groupBy(*document, "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    earlier = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = spans.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*document).agg(F.sum("fresh").alias("n_hit"))
    items = found.groupBy(*document).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    hits = hit.join(items, hit.doc_id.eqNullSafe(items.doc_id) & (hit.text_key == items.text_key)).select(
        hit.doc_id.alias("hit_id"), hit.text_key.alias("hit_key"), "n_hit", "items"
    )
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"), "text_key",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without the contaminated ones."""
    rows = numbered(documents, "doc_id", "text")
    bad = contamination(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("bad_key"))
    return rows.join(bad, same, "left_anti").toDF(*documents.columns)
