"""Mix the sources of a corpus to target weights: whole epochs first, then a weighted draw for the rest.

Every source has a share of the mix, counted in words. A source is repeated whole as often as its share
allows; what is left is filled by documents drawn without replacement, better ones likelier, by
Efraimidis and Spirakis' method: each document gets an exponential random key divided by its weight, and
those with the smallest keys come first. The keys follow from the ids, so reruns draw the same documents.

Nothing is grouped by source. The documents are put in order of source and key over all partitions, the words
of each partition are summed, and only the partition in which a source's share ends is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import settle

SPACE = r"\x20\x09-\x0D"
_WORD = rf"[{SPACE}]*+[^{SPACE}]++"
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: How much likelier a document rated good, or poor, is drawn than one without a rating.
GOOD, POOR = 2.0, 0.5


def word_count(text: Column) -> Column:
    """Runs of characters that are not white space; a null text has none."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), _WORD, "x")
    return F.length(F.regexp_replace(marks, f"[{SPACE}]+", "")).cast("long")


def rating_weights(labels: DataFrame) -> DataFrame:
    """`doc_id` and `weight` of the rated documents; of several ratings of one id the best counts."""
    rated = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return rated.select("doc_id", F.when(F.col("quality") > 0, GOOD).otherwise(POOR).alias("weight"))


def draw_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential random number with rate `weight`, the same for the same id; no weight gives infinity."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return F.when(weight > 0, -F.ln(uniform) / weight).otherwise(F.lit(float("inf")))


def source_targets(sized: DataFrame, source_weights: Sequence[int] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: source_size and target, both in words.

    The sources share the words of all documents by their weights. A share stops at `max_epochs` times the
    source's size, and the others take over what it leaves, by weight. One row per source is sorted in one task.
    """
    weights, place = F.array(*map(F.lit, source_weights)), F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.get(weights, (place - 1) % len(source_weights)))
    sizes = sizes.withColumn("most", F.col("source_size") * F.lit(max_epochs))
    # Sources reach their limit in the order of limit by weight. Each row's level is the words per weight if
    # all before it have stopped; it rises up to the first source that does not stop, and falls after it.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_first("source")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - earlier("most")) / (F.sum("weight").over(everything) - earlier("weight"))
    levels = sizes.withColumn("level", level)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, weights: DataFrame, source_weights: Sequence[int] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 13
) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target and taken, the words that the mix takes.

    `documents` has doc_id, source and text, `weights` has a positive weight for some ids, once each; others
    weigh 1, and ids that weigh 0 or less are drawn last. The document in which a source's share ends gives its
    first words only, so each source's words are its target, rounded. Documents without a source are a source
    of their own, the last one. A null or blank text has size 0 and gives nothing. Repeated rows are documents
    of their own and stand next to each other in the draw. Other columns are ignored.
    """
    sized = documents.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"))
    known = weights.select("doc_id", "weight")
    keyed = sized.join(known, "doc_id", "left").withColumn("key", draw_key(F.col("doc_id"), F.coalesce("weight", F.lit(1.0)), seed))
    keyed = settle(keyed.select("doc_id", "source", "size", "key"), "sizes")
    drawn = settle(keyed.repartitionByRange("source", "key", "doc_id").withColumn("part", F.spark_partition_id()), "draw-order")

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    shares = source_targets(keyed, source_weights, max_epochs).withColumn("epochs", epochs)
    shares = shares.withColumn("open", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    sums = drawn.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.withColumn("left", earlier)
    same = lambda a, b, *names: F.expr(" AND ".join(f"{a}.{n} <=> {b}.{n}" for n in names))
    parts = sums.alias("p").join(shares.alias("s"), same("p", "s", "source")).select("p.source", "p.part", "p.words", "source_size", "target", "epochs", (F.col("open") - F.col("left")).alias("open"))
    rows = drawn.alias("d").join(settle(parts, "shares").alias("p"), same("d", "p", "source", "part")).select("d.*", "p.words", "source_size", "target", "epochs", "open")

    ends_here = (F.col("open") > 0) & (F.col("open") < F.col("words"))
    whole = rows.where(~ends_here).withColumn("drawn", F.when(F.col("open") > 0, F.col("size")).otherwise(F.lit(0)))
    running = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    cut = rows.where(ends_here).withColumn("drawn", F.greatest(F.lit(0), F.least("size", F.col("open") - F.sum("size").over(running) + F.col("size"))))
    taken = (F.col("epochs") * F.col("size") + F.col("drawn")).cast("long")
    return whole.unionByName(cut).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
