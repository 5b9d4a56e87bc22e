"""Folds and bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out():
    """True for the fifth of the documents that no classifier learns from, by the checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


#: Longest text to learn from, in characters, as a sample is fetched whole.
LONGEST_TEXT = 50_000
#: Groups into which a label's ids are dealt to find its first ones.
GROUPS = 64


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """`doc_id`, `text` and the label of at most `per_label` ids of every label, the same ones in every run.

    The ids are chosen without the texts, so no text is moved but those of the sample. An id gives one row,
    however often it occurs on either side: its smallest label and the first of its texts in order. Ids whose texts
    all have more than LONGEST_TEXT characters give none.
    """
    single = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min(label).alias(label))
    # The first ids of each group, then of these the first of each label, so no task sees all ids of a label.
    chosen, order = single.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(GROUPS))), [F.xxhash64("doc_id"), "doc_id"]
    for keys in ([label, "group"], [label]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= per_label)
    chosen = chosen.select("doc_id", label)
    found = texts.where(F.length("text") <= LONGEST_TEXT).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text")).select("doc_id", "text", label)
