"""Phrases whose words belong together, mined from counts of all word runs of a corpus.

Counts are kept as sorted streams instead of tables in memory. Every word opens a window of up to four words; all
windows, sorted, are one stream in which the occurrences of any phrase stand next to each other, as the windows
that begin with it. One pass over the stream counts phrases of all lengths. The frequent ones are then read in two orders,
by their beginning and by their end, and sort-merge joins step through these orders together to give each
phrase the counts of its two parts and of its extensions to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import settle
from reelrank.llm.textblocks import split_words, text_blocks

#: Most words of a phrase.
LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: Bytes of text whose windows are counted together before they leave a task.
BLOCK_BYTES = 1 << 21
#: Groups into which a language's phrases are dealt to find its best ones.
SPREAD = 64
#: Language of texts without one.
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_BREAK
_IN_WORD[[0x20, 0x09]] = False


def _windows(langs: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The distinct windows of these texts with their counts, each word followed by a blank.

    So all windows that begin with a phrase begin with the same bytes, and sorting puts them side by side.
    """
    langs = langs.dictionary_encode()
    for block in text_blocks(texts, BLOCK_BYTES):
        data = _LOWER[block.data]
        words = split_words(block, _IN_WORD)
        if not len(words):
            continue
        # Words by number, equal ones alike: their bytes, side by side, as a string column.
        ends = np.cumsum(words.ends - words.starts)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        column = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(np.append(0, ends)), pa.py_buffer(letters)).dictionary_encode()
        number = column.indices.to_numpy()
        # Breaks before a word tell its piece; a new text is a new piece too.
        text = np.repeat(np.arange(len(block)), words.counts())
        piece = np.cumsum(_BREAK[data])[words.starts] + text
        columns = {"lang": langs.indices.to_numpy()[block.first + text], "w0": number}
        for k in range(1, LONGEST):
            nth = np.full(len(number), -1, np.int32)
            if len(number) > k:
                nth[:-k] = np.where(piece[k:] == piece[:-k], number[k:], -1)
            columns[f"w{k}"] = nth
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        known = column.dictionary.cast(pa.string())
        spelt = [known.take(pc.if_else(pc.less(i, 0), None, i)) for i in (found[f"w{k}"].combine_chunks() for k in range(LONGEST))]
        window = pc.binary_join_element_wise(*spelt, "", " ", null_handling="skip")
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(found["lang"].combine_chunks()), window, found["count_all"].combine_chunks()], ["lang", "window", "n"]
        )


def count_windows(documents: DataFrame) -> DataFrame:
    """Windows of up to four words of one piece of text, one for every word: lang, window and n, with repetitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _windows(batch.column("lang"), batch.column("text"))

    rows = documents.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    return rows.mapInArrow(count, "lang string, window string, n long")


def _beginnings(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """Counts of what sorted windows begin with: lang, phrase, words and n.

    Equal beginnings are neighbours. Those that occur `least` times are returned, and each language's first and
    last ones in the batch, which may go on beyond it. The empty beginning counts all words.
    """
    split = pc.split_pattern(batch.column("window"), " ")
    sizes = split.value_lengths().to_numpy()
    lengths, ends = sizes - 1, np.cumsum(sizes)
    spelling = split.flatten().dictionary_encode()
    number = np.full((len(batch), LONGEST), -1)
    for k in range(LONGEST):
        has = lengths > k
        number[has, k] = spelling.indices.to_numpy()[(ends - sizes + k)[has]]
    lang = batch.column("lang").dictionary_encode().indices.to_numpy()
    by_lang = np.argsort(lang, kind="stable")
    lang, number, lengths, n = lang[by_lang], number[by_lang], lengths[by_lang], batch.column("n").to_numpy()[by_lang]
    new = np.diff(lang, prepend=-1) != 0
    found = []
    for k in range(LONGEST + 1):
        if k:
            new = new | (np.diff(number[:, k - 1], prepend=-2) != 0)
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(n, starts)
        first = np.diff(lang[starts], prepend=-1) != 0
        keep = ((counts >= least) | first | np.append(first[1:], True)) & (lengths[starts] >= k)
        found.append((starts[keep], np.full(int(keep.sum()), k, np.int32), counts[keep]))
    starts, words, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    spelt = [spelling.dictionary.take(pa.array(number[starts, k], mask=words <= k)) for k in range(LONGEST)]
    phrase = pc.ascii_rtrim(pc.binary_join_element_wise(*spelt, "", " ", null_handling="skip"), " ")
    return pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(by_lang[starts])), phrase, pa.array(words), pa.array(counts)], ["lang", "phrase", "words", "n"])


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, words and f, the occurrences, of all phrases of up to four words that occur `least` times.

    The empty phrase, of 0 words, counts all words of its language, however few.
    """
    stream = count_windows(documents).orderBy("window")
    begun = stream.mapInArrow(lambda batches: (_beginnings(b, least) for b in batches if len(b)), "lang string, phrase string, words int, n long")
    counts = begun.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    return counts.where((F.col("f") >= least) | (F.col("words") == 0))


def _first(phrase: Column, k: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), 1, k), " ")


def _rest(phrase: Column, k: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), k + 1, F.lit(LONGEST)), " ")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of 2 to 4 words per language: lang, rank, phrase, a, l, r, n and score.

    `documents` has lang and text; other columns are ignored. Letters A to Z are lowered, and a phrase never
    crosses a punctuation mark or line end. `a` is how often the phrase occurs, `l` and `r` how often the two
    parts do into which it is cut, `n` the words of the language. The score is two million times a / (l + r),
    rounded down, for the cut that gives the lowest one, the first of equals. A phrase that mostly
    (in four of five cases) occurs within one longer frequent phrase is left out. Ties in score go to the more
    frequent phrase and then by spelling. Null texts are empty; null languages are one of their own, `und`.
    Repeated rows count as often as they occur. A language without frequent phrases has no rows.
    """
    counts = settle(phrase_counts(documents, least), "phrase-counts")
    known = counts.where("words > 0").select("lang", "phrase", "f")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))

    # A phrase within a longer one is also within one that is longer by a single word and as frequent at least.
    longer = found.where("words > 2")
    inner = longer.select("lang", _first(F.col("phrase"), F.col("words") - 1).alias("phrase"), "a").unionByName(longer.select("lang", _rest(F.col("phrase"), F.lit(1)).alias("phrase"), "a"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = found.hint("merge").join(inner.hint("merge"), ["lang", "phrase"], "left").where("longer IS NULL OR 5 * longer < 4 * a")

    cuts = alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", _first(F.col("phrase"), F.col("k"))).withColumn("tail", _rest(F.col("phrase"), F.col("k")))
    part = lambda key, count: known.select("lang", F.col("phrase").alias(key), F.col("f").alias(count)).hint("merge")
    cuts = cuts.hint("merge").join(part("head", "l"), ["lang", "head"]).hint("merge").join(part("tail", "r"), ["lang", "tail"])
    score = F.expr("cast(a AS decimal(20,0)) * 2000000BD div (cast(l AS decimal(20,0)) + cast(r AS decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    best = scored.withColumn("nth", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("nth") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
