from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.llm.token_counts import count_after, edit_stored, stored_counts, token_counts
from reelrank.llm.tokens import encoder
from reelrank.llm.textblocks import text_blocks
import numpy as np
import pyarrow as pa

SIGNS = st.text(alphabet=" \n'sterv1!aéB", max_size=40)


def apply(text, edits):
    for start, stop, new in sorted(edits, reverse=True):
        text = text[:start] + new + text[stop:]
    return text


@settings(max_examples=400, deadline=None)
@given(SIGNS, st.lists(st.tuples(st.integers(0, 40), st.text(alphabet=" \n'sa1!", max_size=4)), max_size=4), st.data())
def test_edited_counts_equal_a_full_encoding(text, changes, data):
    places = sorted(min(p, len(text)) for p, _ in changes)
    edits = []
    for i, (_, new) in enumerate(changes):
        last = places[i + 1] if i + 1 < len(places) else len(text)
        edits.append((places[i], data.draw(st.integers(places[i], last)), new))
    edits = [e for i, e in enumerate(edits) if i == 0 or e[0] > edits[i - 1][0]]
    if not edits:
        return
    block = next(text_blocks(pa.array([text])))
    found = encoder().encode(block)
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    total, _ = count_after(text, characters[found.starts].tolist(), found.counts, edits)
    assert total == len(encoder().encode_text(apply(text, edits)))


def test_counts_of_a_table(spark):
    text = "The quick brown fox, it's here. " * 200
    rows = [(1, text, [(4, 9, "slow")]), (2, text, []), (3, None, None), (4, "", [(0, 0, "new words")]), (5, "été " * 9, [(0, 3, "hiver"), (8, 11, "")]), (5, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, stop: long, new: string>>").withColumn("n_tokens", F.lit("own"))
    size = lambda t: len(encoder().encode_text(t or ""))
    want = sorted((i, size(t), size(apply(t or "", e or []))) for i, t, e in rows)
    got = sorted(map(tuple, token_counts(table).collect()))
    assert [r[:3] for r in got] == want
    assert all(r[3] < 20 for r in got)
    assert token_counts(table.limit(0)).count() == 0


def test_line_feeds_before_a_word_are_split_as_in_the_whole_text():
    text, edit = "end of line.Next part here", (12, 12, "\n\n")
    block = next(text_blocks(pa.array([text])))
    found = encoder().encode(block)
    assert count_after(text, found.starts.tolist(), found.counts, [edit])[0] == len(encoder().encode_text(apply(text, [edit]))) == 9


def test_edits_go_on_from_stored_counts(documents):
    texts = ["Some words, and then more.  It's 1999!", "", None, "a" * 50, "é\n\n ü  x's"] * 3
    stored = stored_counts(documents(list(enumerate(texts))))
    plain = dict(enumerate(t or "" for t in texts))
    for edit in ((0, 0, "\n\n"), (0, 1, "x "), (0, 0, "'s")):
        edits = F.array(F.struct(F.lit(edit[0]).alias("start"), F.least(F.lit(edit[1]), F.length(F.coalesce("text", F.lit("")))).alias("stop"), F.lit(edit[2]).alias("new")))
        stored = edit_stored(stored.withColumn("edits", F.when(F.col("doc_id") != 4, edits)))
        plain = {i: t if i == 4 else edit[2] + t[edit[1] :] for i, t in plain.items()}
    again = {r.doc_id: r for r in stored_counts(documents(list(plain.items()))).collect()}
    for row in stored.collect():
        assert row == again[row.doc_id]
        assert sum(row.counts) == len(encoder().encode_text(plain[row.doc_id]))
