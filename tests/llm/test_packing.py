import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import pack_documents, plan_packing


def sequences(slots):
    """Fill of every planned sequence, checking that offsets leave no gaps."""
    fill = Counter()
    for slot in sorted(slots, key=lambda s: s.offset):
        for i in range(slot.first_sequence, slot.first_sequence + slot.count):
            assert fill[i] == slot.offset
            fill[i] += slot.length
    return fill


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40)), st.integers(1, 70))
def test_plan_places_every_length_once(histogram, groups):
    slots = plan_packing(histogram, 64, groups)
    placed = Counter()
    for slot in sorted(slots, key=lambda s: s.first_rank):
        assert placed[slot.length] == slot.first_rank
        placed[slot.length] += slot.count
    assert placed == histogram
    assert all(0 < n <= 64 for n in sequences(slots).values())


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_needs_hardly_more_than_the_tokens(seed):
    lengths = np.random.default_rng(seed).integers(1, 1025, 20000)
    histogram = dict(Counter(lengths.tolist()))
    assert len(sequences(plan_packing(histogram))) <= 1.01 * lengths.sum() / 1024


def best_fit(histogram, capacity):
    """Sequences that best fit takes, one document after the other from the longest on."""
    room, opened = Counter(), 0
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            free = next((r for r in range(length, capacity) if room[r]), None)
            opened += free is None
            free = free or capacity
            room[free] -= free < capacity
            room[free - length] += 1
    return opened


@pytest.mark.parametrize("low,high", [(1, 1025), (257, 400), (300, 700)])
def test_plan_needs_hardly_more_than_best_fit(low, high):
    histogram = dict(Counter(np.random.default_rng(4).integers(low, high, 3000).tolist()))
    assert len(sequences(plan_packing(histogram))) <= 1.001 * best_fit(histogram, 1024) + 1


def test_packed_pieces_hold_every_document(spark, documents):
    texts = ["", None, "a", "a", "word " * 3000, "été 漢字 " * 400, "x" * 5000] + [f"row {i} " * i for i in range(150)]
    table = documents(list(enumerate(texts)) + [(2, "a"), (None, "no id")])
    rows = pack_documents(table, 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text in [*enumerate(texts), (2, "a"), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        bounds = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want += [(doc_id, p, a, b - a, zlib.crc32(ids[a:b].tobytes())) for p, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(want)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_table_packs_to_nothing(documents):
    assert pack_documents(documents([])).count() == 0
