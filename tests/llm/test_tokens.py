"""Block encoding gives the same ids as the tokenizer's own library."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.textblocks import text_blocks
from reelrank.llm.tokens import encoder

# Made-up texts with contractions, odd white space, several scripts and long runs.
TEXTS = [
    "", None, " ", "  ", "a", "it's he'll we've I'm you'd they're don't", " 's 'sabc ''s !'s", "\n's\t'll x",
    "a  b   c \n\n d\n", "trailing  ", "　　x  y z", "été à l'école 12345 ½ ٣٤", "漢字かな交じり文 \U0001f600\U0001f600!!",
    "x" * 30000, "1 2  3", "<|endoftext|> is text", "'", "''", "'r", "'re", "\x1c\x1d a\x85b", "l'l 'LL 'S",
]


def ids_by_library(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def ids_by_block(texts, max_bytes):
    out = []
    for block in text_blocks(pa.array(texts, pa.string()), max_bytes):
        found = encoder().encode(block)
        assert found.counts.sum() == len(found.ids)
        out += [found.ids[a:b].tolist() for a, b in zip(found.id_bounds[:-1], found.id_bounds[1:])]
    return out


def test_ids_equal_the_library():
    for max_bytes in (1, 50, 1 << 20):
        assert ids_by_block(TEXTS, max_bytes) == ids_by_library(TEXTS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" '\n\tstmdrevl1!é　"), st.characters(exclude_categories=["Cs"]))), max_size=6))
def test_ids_equal_the_library_on_any_text(texts):
    assert ids_by_block(texts, 1 << 20) == ids_by_library(texts)


def test_slices_of_a_column_keep_their_texts():
    column = pa.array(TEXTS, pa.string()).slice(5, 7)
    blocks = list(text_blocks(column))
    assert np.concatenate([b.data for b in blocks]).tobytes().decode() == "".join(TEXTS[5:12])
