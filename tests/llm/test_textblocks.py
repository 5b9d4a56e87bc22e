import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.textblocks import NOT_SPACE, split_words, text_blocks, word_hashes
from reelrank.llm.tokens import encoder


def twins(length):
    """Two words of a's and b's, made up so that their sums over powers of any odd number are equal modulo 2^64."""
    ones = [bin(i).count("1") % 2 for i in range(length)]
    return "".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)


@pytest.mark.parametrize("length", [64, 1024, 4096])
def test_words_written_to_collide_stay_apart(length):
    texts = [*twins(length), twins(length)[0]]
    block = next(text_blocks(pa.array(texts)))
    hashes = word_hashes(block, split_words(block, NOT_SPACE))
    assert hashes[0] == hashes[2] != hashes[1]
    found = encoder().encode(block)
    got = [found.ids[a:b].tolist() for a, b in zip(found.id_bounds[:-1], found.id_bounds[1:])]
    assert got == [encoder().encode_text(t) for t in texts]


def test_long_words_hash_alike_where_letters_count_alike():
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    block = next(text_blocks(pa.array(["Word" * 40, "wORD" * 40, "ward" * 40])))
    hashes = word_hashes(block, split_words(block, NOT_SPACE), values)
    assert hashes[0] == hashes[1] != hashes[2]
