"""Remove passages that an earlier document already has: seed and extend over word windows.

A passage repeats if 13 consecutive words of it also occur in a document with a smaller id.

1. Seeds. Winnowing picks a few five-word anchors per text, so that every 13-word window holds at least
   one, and equal windows hold the same one. Documents meet on anchors; those that no other document has
   end here, and with them all text around them.
2. Extension. From each shared anchor the match is extended word by word to both sides, up to the windows
   that hold it. Each extended window is settled against the smallest document id that has it.
3. Overlapping removed windows join into maximal repeats, and their words go.

Wherever documents meet, a task first settles what its own documents have in common and sends each window
on once, so a passage that a third of all documents share arrives as one row entry per sending task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.textblocks import NOT_SPACE, TextBlock, Words, mix, span_hashes, split_words, text_blocks, window_hashes, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 512
_HELD = 1 << 22

ENTRY_SCHEMA = "bucket int, settled boolean, ids binary, hashes binary, shared binary"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary array whose item i is values[cuts[i]:cuts[i + 1]]."""
    values = np.ascontiguousarray(values)
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def _entries(keys: np.ndarray, settled: bool, ids: np.ndarray, hashes: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
    """One row per bucket key, holding its entries."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.concatenate([np.flatnonzero(np.diff(keys, prepend=-1)), [len(keys)]])
    columns = [_packed(x[order], cuts) for x in (ids, hashes, shared)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[cuts[:-1]], pa.int32()), pa.array(np.full(len(cuts) - 1, settled)), *columns],
        ["bucket", "settled", "ids", "hashes", "shared"],
    )


def _sorted_pairs(ids: np.ndarray, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (hash, id) pairs in order; where each hash begins; and the index of each pair's hash."""
    order = np.lexsort((~shared, ids, hashes))
    ids, hashes, shared = ids[order], hashes[order], shared[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    ids, hashes, shared = ids[new], hashes[new], shared[new]
    begins = np.ones(len(ids), bool)
    begins[1:] = hashes[1:] != hashes[:-1]
    return ids, hashes, shared, np.flatnonzero(begins), np.cumsum(begins) - 1


def _send(ids: np.ndarray, hashes: np.ndarray, buckets: int, seeds: bool) -> Iterator[pa.RecordBatch]:
    """Settle what these documents have in common; send each hash on once, for its smallest id."""
    if not len(ids):
        return
    ids, hashes, _, first, group = _sorted_pairs(ids, hashes, np.zeros(len(ids), bool))
    several = np.bincount(group) > 1
    known = several[group] if seeds else ids > ids[first][group]
    if known.any():
        yield _entries(ids[known] % buckets, True, ids[known], hashes[known], np.ones(int(known.sum()), bool))
    keys = (hashes[first] >> np.uint64(33)).astype(np.int64) % buckets
    yield _entries(keys, False, ids[first], hashes[first], several)


def _meet(seeds: bool, buckets: int):
    """Settle the entries of all tasks. Seeds: which documents share the hash with another one. Windows:
    which documents have a smaller id beside them."""

    def meet(entries: pa.Table) -> pa.Table:
        settled = entries["settled"].to_numpy()
        done, open_ = entries.filter(pa.array(settled)), entries.filter(pa.array(~settled))
        out = [done] if len(done) else []
        if len(open_):
            found = _sorted_pairs(_unpacked(open_["ids"], "i8"), _unpacked(open_["hashes"], "u8"), _unpacked(open_["shared"], "?"))
            ids, hashes, shared, first, group = found
            if seeds:
                known = ((np.bincount(group) > 1) | np.logical_or.reduceat(shared, first))[group]
            else:
                known = ids > ids[first][group]
            if known.any():
                out.append(pa.Table.from_batches([_entries(ids[known] % buckets, True, ids[known], hashes[known], shared[known])]))
        return pa.concat_tables(out).select(entries.schema.names) if out else entries.slice(0, 0)

    return meet


def _anchors(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors, and the one that each window picks: its least, the first of equal ones."""
    n = max(len(hashes) - ANCHOR_WORDS + 1, 0)
    at = np.arange(n)
    grams = span_hashes(hashes, at, at + ANCHOR_WORDS)
    least, pick = grams[starts], starts.copy()
    for step in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        other = grams[starts + step]
        better = other < least
        least = np.where(better, other, least)
        pick[better] = starts[better] + step
    return grams, pick


def _owners(words: Words, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Document id of the words at these places."""
    return np.repeat(ids, words.counts())[at]


def _pair_keys(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes ^ mix(ids.astype(np.uint64))


def _known(notes: pa.Table) -> np.ndarray:
    return np.unique(_pair_keys(_unpacked(notes["ids"], "i8"), _unpacked(notes["hashes"], "u8")))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _blocks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, TextBlock, Words, np.ndarray]]:
    """Ids, bytes, words and word hashes, block by block; documents without id have none."""
    ids = table.column("doc_id")
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    for block in text_blocks(table.column("text")):
        words = split_words(block, NOT_SPACE)
        yield ids.slice(block.first, len(block)), block, words, word_hashes(block, words)


def _numbers(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)


def _remove(table: pa.Table, known: np.ndarray, with_text: bool) -> pa.Table:
    out = []
    for ids, block, words, hashes in _blocks(table):
        numbers, valid = _numbers(ids)
        starts, windows = window_hashes(hashes, words.bounds, WINDOW_WORDS)
        gone = starts[_among(_pair_keys(_owners(words, starts, numbers), windows), known) & _owners(words, starts, valid)]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + WINDOW_WORDS, -1)
        kept = np.cumsum(cover)[:-1] == 0
        counts = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
        # Kept words and one blank after each, as one run of bytes; a text's last blank is left out below.
        sizes = words.ends[kept] - words.starts[kept] + 1
        ends = np.cumsum(sizes)
        take = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.starts[kept] - ends + sizes, sizes)
        text = np.concatenate([block.data, np.zeros(1, np.uint8)])[take]
        text[ends - 1] = 0x20
        raw, cuts = memoryview(text.tobytes()), np.concatenate([[0], ends])[counts]
        parts = [raw[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        n_words = words.counts()
        out.append(
            pa.table(
                [ids, pa.array(n_words, pa.int64()), pa.array(n_words - np.diff(counts), pa.int64()),
                 pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string()),
                 pa.array([str(p, "utf-8", "replace") for p in parts] if with_text else [None] * len(parts), pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )
        )
    return pa.concat_tables(out)


def remove_repeated_passages(documents: DataFrame, with_text: bool = False, least_buckets: int = LEAST_BUCKETS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and, if asked for, kept_text.

    Words are runs of anything but ASCII white space. A word is removed if a 13-word window over it also
    starts in a document with a smaller id, judged on the texts as they come in. Kept words are joined by
    one blank. Null and empty texts have no words. Rows with one id are one document, each row keeping its
    own result; a row without id neither removes nor loses words. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(least_buckets, size // BUCKET_BYTES) | 1

    def send_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for ids, _, words, hashes in _blocks(batch):
                numbers, valid = _numbers(ids)
                starts, _ = window_hashes(hashes, words.bounds, WINDOW_WORDS)
                grams, pick = _anchors(hashes, starts[_owners(words, starts, valid)])
                pick = np.unique(pick)
                held.append((_owners(words, pick, numbers), grams[pick]))
                if sum(len(x) for x, _ in held) > _HELD:
                    yield from _send(*map(np.concatenate, zip(*held, strict=True)), buckets, seeds=True)
                    held = []
        if held:
            yield from _send(*map(np.concatenate, zip(*held, strict=True)), buckets, seeds=True)

    def extend(texts: pa.Table, notes: pa.Table) -> pa.Table:
        known, found = _known(notes), []
        for ids, _, words, hashes in _blocks(texts) if len(known) else ():
            numbers, valid = _numbers(ids)
            starts, windows = window_hashes(hashes, words.bounds, WINDOW_WORDS)
            mine = _owners(words, starts, valid)
            starts, windows = starts[mine], windows[mine]
            grams, pick = _anchors(hashes, starts)
            owners = _owners(words, starts, numbers)
            seeded = _among(_pair_keys(owners, grams[pick]), known)
            found.append((owners[seeded], windows[seeded]))
        sent = list(_send(*map(np.concatenate, zip(*found, strict=True)), buckets, seeds=False)) if found else []
        return pa.Table.from_batches(sent, None if sent else notes.schema).select(["bucket", "settled", "ids", "hashes", "shared"])

    def remove(texts: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
        return _remove(texts, _known(notes), with_text)

    home = F.coalesce(F.pmod(F.col("doc_id"), F.lit(buckets)), F.pmod(F.xxhash64("text"), F.lit(buckets))).cast("int")
    texts = rows.withColumn("home", home).groupBy("home")
    seeds = rows.mapInArrow(send_seeds, ENTRY_SCHEMA).groupBy("bucket").applyInArrow(_meet(True, buckets), ENTRY_SCHEMA)
    windows = texts.cogroup(seeds.groupBy("bucket")).applyInArrow(extend, ENTRY_SCHEMA)
    later = windows.groupBy("bucket").applyInArrow(_meet(False, buckets), ENTRY_SCHEMA)
    found = texts.cogroup(later.groupBy("bucket")).applyInArrow(remove, RESULT_SCHEMA)
    return found if with_text else found.drop("kept_text")
