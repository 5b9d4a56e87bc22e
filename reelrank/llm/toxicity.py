"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters with a vector of its own and the mean vector of its character trigrams. The network reads
overlapping windows of 24 words in both directions and weighs its states by attention. A text is as toxic
as its worst window, so one passage in a very long text counts in full. Training knows whole-text labels
only: in each round every text teaches by the window that the network currently finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.samples import held_out, labelled_sample
from reelrank.llm.textblocks import _BYTE_VALUES, TextBlock, split_words, text_blocks, word_hashes

WINDOW, STRIDE = 24, 12
WORD_BUCKETS, GRAM_BUCKETS = 1 << 15, 1 << 12
WORD_SIZE, GRAM_SIZE, STATE = 8, 8, 8
#: Toxic texts to learn from, and how many clean ones beside each.
TOXIC_SAMPLE, CLEAN_PER_TOXIC = 700, 3
_BATCH = 8192

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CASELESS = _BYTE_VALUES.copy()
_CASELESS[0x41:0x5B] = _CASELESS[0x61:0x7B]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Vocabulary:
    """Distinct words of a block: word bucket, and character-trigram buckets as runs."""

    words: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    gram_counts: np.ndarray

    def part(self, chosen: np.ndarray) -> Vocabulary:
        """Only the chosen words, in that order."""
        counts = self.gram_counts[chosen]
        starts = np.cumsum(counts) - counts
        grams = self.grams[np.arange(int(counts.sum())) + np.repeat(self.gram_starts[chosen] - starts, counts)]
        return Vocabulary(self.words[chosen], grams, starts, counts)


@dataclass
class Windows:
    """Word numbers (windows, WINDOW) in a vocabulary, -1 after a short text's end; the text of each."""

    at: np.ndarray
    text: np.ndarray


def read_block(block: TextBlock) -> tuple[Vocabulary, Windows]:
    words = split_words(block, _IN_WORD)
    distinct, sample, number = np.unique(word_hashes(block, words, _CASELESS), return_index=True, return_inverse=True)
    sizes = words.ends[sample] - words.starts[sample]
    ends = np.cumsum(sizes)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.starts[sample] - ends + sizes, sizes)
    last = np.repeat(words.ends[sample], sizes)
    values = np.concatenate([_CASELESS[block.data], np.zeros(2, np.uint64)])
    total = values[at]
    for k in (1, 2):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, values[at + k], np.uint64(0))
    grams = (total >> np.uint64(40)).astype(np.int64) % GRAM_BUCKETS
    vocabulary = Vocabulary((distinct >> np.uint64(20)).astype(np.int64) % WORD_BUCKETS, grams, ends - sizes, sizes)

    counts = words.counts()
    steps = np.where(counts > 0, -(-np.maximum(counts - WINDOW, 0) // STRIDE) + 1, 0)
    text = np.repeat(np.arange(len(block)), steps)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    begin = np.minimum(nth * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    place = begin[:, None] + np.arange(WINDOW)
    inside = place < counts[text][:, None]
    where = np.where(inside, words.bounds[:-1][text][:, None] + place, 0)
    return vocabulary, Windows(np.where(inside, number[where] if len(number) else 0, -1), text)


class ToxicityNet:
    """The network's parameters by name, with its forward and backward pass."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        inputs = WORD_SIZE + GRAM_SIZE
        self.p = {
            "word": draw(0, 0.05, (WORD_BUCKETS, WORD_SIZE)), "gram": draw(0, 0.05, (GRAM_BUCKETS, GRAM_SIZE)),
            **{f"{k}{d}": draw(0, 0.4, s) for d in "fb" for k, s in (("in", (inputs, 3 * STATE)), ("rec", (STATE, 3 * STATE)))},
            "biasf": np.zeros(3 * STATE), "biasb": np.zeros(3 * STATE),
            "look": draw(0, 0.4, 2 * STATE), "out": draw(0, 0.4, 2 * STATE), "off": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def inputs(self, v: Vocabulary) -> np.ndarray:
        if not len(v.words):
            return np.zeros((0, WORD_SIZE + GRAM_SIZE), np.float32)
        grams = np.add.reduceat(self.p["gram"][v.grams], v.gram_starts, axis=0) / v.gram_counts[:, None]
        return np.concatenate([self.p["word"][v.words], grams.astype(np.float32)], axis=1)

    def _read(self, drive: np.ndarray, at: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word, in reading order `way`; `drive` is each word's share of the gates."""
        rec, n = self.p[f"rec{way}"], len(at)
        state, states = np.zeros((n, STATE), drive.dtype), np.zeros((WINDOW, n, STATE), drive.dtype)
        padded = (at < 0).any()
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            x, u = drive[at[:, t]], state @ rec
            gates = _sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
            reset, hold = gates[:, :STATE], gates[:, STATE:]
            fresh = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
            after = fresh + hold * (state - fresh)
            if padded:
                after = np.where(at[:, t, None] >= 0, after, state)
            if keep is not None:
                keep.append((t, state, u, reset, hold, fresh))
            state = states[t] = after
        return states

    def forward(self, x: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of every window; `x` are the inputs of the vocabulary's words."""
        both = []
        for way in "fb":
            drive = x @ self.p[f"in{way}"] + self.p[f"bias{way}"]
            both.append(self._read(drive, at, way, None if keep is None else keep.setdefault(way, [])))
        states = np.concatenate(both, axis=2)
        look = np.where(at.T >= 0, states @ self.p["look"], -1e9)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.update(states=states, share=share, pooled=pooled)
        return pooled @ self.p["out"] + self.p["off"][0]

    def gradient(self, v: Vocabulary, at: np.ndarray, slope: np.ndarray, keep: dict, x: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the loss, given its slope by each window's log-odds."""
        g = {k: np.zeros_like(p) for k, p in self.p.items()}
        states, share = keep["states"], keep["share"]
        g["off"][0], g["out"] = slope.sum(), keep["pooled"].T @ slope
        by_pool = slope[:, None] * self.p["out"]
        value = (states * by_pool).sum(axis=2)
        by_look = share * (value - (share * value).sum(axis=0))
        g["look"] = np.einsum("tn,tnk->k", by_look, states)
        by_states = share[:, :, None] * by_pool + by_look[:, :, None] * self.p["look"]
        by_x = np.zeros_like(x)
        for d, way in enumerate("fb"):
            rec, flow = self.p[f"rec{way}"], np.zeros((len(at), STATE), x.dtype)
            by_drive = np.zeros((len(x) + 1, 3 * STATE), x.dtype)
            for t, state, u, reset, hold, fresh in reversed(keep[way]):
                real = (at[:, t] >= 0)[:, None]
                flow = flow + by_states[t, :, d * STATE : (d + 1) * STATE]
                full, flow_on = flow * real, flow * ~real
                by_fresh = full * (1 - hold) * (1 - fresh**2)
                by_hold = full * (state - fresh) * hold * (1 - hold)
                by_reset = by_fresh * u[:, 2 * STATE :] * reset * (1 - reset)
                by_u = np.concatenate([by_reset, by_hold, by_fresh * reset], axis=1)
                np.add.at(by_drive, at[:, t], np.concatenate([by_reset, by_hold, by_fresh], axis=1))
                g[f"rec{way}"] += state.T @ by_u
                flow = flow_on + full * hold + by_u @ rec.T
            by_drive = by_drive[:-1]  # the last row took what stands after a text's end
            g[f"in{way}"], g[f"bias{way}"] = x.T @ by_drive, by_drive.sum(axis=0)
            by_x += by_drive @ self.p[f"in{way}"].T
        np.add.at(g["word"], v.words, by_x[:, :WORD_SIZE])
        np.add.at(g["gram"], v.grams, np.repeat(by_x[:, WORD_SIZE:] / v.gram_counts[:, None], v.gram_counts, axis=0))
        return g

    def windows_log_odds(self, v: Vocabulary, at: np.ndarray) -> np.ndarray:
        x = self.inputs(v)
        return np.concatenate([self.forward(x, at[i : i + _BATCH]) for i in range(0, len(at), _BATCH)] or [np.zeros(0)])


def fit_toxicity_net(column: pa.Array, toxic: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.01) -> ToxicityNet:
    """Learn from whole texts and their 0/1 labels."""
    net, blocks, labels = ToxicityNet(), [], []
    for block in text_blocks(column, 1 << 18):
        v, w = read_block(block)
        if len(w.at):
            blocks.append((v, w))
            labels.append(toxic[block.first : block.first + len(block)])
    # How much more often than by chance a word stands in toxic texts starts its first component.
    found = np.zeros((2, WORD_BUCKETS))
    for (v, w), y in zip(blocks, labels, strict=True):
        owner, word = np.repeat(w.text, WINDOW), w.at.ravel()
        pairs = np.unique(owner[word >= 0] * WORD_BUCKETS + v.words[word[word >= 0]])
        np.add.at(found, (y[pairs // WORD_BUCKETS], pairs % WORD_BUCKETS), 1)
    n = np.maximum(np.bincount(toxic, minlength=2), 1)
    rate_all = (found.sum(axis=0) + 0.5) / n.sum()
    excess = (found[1] / n[1] - found[0] / n[0]) / np.sqrt(rate_all * (1 / n[0] + 1 / n[1]))
    # Up to three standard deviations, which many rare words reach by chance, count as none.
    excess = np.sign(excess) * np.maximum(np.abs(excess) - 3, 0)
    excess = (excess / max(np.abs(excess).max(), 1e-9)).astype(np.float32)
    net.p["word"][:, 0] = 2 * excess

    first, second = ({k: np.zeros_like(p) for k, p in net.p.items()} for _ in range(2))
    rng, step = np.random.default_rng(2), 0
    weight = n.sum() / (2 * n)
    for turn in range(rounds):
        for b in rng.permutation(len(blocks)):
            (v, w), y = blocks[b], labels[b]
            worth = np.where(w.at >= 0, excess[v.words[w.at]], -1).max(axis=1) if turn == 0 else net.windows_log_odds(v, w.at)
            order = np.lexsort((-worth, w.text))
            worst = order[np.flatnonzero(np.diff(w.text[order], prepend=-1))]
            chosen = np.concatenate([worst, rng.permutation(np.flatnonzero(y[w.text] == 0))[: len(worst)]])
            chosen = rng.permutation(chosen)
            for i in range(0, len(chosen), batch):
                at, goal = w.at[chosen[i : i + batch]], y[w.text[chosen[i : i + batch]]]
                used = np.unique(at[at >= 0])
                at, own = np.where(at >= 0, np.searchsorted(used, at), -1), v.part(used)
                x, keep = net.inputs(own), {}
                odds = net.forward(x, at, keep)
                slope = ((_sigmoid(odds) - goal) * weight[goal] / len(at)).astype(np.float32)
                step += 1
                for k, g in net.gradient(own, at, slope, keep, x).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    net.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return net


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE) -> ToxicityNet | None:
    """Learn from a bounded sample of the labelled documents that are not held out."""
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    toxic, clean = marked.where("toxic = 1"), marked.where("toxic = 0")
    rows = labelled_sample(documents, toxic, "toxic", toxic_sample).union(
        labelled_sample(documents, clean, "toxic", toxic_sample * CLEAN_PER_TOXIC)
    )
    found = sorted(rows.select("text", "toxic").collect())
    if len({r.toxic for r in found}) < 2:
        return None
    found = [found[i] for i in np.random.default_rng(3).permutation(len(found))]
    return fit_toxicity_net(pa.array([r.text for r in found], pa.string()), np.array([r.toxic for r in found]))


def score_toxicity(documents: DataFrame, net: ToxicityNet | None) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    A text without words (null, empty, signs only) scores 0, as does every text if there was nothing to
    learn from. Repeated rows get equal scores; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column("text")) if known else ():
                v, w = read_block(block)
                np.maximum.at(scores, block.first + w.text, _sigmoid(known.windows_log_odds(v, w.at).astype(float)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array(scores >= 0.5).cast(pa.int32())],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
