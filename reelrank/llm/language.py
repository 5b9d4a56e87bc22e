"""Language identification by sparse multinomial logistic regression on character n-grams.

Inverse document frequencies come from all training documents. The weights are learned from a bounded
sample of them with the follow-the-regularised-leader rule under an elastic-net penalty, which leaves
most weights at zero; one temperature, fitted on sampled documents kept out of that, calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashed_text import DIMENSIONS, gram_rows, letters_only, unit
from reelrank.llm.samples import held_out, labelled_sample
from reelrank.llm.textblocks import text_blocks

UNKNOWN = "und"
#: Training documents per language; more change nothing that can be measured.
SAMPLE_PER_LANGUAGE = 300
GRAMS = (1, 2, 3)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, found: np.ndarray, tf: np.ndarray) -> tuple[str, float]:
        scores = (unit(tf * self.idf[found]) @ self.weights[found]) / self.temperature
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _rows(block):
    return gram_rows(block, [(letters_only(), GRAMS)])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts_seen = np.zeros(DIMENSIONS + 1, np.int64), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                for found, _ in _rows(block):
                    total[found] += 1
                    texts_seen += 1
        total[DIMENSIONS] = texts_seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(DIMENSIONS + 1, np.int64)
    out[counts["bucket"]] = counts["n"]
    return out[:-1], int(out[-1])


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 6,
) -> np.ndarray:
    """Weights (bucket, class) by follow-the-regularised-leader; `rows` are unit vectors."""
    z, n = np.zeros((DIMENSIONS, classes)), np.zeros((DIMENSIONS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0) * -np.sign(z[at])
        return pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, values = rows[i]
            now = weights(found)
            scores = values @ now
            odds = np.exp(scores - scores.max())
            odds /= odds.sum()
            odds[labels[i]] -= 1
            slope = values[:, None] * odds
            step = (np.sqrt(n[found] + slope**2) - np.sqrt(n[found])) / alpha
            z[found] += slope - step * now
            n[found] += slope**2
    return weights(slice(None))


def fit_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from `text` and `lang` of the documents that are not held out; None if there are none."""
    training = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequencies, total = document_frequencies(training)
    if not total:
        return None

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = list(_rows(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(block.first, len(block)), pa.array([f.astype(np.int32).tobytes() for f, _ in rows]),
                     pa.array([v.astype(np.float32).tobytes() for _, v in rows])],
                    ["lang", "found", "tf"],
                )

    sample = labelled_sample(training, training.select("doc_id", "lang"), "lang", per_language)
    rows = sample.select("lang", "text").mapInArrow(features, "lang string, found binary, tf binary").collect()
    rows.sort(key=lambda r: (r.lang, r.found, r.tf))
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    languages = sorted({r.lang for r in rows})
    labels = np.array([languages.index(r.lang) for r in rows])
    found = [np.frombuffer(r.found, np.int32) for r in rows]
    vectors = [(f, unit(np.frombuffer(r.tf, np.float32) * idf[f])) for f, r in zip(found, rows, strict=True)]
    apart = np.arange(len(rows)) % 5 == 4
    weights = fit_weights([v for v, a in zip(vectors, apart, strict=True) if not a], labels[~apart], len(languages))
    scores = np.array([v @ weights[f] for (f, v), a in zip(vectors, apart, strict=True) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, _temperature(scores, labels[apart]))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(scores):
        return 1.0

    def surprise(t: float) -> float:
        x = scores / t
        x = x - x.max(axis=1, keepdims=True)
        return float((np.log(np.exp(x).sum(axis=1)) - x[np.arange(len(x)), labels]).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=surprise))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, the calibrated probability of that language.

    A null text or one without any letter gets `und` and score 0, as does every text if there was
    nothing to learn from. Repeated rows get equal results; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value, letters_only()
        for batch in batches:
            found: list[tuple[str, float]] = []
            for block in text_blocks(batch.column("text")):
                text = block.data.tobytes()
                for (a, b), row in zip(zip(block.bounds[:-1], block.bounds[1:], strict=True), _rows(block), strict=True):
                    # A text of few distinct n-grams may have no letter at all.
                    empty = known is None or (len(row[0]) < 8 and not any(table[ord(c)] != 0x20 for c in text[a:b].decode()))
                    found.append((UNKNOWN, 0.0) if empty else known.predict(*row))
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
