"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed character n-grams gives each text a position on a single scale, and ordered
thresholds cut that scale into grades (the cumulative-link, or proportional-odds, model). So a text has an
expected grade and, for selection, a probability of reaching a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from reelrank.llm.hashed_text import DIMENSIONS, gram_rows, letters_only, shapes, unit
from reelrank.llm.samples import held_out, labelled_sample
from reelrank.llm.tables import numbered
from reelrank.llm.textblocks import text_blocks

#: Rated documents per grade to learn from.
SAMPLE_PER_GRADE = 800
#: Documents are kept if they probably reach this grade: 0 is junk, 1 sound text with toxic words, 2 good.
KEPT_GRADE = 1
KEPT_PROBABILITY = 0.5


def _rows(block):
    return gram_rows(block, [(shapes(), (1, 2, 3)), (letters_only(), (3,))])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2 and so on."""
        return _sigmoid(unit(tf) @ self.weights[found] - self.thresholds)


def fit_ordinal(
    rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, l2: float = 1e-5, rate: float = 0.5, epochs: int = 12
) -> OrdinalModel:
    """Maximum likelihood of the grades by adaptive gradient steps; every grade weighs the same in total."""
    weights, squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-8)
    # Thresholds are a first one and positive gaps, so they stay in order.
    cuts, cut_squares = np.concatenate([[-1.0], np.zeros(levels - 2)]), np.full(levels - 1, 1e-8)
    share = len(grades) / (levels * np.maximum(np.bincount(grades, minlength=levels), 1))
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, values = rows[i]
            gaps = np.exp(cuts[1:])
            thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(gaps)])
            at = values @ weights[found] - thresholds
            reach = np.concatenate([[1.0], _sigmoid(at), [0.0]])
            slopes = np.concatenate([[0.0], reach[1:-1] * (1 - reach[1:-1]), [0.0]])
            g = grades[i]
            by_cut = np.zeros(levels + 1)
            by_cut[g], by_cut[g + 1] = slopes[g], -slopes[g + 1]
            by_cut = -share[g] * by_cut[1:-1] / max(reach[g] - reach[g + 1], 1e-9)
            slope = np.clip(by_cut.sum(), -5, 5) * values + l2 * weights[found]
            squares[found] += slope**2
            weights[found] -= rate * slope / np.sqrt(squares[found])
            later = np.clip(-np.cumsum(by_cut[::-1])[::-1], -5, 5)
            change = np.concatenate([[later[0]], later[1:] * gaps])
            cut_squares += change**2
            cuts -= rate * change / np.sqrt(cut_squares)
    return OrdinalModel(weights, cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def grades(labels: DataFrame) -> DataFrame:
    """Rated ids: grade 0 for junk, 1 for sound text marked toxic, 2 for other sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.where(F.col("quality").isNotNull()).select("doc_id", grade.alias("grade"))


def fit_quality_model(documents: DataFrame, rated: DataFrame, levels: int = 3, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel | None:
    """Learn from documents that `rated` (doc_id, grade from 0 to levels - 1) names and that are not held out."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = list(_rows(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("grade").slice(block.first, len(block)), pa.array([f.astype(np.int32).tobytes() for f, _ in rows]),
                     pa.array([v.astype(np.float32).tobytes() for _, v in rows])],
                    ["grade", "found", "tf"],
                )

    sample = labelled_sample(documents, rated, "grade", per_grade).select(F.col("grade").cast("int").alias("grade"), "text")
    rows = sorted(sample.mapInArrow(features, "grade int, found binary, tf binary").collect())
    if not rows:
        return None
    vectors = [(np.frombuffer(r.found, np.int32), unit(np.frombuffer(r.tf, np.float32).astype(float))) for r in rows]
    return fit_ordinal(vectors, np.array([r.grade for r in rows]), levels)


def grade_documents(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """The documents with `expected_grade`, `p_kept_grade` (probability of grade 1 or more) and `keep`.

    A null or blank text has grade 0 and is not kept. Without a model every other text is kept, at the
    highest probability. Repeated rows get equal results. Columns of the input that carry one of the three
    names are replaced.
    """
    names = ["expected_grade", "p_kept_grade", "keep"]
    rows = documents.drop(*names)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                solid = np.concatenate([[0], np.cumsum(block.data > 0x20)])[block.bounds]
                for filled, row in zip(np.diff(solid) > 0, _rows(block), strict=True):
                    tails = known.tails(*row) if filled and known else np.full(KEPT_GRADE, float(filled))
                    found.append((float(tails.sum()), float(tails[KEPT_GRADE - 1])))
            expected, kept = (np.array(x, float) for x in (zip(*found, strict=True) if found else ((), ())))
            columns = [pa.array(expected), pa.array(kept), pa.array(kept >= KEPT_PROBABILITY)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    added = zip(names, (DoubleType(), DoubleType(), BooleanType()), strict=True)
    schema = StructType([*rows.schema.fields, *(StructField(name, kind) for name, kind in added)])
    return rows.mapInArrow(grade, schema)


def keep_good(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """The documents, all columns, that the model does not reject."""
    rows = numbered(documents, "text")
    return grade_documents(rows, model).where("keep").select(*rows.columns).toDF(*documents.columns)
