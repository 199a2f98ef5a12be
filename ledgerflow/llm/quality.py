"""Quality scoring by compression.

Two zstandard dictionaries are built, from good and from bad labelled text.  A text
that compresses better with the good one resembles good text.  The normalised difference
of the two sizes, together with the share that compression leaves at all (low for text
that repeats itself), is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import extended, text_blocks

#: Bytes compressed at a time, so that a long text is still judged by the dictionaries
#: and not by its own repetitions.
PIECE = 512
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries (see :func:`_dictionary`) and the calibration's weight for each feature."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """Dictionary of the passages that the texts' pieces share; the texts themselves if they are too few."""
    try:
        return zstandard.train_dictionary(size, [p for t in texts for p in _pieces(t)], level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join([b" " * 8, *texts])[-size:]


def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    found = []
    for content in (model.good, model.bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return found


def _features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """Inputs of the calibration: 1, size difference, share left, and the products of the last two."""
    pieces = _pieces(text)
    good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
    difference, left = 2 * (bad - good) / max(good + bad, 1), (good + bad) / 2 / max(len(text), 1)
    return [1.0, difference, left, left * left, difference * left]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton steps of limited length."""
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        step *= min(1.0, 5 / np.abs(step).max())
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def train_quality_model(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1_000,
                        dictionary_bytes: int = 110_000, chars_per_text: int = 20_000) -> QualityModel:
    """Model of ``docs`` (doc_id, text) by ``labels`` (doc_id, quality 0 or 1), from a bounded sample.

    Per label, ``texts_per_label`` labels are picked by a hash of doc_id; of longer texts the
    first ``chars_per_text`` characters count.  The first half of the sample fills the
    dictionaries, up to ``dictionary_bytes`` each, the second half calibrates the score.
    Null texts and labels teach nothing.  Without any labelled text every score is 0.5.
    """
    pick = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
              .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= texts_per_label))
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
            .select("quality", "n", F.substring("text", 1, chars_per_text).alias("excerpt"))
            .orderBy("quality", "n", "excerpt").collect())
    dictionaries, rest = {}, []
    for label in (0, 1):
        texts = [r.excerpt.encode() for r in rows if r.quality == label]
        half = -(-len(texts) // 2)
        dictionaries[label] = _dictionary(texts[:half], dictionary_bytes)
        rest += [(t, label) for t in texts[half:]]
    model = QualityModel(dictionaries[1], dictionaries[0], np.zeros(5))
    if rest:
        compressors = _compressors(model)
        model.weights = _fit_logistic(np.array([_features(t, compressors) for t, _ in rest]),
                                      np.array([label for _, label in rest], float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) to ``docs`` (any columns, with ``text``).

    The whole text counts.  A null text scores as an empty one, by the calibration's
    intercept alone.  An existing column ``score`` is replaced.
    """
    kept = docs.drop("score")
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        compressors = _compressors(model)
        for rows, texts in text_blocks(batches):
            raw = np.array([_features(t, compressors) for t in texts]) @ model.weights
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                             names=[*rows.schema.names, "score"])

    return kept.mapInArrow(score, extended(kept, "score double"))
