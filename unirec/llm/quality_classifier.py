"""A quality classifier on document statistics: kernel ridge regression by random Fourier features.

Cosines of random projections approximate a Gaussian kernel, so a non-linear fit becomes linear least squares.
Every partition sums its part of the normal equations and Spark adds the sums, so the fit reads all labelled
rows while Spark's driver only solves one system of ``WIDTH`` unknowns. Isotonic regression on labelled rows
that the fit has not seen turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.llm.quality_rules import profiled
from unirec.llm.storage import stored
from unirec.llm.text import PROFILE, profile, text_bytes

WIDTH = 128
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 2000
SEED = 11


def ratios(counts: np.ndarray) -> np.ndarray:
    """Bounded statistics, one row per document, from the counts of ``PROFILE``."""
    c = dict(zip(PROFILE, counts.reshape(-1, len(PROFILE)).T.astype(np.float64)))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]) / 4,
        np.minimum(c["word_chars"] / words, 20) / 4,
        np.minimum(c["n_symbols"] / words, 3),
        np.sqrt(c["n_symbols"] / chars) * 3,
        c["n_dup_lines"] / lines * 2,
        np.minimum(c["n_repeat_words"] / words, 1) * 2,
        c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1) * 2,
        c["n_digits"] / chars * 3,
        np.minimum(c["n_bangs"] / words, 2) * 2,
        np.minimum(c["n_stops"] / words, 1) * 3,
        c["n_distinct_words"] / words,
    ])


def fourier(x: np.ndarray) -> np.ndarray:
    """Random Fourier features with a constant, the same on every machine."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(x.shape[1], WIDTH - 1)) * KERNEL_WIDTH / np.sqrt(x.shape[1])
    waves = np.cos(x @ directions + rng.uniform(0, 2 * np.pi, WIDTH - 1)) * np.sqrt(2 / WIDTH)
    return np.column_stack([waves, np.ones(len(x))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


@dataclass(frozen=True)
class QualityModel:
    """Raw scores are linear in the Fourier features; ``levels`` at ``knots`` calibrate them."""

    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def raw(self, counts: np.ndarray) -> np.ndarray:
        return fourier(ratios(counts)) @ self.weights

    def score(self, counts: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(counts), self.knots, self.levels)


def _counts(frame: pd.DataFrame) -> np.ndarray:
    return frame[list(PROFILE)].to_numpy(np.int64)


def fit_quality(profiles: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from rows of ``profiles`` (doc_id and counts) whose ``doc_id`` has a ``quality`` in ``labels``.

    Callers leave held-out documents away. A document labelled several times counts with its mean label.
    Documents with an even CRC fit the regression, the others calibrate it. Without labels all scores are 0.5.
    """
    means = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("target"))
    known = stored(
        profiles.join(means, "doc_id").withColumn("_fit", F.crc32(F.reverse(F.col("doc_id").cast("string"))) % 2 == 0),
        "labelled",
    )
    cells = np.triu_indices(WIDTH)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, moment = np.zeros((WIDTH, WIDTH)), np.zeros(WIDTH)
        for frame in frames:
            z = fourier(ratios(_counts(frame)))
            gram += z.T @ z
            moment += z.T @ frame["target"].to_numpy()
        yield pd.DataFrame({"cell": np.arange(len(cells[0]) + WIDTH), "value": np.concatenate([gram[cells], moment])})

    sums = known.where("_fit").mapInPandas(equations, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    flat = np.zeros(len(cells[0]) + WIDTH)
    for cell, value in sums.collect():  # a fixed number of cells
        flat[cell] = value
    gram = np.zeros((WIDTH, WIDTH))
    gram[cells] = flat[:-WIDTH]
    gram = gram + np.triu(gram, 1).T
    rows = gram[-1, -1]
    weights = np.linalg.solve(gram + (RIDGE * rows + 1e-6) * np.eye(WIDTH), flat[-WIDTH:])
    model = QualityModel(weights, np.zeros(1), np.full(1, 0.5))

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins = np.clip((model.raw(_counts(frame)) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            yield pd.DataFrame({"bin": bins, "target": frame["target"]})

    seen = known.where("not _fit").mapInPandas(binned, "bin int, target double").groupBy("bin")
    table = sorted(seen.agg(F.avg("target"), F.count("*")).collect())  # at most BINS rows
    if not table or not rows:
        return model
    bins, means_, sizes = map(np.array, zip(*table))
    return QualityModel(weights, (bins + 0.5) * 2 / BINS - 0.5, isotonic(means_, sizes))


def score_profiles(profiles: DataFrame, model: QualityModel, *keys: str) -> DataFrame:
    """``keys`` of ``profiles`` with ``score``, the calibrated probability of good quality."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in PROFILE])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(model.score(counts))], names=[*keys, "score"]
            )

    kinds = dict(profiles.dtypes)
    return profiles.mapInArrow(run, ", ".join([f"`{k}` {kinds[k]}" for k in keys] + ["score double"]))


def held_out() -> F.Column:
    """A third of the documents, chosen by the CRC of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``; other columns are
    ignored. Scores depend on the text alone: equal texts get equal scores and null counts as an empty text.
    """
    profiles = stored(profiled(docs, "doc_id").withColumn("held_out", held_out()), "profiles")
    model = fit_quality(profiles.where("not held_out"), labels)
    scored = score_profiles(profiles, model, "doc_id", "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``at_least``."""
    model = fit_quality(profiled(docs.where(~held_out()), "doc_id"), labels)
    return docs.mapInArrow(_passing(model, at_least), docs.schema)


def _passing(model: QualityModel, at_least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([profile(x) for x in text_bytes(batch.column("text"))], np.int64)
            yield batch.filter(pa.array(model.score(counts) >= at_least))

    return run
