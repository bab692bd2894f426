"""Quality rules combined by weak supervision instead of requiring every rule to pass.

Each rule looks at one ratio of a document and votes good (1), bad (-1) or abstains (0). Which rules to
trust is learned without labels: expectation-maximisation over the vote patterns of all documents estimates,
per rule, how often it votes bad on good and on bad documents, and the posterior probability that a document
is good replaces an all-must-pass filter. There are at most 3^7 vote patterns however many documents there
are, so only pattern counts leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.llm.storage import stored
from unirec.llm.text import PROFILE, profile, text_bytes

KEEP_FROM = 0.5
# Prior of each rule's share of bad votes among good and among bad documents, with its weight as a share of all
# documents: a rule seldom objects to a good document, and little is assumed about bad ones. The weights grow
# with the data, so results do not drift with its size.
OBJECTS = {"good": (0.005, 0.5), "bad": (0.3, 0.002)}


def profiled(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the counts of ``PROFILE`` for every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([profile(x) for x in text_bytes(batch.column("text"))], np.int64)
            columns = [batch.column(k) for k in keys] + [pa.array(c) for c in counts.reshape(-1, len(PROFILE)).T]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, *PROFILE])

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keys] + [f"{c} long" for c in PROFILE])
    return docs.select(*keys, "text").mapInArrow(run, schema)


def votes() -> dict[str, F.Column]:
    """One vote per rule: the ratio, above which value it is bad and below which it is good."""

    def share(a: str, b: str) -> F.Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    word_length = F.abs(share("word_chars", "n_words") - 6.5)
    cased = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    rules = {
        "symbols": (share("n_symbols", "n_words"), 0.2, 0.05),
        "repeated_lines": (share("n_dup_lines", "n_lines"), 0.3, 0.1),
        "repeated_phrases": (share("n_repeat_words", "n_words"), 0.3, 0.15),
        "word_length": (word_length, 5.5, 4.0),
        "upper_case": (cased, 0.4, 0.2),
        "exclamations": (share("n_bangs", "n_words"), 0.3, 0.1),
        "digits": (share("n_digits", "word_chars"), 0.3, 0.15),
    }
    return {n: F.when(x > bad, -1).when(x < good, 1).otherwise(0) for n, (x, bad, good) in rules.items()}


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior probability of a good document for each vote pattern, by expectation-maximisation.

    Abstentions say nothing. The prior ties the good class to rules that rarely object, so the classes
    cannot swap; without any pattern the result is empty.
    """
    good = np.where((patterns < 0).any(1), 0.2, 0.95)
    for _ in range(steps):
        logs = []
        for name, weight in (("good", good * counts), ("bad", (1 - good) * counts)):
            objects, extra = OBJECTS[name][0], OBJECTS[name][1] * (counts.sum() + 1)
            bad = weight @ (patterns < 0) + extra * objects
            rate = bad / (weight @ (patterns != 0) + extra)
            prior = np.log((weight.sum() + 1) / (counts.sum() + 2))
            logs.append(prior + (patterns < 0) @ np.log(rate) + (patterns > 0) @ np.log1p(-rate))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            return new
        good = new
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, the rules' votes, ``quality`` (0 to 1), ``base_failed``, ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Repeated rows stay separate rows with
    equal results. ``base_failed`` marks texts under 50 words and texts more than half of whose words lie in
    repeated 3-word windows; they are dropped whatever the votes say, and the rules' rates are learned without them. An empty table gives an empty result.
    """
    spark, names = docs.sparkSession, list(votes())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = stored(profiled(docs, "doc_id").withColumns(votes()).withColumn("base_failed", failed), "votes")
    judged = F.count(F.when(~F.col("base_failed"), 1))
    seen = voted.groupBy(*names).agg(judged).collect()  # at most 3^7 rows
    patterns = np.array([r[:-1] for r in seen], np.int64).reshape(-1, len(names))
    posterior = fit_votes(patterns, np.array([r[-1] for r in seen], np.float64))
    table = spark.createDataFrame(
        [(*map(int, p), float(q)) for p, q in zip(patterns, posterior)],
        ", ".join(f"{n} int" for n in names) + ", quality double",
    )
    kept = ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)
    return voted.join(F.broadcast(table), names).withColumn("kept", kept)
