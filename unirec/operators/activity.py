"""The official activity of delivery stores, learned from the stores that the tax register contains.

A naive Bayes model over the words of a store's name, its category and its point. A store's own code is taken out of
every count before it is judged, so each prediction is one for an unseen store and no second training is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.operators.candidates import folded_names
from unirec.operators.linkage import stores_with_registry

# Weight of the overall share of a trait beside its counts within a code.
SMOOTHING = 1.0
# Traits whose counts every task holds: 5,000 with 200 codes each take 16 MB.
COMMON_TRAITS = 5000


def known_activities(delivery: DataFrame, registry: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """(slug, known_code): the smallest activity code of each store's register rows, if the code list has it."""
    smallest = stores_with_registry(delivery, registry).groupBy(F.col("s_slug").alias("slug")).agg(
        F.min("r_cnae_principal").alias("code")
    )
    listed = activity_codes.select(F.col("cnae_code").alias("known_code")).distinct()
    return smallest.join(listed, F.col("code") == F.col("known_code"), "left").select("slug", "known_code")


def _traits(delivery: DataFrame) -> Column:
    """What a store shows of its activity; never its tax id."""
    words = F.transform(F.filter(F.split(folded_names("name"), " "), lambda w: w != ""), lambda w: F.concat(F.lit("word:"), w))
    category = F.concat(F.lit("category:"), F.col("category"))
    point = F.concat(F.lit("point:"), F.col("latitude").cast("string"), F.lit(" "), F.col("longitude").cast("string"))
    return F.array_distinct(F.array_compact(F.concat(F.coalesce(words, F.array()), F.array(category, point))))


def _judge(own: str | None, seen: list[tuple], codes: list[str], n_code: np.ndarray) -> tuple[str | None, float | None]:
    """The best code for a store and its probability; ``seen`` has (stores, code numbers, stores by code) per trait.

    ``own``, the store's known code, is taken out of all counts first.
    """
    left, known = n_code.copy(), int(own is not None)
    at = codes.index(own) if known else -1
    left[at] -= known
    if not left.any():
        return None, None
    lift, shared, n_seen = np.zeros(len(codes)), np.zeros(len(codes), bool), 0
    for n_trait, numbers, counts in seen:
        if n_trait > known:
            n_seen += 1
            others = counts - (numbers == at) if known else counts
            # How much more often the trait goes with the code than with stores at large.
            lift[numbers] += np.log1p(others * ((n_code.sum() - known) / (SMOOTHING * (n_trait - known))))
            shared[numbers[others > 0]] = True
    shared[left.argmax()] = True
    found = np.nonzero(shared)[0]
    score = np.log(left[found]) + lift[found] - n_seen * np.log1p(left[found] / SMOOTHING)
    return codes[found[score.argmax()]], float(1 / np.exp(score - score.max()).sum())


def predict_activity(delivery: DataFrame, known: DataFrame) -> DataFrame:
    """(slug, known_code, predicted_code, probability) for every store; ``known`` is :func:`known_activities`.

    A store is compared with the codes of other stores that share a trait with it, and with their commonest code. Both
    results are NULL only if no other store has a known code.

    The counts of the ``COMMON_TRAITS`` traits that would take most room go to every task. Those of rarer traits, which
    have few codes, go to the stores that show them. So a store is judged in one place, and its codes are never rows.
    """
    stores = delivery.select("slug", _traits(delivery).alias("traits")).join(known, "slug", "left")
    # At most as long as the official list of activities.
    totals = known.where("known_code IS NOT NULL").groupBy("known_code").count().orderBy("known_code").collect()
    codes, n_code = [r[0] for r in totals], np.array([r[1] for r in totals], float)
    number = F.array_position(F.lit(codes) if codes else F.array().cast("array<string>"), F.col("known_code")).cast("int") - 1

    traits = stores.select("slug", "known_code", F.explode("traits").alias("trait"))
    counted = traits.where("known_code IS NOT NULL").groupBy("trait", number.alias("number")).agg(F.count("*").alias("n"))
    by_trait = counted.groupBy("trait").agg(
        F.sum("n").alias("n_trait"), F.collect_list("number").alias("numbers"), F.collect_list("n").alias("counts"))
    most = by_trait.orderBy(F.desc(F.col("n_trait") * F.size("numbers")), "trait").limit(COMMON_TRAITS).collect()
    common = {r.trait: (r.n_trait, np.array(r.numbers), np.array(r.counts, float)) for r in most}

    listed = delivery.sparkSession.createDataFrame([(t,) for t in common], "trait string")
    rare = traits.join(by_trait.join(F.broadcast(listed), "trait", "left_anti"), "trait").groupBy("slug").agg(
        F.collect_list(F.struct("trait", "n_trait", "numbers", "counts")).alias("rare"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, shown, few in zip(*(batch.column(c).to_pylist() for c in ("known_code", "traits", "rare"))):
                counts = {r["trait"]: (r["n_trait"], np.array(r["numbers"]), np.array(r["counts"], float)) for r in few or ()}
                seen = [common.get(t) or counts.get(t) for t in shown]
                found.append(_judge(own, [x for x in seen if x], codes, n_code))
            yield pa.RecordBatch.from_arrays([
                batch.column("slug"), batch.column("known_code"),
                pa.array([code for code, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64()),
            ], names=["slug", "known_code", "predicted_code", "probability"])

    return stores.join(rare, "slug", "left").select("slug", "known_code", "traits", "rare").mapInArrow(
        judge, "slug string, known_code string, predicted_code string, probability double")
