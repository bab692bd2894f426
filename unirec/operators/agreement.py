"""How often linked records of two sources say the same, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.operators.candidates import folded_names
from unirec.operators.linkage import best_registry_match, orphan_places, places_with_usage

ATTRIBUTES = ("name", "street_name", "street_number", "district", "city", "state", "zipcode")


def _described(**columns: str) -> Column:
    """One struct of the attributes, NULL if empty, each with its folded form; ``columns`` are those named otherwise."""
    values = {c: F.nullif(F.col(columns.get(c, c)), F.lit("")) for c in ATTRIBUTES}
    return F.struct(*(F.struct(v.alias("value"), folded_names(v).alias("folded")).alias(c) for c, v in values.items()))


def _agreement(pair: str, linked: DataFrame) -> DataFrame:
    """The counts per attribute over linked records ``a`` and ``b``; seven rows, also if nothing is linked."""
    counts = []
    for c in ATTRIBUTES:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        filled = a["value"].isNotNull() & b["value"].isNotNull()
        counts.append(F.struct(
            F.lit(c).alias("attribute"), F.count("*").alias("linked"), F.count_if(filled).alias("both_filled"),
            F.count_if(a["value"] == b["value"]).alias("equal"), F.count_if(a["folded"] == b["folded"]).alias("equal_folded"),
        ))
    return linked.agg(F.array(*counts).alias("counts")).select(F.lit(pair).alias("pair"), F.inline("counts"))


def source_agreement(places: DataFrame, delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """(pair, attribute, linked, both_filled, equal, equal_folded) for the three kinds of links between cleaned sources.

    Stores are linked with the register by tax id ('ifood-rfb') and with listings by point ('ifood-google'); listings
    that no store uses are linked with the register by address ('google-rfb'). ``equal_folded`` ignores accents, case
    and punctuation. Linked rows are counted as the joins give them and stored nowhere.
    """
    registered = registry.withColumn("name", F.coalesce("name", "real_name")).select("cnpj", _described(zipcode="cep").alias("b"))
    by_tax_id = delivery.where("cnpj IS NOT NULL").select("cnpj", _described().alias("a")).join(registered, "cnpj")
    point = ["latitude", "longitude"]
    stores, listings = (df.dropna(subset=point).select(*point, _described().alias(side)) for df, side in ((delivery, "a"), (places, "b")))
    by_point = stores.join(listings, point)
    matched = best_registry_match(orphan_places(places_with_usage(delivery, places)), registry).where("w_cnpj IS NOT NULL")
    # The register's street and district were joined on, so they are the listing's.
    theirs = _described(name="w_name", street_number="w_street_number", city="w_city", state="w_state", zipcode="w_cep")
    by_address = matched.withColumn("w_name", F.coalesce("w_name", "w_real_name")).select(_described().alias("a"), theirs.alias("b"))
    return (
        _agreement("ifood-rfb", by_tax_id).unionByName(_agreement("ifood-google", by_point))
        .unionByName(_agreement("google-rfb", by_address))
    )
