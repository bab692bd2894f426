"""URL filtering: host and path rules first, gradient-boosted trees on lexical features for the rest.

The rules label part of the URLs. One half of those gives block rates per host suffix, the other half trains the
trees, so the label of a URL that trains never reaches its features. The rates count every URL of their half; only
the rows that train the trees are a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.llm.storage import stored

SUFFIXES = {"suffix": 1, "domain": 2}  # how many of the host's last labels each has
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens",
    "entropy", "parameters", "fragment", "secure", "suffix_rate", "domain_rate",
)


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path``; both are empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"(?s)^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": lower, "path": path}


def matching_rule(rules: list[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), else null. Meant for a short hand-written list."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        host = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        fits = host & F.startswith(F.col("path"), F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_entropy(text: Column) -> Column:
    """Bits per character, over letters without case, digits and one class for all other characters."""
    lower, size = F.lower(text), F.greatest(F.length(text), F.lit(1))
    counts = [F.length(lower) - F.length(F.replace(lower, F.lit(c))) for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    counts.append(F.length(F.regexp_replace(lower, "[a-z0-9]+", "")))
    bits = F.transform(F.array(*counts), lambda n: F.when(n > 0, -(n / size) * F.log2(n / size)).otherwise(0.0))
    return F.aggregate(bits, F.lit(0.0), lambda a, b: a + b)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of the URL itself; a null URL counts as an empty one."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))

    def count(column: Column | str, char: str) -> Column:
        return F.length(column) - F.length(F.replace(column, F.lit(char)))

    query = F.when(F.instr(url, "?") > 0, F.substring_index(url, "?", -1)).otherwise("")
    columns = {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), "."), "hyphens": count(F.col("host"), "-"),
        "digit_ratio": 1 - F.length(F.regexp_replace(url, "[0-9]+", "")) / size, "entropy": character_entropy(url),
        "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0),
        "fragment": F.contains(url, F.lit("#")), "secure": F.startswith(url, F.lit("https:")),
    }
    suffixes = {name: F.substring_index("host", ".", -labels) for name, labels in SUFFIXES.items()}
    return urls.withColumns({k: v.cast("double") for k, v in columns.items()} | suffixes)


def block_rates(labelled: DataFrame) -> dict[str, DataFrame]:
    """For each kind of suffix a table of its smoothed block rates over all ``labelled`` URLs."""
    rate = (F.sum("label") + 1) / (F.count("*") + 2)
    return {name: stored(labelled.groupBy(name).agg(rate.alias(f"{name}_rate")), f"{name}-rates") for name in SUFFIXES}


def with_block_rates(urls: DataFrame, rates: dict[str, DataFrame]) -> DataFrame:
    """Adds the block rates of each URL's suffixes; an unknown suffix counts as undecided."""
    for name, table in rates.items():
        urls = urls.join(table, name, "left").fillna(0.5, [f"{name}_rate"])
    return urls


def judge_urls(pages: DataFrame, rules: list[Rule], max_labelled: int = 100_000) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (``allow`` or ``block``) and ``decided_by``.

    ``pages`` needs page_id and url. About ``max_labelled`` of the URLs that rules decide, chosen by hash, train
    the trees. If the rules give labels of one kind only, the other URLs get that verdict; without any they are
    allowed. Repeated rows stay separate rows with equal results; an empty table gives an empty one.
    """
    split = pages.select("page_id", "url").withColumns(split_url(F.col("url")))
    urls = stored(lexical_features(split).withColumn("_rule", matching_rule(rules)), "urls")
    labelled = urls.where("_rule is not null").withColumns(
        {"label": (F.col("_rule.verdict") == "block").cast("double"), "_draw": F.xxhash64("page_id", "url")}
    )
    trains = F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2)) == 1
    blocked, known, training = labelled.agg(
        F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*"), F.count_if(trains)
    ).first()
    if 0 < blocked < known and training:
        chosen = labelled.where(trains & (F.pmod("_draw", F.lit(training)) < max_labelled))
        rates = block_rates(labelled.where(~trains))
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7)
        model = trees.fit(assemble(with_block_rates(chosen, rates)).select("features", "label"))
        judged = model.transform(assemble(with_block_rates(urls, rates)))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        judged, guess = urls, F.lit("block" if 2 * blocked > known else "allow")
    return judged.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), guess).alias("verdict"),
        F.when(F.col("_rule").isNull(), "trees").otherwise("rule").alias("decided_by"),
    )
