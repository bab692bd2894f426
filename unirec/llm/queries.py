"""Queries over the corpus tables of a folder; each takes (spark, source_dir) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirec.llm import dense_ranking, language_id, mixing, near_duplicates, quality_classifier, quality_rules
from unirec.llm import personal_data as private
from unirec.llm import repeated_passages as passages
from unirec.llm import segmentation, topk_search, url_filter
from unirec.llm import vector_codes as codes

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def rule_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its base counts, the base verdict and whether weak supervision keeps it."""
    return quality_rules.judge_quality(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the probability that its text is of good quality, learned from the labelled ones."""
    return quality_classifier.classify_quality(
        table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with its host, its path, the rule that fits its URL and the verdict, allow or block."""
    return url_filter.judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the words the mix takes of it."""
    return mixing.mix_report(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 50, the five others with the highest inner product."""
    return topk_search.top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as vocabulary pieces: its best segmentation, how the next best ones differ, and whether the
    pieces give its text back."""
    return segmentation.encode_and_check(table(spark, source_dir, "documents"), segmentation.load_vocabulary())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from the labelled documents that are not held out."""
    docs = table(spark, source_dir, "documents")
    held_out = quality_classifier.held_out()
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates, itself included."""
    return near_duplicates.near_duplicate_classes(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with how many of its bytes earlier documents already hold, and a digest of the rest."""
    return passages.find_repeats(table(spark, source_dir, "documents"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector with its code of one byte for each quarter and the error that the code leaves."""
    return codes.compress(table(spark, source_dir, "embeddings"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that share most with it by weighted terms."""
    return dense_ranking.rank_documents(table(spark, source_dir, "benchmark"), table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the e-mail and IP addresses, card numbers and phone numbers in its text."""
    return private.find_personal_data(table(spark, source_dir, "documents"))
