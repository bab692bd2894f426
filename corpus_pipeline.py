"""From raw documents to training tokens: the stages of the corpus pipeline and how to run them.

Every stage takes (spark, docs, source_dir) and returns a DataFrame, which is written before the next stage reads it.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unirec.llm import mixing, near_duplicates, quality_classifier, repeated_passages, segmentation
from unirec.llm.queries import table
from unirec.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, table(spark, source_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold; documents of which nothing is left go."""
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Segment every text into the ids of a SentencePiece vocabulary."""
    return segmentation.encode(docs, segmentation.load_vocabulary(), keys=("doc_id", "source"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name}")
    return docs
