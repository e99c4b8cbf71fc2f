"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last returns their token ids.  Every
stage's result is written and read again, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.doc_order import has_repeated_ids
from feedlens.llm.mixing import mix_documents
from feedlens.llm.ngram_join import near_duplicates
from feedlens.llm.quality import KEEP_SCORE, fit_quality, score_quality
from feedlens.llm.repeats import without_repeats
from feedlens.llm.segmentation import segment_documents
from feedlens.llm.steps import write_step
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.where(F.col("score") >= KEEP_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near duplicates.

    A row delivered several times stays once.  Rows without a doc_id stay
    unless they are copies of a document that has one.
    """
    groups = near_duplicates(docs)
    spare = (groups.where("not (doc_id <=> component_id)")
             .select(F.col("doc_id").alias("spare_id"), F.col("text_key").alias("spare_key")).distinct())
    same = docs["doc_id"].eqNullSafe(spare["spare_id"]) & (F.xxhash64(docs["text"]) == spare["spare_key"])
    kept = docs.join(spare, same, "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"]) if has_repeated_ids(docs) else kept


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that already occur earlier in the corpus."""
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample of the documents in which sources, languages and topics have their target weights."""
    return mix_documents(docs).where("is_kept").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document's best segmentations, and their scores."""
    return segment_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    work = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_step(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs
