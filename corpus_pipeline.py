"""From raw documents to token ids: the stages a training corpus goes through, in order.

Documents that fit no known language go, boilerplate lines go, one document of
each near-duplicate group stays, documents with benchmark passages go, and the
rest is turned into token ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm import bpe, decontamination, language, lines, simhash
from closecast.llm.tables import corpus_table, staged

#: (name, function) of each stage; a function takes (spark, docs, base_dir).
STAGES = [
    ("language", language.drop_unknown_languages),
    ("boilerplate lines", lines.drop_source_boilerplate),
    ("near duplicates", simhash.keep_one_each),
    ("benchmark passages", decontamination.drop_benchmark_passages),
    ("token ids", bpe.tokenize),
]

#: Why a stage takes out documents, or parts of their texts.
REASONS = {
    "language": "the text fits no known language",
    "boilerplate lines": "many texts of the source have the line",
    "near duplicates": "a near copy stays",
    "benchmark passages": "the text holds a benchmark passage",
}


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep; each stage's result is written before the next."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs


def source_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many documents and characters each stage takes from each source, and why.

    One row per filtering stage and source that still has documents there, those
    without a source in a row of their own.  A null text has no characters.
    """
    docs, reports = corpus_table(spark, base_dir, "documents"), []
    for place, (name, stage) in enumerate(STAGES[:-1], 1):
        kept = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
        size = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")
        both = docs.select("source", size, F.lit(1).alias("sign")).union(kept.select("source", (-size), F.lit(-1)))
        reports.append(both.groupBy("source").agg(
            F.count_if(F.col("sign") > 0).alias("n_documents"), F.sum("sign").alias("n_removed"), F.sum("size").alias("n_characters_removed")
        ).select(F.lit(place).alias("place"), F.lit(name).alias("stage"), "*", F.lit(REASONS[name]).alias("reason")))
        docs = kept
    return reduce(DataFrame.union, reports)
