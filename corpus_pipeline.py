"""From raw documents to a training corpus, in five stages.

Each stage gets all documents that the one before kept, and its result is
written as Parquet and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontaminate, mixing, near_dedup, passages, toxicity
from feedloom.llm.storage import stored

PASSAGE_WORDS = 50
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, new: str) -> DataFrame:
    """The documents with the text in column ``new``; those that lost all of it go."""
    same = F.col("text").eqNullSafe(F.col(new))
    changed = {"text": F.col(new), "n_chars": F.when(same, F.col("n_chars")).otherwise(F.length(new))}
    return docs.where(same | (F.trim(F.col(new)) != "")).select(*[changed.get(c, F.col(c)).alias(c) for c in COLUMNS])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score of at least 0.5 go."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score_toxicity(docs.select(*COLUMNS), model).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    others = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(others, "pipeline"), "doc_id", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has are cut out."""
    return _with_text(passages.without_passages(docs.select(*COLUMNS), window=PASSAGE_WORDS), "rest.text")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages of the benchmark are cut out."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _with_text(decontaminate.find_passages(docs.select(*COLUMNS), benchmark), "found.clean_text")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn towards the target shares of sources, languages and topics."""
    drawn = mixing.with_sampling(docs.select(*COLUMNS)).where("sampling.sampled")
    return drawn.select(*COLUMNS, "sampling.topic", "sampling.probability")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("mixing", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "pipeline")
    return docs
