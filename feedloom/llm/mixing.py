"""Sampling a corpus towards target shares of sources, languages and topics.

The tokens of the corpus are counted per combination (cell). Iterative
proportional fitting rakes those counts to one set of target shares after
another until all hold at once. What a cell gained or lost is the rate of its
documents, scaled so that a given share of all tokens is kept, and a hash of
the id decides which documents are drawn.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.storage import stored

LOG = logging.getLogger("feedloom.mixing")

MARGINS = ("source", "lang", "topic")
NONE = "(none)"
# Target shares are the present ones to this power: small groups gain, none is cut off.
TEMPER = 0.7
KEPT = 0.5  # share of the corpus's tokens that a sample holds
TOLERANCE = 0.001
ROUNDS = 30


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of the text: tables, legal notices,
    contact pages, web addresses, or prose."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("license") | text.contains("copyright"), "legal")
        .when(text.contains("@"), "contact")
        .when(text.contains("http"), "links")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, margins: tuple[str, ...] = MARGINS, power: float = TEMPER) -> dict[str, DataFrame]:
    """Per margin a table (``value``, ``share``): the present token shares to ``power``, scaled to 1."""
    targets = {}
    for margin in margins:
        sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        total = sums.agg(F.sum("share")).first()[0] or 1.0
        targets[margin] = stored(sums.withColumn("share", F.col("share") / total), "mixing")
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (the margins and ``tokens``) plus ``weight``: shares of tokens that add up to
    the target shares of every margin. It stops when no share moves by more
    than ``tolerance`` of itself in a round, or after ``rounds`` rounds (targets can
    contradict each other). A value without a target gets no weight."""
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    for _ in range(rounds):
        cells = cells.withColumn("moved", F.lit(0.0))
        for margin, target in targets.items():
            sums = cells.groupBy(margin).agg(F.sum("weight").alias("present"))
            factors = sums.join(target.withColumnRenamed("value", margin), margin, "left").select(
                margin, F.when(F.col("present") > 0, F.coalesce("share", F.lit(0.0)) / F.col("present")).otherwise(0.0).alias("factor")
            )
            cells = cells.join(factors, margin).withColumn("weight", F.col("weight") * F.col("factor")).withColumn(
                "moved", F.greatest("moved", F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))
            ).drop("factor")
        cells = stored(cells, "mixing")
        moved = cells.agg(F.max("moved")).first()[0] or 0.0
        if moved <= tolerance:
            break
    else:
        LOG.warning("after %d rounds, shares still move by up to %.2g of themselves: the targets contradict each other", rounds, moved)
    return cells.drop("moved")


def rate_factor(cells: DataFrame, kept: float) -> float:
    """The factor on each cell's ``weight / tokens`` at which, with 1 as the largest
    probability, ``kept`` of all tokens are expected in the sample.

    Cells that reach 1 are kept whole, and the others share what is left. That can
    lift more cells to 1, so it is repeated until no further one gets there."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    factor, whole = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(factor) >= F.col("tokens")
        n, tokens, weight = cells.agg(
            F.count_if(full), F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n <= whole or not weight:
            return factor
        factor, whole = max(factor, (kept * total - tokens) / weight), n


def with_sampling(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", power: float = TEMPER, kept: float = KEPT,
    targets: dict[str, DataFrame] | None = None, topic: Column | None = None, out: str = "sampling",
) -> DataFrame:
    """``docs`` plus the struct ``sampling``: ``source``, ``lang``, ``topic``, ``tokens`` (words), ``probability`` and
    whether the document is ``sampled``.

    ``targets`` has a table (``value``, ``share``) for each margin whose shares are given; the others
    get their present shares to ``power``. ``topic`` says what a document is about, by default ``topic_of``.

    The sample is expected to hold ``kept`` (0 to 1) of all tokens. Probabilities are
    in proportion to what raking gave the document's cell, up to 1: a cell too small
    for its target is kept whole, and ``achieved_shares`` tells how near the targets are.
    A null source, language or topic is a value of its own, ``(none)``. Documents without words
    carry no tokens and are never sampled. Rows with equal ids are drawn together.

    The documents are read twice, and no join brings them back to themselves.
    """
    value = lambda column, name: F.coalesce(column.cast("string"), F.lit(NONE)).alias(name)
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    about = topic_of(F.col(text)) if topic is None else topic
    described = F.struct(value(F.col("source"), "source"), value(F.col("lang"), "lang"), value(about, "topic"), words.alias("tokens"))
    docs = docs.drop(out)
    cells = docs.select(described.alias(out)).select(f"{out}.*").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "mixing")
    raked = rake(cells, tempered_targets(cells, power=power) | (targets or {}))
    rate = F.least(F.lit(1.0), F.lit(rate_factor(raked, kept)) * F.col("weight") / F.col("tokens"))
    rates = stored(raked.select(F.struct(*MARGINS).alias("__cell"), rate.alias("__rate")), "mixing")
    cell = F.struct(*[F.col(f"{out}.{m}").alias(m) for m in MARGINS])
    chance = F.when(F.col(f"{out}.tokens") > 0, F.coalesce("__rate", F.lit(0.0))).otherwise(0.0)
    # The hash's upper 53 bits, as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit("mixing")), 11) / F.lit(float(1 << 53))
    with_cell = docs.withColumn(out, described).withColumn("__cell", cell)
    drawn = F.struct(f"{out}.*", chance.alias("probability"), (draw < chance).alias("sampled"))
    return with_cell.join(rates, "__cell", "left").withColumn(out, drawn).drop("__cell", "__rate")


def sampling_rates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Per document its id (``doc_id``) and the fields of ``with_sampling``, which takes the same ``options``."""
    return with_sampling(docs, doc_id, **options).select(F.col(doc_id).alias("doc_id"), "sampling.*")


def achieved_shares(rates: DataFrame, power: float = TEMPER) -> DataFrame:
    """For the result of ``sampling_rates``, per ``margin`` and ``value``: the share of tokens
    at ``present``, the ``target``, and the share ``expected`` and ``sampled`` in the sample."""
    cells = stored(
        rates.groupBy(*MARGINS).agg(
            F.sum("tokens").alias("tokens"),
            F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
            F.sum(F.when(F.col("sampled"), F.col("tokens")).otherwise(0)).alias("sampled"),
        ).where("tokens > 0"),
        "mixing",
    )
    totals = cells.agg(F.sum("tokens"), F.sum("expected"), F.sum("sampled")).first()
    share = lambda name, total: (F.sum(name) / F.lit(float(total or 1))).alias(name)
    found = None
    for margin, target in tempered_targets(cells, power=power).items():
        sums = cells.groupBy(F.col(margin).alias("value")).agg(*map(share, ("tokens", "expected", "sampled"), totals))
        shares = sums.join(target, "value").select(
            F.lit(margin).alias("margin"), "value", F.col("tokens").alias("present"), F.col("share").alias("target"), "expected", "sampled"
        )
        found = shares if found is None else found.unionByName(shares)
    return found


def document_sampling(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability in the target mixture, and whether it was drawn."""
    return sampling_rates(spark.read.parquet(f"{tables}/documents.parquet"))
