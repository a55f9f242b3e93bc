"""Ways through the site that often lead to the opening of a deposit."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import lineage
from propensa.sources import sessions

# A sequence counts if one of so many converting sessions contains it.
ONE_OF = 20


def frequent_sequences(journeys: DataFrame, least: int) -> DataFrame:
    """(sections, converting) for all sequences that at least ``least`` of the
    converting ``journeys`` (journey, converting, other) contain."""
    wanted = journeys.where("converting > 0 and size(journey) > 0")
    found = wanted.agg(F.sum("converting"), F.max(F.size("journey"))).first()
    if not found[0] or found[0] < least:
        return journeys.sparkSession.createDataFrame([], "sections array<string>, converting bigint")
    # The share is compared as a rounded number: ask for a little less, then count.
    mining = PrefixSpan(minSupport=(least - 0.5) / found[0], maxPatternLength=found[1], sequenceCol="steps")
    steps = F.transform("journey", lambda s: F.array(s))
    each = wanted.select(steps.alias("steps"), F.explode(F.array_repeat(F.lit(0), F.col("converting").cast("int"))))
    patterns = mining.findFrequentSequentialPatterns(each.select("steps"))
    return patterns.where(F.col("freq") >= least).select(F.flatten("sequence").alias("sections"), F.col("freq").alias("converting"))


def contains(journey: str, sections: str) -> F.Column:
    """Whether the sections occur in the journey in their order."""
    step = lambda n, s: n + F.coalesce(F.get(F.col(sections), n) == s, F.lit(False)).cast("int")
    return F.aggregate(journey, F.lit(0), step) == F.size(sections)


def conversion_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of sections that one in 20 converting sessions went through
    before the deposit was opened, with the converting and the other sessions
    that contain them.

    Sessions with the same journey are counted together first, so that each
    different journey is looked at once."""
    clean = sessions.clean(
        spark,
        tables_dir,
        converted=sessions.successes(config.CONVERSION_CATEGORY) > 0,
        sections=sessions.sections_before(config.CONVERSION_CATEGORY),
    )
    moved = F.filter("sections", lambda s, i: (i == 0) | (s != F.get(F.col("sections"), i - 1)))
    journeys = lineage.cut(
        clean.groupBy(F.coalesce(moved, F.array().cast("array<string>")).alias("journey")).agg(
            F.count_if("converted").alias("converting"), F.count_if(~F.col("converted")).alias("other")
        )
    )
    converting = journeys.agg(F.sum("converting")).first()[0] or 0
    found = lineage.cut(frequent_sequences(journeys, max(1, -(-converting // ONE_OF))))
    # Any journey that contains a sequence contains its first section.
    others = journeys.where("other > 0").select("journey", "other", F.explode(F.array_distinct("journey")).alias("first"))
    counted = (
        found.withColumn("first", F.get("sections", F.lit(0)))
        .join(others, "first")
        .where(contains("journey", "sections"))
        .groupBy("sections")
        .agg(F.sum("other").alias("other"))
    )
    return found.join(counted, "sections", "left").select("sections", "converting", F.coalesce("other", F.lit(0)).cast("bigint").alias("other"))
