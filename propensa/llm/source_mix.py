"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic.  The cells'
token weights are raked to the target share of each source, then of each
language, then of each topic, again and again until all three hold; a cell
never gets more tokens than it has.  Targets beyond what a value has to give
are cut to what it has, and the others make up for it.  Each document is then drawn with the
probability that its cell needs.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.storage import saved

# Topics with the marks by which a text is told to be about them, first match first.
TOPICS = {
    "licences": ["Licen", "licen", "Copyright", "copyright", "©"],
    "software": ["http://", "https://", "token =", "def ", "();"],
    "contacts": ["@", "+1 (", "tel:"],
}


@dataclass(frozen=True)
class Mix:
    """``power`` flattens the shares of a column: a value with share s of all
    tokens aims at a share in proportion to s ** power.  ``shares`` names
    targets outright, as {column: {value: weight}}; values not named aim at
    nothing.  ``keep`` is the share of all tokens to draw, ``most`` that of any
    one value's tokens; ``tolerance`` is how far a share may be off its target."""

    power: dict[str, float] = field(default_factory=lambda: {"source": 0.7, "lang": 0.8, "topic": 0.9})
    shares: dict[str, dict[str, float]] = field(default_factory=dict)
    keep: float = 0.8
    most: float = 0.9
    tolerance: float = 0.01
    sweeps: int = 20
    seed: int = 7


def topic_of(text: Column) -> Column:
    topic = F.lit("general")
    for name, marks in reversed(TOPICS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | text.contains(mark)
        topic = F.when(found, name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    letters = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(letters, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def _targets(cells: DataFrame, column: str, mix: Mix, total: float) -> DataFrame:
    """(value, target tokens) for each value of ``column``."""
    sums = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").cast("double").alias("tokens"))
    if column in mix.shares:
        named = F.create_map(*(F.lit(x) for pair in mix.shares[column].items() for x in pair))
        aim = F.coalesce(named[F.col("value")].cast("double"), F.lit(0.0))
    else:
        aim = F.pow(F.col("tokens") / total, F.lit(mix.power[column]))
    sums = saved(sums.select("value", aim.alias("aim"), (F.col("tokens") * mix.most).alias("most")))
    # Tokens for each unit of aim: more, as long as more values give all they can.
    rate, before = 0.0, -1.0
    while rate > before:
        full = F.col("aim") * rate > F.col("most")
        given, aims = sums.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("aim")))).first()
        before, rate = rate, (total * mix.keep - (given or 0.0)) / aims if aims else rate
    return sums.select("value", F.least("most", F.col("aim") * rate).alias("target"))


def cell_weights(cells: DataFrame, mix: Mix) -> DataFrame:
    """``cells`` (the columns of the mix and ``tokens``) with ``weight``, the
    tokens to draw from each."""
    columns = list(mix.power)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    for c in columns:
        aims = _targets(cells, c, mix, total).withColumnsRenamed({"value": f"_{c}", "target": f"target_{c}"})
        cells = cells.join(aims, F.col(c).eqNullSafe(F.col(f"_{c}"))).drop(f"_{c}")
    cells = saved(cells.withColumn("weight", F.col("tokens") * mix.keep))
    for _ in range(mix.sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for c in columns:
            target = F.col(f"target_{c}")
            cells = cells.withColumn("now", F.sum("weight").over(Window.partitionBy(c)))
            raked = F.when(F.col("now") > 0, F.col("weight") * target / F.col("now")).otherwise(0.0)
            off = F.abs(F.col("now") - target) / F.greatest(target, F.lit(1.0))
            cells = cells.withColumns({"weight": F.least(F.col("tokens").cast("double"), raked), "off": F.greatest("off", off)})
        cells = saved(cells.drop("now"))
        off = cells.agg(F.max("off")).first()[0] or 0.0
        if off <= mix.tolerance:
            break
        cells = cells.drop("off")
    else:
        warnings.warn(f"the mix is {off:.1%} off a target after {mix.sweeps} sweeps: the targets contradict each other", stacklevel=2)
    return cells.select(*columns, "tokens", "weight")


def calibrated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", mix: Mix | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``drawn``.

    Columns of these names in ``docs`` are replaced.  Null is a value like any
    other in each column of the mix.  Texts without words weigh nothing and
    are not drawn.  The draw depends on id and text alone, so equal rows fare
    alike and a repeated run draws the same documents."""
    mix = mix or Mix()
    text = F.col(text_col)
    counted = docs.drop("n_tokens", "probability", "drawn").withColumns({"topic": topic_of(text), "n_tokens": token_count(text)})
    keys = list(mix.power)
    cells = saved(counted.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")))
    odds = cell_weights(cells, mix).select(
        *(F.col(k).alias(f"_{k}") for k in keys),
        F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("probability"),
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    draw = F.pmod(F.xxhash64(F.lit(mix.seed), F.col(id_col), text), F.lit(1 << 53)) / float(1 << 53)
    # The cells are far fewer than the documents: Spark sends them to every
    # task if their files are small, and joins on the keys if they are not.
    return counted.join(odds, same, "left").drop(*(f"_{k}" for k in keys)).withColumn("drawn", draw < F.col("probability"))


def sample(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", mix: Mix | None = None) -> DataFrame:
    """The documents drawn, with the columns of ``docs``."""
    return calibrated(docs, text_col, id_col, mix).where("drawn").select(*docs.columns)
