"""Model input preparation: three standardised counts, the one-hot user type
and eleven passthrough flags, in that slot order.

Fitting is one aggregation (means, population deviations and the observed
user-type codes); only those few numbers reach the driver.  The fitted
preparation is expressed as a ``SQLTransformer`` with literal statistics, so
it is saved inside the model's ``PipelineModel`` with built-in stages only,
and as a slot table stored beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config

SLOT_SCHEMA = "slot bigint, feature string, kind string, category bigint, mean double, sd double"


def _num(x: float) -> str:
    """A double literal that survives any exponent form."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


@dataclass(frozen=True)
class Preparation:
    means: tuple[float, ...]
    sds: tuple[float, ...]
    categories: tuple[int, ...]

    @property
    def width(self) -> int:
        return len(config.SCALED_FEATURES) + len(self.categories) + len(config.PASSTHROUGH_FEATURES)

    # -------------------------------------------------------------- slots
    def slots(self) -> list[tuple]:
        rows = []
        for name, mean, sd in zip(config.SCALED_FEATURES, self.means, self.sds):
            rows.append((len(rows), name, "scaled", None, float(mean), float(sd)))
        for code in self.categories:
            rows.append((len(rows), config.CATEGORICAL_FEATURE, "one_hot", int(code), None, None))
        for name in config.PASSTHROUGH_FEATURES:
            rows.append((len(rows), name, "passthrough", None, None, None))
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slots(), SLOT_SCHEMA)

    @staticmethod
    def from_frame(frame: DataFrame) -> "Preparation":
        rows = sorted(frame.collect(), key=lambda r: r["slot"])
        scaled = [r for r in rows if r["kind"] == "scaled"]
        return Preparation(
            tuple(r["mean"] for r in scaled),
            tuple(r["sd"] for r in scaled),
            tuple(r["category"] for r in rows if r["kind"] == "one_hot"),
        )

    # -------------------------------------------------------------- columns
    def scaled(self) -> list[Column]:
        return [
            (
                F.lit(0.0)
                if sd == 0
                else (F.col(name).cast("double") - F.lit(mean)) / F.lit(sd)
            ).alias(f"{name}_scaled")
            for name, mean, sd in zip(config.SCALED_FEATURES, self.means, self.sds)
        ]

    def one_hot(self) -> list[Column]:
        code = F.col(config.CATEGORICAL_FEATURE)
        return [
            F.when(code == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{config.CATEGORICAL_FEATURE}_{c}")
            for c in self.categories
        ]

    def checked_user_type(self) -> Column:
        """Fails the job on a user-type code that had no slot at fit time."""
        code = F.col(config.CATEGORICAL_FEATURE)
        return F.when(code.isin(*self.categories), code).otherwise(
            F.raise_error(F.concat(F.lit("user_type code without a slot: "), code.cast("string")))
        )

    def vector(self) -> Column:
        """The model input as ``array<double>`` in slot order."""
        passthrough = [F.col(c).cast("double") for c in config.PASSTHROUGH_FEATURES]
        code = self.checked_user_type()
        one_hot = [F.when(code == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in self.categories]
        return F.array(*self.scaled(), *one_hot, *passthrough)

    def units(self) -> list[float]:
        """What one more of a count, or a set flag, adds to each slot."""
        return [1 / sd if sd else 1.0 for sd in self.sds] + [1.0] * (self.width - len(self.sds))

    def transform(self, df: DataFrame, *keep: str) -> DataFrame:
        return df.select(*keep, self.vector().alias("features"))

    # -------------------------------------------------------------- saved form
    def slot_names(self) -> list[str]:
        return [f"slot_{i:02d}" for i in range(self.width)]

    def statement(self) -> str:
        """SQL of the saved preparation: one double column per slot.  A user type
        without a slot has 0 in all slots of user types."""
        exprs = []
        for name, mean, sd in zip(config.SCALED_FEATURES, self.means, self.sds):
            exprs.append(
                "0.0D" if sd == 0 else f"(CAST({name} AS DOUBLE) - {_num(mean)}) / {_num(sd)}"
            )
        for c in self.categories:
            exprs.append(f"CASE WHEN user_type = {c} THEN 1.0D ELSE 0.0D END")
        for name in config.PASSTHROUGH_FEATURES:
            exprs.append(f"CAST({name} AS DOUBLE)")
        cols = ", ".join(f"{e} AS {n}" for e, n in zip(exprs, self.slot_names()))
        return f"SELECT *, {cols} FROM __THIS__"

    def transformer(self) -> SQLTransformer:
        return SQLTransformer(statement=self.statement())


def fit(rows: DataFrame) -> Preparation:
    """Means and population deviations of the scaled counts and the sorted
    distinct user-type codes, in one aggregation."""
    aggs = []
    for name in config.SCALED_FEATURES:
        aggs += [F.avg(F.col(name).cast("double")), F.stddev_pop(F.col(name).cast("double"))]
    row = rows.agg(*aggs, F.array_sort(F.collect_set(config.CATEGORICAL_FEATURE))).first()
    n = len(config.SCALED_FEATURES)
    means = tuple(float(row[2 * i] or 0.0) for i in range(n))
    sds = tuple(float(row[2 * i + 1] or 0.0) for i in range(n))
    return Preparation(means, sds, tuple(int(c) for c in row[2 * n]))


def from_frame(slots: DataFrame) -> Preparation:
    """The preparation whose slot table (see ``Preparation.to_frame``) is given."""
    rows = slots.orderBy("slot").collect()
    scaled = {r["feature"]: r for r in rows if r["kind"] == "scaled"}
    return Preparation(
        tuple(scaled[f]["mean"] for f in config.SCALED_FEATURES),
        tuple(scaled[f]["sd"] for f in config.SCALED_FEATURES),
        tuple(r["category"] for r in rows if r["kind"] == "one_hot"),
    )


class Preparer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """The unfitted preparation as an MLlib stage.

    It can be saved inside an unfitted ``Pipeline`` and loaded elsewhere;
    fitting it on a feature table yields the ``SQLTransformer`` of the
    fitted preparation, so ``Pipeline([Preparer(), VectorAssembler(...),
    RandomForestClassifier(...)])`` describes the whole model.
    """

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return fit(dataset).transformer()
