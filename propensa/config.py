"""Fixed vocabulary of the workload: dimension indexes, event names, tokens,
window offsets and feature roles.

The values mirror the analytics export the jobs read and the model input layout
the stored forests were trained with; changing them changes results.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Session-level custom dimension indexes.
DIM_USER_TYPE = 2
DIM_USER_ID = 19
DIM_INVESTOR = 35
DIM_PORTFOLIO = 36
# Hit-level custom dimension index of the site section.
HIT_DIM_SECTION = 4

# Session dimensions whose repetition makes a session invalid.
VALIDATED_DIMENSIONS = (DIM_USER_TYPE, DIM_USER_ID, DIM_INVESTOR, DIM_PORTFOLIO)

# Event categories and the action that makes them count.
TRANSFER_CATEGORY = "OP :: Transferencias a terceros"
CONVERSION_CATEGORY = "OP :: Constituir plazo fijo"
SUCCESS_ACTION = "Success"

# Site section flagged as the investment area.
INVESTMENT_SECTION = "inversiones"

# Portfolio vocabulary: the "no holdings" marker, its normalised form and the
# nine holding tokens, in feature-column order.
NO_HOLDINGS_RAW = "sin tenencia"
NO_HOLDINGS = "sin_tenencia"
HOLDING_TOKENS = (
    "acciones-ars",
    "plazos-fijos-usd",
    "plazos-fijos-ars",
    "bonos-usd",
    "bonos-ars",
    "fima-usd",
    "fima-ars",
    "cedears-ars",
    "cedears-usd",
)
HOLDING_COLUMNS = tuple(t.replace("-", "_") for t in HOLDING_TOKENS)

# Defaults for missing profile values, and the user-type coding.
USER_TYPE_MISSING = "NULL"
INVESTOR_MISSING = "no"
INVESTOR_YES = "si"
USER_TYPE_CODES = (("MASIVO", 1), ("EMINENT", 2))
USER_TYPE_OTHER = 3

# Column order of the scoring feature table.
FEATURE_COLUMNS = (
    "query_date",
    "user_id",
    "n_portfolios",
    *HOLDING_COLUMNS,
    "inversor",
    "user_type",
    "pf",
    "transferencias",
    "distinct_sections",
    "seccion_inversiones",
)
TRAINING_COLUMNS = (*FEATURE_COLUMNS, "label")

# Model input roles, in slot order: three standardised counts, the one-hot
# user type, then the passthrough flags.
SCALED_FEATURES = ("transferencias", "distinct_sections", "pf")
CATEGORICAL_FEATURE = "user_type"
PASSTHROUGH_FEATURES = (
    "acciones_ars",
    "bonos_usd",
    "bonos_ars",
    "plazos_fijos_usd",
    "plazos_fijos_ars",
    "fima_usd",
    "fima_ars",
    "cedears_ars",
    "cedears_usd",
    "inversor",
    "seccion_inversiones",
)


@dataclass(frozen=True)
class Window:
    """Inclusive day range relative to an anchor: anchor-start .. anchor-end."""

    start: int
    end: int

    def bounds(self, anchor: dt.date) -> tuple[dt.date, dt.date]:
        return anchor - dt.timedelta(days=self.start), anchor - dt.timedelta(days=self.end)


TRAINING_FEATURE_WINDOW = Window(68, 8)
TRAINING_LABEL_WINDOW = Window(7, 1)
SCORING_FEATURE_WINDOW = Window(60, 1)
OUTCOME_WINDOW = Window(7, 1)

# Evaluation looks at the scores stored this many days before its anchor.
EVALUATION_LAG_DAYS = 7

# Thresholds: weekly evaluation counts a score of exactly 0.5 as class 1,
# the holdout check after training counts it as class 0.
WEEKLY_THRESHOLD = 0.5
HOLDOUT_THRESHOLD = 0.5

# Training recipe.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
UNDERSAMPLE_RATIO = 0.4
SMOTE_NEIGHBORS = 5
# Rows that one group of trees is fitted on at most; with more, a forest has
# several groups.
FOREST_ROWS = 500_000
FOREST_TREES = 100
FOREST_MAX_DEPTH = 30  # the deepest tree MLlib builds
FOREST_SEED = 42

MODEL_NAME_FORMAT = "model-{date}.pkl"


def model_name(training_date: dt.date) -> str:
    return MODEL_NAME_FORMAT.format(date=training_date.isoformat())


@dataclass(frozen=True)
class SampleRun:
    """Anchors of the bundled sample run: the last scored week of the session
    span and the monthly training run that precedes it."""

    week: dt.date = dt.date(2024, 6, 30)
    training_date: dt.date = dt.date(2024, 6, 3)
    model_date: dt.date = dt.date(2024, 6, 16)  # when the model that scores the week was trained
    span_start: dt.date = dt.date(2024, 1, 1)
    span_end: dt.date = dt.date(2024, 6, 30)


SAMPLE = SampleRun()


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
