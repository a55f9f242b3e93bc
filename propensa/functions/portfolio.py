"""Portfolio text (session dimension 36) to holding count and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa import config


def normalize(raw: Column) -> Column:
    """Replace every "sin tenencia" by "sin_tenencia", then drop exactly one
    leading space.  NULL stays NULL; other spacing is kept on purpose because
    it changes the holding count."""
    replaced = F.replace(raw, F.lit(config.NO_HOLDINGS_RAW), F.lit(config.NO_HOLDINGS))
    return F.when(replaced.startswith(" "), F.substring(replaced, 2, 1 << 30)).otherwise(replaced)


def holding_count(portfolio: Column) -> Column:
    """0 for NULL or exactly "sin_tenencia"; otherwise the number of pieces when
    split on single spaces, empty pieces included ('' counts 1)."""
    pieces = F.array_size(F.split(portfolio, " ", -1))
    return (
        F.when(portfolio.isNull() | (portfolio == F.lit(config.NO_HOLDINGS)), F.lit(0))
        .otherwise(pieces)
        .cast("bigint")
    )


def holding_flag(portfolio: Column, token: str) -> Column:
    """1 when the token occurs as a case-sensitive substring, else 0 (NULL gives 0)."""
    return F.when(F.contains(portfolio, F.lit(token)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def holding_flags(portfolio: Column) -> list[Column]:
    return [
        holding_flag(portfolio, token).alias(name)
        for token, name in zip(config.HOLDING_TOKENS, config.HOLDING_COLUMNS)
    ]
