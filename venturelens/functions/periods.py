"""Founding-year schemes used to split and slice the modelling table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def years(first: int, last: int) -> list[int]:
    return list(range(first, last + 1))


# Year-based train / validation / test splits. The tree scheme's validation
# and test lists both hold 2020, so a 2020 row lands in both.
TREE_SPLIT = {"train": years(2012, 2017), "val": years(2018, 2020),
              "test": years(2020, 2022)}
NETWORK_SPLIT = {"train": years(2012, 2018), "val": years(2019, 2020),
                 "test": years(2021, 2022)}
SPLIT_SCHEMES = {"tree": TREE_SPLIT, "network": NETWORK_SPLIT}

# Interaction periods: code 0, 1, 2; any other year counts as mid (1).
INTERACTION_PERIODS = [(0, years(2012, 2014)), (1, years(2015, 2018)),
                       (2, years(2019, 2022))]
UNKNOWN_PERIOD_CODE = 1

# Per-period models: training periods and the routing used at scoring time.
PERIOD_MODEL_TRAINING = {"early": years(2012, 2015), "mid": years(2016, 2018),
                         "recent": years(2019, 2022)}
PERIOD_MODEL_ROUTING = {"early": years(2012, 2014), "mid": years(2015, 2018),
                        "recent": years(2019, 2022)}
PERIOD_NAMES = ["early", "mid", "recent"]
DEFAULT_PERIOD_YEARS = years(2012, 2022)


def time_period_code(year: Column | str) -> Column:
    """0, 1 or 2 by founding period; unknown and NULL years give 1."""
    y = F.col(year) if isinstance(year, str) else year
    expr = None
    for code, ys in INTERACTION_PERIODS:
        cond = y.isin(ys)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(UNKNOWN_PERIOD_CODE)).cast("int")


def period_thirds(configured: list[int]) -> dict[str, list[int]] | None:
    """Cut n >= 6 distinct years into early, mid and recent thirds.

    The cuts fall at n // 3 and 2 * n // 3, so 11 years split 3 / 4 / 4.
    Fewer than 6 years gives None: the step is skipped.
    """
    ys = sorted(set(int(y) for y in configured))
    n = len(ys)
    if n < 6:
        return None
    a, b = n // 3, 2 * n // 3
    return {"early": ys[:a], "mid": ys[a:b], "recent": ys[b:]}


def membership(col: Column | str, lists: dict[str, list[int]]) -> Column:
    """CASE over disjoint year lists giving the list name, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, ys in lists.items():
        cond = c.isin(ys)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
