"""Aligning the covariate and target weekly series into one panel.

A panel row is one (county, week). Two layouts exist:

* ``price_panel`` - every target county on the covariate's global weekly
  grid, gaps filled, a centred three-week mean, then a full outer join with
  the target so target weeks past the covariate's end survive; the smoothed
  covariate is finally carried across those weeks.
* ``trailing_panel`` - each county on its own covariate range, a trailing
  three-week mean that reads no future weeks, and a left join with the
  target that drops target weeks off the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.operators.timeseries import (
    KEY,
    WEEK,
    centred_mean,
    densify,
    fill_gaps,
    forward_fill,
    global_week_grid,
    key_week_grid,
    trailing_mean,
)

PANEL_COLUMNS = [KEY, WEEK, "kamis_price", "kamis_smooth", "agri_price"]


def covariate_on_grid(
    grid: DataFrame, covariate: DataFrame, centred: bool, backfill: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Fill and smooth the covariate over a gap-free grid.

    Without ``backfill`` only the forward fill runs, so leading gaps stay
    null and no value is read from a later week.
    """
    keys = [*by, KEY]
    filled = fill_gaps("kamis_price", keys) if backfill else forward_fill("kamis_price", keys)
    dense = densify(grid, covariate, "kamis_price", keys).select(*keys, WEEK, filled.alias("kamis_price"))
    smooth = centred_mean("kamis_price", keys) if centred else trailing_mean("kamis_price", keys)
    return dense.select(*keys, WEEK, "kamis_price", smooth.alias("kamis_smooth"))


def price_panel(
    covariate: DataFrame,
    target: DataFrame,
    counties: DataFrame,
    centred: bool = True,
    backfill: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Global-grid panel with centred smoothing and a full outer join.

    ``covariate``: (county_norm, week_start, kamis_price) weekly means;
    ``target``: (county_norm, week_start, agri_price); ``counties``: the
    counties to forecast. The covariate side is computed on the grid, joined
    with the target, and ``kamis_smooth`` is then forward- and back-filled per
    county so target weeks outside the grid carry the nearest smoothed value.

    ``centred=False, backfill=False`` gives the honest variant for holdout
    scoring: a trailing mean and forward fills only, so no row reads a
    later week. Columns ``by`` of all three inputs tell apart panels that are
    built side by side, such as one for each past week.
    """
    keys = [*by, KEY]
    grid = global_week_grid(covariate, counties, by=by)
    cov = covariate_on_grid(grid, covariate, centred=centred, backfill=backfill, by=by)
    joined = cov.join(target.select(*keys, WEEK, "agri_price"), [*keys, WEEK], "full")
    smooth = fill_gaps("kamis_smooth", keys) if backfill else forward_fill("kamis_smooth", keys)
    return joined.select(*keys, WEEK, "kamis_price", smooth.alias("kamis_smooth"), "agri_price")


def trailing_panel(covariate: DataFrame, target: DataFrame) -> DataFrame:
    """Per-county-range panel with trailing smoothing and a left join of the target."""
    grid = key_week_grid(covariate)
    cov = covariate_on_grid(grid, covariate, centred=False)
    return cov.join(target.select(KEY, WEEK, "agri_price"), [KEY, WEEK], "left").select(
        *PANEL_COLUMNS
    )


def panel_head(panel: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by county then week (a top-k, not a full sort)."""
    return panel.orderBy(F.col(KEY).asc(), F.col(WEEK).asc()).limit(n)
