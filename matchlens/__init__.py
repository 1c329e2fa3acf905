"""matchlens: football analytics and match forecasting as Spark DataFrame jobs.

The package turns landed results, tournament feeds, rankings, squad values,
country indicators and climate payloads into conformed tables; rates teams by
form, Elo and a blended strength score; forecasts outcomes, expected goals and
scorelines; builds standings and dashboard views; and backtests candidate
forecast models.  Every job is a plain function over DataFrames, and every
team, match and normalisation is scoped by ``pool_id`` so that one run covers
many independent competitions.
"""

from matchlens.tables import Inputs
from matchlens.plans.marts import Marts

__all__ = ["Inputs", "Marts"]
