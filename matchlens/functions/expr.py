"""Scalar Column expressions shared by the rating, forecast and lab jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rnd(col: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(col, places)


def rnd_all(df: DataFrame, places: dict[str, int]) -> DataFrame:
    """Round double columns as `rnd` does, several times faster.

    `rnd` goes through a decimal number, which is slow for billions of values.  Plain
    arithmetic gives the same result unless the value lies next to a half step or is
    very large; only then does `rnd` decide.
    """
    scaled = df.withColumns({f"_scaled_{c}": F.col(c) * 10.0 ** n for c, n in places.items()})

    def rounded(c: str, n: int) -> Column:
        x = F.col(f"_scaled_{c}")
        whole = F.rint(x)
        plain = (F.abs(x) < 1e9) & (F.abs(x - whole) < 0.499999)
        # Adding zero turns -0.0 into 0.0.
        return F.when(plain, (whole + 0.0) / 10.0 ** n).otherwise(rnd(F.col(c), n))
    return scaled.withColumns({c: rounded(c, n) for c, n in places.items()}).drop(*(f"_scaled_{c}" for c in places))


def round_half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """Exact decimal ratio rounded half away from zero; NULL when den is 0 or NULL.

    Operands are cast to decimal(20,0) so that the quotient keeps 18 decimal
    places; with decimal(38,0) Spark would cut it to 6 places first, and that
    first rounding can move a value such as 0.2344499 onto the half point.
    """
    ratio = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(ratio, places).cast("double")


def clamp(col: Column, lo: float, hi: float) -> Column:
    """Bound col to [lo, hi]; NULL stays NULL (least/greatest alone would skip it)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def pct(col: Column) -> Column:
    """100 × a probability, two decimals."""
    return rnd(col * 100.0, 2)


def draw_probability(d: Column, base, divisor, floor) -> Column:
    """draw = max(base − min(|d| / divisor, base − floor), floor)."""
    base, divisor, floor = (c if isinstance(c, Column) else F.lit(float(c)) for c in (base, divisor, floor))
    return F.greatest(base - F.least(F.abs(d) / divisor, base - floor), floor)


def outcome_probabilities(d: Column, scale, base, divisor, floor) -> tuple[Column, Column, Column]:
    """Home, draw and away probabilities from a strength difference d.

    E = 1 / (1 + 10^(−d / scale)); home = E(1 − draw); away = (1 − E)(1 − draw).
    """
    scale = scale if isinstance(scale, Column) else F.lit(float(scale))
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), -d / scale))
    draw = draw_probability(d, base, divisor, floor)
    return expected * (1.0 - draw), draw, (1.0 - expected) * (1.0 - draw)


def poisson(k: Column, lam: Column) -> Column:
    """Pois(k; λ) = e^−λ · λ^k / k!."""
    return F.exp(-lam) * F.pow(lam, k) / F.factorial(k)


def attack_factor(x: Column) -> Column:
    """att(x) = 0.7 + 0.006·x for an attack score on 0–100."""
    return 0.70 + (x / 100.0) * 0.60


def vulnerability_factor(x: Column) -> Column:
    """vul(x) = 1.3 − 0.006·x for a defence score on 0–100."""
    return 1.30 - (x / 100.0) * 0.60


LOG_LOSS_BOUNDS = (0.0001, 0.9999)  # of a probability whose logarithm is taken

HOME_XG_BASE, AWAY_XG_BASE = 1.45, 1.15
HOME_XG_RANGE, AWAY_XG_RANGE = (0.25, 3.20), (0.25, 3.00)


def xg_base(mean_goals: float, attack: Column, defense: Column) -> Column:
    """The part of a side's expected goals that does not depend on strength: mean·att·vul."""
    return mean_goals * attack_factor(attack) * vulnerability_factor(defense)


def raw_xg(base: Column, d: Column, sign: float, bounds: tuple[float, float]) -> Column:
    """base · clamp(1 ± d/250, 0.8, 1.2), clamped to bounds."""
    return clamp(base * clamp(1.0 + sign * d / 250.0, 0.8, 1.2), *bounds)


def xg_from_base(base: Column, d: Column, sign: float, bounds: tuple[float, float]) -> Column:
    """Expected goals, rounded to 3 places."""
    return rnd(raw_xg(base, d, sign, bounds), 3)


def attack_defence_xg(home_attack: Column, away_defense: Column, away_attack: Column,
                      home_defense: Column, d: Column) -> tuple[Column, Column]:
    """Expected goals from attack and defence scores and the strength difference."""
    home = xg_from_base(xg_base(HOME_XG_BASE, home_attack, away_defense), d, 1.0, HOME_XG_RANGE)
    away = xg_from_base(xg_base(AWAY_XG_BASE, away_attack, home_defense), d, -1.0, AWAY_XG_RANGE)
    return home, away


def result_label(home_goals: Column, away_goals: Column) -> Column:
    return (F.when(home_goals > away_goals, F.lit("HOME_WIN"))
            .when(home_goals < away_goals, F.lit("AWAY_WIN"))
            .when(home_goals == away_goals, F.lit("DRAW")))
