"""Column-level helpers: rounding, clamps, outcome probabilities, Poisson cells, money."""

from matchlens.functions.expr import (
    clamp,
    draw_probability,
    outcome_probabilities,
    poisson,
    rnd,
    round_half_up_ratio,
)
from matchlens.functions.money import parse_money
from matchlens.functions.names import conform_names, alias_lookup

__all__ = [
    "alias_lookup",
    "clamp",
    "conform_names",
    "draw_probability",
    "outcome_probabilities",
    "parse_money",
    "poisson",
    "rnd",
    "round_half_up_ratio",
]
