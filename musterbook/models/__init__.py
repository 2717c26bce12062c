"""Estimates, projections and predictions."""

from musterbook.models.estimates import approx_people_held, approx_stay_percentiles
from musterbook.models.forecast import population_forecast
from musterbook.models.long_stays import long_stay_model
from musterbook.models.projection import custody_mix_projection
from musterbook.models.writeups import writeup_model

__all__ = [
    "approx_people_held",
    "approx_stay_percentiles",
    "custody_mix_projection",
    "long_stay_model",
    "population_forecast",
    "writeup_model",
]
