"""The cleaning rules of the two ingestion paths, as data.

The historical backfill and the 15-minute update were written separately and
disagree in five places (which country column, how a state is tested, the score
bounds, how events are counted, and whether an unparsable period is kept). Both are
kept as presets of one rule object so that each path reproduces its own totals.
"""

from __future__ import annotations

from dataclasses import dataclass

# The twelve actor roles the summaries track.
ROLES = ("COP", "GOV", "JUD", "BUS", "CRM", "DEV", "EDU", "ENV", "HLH", "LEG", "MED", "MNC")

# Scores at or below this value are treated as missing.
SCORE_GUARD = -20.0


@dataclass(frozen=True)
class Preset:
    """One cleaning rule.

    ``norm = (score + offset) / span`` maps the nominal score range onto 0..1.
    ``count_mode`` is ``distinct`` (distinct event ids), ``rows`` (every kept line)
    or ``approx`` (estimated distinct ids).
    """

    name: str
    country_column: str
    letters_only_state: bool
    offset: float
    span: float
    count_mode: str
    require_period: bool
    country: str = "US"
    roles: tuple[str, ...] = ROLES


BACKFILL = Preset(
    name="BACKFILL",
    country_column="ActionGeo_CountryCode",
    letters_only_state=False,
    offset=10.0,
    span=20.0,
    count_mode="distinct",
    require_period=False,
)

UPDATE = Preset(
    name="UPDATE",
    country_column="Actor1Geo_CountryCode",
    letters_only_state=True,
    offset=10.000005,
    span=20.00001,
    count_mode="rows",
    require_period=True,
)
