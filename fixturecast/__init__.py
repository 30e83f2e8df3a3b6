"""League analytics on Spark.

From landed match and team feeds of many round-robin competitions, the package
computes standings, running form, head-to-head strength, a points forecast for
every remaining fixture, projected final tables and simulated finishing odds.
Every step is a DataFrame operator built from Spark's own expressions, so a
single job covers any number of competitions and seasons.
"""

from fixturecast.config import ForecastParams, ScenarioParams

__all__ = ["ForecastParams", "ScenarioParams"]
