"""soakrun: thermocouple heat-soak analytics on Spark.

Ingests logger files into a per-rig master series, cleans and smooths the
series, finds the temperature plateaus that follow a heat-up, and compares
treated (coated) against control (bare) conductors with per-segment
summaries, paired t-tests and logger-agreement checks.

Every operator is a DataFrame -> DataFrame function. Row windows over a
rig's series run on fixed-size blocks of the series with halo rows copied
in from neighbouring blocks, so one very long series is spread over many
tasks instead of one.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
