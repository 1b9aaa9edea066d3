"""stationwx: weather-station analytics on Spark.

Composable DataFrame operators and jobs that parse a fixed-width station
catalog, attach station and place names to daily observations, convert units,
remove temperature outliers (Tukey fences, then three-sigma), count stations,
draw repeatable samples and splits, fit random-forest regressors, and keep a
daily observation table current from a stream of single-element readings.
"""

__version__ = "0.1.0"
