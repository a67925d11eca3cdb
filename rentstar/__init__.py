"""Spark-native analytics for short-term rental data.

Raw listings, calendars, reviews and amenity changelogs are staged, turned into
a star schema (four dimensions and one fact row per listing per day) and
summarised into marts and reports.  Every job is a DataFrame plan that Spark
optimises and runs in parallel; nothing is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
