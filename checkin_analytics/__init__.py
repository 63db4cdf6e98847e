"""Check-in and friendship analytics on Spark.

Rankings of locations, users and hours of the day by check-ins, and, at every
location, the communities of visitors connected through friendships. Every
function takes and returns DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
