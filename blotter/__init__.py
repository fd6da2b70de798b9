"""blotter: incident-register analytics on Apache Spark.

The library reads dated, geolocated incident records and their lookup
tables (police stations, reverse-geocoding points, ZIP-code incomes) and
answers questions about them: busiest months, part-of-day profiles,
victim descent by neighbourhood income, distance to assigned and nearest
stations, data quality, streaming roll-ups, spatial hotspots and simple
models.  Every operator is a DataFrame transformation that Catalyst plans;
the jobs in :mod:`blotter.jobs` wire them to tables on disk.
"""

__all__ = ["jobs"]
