"""cinelytics: film and box-office analytics as Spark DataFrame jobs.

Every operator is a function from DataFrame(s) to DataFrame built on Spark's own
expressions, joins, windows, aggregates and MLlib estimators, so the same code
runs on a laptop session and on a large cluster.
"""

__version__ = "0.1.0"
