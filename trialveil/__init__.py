"""Unify, de-identify and summarise clinical-trial tables on Spark.

``functions`` provides column expressions, ``operators`` DataFrame transformations and ``sources``
storage backends. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

__version__ = "0.1.0"
