"""Cold-chain analytics on Apache Spark.

Sensor readings from refrigerated containers are validated, loaded, scored for spoilage and turned
into rerouting recommendations. `frostline.jobs` lists all available jobs.
"""

__version__ = "0.1.0"
