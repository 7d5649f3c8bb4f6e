"""Airport taxi supply, demand and surcharge analytics on Apache Spark.

Three feeds (taxi availability, flight arrivals, rainfall) are ingested, aggregated into hourly
metrics and joined to compute a price. Packages, in dependency order:

``functions``  Column expressions
``operators``  feed-agnostic DataFrame transformations
``sources``    schemas, readers and flattening logic for each feed
``sinks``      output directories and incrementally updated tables
``plans``      batch jobs
``streaming``  streaming jobs
``models``     forecasts
"""

__version__ = "0.1.0"
