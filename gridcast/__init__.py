"""gridcast: electricity-market analytics as Spark DataFrame jobs.

The package cleans landed price, consumption, supply and weather tables,
derives daily rollups and an outlook, builds hourly forecasting features,
trains quantile boosting models, verifies weather forecasts, scores issued
price forecasts, turns forecasts into household recommendations and
estimates the effect of moving flexible load to cheaper days.

Layout:

* ``sources``    declared schemas, table readers, JSON feed flattening, file exports
* ``functions``  Column builders (text normalisation, time, calendar, metrics, labels)
* ``operators``  DataFrame -> DataFrame transformations, one module per domain
* ``plans``      end-to-end jobs that read a data folder and compose operators
* ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
