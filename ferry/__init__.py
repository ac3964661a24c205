"""ferry: batch ingest-and-extract jobs on Spark.

Landed Avro files are loaded into catalog tables, each load reports the rows
it wrote, and the loaded person records are queried by country, staged,
counted and exported as CSV, labelled text or Avro.  Everything runs through
the DataFrame and SQL APIs, so the same job runs on ``local[*]`` or on a
cluster.
"""

__version__ = "0.1.0"
