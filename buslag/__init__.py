"""Transit delay analytics on Spark.

buslag loads a GTFS schedule, a street network, stored map-matcher responses and
batches or streams of bus position reports, snaps the reports to the streets their
route uses and measures where buses gain schedule deviation.  Every operator is a
``DataFrame -> DataFrame`` function; ``buslag.plans`` wires them to the stored
tables, ``buslag.streaming`` runs the ingest path as Structured Streaming jobs.
"""

__all__ = ["session", "schemas"]
