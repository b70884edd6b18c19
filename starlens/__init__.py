"""starlens: audience analytics on "user starred repository" events, on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions, so Catalyst can prune, push down and plan them; the
``plans`` modules wire them to tables on disk, and ``streaming`` runs the
incremental variants with Structured Streaming.
"""

__version__ = "0.1.0"
