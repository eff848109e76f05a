"""cinestat: Spark-native analytics for a film-ratings catalogue and its request log.

The library is a set of lazy DataFrame operators (``cinestat.operators``), column
expressions (``cinestat.functions``), readers and writers (``cinestat.sources``),
Structured Streaming jobs (``cinestat.streaming``) and ready-made jobs that bind
them to tables on disk (``cinestat.plans``).
"""

__version__ = "0.1.0"
