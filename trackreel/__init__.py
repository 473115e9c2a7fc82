"""Link music tracks to the films and series their artists are known for,
build a validated star-schema warehouse, and report how track popularity
relates to title ratings, all as PySpark DataFrame jobs.

Start with :mod:`trackreel.plans.jobs` (one function per job) or
:class:`trackreel.plans.pipeline.Pipeline` (the staged batch job).
"""
