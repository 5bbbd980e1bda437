"""Batch and streaming analytics for feeds of short social posts and snapshots of account metrics.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` reads and writes tables, ``streaming`` updates results as files arrive, and ``plans``
composes them into named jobs.
"""
