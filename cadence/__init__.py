"""Listening analytics on Spark: weekly trending charts and a first-year track archive.

The package is a set of ``DataFrame -> DataFrame`` operators (``cadence.operators``) composed into
batch jobs (``cadence.plans``) and file-triggered streaming jobs (``cadence.streaming``). Inputs are
read and outputs stored through ``cadence.sources``; column expressions shared by several operators
live in ``cadence.functions``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
