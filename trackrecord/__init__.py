"""Track-record features and return-on-investment models for films, on Spark.

The package turns raw title, credit and people tables into labelled titles,
career / genre / company track records, a feature table per return threshold,
and MLlib models evaluated on random and time-based hold-outs.

Layout:
    functions/  Column-level helpers (parsing, return, rates, numerics)
    sources/    declared schemas, raw readers, versioned stages, CSV export
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read a folder of raw tables and run the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

from trackrecord.config import SETTINGS, Settings

__all__ = ["SETTINGS", "Settings"]
__version__ = "0.1.0"
