"""failcast: equipment-failure prediction over ordered sensor readings, on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``), end-to-end jobs that take
table locations (``plans``) and incremental versions of the curation, labelling,
feature and scoring jobs (``streaming``).
"""

__all__ = ["schemas", "session"]
