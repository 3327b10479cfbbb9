"""reportflow: load the report files of finished batch jobs into per-user tables on Spark.

A batch job announces its completion with an event that lists its output files. An
importer registered for the job's image picks its report files, reads them as one
table, stamps every row with the job id, casts the rows to the table schema and
merges them into the user's destination table so that a redelivered event adds no
duplicates. Every step is a DataFrame transformation; many jobs load in one pass.
"""

from reportflow.spec import EVENT_SCHEMA, QUALITY_SPEC, ReportSpec

__all__ = ["EVENT_SCHEMA", "QUALITY_SPEC", "ReportSpec"]
