"""Report specs and fixed schemas.

A report spec says which manifest files an importer reads (by suffix), how their
lines split into cells, the typed schema of the destination table, the merge key and
whether matched rows are replaced. The quality importer's spec is built in; other
report types are described by their registry entry (see ``ReportSpec.from_meta``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_COLUMN = "cts_job_id"

# Destination schema of the genome quality importer, in table order.
QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("cts_job_id", T.StringType()),
        T.StructField("Completeness", T.FloatType()),
        T.StructField("Contamination", T.FloatType()),
        T.StructField("Completeness_Model_Used", T.StringType()),
        T.StructField("Translation_Table_Used", T.IntegerType()),
        T.StructField("Coding_Density", T.FloatType()),
        T.StructField("Contig_N50", T.IntegerType()),
        T.StructField("Average_Gene_Length", T.FloatType()),
        T.StructField("Genome_Size", T.IntegerType()),
        T.StructField("GC_Content", T.FloatType()),
        T.StructField("Total_Coding_Sequences", T.IntegerType()),
        T.StructField("Total_Contigs", T.IntegerType()),
        T.StructField("Max_Contig_Length", T.IntegerType()),
        T.StructField("Additional_Notes", T.StringType()),
    ]
)

# Job-completion event as delivered by the event processor.
OUTPUT_ENTRY = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("crc64nvme", T.StringType())]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("outputs", T.ArrayType(OUTPUT_ENTRY)),
        T.StructField("namespace_prefix", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("image_digest", T.StringType()),
        T.StructField("input_file_count", T.LongType()),
        T.StructField("output_file_count", T.LongType()),
        T.StructField("completion_time", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("py_module", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("importer_meta", T.MapType(T.StringType(), T.StringType())),
    ]
)


@dataclass(frozen=True)
class ReportSpec:
    """How one importer reads and merges its reports.

    ``schema`` is the destination schema including the lineage column; the report
    files carry every other column. ``key`` lists the merge-key columns and
    ``update`` chooses upsert (True) or insert-only (False) merging.
    """

    name: str
    image: str
    suffix: str
    separator: str
    schema: T.StructType
    key: tuple[str, ...] = ("Name",)
    update: bool = True
    quoted_fields: bool = field(default=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def report_columns(self) -> list[str]:
        """Columns a report file must carry: all but the lineage stamp."""
        return [c for c in self.columns if c != LINEAGE_COLUMN]

    @staticmethod
    def from_meta(name: str, image: str, meta: dict[str, str]) -> "ReportSpec":
        """Build a spec from registry metadata (file_suffix, separator, schema, merge_key, update)."""
        missing = [k for k in ("file_suffix", "separator", "schema", "merge_key") if not meta.get(k)]
        if missing:
            raise ValueError(f"importer {name} lacks spec entries: {', '.join(missing)}")
        schema = T.DataType.fromDDL(meta["schema"])
        if not isinstance(schema, T.StructType):
            raise ValueError(f"importer {name} schema is not a column list")
        if LINEAGE_COLUMN not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(LINEAGE_COLUMN, T.StringType())])
        keys = tuple(k.strip() for k in meta["merge_key"].split(",") if k.strip())
        unknown = [k for k in keys if k not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"importer {name} merge key not in schema: {unknown}")
        return ReportSpec(
            name=name,
            image=image,
            suffix=meta["file_suffix"],
            separator=meta["separator"],
            schema=schema,
            key=keys,
            update=str(meta.get("update", "false")).strip().lower() == "true",
            quoted_fields=True,
        )


# The built-in quality importer: tab-separated genome quality reports.
QUALITY_SPEC = ReportSpec(
    name="qualcheck",
    image="cr.example.net/tasks/qualcheck",
    suffix="quality_report.tsv",
    separator="\t",
    schema=QUALITY_SCHEMA,
    key=("Name",),
    update=True,
)


def table_schema(spec: ReportSpec) -> T.StructType:
    """Schema of the multi-table frame: table_name followed by the spec's columns."""
    return T.StructType([T.StructField("table_name", T.StringType())] + list(spec.schema.fields))
