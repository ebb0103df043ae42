"""Read delivered files stored in a table's binary column, using each file's own header or schema."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lower, regexp_extract, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.fields import CLAIM_FIELDS, OPTIONAL_FIELDS
from claimwright.functions.logic import first_matching_label
from claimwright.plans.skew import repartition_small_scan
from claimwright.plans.staging import materialize
from claimwright.sources import decoders

FORMAT_SUFFIXES = {
    "csv": ("csv", "txt"),
    "json": ("json",),
    "parquet": ("parquet",),
    "avro": ("avro",),
}

RECORD_FIELDS = (*CLAIM_FIELDS, *OPTIONAL_FIELDS)
RECORD_COLUMNS = {
    "file_id": "bigint",
    "row_no": "bigint",
    **dict.fromkeys(RECORD_FIELDS, "string"),
    "extra_fields": "map<string,string>",
}
FILE_COLUMNS = {
    "file_id": "bigint",
    "bucket_name": "string",
    "object_key": "string",
    "size_bytes": "bigint",
    "arrived_at": "timestamp",
    "header_fields": "array<string>",
    "error_type": "string",
    "error_message": "string",
}


@dataclass(frozen=True)
class Deliveries:
    """Metadata of decoded files (``FILE_COLUMNS``) and their raw records (``RECORD_COLUMNS``).

    An unreadable file has an error, no header and no records. Fields without a dedicated column
    are stored in the ``extra_fields`` map, whose keys are case-sensitive.
    """

    files: DataFrame
    rows: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.files.where(col("header_fields").isNull()).drop("header_fields")


def file_format(object_key: Column | str) -> Column:
    """Infer the file format from an object key's suffix, ignoring case; null if the suffix is unknown."""
    suffix = regexp_extract(lower(object_key), r"\.([a-z]+)\z", 1)
    return first_matching_label(
        {name: suffix.isin(*suffixes) for name, suffixes in FORMAT_SUFFIXES.items()}
    )


def open_uploads(uploads_df: DataFrame, only: Column | None = None) -> Deliveries:
    """Decode each upload body once, in parallel on all cores. A corrupt file never affects other files.

    ``only`` is a predicate on object key and size. Non-matching uploads are listed but not decoded.
    """
    bodies_df = uploads_df.select(
        col("upload_id").alias("file_id"),
        "bucket_name",
        "object_key",
        length("body").cast("long").alias("size_bytes"),
        "arrived_at",
        file_format("object_key").alias("file_format"),
        "body",
    )
    if only is not None:
        bodies_df = bodies_df.withColumns(
            {name: when(only, col(name)) for name in ("file_format", "body")}
        )
    decoded_df = materialize(
        decode(
            repartition_small_scan(bodies_df, ["file_id"]),
            FILE_COLUMNS | RECORD_COLUMNS,
        )
    )
    return Deliveries(
        files=decoded_df.where(col("row_no") == decoders.FILE_METADATA_ROW_NO).select(
            *FILE_COLUMNS
        ),
        rows=decoded_df.where(col("row_no") > decoders.FILE_METADATA_ROW_NO).select(
            *RECORD_COLUMNS
        ),
    )


def decode(inputs_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Run ``decoders.decode_files`` over the inputs, with the output schema given by ``column_types``."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    decode_batches = partial(
        decoders.decode_files, schema=to_arrow_schema(schema), fields=RECORD_FIELDS
    )
    return inputs_df.mapInArrow(decode_batches, schema)
