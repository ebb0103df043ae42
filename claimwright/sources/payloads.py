"""Extract fields from JSON messages that may be null, truncated, arbitrarily large or of an unexpected schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64

from claimwright.functions.logic import null_as_false
from claimwright.plans.staging import with_columns_no_inline

_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def parse_json(json_col: Column | str, schema: str) -> Column:
    """Parse JSON with ``schema``. Type mismatches are null, ``string`` accepts any value, and the last duplicate key wins."""
    return from_json(json_col, schema, _JSON_PARSE_OPTIONS)


def extract_json_fields(
    messages_df: DataFrame, json_col: str, **fields: str | tuple[str, str]
) -> DataFrame:
    """Replace a JSON string column with selected top-level fields and an ``is_json`` flag.

    Each field is either a name, read as a string, or a (name, Spark type) pair. All fields are null
    unless the whole string is a single JSON value.
    """
    # Spark ignores content after the first value. Parsing an appended sentinel proves there is no trailing content.
    sentinel = xxhash64(json_col).cast("string")
    wrapped_array = parse_json(
        concat(lit("["), json_col, lit(',"'), sentinel, lit('"]')), "array<string>"
    )
    parsed_cols = {"is_json": null_as_false(get(wrapped_array, 1) == sentinel)}
    typed_fields = {
        name: (field, "string") if isinstance(field, str) else field
        for name, field in fields.items()
    }
    if typed_fields:
        parsed_cols[json_col] = parse_json(
            json_col,
            ", ".join(
                f"`{field}` {data_type}" for field, data_type in typed_fields.values()
            ),
        )
    output_cols = {
        name: when(col("is_json"), col(json_col)[field])
        for name, (field, _) in typed_fields.items()
    }
    return (
        with_columns_no_inline(messages_df, parsed_cols)
        .withColumns(output_cols)
        .drop(json_col)
    )
