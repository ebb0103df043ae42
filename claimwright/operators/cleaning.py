"""Cast, filter and standardize raw claim records, and report the rejected ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    try_to_date,
    when,
    year,
)

from claimwright.fields import CLAIM_FIELDS, KEY_FIELDS
from claimwright.functions.logic import first_matching_label
from claimwright.functions.parsing import (
    is_full_match,
    parse_amount,
    parse_date,
    normalize_text,
)
from claimwright.operators.headers import MISSING_FIELDS, is_field_missing
from claimwright.plans.staging import with_columns_no_inline

# Amounts at or above this limit are treated as data entry errors.
AMOUNT_CEILING = 1_000_000

_PARSERS = {"service_date": parse_date, "amount": parse_amount}


def normalize_sender_formats(
    raw: DataFrame, date_formats: Sequence[str] = (), null_words: Sequence[str] = ()
) -> DataFrame:
    """Normalize sender-specific date formats and null markers, which validation and cleaning do not accept.

    ``date_formats`` are Spark patterns such as MM/dd/yyyy, and ``null_words`` are strings such as NA.
    """
    if null_words:
        raw = raw.replace(
            list(null_words),
            None,
            [name for name in CLAIM_FIELDS if name in raw.columns],
        )
    if date_formats:
        raw = with_columns_no_inline(
            raw,
            {
                "service_date": coalesce(
                    normalize_service_date(date_formats), "service_date"
                )
            },
        )
    return raw


def normalize_service_date(date_formats: Sequence[str]) -> Column:
    """Return ``service_date`` as yyyy-MM-dd if it is a valid date that exactly matches a format, else null."""
    raw_date, candidates = col("service_date"), []
    for pattern in date_formats:
        parsed = try_to_date(raw_date, pattern)
        candidates.append(
            when(
                (date_format(parsed, pattern) == raw_date)
                & year(parsed).between(1, 9999),
                parsed,
            )
        )
    # Failed parses are slow, so skip dates that are already in ISO format.
    is_iso_date = is_full_match(raw_date, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(~is_iso_date, coalesce(*candidates, lit(None))).cast("string")


def cast_claim_types(raw: DataFrame) -> DataFrame:
    """Parse ``service_date`` as a date and ``amount`` to cent precision; unparseable values become null."""
    parsers = {name: parse for name, parse in _PARSERS.items() if name in raw.columns}
    return with_columns_no_inline(
        raw, {name: parse(col(name).cast("string")) for name, parse in parsers.items()}
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Keep records with all key fields and an amount in the valid range, and normalize their text.

    Other columns pass through. A field is not checked if it is absent from ``raw``, or if the
    ``missing_fields`` column lists it as absent from the row's source file.
    """
    conditions = {name: col(name).isNotNull() for name in KEY_FIELDS}
    conditions["amount"] = (col("amount") > 0) & (col("amount") < AMOUNT_CEILING)
    if MISSING_FIELDS in raw.columns:
        conditions = {
            name: condition | is_field_missing(name)
            for name, condition in conditions.items()
        }

    is_valid = lit(True)
    text_cols: dict[str, Column] = {}
    for name in raw.columns:
        if name in conditions:
            is_valid &= conditions[name]
        if name in CLAIM_FIELDS and name not in _PARSERS:
            text_cols[name] = normalize_text(col(name).cast("string"))
    return cast_claim_types(raw).filter(is_valid).withColumns(text_cols)


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Return the raw records that ``clean_claims`` drops, each with its first rejection ``reason``."""
    return with_reject_reason(raw).filter(col("reason").isNotNull())


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add the first ``reason`` that ``clean_claims`` would reject a record for, or null if it is valid."""
    parsed = with_columns_no_inline(
        raw,
        {
            "_day": parse_date(col("service_date")),
            "_cents": parse_amount(col("amount")),
        },
    )
    reason = first_matching_label(
        {
            **{f"missing_{name}": col(name).isNull() for name in KEY_FIELDS},
            "bad_service_date": col("_day").isNull(),
            "missing_amount": col("amount").isNull(),
            "bad_amount": col("_cents").isNull(),
            "amount_not_positive": col("_cents") <= 0,
            "amount_too_large": col("_cents") >= AMOUNT_CEILING,
        }
    )
    return parsed.select(*raw.columns, reason.alias("reason"))
