"""Add derived columns to cleaned claims. Each step is skipped if its source column is absent."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, month, quarter, year

from claimwright.functions.categories import amount_category, diagnosis_category

# Maps each derived column to its source column and the function that derives it.
DERIVED_COLUMNS = {
    "service_year": ("service_date", year),
    "service_month": ("service_date", month),
    "service_quarter": ("service_date", quarter),
    "diagnosis_category": ("diagnosis_code", diagnosis_category),
    "amount_category": ("amount", amount_category),
}


def classify_claims(claims: DataFrame) -> DataFrame:
    """Add the calendar fields, the diagnosis category and the amount band."""
    available_cols = set(claims.columns)
    return claims.withColumns(
        {
            name: derive(col(source))
            for name, (source, derive) in DERIVED_COLUMNS.items()
            if source in available_cols
        }
    )


def enrich_claims(claims: DataFrame, today: date) -> DataFrame:
    """Apply ``classify_claims`` and add ``days_since_service``."""
    classified = classify_claims(claims)
    if "service_date" not in claims.columns:
        return classified
    return classified.withColumn("days_since_service", claim_age(today))


def claim_age(today: date) -> Column:
    """Return the number of days since the service date; negative for future dates."""
    return datediff(lit(today), "service_date")
