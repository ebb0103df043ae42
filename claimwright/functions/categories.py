"""Business categories for diagnoses, amounts and patients."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring

from claimwright.functions.logic import first_matching_label, map_lookup

# Categories keyed by the first letter of the ICD-10 code.
DIAGNOSIS_CATEGORIES = {
    "A": "Infectious",
    "C": "Oncology",
    "E": "Endocrine",
    "I": "Circulatory",
    "J": "Respiratory",
    "K": "Digestive",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "S": "Injury",
}
OTHER_DIAGNOSIS = "Other"
ALL_DIAGNOSIS_CATEGORIES = tuple(
    sorted([*DIAGNOSIS_CATEGORIES.values(), OTHER_DIAGNOSIS])
)

# Exclusive upper bound of each amount band, in dollars.
AMOUNT_BANDS = {"Low": 100, "Medium": 1_000, "High": 10_000}
TOP_AMOUNT_BAND = "Very High"

# High risk requires exceeding both of its thresholds; medium risk requires exceeding either of its own.
HIGH_RISK_CLAIMS, HIGH_RISK_AMOUNT = 10, 50_000
MEDIUM_RISK_CLAIMS, MEDIUM_RISK_AMOUNT = 5, 20_000
LOW_RISK = "Low"


def diagnosis_category(code: Column) -> Column:
    """Map a cleaned diagnosis code to its category; unknown, empty and null codes map to Other."""
    return coalesce(
        map_lookup(DIAGNOSIS_CATEGORIES, substring(code, 1, 1)), lit(OTHER_DIAGNOSIS)
    )


def amount_category(amount: Column) -> Column:
    """Map an amount to its band."""
    return first_matching_label(
        {band: amount < bound for band, bound in AMOUNT_BANDS.items()}, TOP_AMOUNT_BAND
    )


def risk_tier(claim_count: Column, amount: Column) -> Column:
    """Classify a patient as High, Medium or Low risk by claim count and total amount."""
    return first_matching_label(
        {
            "High": (claim_count > HIGH_RISK_CLAIMS) & (amount > HIGH_RISK_AMOUNT),
            "Medium": (claim_count > MEDIUM_RISK_CLAIMS)
            | (amount > MEDIUM_RISK_AMOUNT),
        },
        LOW_RISK,
    )
