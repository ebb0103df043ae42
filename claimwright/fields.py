"""Claim field names and the key, ordering and partition columns."""

# Required fields for every claim file, in canonical order.
CLAIM_FIELDS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "service_date",
    "diagnosis_code",
    "procedure_code",
    "amount",
    "status",
)
OPTIONAL_FIELDS = ("payer_code", "replaces_claim_id", "note")

# Records missing any of these fields cannot be curated.
KEY_FIELDS = ("claim_id", "patient_id", "provider_id", "service_date")

ROW_KEY = ("file_id", "row_no")
LOAD_ORDER = ("loaded_at", *ROW_KEY)
OBJECT_KEY = ("bucket_name", "object_key")
ARRIVAL_ORDER = ("arrived_at", "file_id")
SERVICE_MONTH = ("service_year", "service_month")
