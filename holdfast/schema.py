"""Customer record schema: columns, feature types and source CSV header mappings."""

# Table column -> CSV header for the 21 standard columns.
STANDARD_HEADINGS = {
    "customer_id": "customerID",
    "gender": "gender",
    "senior_citizen": "SeniorCitizen",
    "partner": "Partner",
    "dependents": "Dependents",
    "tenure": "tenure",
    "phone_service": "PhoneService",
    "multiple_lines": "MultipleLines",
    "internet_service": "InternetService",
    "online_security": "OnlineSecurity",
    "online_backup": "OnlineBackup",
    "device_protection": "DeviceProtection",
    "tech_support": "TechSupport",
    "streaming_tv": "StreamingTV",
    "streaming_movies": "StreamingMovies",
    "contract": "Contract",
    "paperless_billing": "PaperlessBilling",
    "payment_method": "PaymentMethod",
    "monthly_charges": "MonthlyCharges",
    "total_charges": "TotalCharges",
    "churn": "Churn",
}

# Table column -> CSV header for the optional contact details and staff notes.
OPTIONAL_HEADINGS = {
    "customer_name": "customerName",
    "phone": "phone",
    "email": "email",
    "province": "province",
    "city": "city",
    "district": "district",
    "address": "address",
    "churn_reason": "churnReason",
}

RECORD_COLUMNS = (*STANDARD_HEADINGS, *OPTIONAL_HEADINGS)

FEATURES = tuple(
    name for name in STANDARD_HEADINGS if name not in ("customer_id", "churn")
)
SCALED_FEATURES = ("tenure", "monthly_charges", "total_charges")
NUMERIC_FEATURES = ("senior_citizen", *SCALED_FEATURES)
BINARY_FEATURES = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if name not in NUMERIC_FEATURES + BINARY_FEATURES
)

# Features used to segment customers in reports.
SEGMENT_FEATURES = ("contract", "internet_service", "payment_method", "gender")

# Composite key of a source record. Its sort order also determines record precedence.
RECORD_KEY = ("source_name", "line_no")


def get_extra_columns(columns: list[str]) -> list[str]:
    """Return the columns that are not part of the customer record schema."""
    return [name for name in columns if name not in RECORD_COLUMNS]
