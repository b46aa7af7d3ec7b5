"""Customer table schema: column types, feature groups and allowed values."""

CUSTOMER_TYPES = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "bigint",
    "partner": "string",
    "dependents": "string",
    "tenure": "bigint",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}

CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)
FEATURES = tuple(
    name for name in CUSTOMER_COLUMNS if name not in ("customer_id", "churn")
)
CONTINUOUS_FEATURES = ("tenure", "monthly_charges", "total_charges")
NUMERIC_FEATURES = ("senior_citizen", *CONTINUOUS_FEATURES)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if name not in CONTINUOUS_FEATURES
)
STRING_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
ADD_ON_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
YES_NO_COLUMNS = (
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
    "churn",
)

# Allowed values for each categorical string column.
ALLOWED_STRING_VALUES = {
    "gender": ("Female", "Male"),
    **dict.fromkeys(YES_NO_COLUMNS, ("No", "Yes")),
    "multiple_lines": ("No", "No phone service", "Yes"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(ADD_ON_COLUMNS, ("No", "No internet service", "Yes")),
    "contract": ("Month-to-month", "One year", "Two year"),
    "payment_method": (
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
    ),
}

# Inclusive (min, max) range for each integer column.
INTEGER_RANGES = {"senior_citizen": (0, 1), "tenure": (0, 120)}
