"""Business rules of the payments refresh, stated as plain data.

Every value here must stay exactly as written: the cleaning and feature
expressions match raw text against these lists after normalizing it, and the
marts group on the labels.
"""

from __future__ import annotations

# Lineage stamp written on every layer row.
DATA_SOURCE = "github_api"

# Currency code -> accepted spellings, compared after trimming spaces and
# upper-casing. Any other value passes through as normalized; NULL stays NULL.
CURRENCY_ALIASES: dict[str, tuple[str, ...]] = {
    "INR": ("₹", "INR ₹", "₹ INR", "INR"),
    "USD": ("$", "$ USD", "USD $", "USD"),
    "EUR": ("€", "€ EUR", "EUR €", "EUR"),
    "AED": ("AED",),
    "GBP": ("£", "£ GBP", "GBP £", "GBP"),
    "YEN": ("¥", "¥ YEN", "YEN ¥", "YEN", "JPY"),
}

# Device label -> accepted spellings, compared after trimming and title-casing.
DEVICE_ALIASES: dict[str, tuple[str, ...]] = {
    "Android": ("Android", "Android Platform"),
    "IOS": ("Ios", "Iphone", "I Phone", "Apple", "Ios App"),
    "Website": ("Web", "Website", "Web Portal", "Browser"),
    "USSD": ("Ussd", "Unstructured Supplementary Service Data"),
}
UNKNOWN_DEVICE = "Unknown Device"

# Payment method label -> accepted spellings, compared after turning '_' and
# '-' into spaces, trimming and title-casing. 'Onilne Wallet' is misspelt on
# purpose: the correctly spelt 'Online Wallet' is not an accepted alias.
METHOD_ALIASES: dict[str, tuple[str, ...]] = {
    "Credit Card": ("Credit Card", "Cc", "Cc Card", "Credit"),
    "E-Wallet": ("Wallet", "E Wallet", "Onilne Wallet", "App Wallet"),
    "Debit Card": ("Debit Card", "Db", "Db Card", "Debit"),
    "UPI": ("Upi", "Upi Payment"),
    "Net Banking": ("Netbanking", "Net Banking"),
}
OTHER_METHOD = "Other Method"

# Standard transaction outcomes (after trimming and title-casing).
SUCCESS = "Success"
FAILED = "Failed"
REFUNDED = "Refunded"

# NULL sentinels.
UNKNOWN_CITY = "Unknown City"
UNKNOWN_MERCHANT = "Unknown Merchant"
UNKNOWN_STATUS = "Unknown Status"
UNKNOWN_CATEGORY = "Unknown Category"
UNKNOWN_TIER = "Unknown Tier"

# Event-time formats: (label, guard regex, Spark datetime pattern).
# The first format is recognized by its date prefix alone; the other two must
# match the whole text. A text parses only if it is exactly its format.
TS_FORMAT_ISO = "yyyy-MM-dd HH:mm:ss"
TS_FORMAT_DMY_SECONDS = "dd-MM-yyyy HH:mm:ss"
TS_FORMAT_DMY_MINUTES = "dd-MM-yyyy HH:mm"
TS_OTHER = "other"
TS_MISSING = "missing"
TS_PREFIX_ISO = r"^\d{4}-\d{2}-\d{2}"
TS_EXACT_ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TS_EXACT_DMY_SECONDS = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"
TS_EXACT_DMY_MINUTES = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"
TS_EXACT_DMY = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}(:\d{2})?\z"

# Valid amounts lie in (0, AMOUNT_LIMIT]. A plain decimal with optional sign,
# fraction and exponent, surrounded by optional white space.
AMOUNT_LIMIT = 100000
AMOUNT_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Amount bands, right-closed: (upper bound, label). Anything above the last
# bound (or NULL) is labelled OVERFLOW_BUCKET.
AMOUNT_BANDS: tuple[tuple[int, str], ...] = (
    (500, "Micro (0-500)"),
    (5000, "Small (501-5000)"),
    (20000, "Medium (5001-20000)"),
    (50000, "Large (20001-50000)"),
    (100000, "High Value (50001-100000)"),
)
OVERFLOW_BUCKET = "Above 1L"
HIGH_VALUE_BUCKET = "High Value (50001-100000)"

# Time-of-day segments by hour, inclusive: (first hour, last hour, label).
# Every other hour, and a missing hour, is NIGHT.
TIME_SEGMENTS: tuple[tuple[int, int, str], ...] = (
    (6, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 21, "Evening"),
)
NIGHT = "Night"
PEAK_SEGMENTS = ("Morning", "Evening")

# Column layouts of the layers, in order.
RAW_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "merchant_id", "amount", "currency",
    "transaction_timestamp", "payment_method", "transaction_status", "city",
    "device_type",
)
RAW_MERCHANT_COLUMNS = (
    "merchant_id", "merchant_name", "merchant_category", "city", "merchant_tier",
)
TRANSACTION_BUSINESS_COLUMNS = (
    "transaction_id", "customer_id", "merchant_id", "amount",
    "transaction_currency", "transaction_timestamp", "payment_method",
    "transaction_status", "customer_city", "device_type",
)
SILVER_TRANSACTION_COLUMNS = TRANSACTION_BUSINESS_COLUMNS + (
    "data_source", "layer", "ingested_at", "transformed_at",
)
MERCHANT_BUSINESS_COLUMNS = (
    "merchant_id", "merchant_name", "merchant_category", "merchant_city",
    "merchant_tier",
)
SILVER_MERCHANT_COLUMNS = MERCHANT_BUSINESS_COLUMNS + (
    "data_source", "layer", "ingested_at", "transformed_at",
)
GOLD_COLUMNS = (
    "transaction_id", "customer_id", "merchant_id", "merchant_name", "amount",
    "transaction_currency", "transaction_timestamp", "payment_method",
    "transaction_status", "customer_city", "device_type", "merchant_category",
    "merchant_city", "merchant_tier", "transaction_date", "transaction_hour",
    "transaction_day_name", "transaction_month", "transaction_quarter",
    "transaction_year", "transaction_week_of_year", "is_weekend",
    "time_segment", "is_peak_hour", "amount_bucket", "data_source", "layer",
    "ingested_at", "transformed_at", "enriched_at",
)
