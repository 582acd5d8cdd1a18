"""Schemas of the business record, the embedded page JSON and the run tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, IntegerType, StringType, StructField, StructType,
    TimestampType,
)

# The 19 fields of a published business record, in the published column order.
BUSINESS_FIELDS = [
    "business_url", "business_name", "category", "address", "phone_number", "email",
    "website_url", "rating", "review_count", "review_summary", "company_details",
    "source_url", "is_claimed", "social_media_links", "five_star_percentage",
    "one_star_percentage", "location_country", "latest_review_date", "latest_review_text",
]

# Header of a failure log file.
FAILURE_FIELDS = ["company_name", "error_type", "error_message", "timestamp"]

_S = StringType()

CONTACT_INFO = StructType([
    StructField("phone", _S), StructField("email", _S), StructField("address", _S),
    StructField("zipCode", _S), StructField("city", _S), StructField("country", _S),
])

BUSINESS_UNIT = StructType([
    StructField("displayName", _S),
    StructField("websiteUrl", _S),
    StructField("description", _S),
    # Read as text so that the JSON literal is kept: 4 and 4.0 stay apart.
    StructField("trustScore", _S),
    StructField("numberOfReviews", _S),
    StructField("isClaimed", BooleanType()),
    StructField("contactInfo", CONTACT_INFO),
    StructField("categories", ArrayType(StructType([
        StructField("name", _S), StructField("isPrimary", BooleanType())]))),
])

REVIEW = StructType([
    StructField("text", _S),
    StructField("dates", StructType([StructField("publishedDate", _S)])),
])

# Only the paths the extraction reads; the rest of the page JSON is skipped.
PAGE_JSON = StructType([
    StructField("props", StructType([
        StructField("pageProps", StructType([
            StructField("businessUnit", BUSINESS_UNIT),
            StructField("reviews", ArrayType(REVIEW)),
        ])),
    ])),
])

NAMES = StructType([
    StructField("file_name", _S), StructField("part_num", IntegerType()),
    StructField("row_idx", LongType()), StructField("company_name", _S),
])

OUTCOME_COLUMNS = ["file_name", "part_num", "row_idx", "company_name", "status",
                   "error_type", "business_url"]

FETCHES = StructType([
    StructField("fetch_id", LongType()), StructField("url", _S),
    StructField("attempt", IntegerType()), StructField("html", _S),
    StructField("error", _S), StructField("fetched_at", TimestampType()),
])
