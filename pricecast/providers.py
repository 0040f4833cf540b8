"""Configuration for the two ride-hailing providers, which keeps operators provider-agnostic."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from pricecast.sources import schemas


@dataclass(frozen=True, eq=False)
class Provider:
    code: str
    document_schema: StructType
    poll_schema: StructType
    quote_schema: StructType
    # Array fields holding a document's products, pickup ETAs and prices. A quote requires all three.
    required_lists: tuple[str, str, str]
    # Join key that identifies the product in each element of those arrays.
    list_key: str
    product_column: str
    price_column: str
    # Quote columns that store percentages as strings, such as ``25%``.
    percent_columns: tuple[str, ...]
    # Quote columns averaged hourly as inputs to the pooled models (features) and per-series models (covariates).
    features: tuple[str, ...]
    covariates: tuple[str, ...]
    has_reference_product: bool


A = Provider(
    code="a",
    document_schema=schemas.DOCUMENT_A,
    poll_schema=schemas.POLLS_A,
    quote_schema=schemas.QUOTES_A,
    required_lists=("products", "times", "prices"),
    list_key="product_id",
    product_column="display_name",
    price_column="avg_price_est",
    percent_columns=(),
    features=("trip_duration", "trip_distance", "pickup_estimate", "surge_multiplier"),
    covariates=(
        "trip_duration",
        "trip_distance",
        "pickup_estimate",
        "surge_multiplier",
    ),
    has_reference_product=True,
)

B = Provider(
    code="b",
    document_schema=schemas.DOCUMENT_B,
    poll_schema=schemas.POLLS_B,
    quote_schema=schemas.QUOTES_B,
    required_lists=("ridetypes", "eta", "cost"),
    list_key="ride_type",
    product_column="ride_type",
    price_column="avg_est_price",
    percent_columns=("primetime_percentage",),
    features=(
        "eta_seconds",
        "estimated_distance_miles",
        "estimated_duration_seconds",
        *schemas.TARIFF.names,
        "num_drivers",
        "seats",
        "trust_and_service",
        "primetime_percentage",
    ),
    covariates=("eta_seconds", "primetime_percentage", "cost_per_mile"),
    has_reference_product=False,
)

PROVIDERS = {provider.code: provider for provider in (A, B)}
