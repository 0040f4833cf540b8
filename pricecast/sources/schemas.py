"""Explicit schemas for all inputs, avoiding the cost and errors of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def struct_of(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parts``, followed by a nullable field for each keyword argument."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct_of(**fields))


ADDRESSES = struct_of(start_address=TEXT, stop_address=TEXT)
COORDINATES = struct_of(
    start_latitude=DOUBLE,
    start_longitude=DOUBLE,
    stop_latitude=DOUBLE,
    stop_longitude=DOUBLE,
)
SERVICE_FEES = array_of_structs(name=TEXT, fee=DOUBLE)

ROUTES = struct_of(struct_of(city=TEXT, city_name=TEXT), ADDRESSES, COORDINATES)
PRODUCT_SPELLINGS = struct_of(spelling=TEXT, canonical=TEXT)
LINES = struct_of(line_id=LONG, file_name=TEXT, line=TEXT)

# Fields common to every poll of a city's route. record_time is in epoch seconds.
POLL_HEADER = struct_of(
    struct_of(city=TEXT, record_time=DOUBLE), ADDRESSES, COORDINATES
)

PRICE_DETAILS = struct_of(
    base=DOUBLE,
    minimum=DOUBLE,
    cost_per_minute=DOUBLE,
    cost_per_distance=DOUBLE,
    distance_unit=TEXT,
    cancellation_fee=DOUBLE,
    currency_code=TEXT,
    service_fees=SERVICE_FEES,
)

DOCUMENT_A = struct_of(
    POLL_HEADER,
    products=array_of_structs(
        product_id=TEXT,
        display_name=TEXT,
        capacity=INT,
        image=TEXT,
        description=TEXT,
        price_details=PRICE_DETAILS,
    ),
    times=array_of_structs(
        product_id=TEXT, display_name=TEXT, localized_display_name=TEXT, estimate=LONG
    ),
    prices=array_of_structs(
        product_id=TEXT,
        display_name=TEXT,
        localized_display_name=TEXT,
        currency_code=TEXT,
        estimate=TEXT,
        low_estimate=DOUBLE,
        high_estimate=DOUBLE,
        minimum=DOUBLE,
        surge_multiplier=DOUBLE,
        duration=LONG,
        distance=DOUBLE,
    ),
)

TRIP_COST = struct_of(
    estimated_cost_cents_min=LONG,
    estimated_cost_cents_max=LONG,
    estimated_distance_miles=DOUBLE,
    estimated_duration_seconds=LONG,
)
TARIFF = struct_of(
    base_charge=LONG,
    cost_minimum=LONG,
    cost_per_mile=LONG,
    cost_per_minute=LONG,
    cancel_penalty_amount=LONG,
)

DOCUMENT_B = struct_of(
    POLL_HEADER,
    cost=ArrayType(
        struct_of(
            struct_of(ride_type=TEXT, display_name=TEXT, currency=TEXT),
            TRIP_COST,
            primetime_percentage=TEXT,
        )
    ),
    drivers=array_of_structs(
        ride_type=TEXT,
        drivers=array_of_structs(locations=array_of_structs(lat=DOUBLE, lng=DOUBLE)),
    ),
    eta=array_of_structs(ride_type=TEXT, display_name=TEXT, eta_seconds=LONG),
    ridetypes=array_of_structs(
        ride_type=TEXT,
        display_name=TEXT,
        seats=INT,
        image_url=TEXT,
        pricing_details=struct_of(
            struct_of(currency=TEXT), TARIFF, trust_and_service=LONG
        ),
    ),
)

_STORE_FIELDS = struct_of(poll_id=LONG, stored_at=TIME)
POLLS_A = struct_of(_STORE_FIELDS, DOCUMENT_A)
POLLS_B = struct_of(_STORE_FIELDS, DOCUMENT_B)

# The columns of provider A's parsed CSV files, in file order. The header uses ``price_details.`` where
# these names use ``price_details_``. estimate_x is the pickup ETA and estimate_y is the price string.
EXTRACT_A = struct_of(
    capacity=INT,
    city=TEXT,
    description=TEXT,
    display_name=TEXT,
    distance=DOUBLE,
    duration=LONG,
    estimate_x=LONG,
    estimate_y=TEXT,
    high_estimate=DOUBLE,
    image=TEXT,
    low_estimate=DOUBLE,
    minimum=DOUBLE,
    price_details_base=DOUBLE,
    price_details_cancellation_fee=DOUBLE,
    price_details_cost_per_distance=DOUBLE,
    price_details_cost_per_minute=DOUBLE,
    price_details_currency_code=TEXT,
    price_details_distance_unit=TEXT,
    price_details_minimum=DOUBLE,
    price_details_service_fees=SERVICE_FEES,
    product_id=TEXT,
    record_time=DOUBLE,
    start_address=TEXT,
    start_latitude=DOUBLE,
    start_longitude=DOUBLE,
    stop_address=TEXT,
    stop_latitude=DOUBLE,
    stop_longitude=DOUBLE,
    surge_multiplier=DOUBLE,
)

QUOTES_A = struct_of(
    struct_of(
        record_time=TIME,
        city=TEXT,
        display_name=TEXT,
        price_estimate=TEXT,
        low_estimate=DOUBLE,
        avg_price_est=DOUBLE,
        high_estimate=DOUBLE,
        trip_duration=LONG,
        trip_distance=DOUBLE,
        surge_multiplier=DOUBLE,
        surge_minimum_price=DOUBLE,
        pickup_estimate=LONG,
        capacity=INT,
        base_price=DOUBLE,
        base_minimum_price=DOUBLE,
        cost_per_minute=DOUBLE,
        cost_per_distance=DOUBLE,
        distance_unit=TEXT,
        cancellation_fee=DOUBLE,
        currency_code=TEXT,
        service_fees=DOUBLE,
        service_fees_type=TEXT,
        image=TEXT,
        description=TEXT,
    ),
    COORDINATES,
    ADDRESSES,
    product_id=TEXT,
)

QUOTES_B = struct_of(
    struct_of(record_time=TIME, city=TEXT, ride_type=TEXT, avg_est_price=DOUBLE),
    TRIP_COST,
    struct_of(eta_seconds=LONG),
    TARIFF,
    struct_of(
        num_drivers=INT,
        primetime_percentage=TEXT,
        seats=INT,
        trust_and_service=LONG,
        currency=TEXT,
    ),
    ADDRESSES,
    COORDINATES,
    image_url=TEXT,
)

WEATHER_READINGS = struct_of(
    precip_probability=DOUBLE,
    precip_intensity=DOUBLE,
    precip_accumulation=DOUBLE,
    pressure=DOUBLE,
    temperature=DOUBLE,
)
WEATHER_HOUR = struct_of(struct_of(time=LONG, summary=TEXT), WEATHER_READINGS)
WEATHER_DAY = struct_of(
    time=LONG,
    summary=TEXT,
    precip_probability=DOUBLE,
    temperature_min=DOUBLE,
    temperature_max=DOUBLE,
)
WEATHER_DOCS = struct_of(
    weather_id=LONG,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=TEXT,
    utc_offset=DOUBLE,
    daily=struct_of(data=ArrayType(WEATHER_DAY)),
    hourly=struct_of(data=ArrayType(WEATHER_HOUR)),
)

# record_time is the start of the forecast hour in the reporting time zone.
PUBLISHED_FORECASTS = struct_of(
    record_time=TIME,
    provider=TEXT,
    model=TEXT,
    city=TEXT,
    product=TEXT,
    y_forecast=DOUBLE,
)
