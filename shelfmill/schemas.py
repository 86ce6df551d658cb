"""Input table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def joined(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


DESCRIPTION = columns(
    company=TEXT,
    product=TEXT,
    type_name=TEXT,
    inches=DOUBLE,
    screen_resolution=TEXT,
    cpu=TEXT,
    ram=TEXT,
    memory=TEXT,
    gpu=TEXT,
    opsys=TEXT,
    weight=TEXT,
)
LISTING = joined(columns(laptop_id=LONG), DESCRIPTION, columns(price_euros=DOUBLE))
NUMBERED_LISTING = joined(columns(row_no=LONG), LISTING)
STOCK_ITEM = joined(columns(laptop_id=LONG), DESCRIPTION, columns(price=LONG))

CPU = columns(cpu_id=LONG, cpu_brand=TEXT, cpu_model=TEXT, cpu_speed=TEXT)
GPU = columns(gpu_id=LONG, gpu_brand=TEXT, gpu_model=TEXT)
SCREEN = columns(screen_id=LONG, screen_size=TEXT, screen_type=TEXT)
LAPTOP_ATTRIBUTES = columns(
    company=TEXT,
    product=TEXT,
    type_name=TEXT,
    ram=TEXT,
    memory=TEXT,
    inches=DOUBLE,
    opsys=TEXT,
    weight_kg=DOUBLE,
    price=DOUBLE,
)
LAPTOP = joined(
    columns(laptop_id=LONG, cpu_id=LONG, gpu_id=LONG, screen_id=LONG), LAPTOP_ATTRIBUTES
)

TABLES = {
    "laptop_feed": joined(NUMBERED_LISTING, columns(listed_at=INSTANT)),
    "csv_lines": columns(
        row_no=LONG, file_name=TEXT, line_no=LONG, raw_line=BinaryType()
    ),
    "inventory": joined(columns(row_no=LONG), STOCK_ITEM),
    "lookup_requests": columns(
        request_id=LONG,
        kind=TEXT,
        laptop_id=LONG,
        amount=LONG,
        min_price=LONG,
        max_price=LONG,
        requested_at=INSTANT,
    ),
    "budgets": columns(budget_id=LONG, min_price=LONG, max_price=LONG),
    "valid_companies": columns(company=TEXT, list_pos=LONG),
    "stored_laptops": LAPTOP,
    "stored_cpus": CPU,
    "stored_gpus": GPU,
    "stored_screens": SCREEN,
    "laptop_changes": joined(
        columns(change_id=LONG), LAPTOP, columns(changed_at=INSTANT)
    ),
    "posts": columns(
        post_id=LONG,
        post_type=TEXT,
        parent_id=LONG,
        owner_id=LONG,
        title=TEXT,
        tags=ArrayType(TEXT),
        score=LONG,
        view_count=LONG,
        favorite_count=LONG,
        created_at=INSTANT,
        fetched_at=INSTANT,
    ),
}
