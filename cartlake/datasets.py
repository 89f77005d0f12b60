"""The five daily feeds of the shop and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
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
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)

# Raw feeds store monetary values as doubles; everything downstream uses these exact decimal types.
MONEY_TYPES = {
    "cost_price": PRICE,
    "selling_price": PRICE,
    "unit_price": PRICE,
    "total_amount": AMOUNT,
    "amount": AMOUNT,
    "refund_amount": AMOUNT,
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to types. The inverse of `build_schema`, used to derive new schemas."""
    return {field.name: field.dataType for field in schema}


@dataclass(frozen=True, eq=False, repr=False)
class Dataset:
    """A feed whose schema starts with the record ID and ends with `created_at`, `partition_date`."""

    name: str
    schema: StructType

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        """The ID column name. Foreign keys in other feeds use the same name."""
        return self.schema.names[0]

    @property
    def record(self) -> str:
        """The singular entity name, such as `customer`."""
        return self.key.removesuffix("_id")

    @property
    def clean_schema(self) -> StructType:
        """The schema with monetary columns as exact decimals."""
        columns = get_column_types(self.schema)
        return build_schema(
            **{
                name: MONEY_TYPES.get(name, data_type)
                for name, data_type in columns.items()
            }
        )


def _define_dataset(name: str, **columns: DataType) -> Dataset:
    return Dataset(
        name, build_schema(**columns, created_at=TIMESTAMP, partition_date=DATE)
    )


CUSTOMERS = _define_dataset(
    "customers",
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    loyalty_level=TEXT,
    signup_date=DATE,
)

PRODUCTS = _define_dataset(
    "products",
    product_id=TEXT,
    sku=TEXT,
    product_name=TEXT,
    category=TEXT,
    brand=TEXT,
    supplier=TEXT,
    cost_price=DOUBLE,
    selling_price=DOUBLE,
    margin_percent=LONG,
    stock_quantity=LONG,
    rating=DOUBLE,
    launch_date=DATE,
)

ORDERS = _define_dataset(
    "orders",
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    product_name=TEXT,
    category=TEXT,
    brand=TEXT,
    quantity=LONG,
    unit_price=DOUBLE,
    total_amount=DOUBLE,
    order_status=TEXT,
    payment_status=TEXT,
    estimated_delivery_days=LONG,
    order_date=DATE,
)

PAYMENTS = _define_dataset(
    "payments",
    payment_id=TEXT,
    transaction_id=TEXT,
    order_id=TEXT,
    customer_id=TEXT,
    payment_method=TEXT,
    payment_status=TEXT,
    amount=DOUBLE,
    payment_date=DATE,
)

RETURNS = _define_dataset(
    "returns",
    return_id=TEXT,
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    return_reason=TEXT,
    refund_amount=DOUBLE,
    refund_status=TEXT,
    return_date=DATE,
)

# Dependency order: parent feeds come before the feeds that reference them.
DATASETS = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, RETURNS)
