"""Input table schemas, and the codes and keys of the betting domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of a bet's `state`.
WON = 4
LOST = 5
SETTLED_STATES = (WON, LOST)

# Composite key for one outcome of a market. Numeric columns come first because they sort faster than strings.
SELECTION_KEY = ("market_id", "market_start_time", "event_name", "selection_name")

# Monetary columns, converted by dividing by the bet's `currency_rate`.
AMOUNT_COLUMNS = (
    "virtual_size",
    "virtual_size_matched",
    "virtual_size_remaining",
    "virtual_profit",
)

# Timestamps that arrive as epoch milliseconds and are stored in the history as UTC strings.
STRING_TIMESTAMP_COLUMNS = ("creation_date", "settled_date", "last_update_time")


def _build_schema(base: StructType | None = None, /, **types: DataType) -> StructType:
    columns = {field.name: field.dataType for field in base or ()} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_BETS = _build_schema(
    id=LongType(),
    customer_id=LongType(),
    state=IntegerType(),
    side=BooleanType(),
    in_play=BooleanType(),
    price=DoubleType(),
    handicap=DoubleType(),
    virtual_size=DoubleType(),
    virtual_size_matched=DoubleType(),
    virtual_size_remaining=DoubleType(),
    virtual_profit=DoubleType(),
    total_matched=DoubleType(),
    back_liquidity=DoubleType(),
    lay_liquidity=DoubleType(),
    currency_rate=DoubleType(),
    currency_margin=DoubleType(),
    event_type_name=StringType(),
    event_name=StringType(),
    selection_name=StringType(),
    market_id=LongType(),
    market_start_time=LongType(),
    matched_date=LongType(),
    last_modified=LongType(),
    creation_date=LongType(),
    settled_date=LongType(),
    last_update_time=LongType(),
)

# The service also sends two fields that no job requires; they are passed through.
SERVICE_BETS = _build_schema(
    RAW_BETS, competition_name=StringType(), bet_channel=StringType()
)

HISTORY = _build_schema(
    RAW_BETS,
    **dict.fromkeys(STRING_TIMESTAMP_COLUMNS, StringType()),
    client_id=LongType(),
    currency_ref_rate=DoubleType(),
    pt=DoubleType(),
    pt_from_me=DoubleType(),
)

RESPONSES = _build_schema(
    response_id=LongType(),
    slice_from=LongType(),
    slice_to=LongType(),
    received_at=TimestampType(),
    status_code=IntegerType(),
    body=StringType(),
)

ACCOUNTS = _build_schema(
    client_id=LongType(),
    currency_code=StringType(),
    pt=DoubleType(),
    pt_from_me=DoubleType(),
)

CURRENCY_RATES = _build_schema(
    entry_no=LongType(), currency_code=StringType(), ref_rate=DoubleType()
)

FRAUD_IDS = _build_schema(id=LongType())

FRAUD_CONFIRMATIONS = _build_schema(id=LongType(), confirmed_at=LongType())

FRAUD_ID_LINES = _build_schema(line_no=LongType(), line_text=StringType())

MODEL_NODES = _build_schema(
    node_id=LongType(),
    tree_id=LongType(),
    node_depth=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    yes_node=LongType(),
    no_node=LongType(),
    missing_node=LongType(),
    leaf_value=DoubleType(),
    cover=DoubleType(),
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate column names and types against ``schema`` and return ``df``. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
