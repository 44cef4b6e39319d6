"""Data quality checks that catch problems in the source feed before they affect a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from stakewatch import schemas
from stakewatch.features.prepare import select_account_columns, join_currency_rates
from stakewatch.functions.digests import text_digest
from stakewatch.operators.joins import null_safe_join
from stakewatch.sources.responses import STRICT_JSON, bet_elements, bet_objects
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import write_table

# Conditions that cause a bet to be dropped or its features to be null. The first match sets the bet's verdict.
VALIDATION_RULES = {
    "not_settled": f"state IS NULL OR state NOT IN {schemas.SETTLED_STATES}",
    "no_size": "virtual_size IS NULL",
    "bad_rate": "currency_rate IS NULL OR currency_rate = 0",
    "no_customer": "customer_id IS NULL",
    "no_match_time": "matched_date IS NULL",
    "no_market": "market_id IS NULL OR market_start_time IS NULL",
    "bad_price": "price IS NULL OR price <= 1",
    "no_amount": "virtual_size_matched IS NULL OR virtual_profit IS NULL",
}

# Maps Spark variant type name prefixes to JSON types. Any other type is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def audit_slices(responses: DataFrame) -> DataFrame:
    """Count responses, failures and bets per requested slice, and flag the slices that need a refetch."""
    parsed = responses.select(
        "slice_from",
        "slice_to",
        text_digest(col("body")).alias("digest"),
        bet_elements(col("body")).alias("bets"),
    )
    exploded = parsed.withColumn("is_good", col("bets").isNotNull()).select(
        "slice_from",
        "slice_to",
        "digest",
        "is_good",
        posexplode_outer("bets").alias("bet_no", "bet"),
    )
    has_no_bet = col("bet_no").isNull()
    is_first_bet = col("bet_no") == 0
    bet_id = from_json("bet", "id string", STRICT_JSON)["id"]
    counts = exploded.groupBy("slice_from", "slice_to").agg(
        count_if(has_no_bet | is_first_bet).alias("n_responses"),
        count_if(~col("is_good")).alias("n_rejected"),
        count_if(col("is_good") & has_no_bet).alias("n_empty"),
        (
            count_if(is_first_bet) - count_distinct(when(is_first_bet, col("digest")))
        ).alias("n_repeated"),
        count("bet_no").alias("n_bets"),
        count_distinct(bet_id).alias("n_ids"),
    )
    return counts.withColumn("needs_refetch", col("n_rejected") > 0)


def _json_type(value: Column) -> Column:
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def profile_json_fields(
    responses: DataFrame, expected_schema: StructType = schemas.SERVICE_BETS
) -> DataFrame:
    """Profile the bet fields in valid responses: their JSON types and how often each field is missing."""
    fields = from_json("bet", "map<string, variant>", STRICT_JSON)
    field_types = transform(
        map_entries(fields),
        lambda field: struct(
            field["key"].alias("field_name"),
            when(field["value"].isNull(), "null")
            .otherwise(_json_type(field["value"]))
            .alias("json_type"),
        ),
    )
    # Bets have few distinct schemas, so count by schema before exploding into fields.
    schema_counts = (
        bet_objects(responses)
        .groupBy(sort_array(field_types).alias("shape"))
        .agg(count("*").alias("n_bets"))
    )
    schema_counts = staged(schema_counts, "bet-shapes")
    by_type = schema_counts.select("n_bets", inline(array_distinct("shape"))).groupBy(
        "field_name", "json_type"
    )
    by_name = schema_counts.select(
        "n_bets", explode(array_distinct("shape.field_name")).alias("field_name")
    )
    field_counts = by_name.groupBy("field_name").agg(F.sum("n_bets").alias("n_present"))
    return null_safe_join(
        by_type.agg(F.sum("n_bets").alias("n_values")), field_counts, ["field_name"]
    ).select(
        "field_name",
        "json_type",
        "n_values",
        (schema_counts.agg(F.sum("n_bets")).scalar() - col("n_present")).alias(
            "n_absent"
        ),
        col("field_name").isin(expected_schema.names).alias("is_known"),
    )


def add_verdict(bets: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each landed bet: the first validation rule it fails, or 'ok'."""
    schemas.require_columns(bets, schemas.RAW_BETS, "landed bets")
    violations = (
        when(expr(condition), rule_name)
        for rule_name, condition in VALIDATION_RULES.items()
    )
    return bets.withColumn("verdict", coalesce(*violations, lit("ok")))


def quarantine_invalid_bets(
    bets: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid bets unchanged and quarantine the rest with their verdict; return both, read back, with verdicts."""
    validated = add_verdict(bets)
    valid_bets = write_table(
        validated.filter("verdict = 'ok'").drop("verdict"), valid_path
    )
    invalid_bets = write_table(validated.filter("verdict <> 'ok'"), quarantine_path)
    return valid_bets.withColumn("verdict", lit("ok")).unionByName(invalid_bets)


def find_enrichment_gaps(
    bets: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Find betting accounts that are missing from the account export, duplicated in it, or have an unknown currency."""
    bet_counts = (
        bets.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count("*").alias("n_bets"))
    )
    export_counts = (
        join_currency_rates(select_account_columns(accounts), rates)
        .groupBy(col("client_id").alias("customer_id"))
        .agg(
            count("*").alias("n_account_rows"),
            count_if(col("currency_ref_rate").isNull()).alias("n_unknown_currency"),
        )
    )
    return (
        null_safe_join(bet_counts, export_counts, ["customer_id"])
        .fillna(0, ["n_account_rows", "n_unknown_currency"])
        .filter("n_account_rows <> 1 OR n_unknown_currency > 0")
        .withColumn("n_extra_rows", expr("n_bets * greatest(n_account_rows - 1, 0)"))
    )
