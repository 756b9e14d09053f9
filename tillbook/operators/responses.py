"""Parse and classify storefront API responses to stock and cost updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    max_by,
    posexplode_outer,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillbook.functions import null_as_false, size_or_zero
from tillbook.functions.json import parse_object
from tillbook.functions.money import or_zero
from tillbook.operators.as_of import as_of_join
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.operators.relational import last_per_key, skew_safe_join
from tillbook.operators.sizing import repartition_by_keys, estimate_num_partitions
from tillbook.storage import materialize

STOCK_UPDATE = "stock_update"
COST_UPDATE = "cost_update"
_REQUEST_ORDER = ("effective_at", "source_seq", "request_key")

_PAYLOAD_SCHEMA = """struct<
    userErrors array<struct<message string>>,
    inventoryAdjustmentGroup struct<changes array<struct<name string, delta string>>>>"""
_RESPONSE_SCHEMA = f"""errors string,
    data struct<inventorySetOnHandQuantities {_PAYLOAD_SCHEMA}, inventoryItemUpdate {_PAYLOAD_SCHEMA}>"""


def needs_retry() -> Column:
    """Check whether a classified update must be retried."""
    return ~col("outcome").isin("applied", "no_adjustment")


def classify_responses(raw_responses: DataFrame) -> DataFrame:
    """Parse update responses into ``outcome``, ``messages`` and ``changes``. Supports streaming."""
    is_stock_update = col("kind") == STOCK_UPDATE
    parsed = raw_responses.filter(
        col("kind").isin(STOCK_UPDATE, COST_UPDATE)
    ).withColumn("response", parse_object("body", _RESPONSE_SCHEMA))
    payload = when(
        is_stock_update, col("response.data.inventorySetOnHandQuantities")
    ).otherwise(col("response.data.inventoryItemUpdate"))
    errors = col("payload.userErrors")
    adjustment = col("payload.inventoryAdjustmentGroup")
    outcome = (
        when(~null_as_false(col("http_status") == 200), "http_error")
        .when(col("response").isNull(), "undecodable")
        .when(col("payload").isNull(), "no_data")
        .when(size_or_zero(errors) > 0, "user_error")
        .when(is_stock_update & adjustment.isNull(), "no_adjustment")
        .otherwise("applied")
    )
    return parsed.withColumn("payload", payload).select(
        "file_id",
        "kind",
        "subject_id",
        "landed_at",
        "http_status",
        outcome.alias("outcome"),
        errors["message"].alias("messages"),
        col("response.errors").alias("api_errors"),
        adjustment["changes"].alias("changes"),
    )


def explode_changes(responses: DataFrame) -> DataFrame:
    """Return one row per applied quantity change, keeping one row for responses with none."""
    outcome = col("outcome")
    changes = when(
        (outcome == "applied") & (col("kind") == STOCK_UPDATE), col("changes")
    )
    return responses.select(
        "*", posexplode_outer(changes).alias("pos", "change")
    ).select(
        "file_id",
        coalesce("pos", lit(0)).alias("change_pos"),
        "kind",
        "subject_id",
        outcome,
        when(outcome == "user_error", get("messages", 0)).alias("error_message"),
        col("change.name").alias("change_name"),
        col("change.delta").try_cast("bigint").alias("delta"),
    )


def get_unresolved_failures(responses: DataFrame) -> DataFrame:
    """Return items with failed attempts and no later success. ``responses`` is read twice."""
    subject_keys = ["kind", "subject_id"]
    sort_key = struct("landed_at", "file_id")
    attempts = responses.filter(col("subject_id").isNotNull())
    last_successes = (
        attempts.filter(~needs_retry())
        .groupBy(*subject_keys)
        .agg(F.max(sort_key).alias("succeeded"))
    )
    return (
        skew_safe_join(
            attempts.filter(needs_retry()), last_successes, subject_keys, "left"
        )
        .filter(col("succeeded").isNull() | (sort_key > col("succeeded")))
        .groupBy(*subject_keys)
        .agg(
            max_by("outcome", sort_key).alias("outcome"),
            F.max("landed_at").alias("last_attempt_at"),
            count("*").alias("failures"),
        )
    )


def match_responses_to_requests(
    raw_responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each response with its ``outcome`` and matching ``request_key``, if any.

    A response identifies only its item, so it is matched to that item's latest request as of
    ``landed_at``.
    """
    responses = classify_responses(raw_responses).select(
        "file_id", "subject_id", "landed_at", "outcome"
    )
    responses = materialize(responses)
    request_keys = requests.select("subject_id", *_REQUEST_ORDER)
    matched = as_of_join(
        responses,
        prefilter_by_keys(request_keys, "subject_id", responses.select("subject_id")),
        ["subject_id"],
        time="landed_at",
        order=_REQUEST_ORDER,
        name="request",
        tasks=estimate_num_partitions(responses, request_keys),
    )
    return matched.select(*responses.columns, "request.request_key")


def get_request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request with its ``status``, response count and latest response.

    The latest response determines whether it is ``applied`` or ``failed``. A request with no
    response is ``pending`` if it is the latest for its item, and ``superseded`` otherwise.
    """
    num_partitions = estimate_num_partitions(requests)
    matched_responses = responses.filter(col("request_key").isNotNull())
    latest_responses = last_per_key(
        matched_responses,
        ["request_key"],
        ["landed_at", "file_id"],
        responses=count("*"),
    ).select(
        "request_key", "responses", col("file_id").alias("response_file_id"), "outcome"
    )
    request_keys = requests.select("subject_id", *_REQUEST_ORDER)
    if num_partitions:
        # Range partitioning keeps most items in one partition but splits those with many requests.
        request_keys = request_keys.repartitionByRange(
            num_partitions, *request_keys.columns
        )
    latest_requests = last_per_key(request_keys, ["subject_id"], _REQUEST_ORDER).select(
        "request_key", lit(True).alias("is_last")
    )
    status = (
        when(needs_retry(), "failed")
        .when(~needs_retry(), "applied")
        .when(col("is_last"), "pending")
        .otherwise("superseded")
    )
    return (
        repartition_by_keys(requests, num_partitions, "request_key")
        .join(latest_responses, "request_key", "left")
        .join(latest_requests, "request_key", "left")
        .withColumns({"status": status, "responses": or_zero("responses")})
        .drop("is_last")
    )


def count_hourly_failures(responses: DataFrame) -> DataFrame:
    """Count responses and failures per kind and UTC hour. Supports streaming."""
    hour = timestamp_seconds(floor(unix_seconds("landed_at") / 3600) * 3600)
    return responses.groupBy("kind", hour.alias("hour_start")).agg(
        count("*").alias("responses"),
        count_if(needs_retry()).alias("failures"),
        count_if(col("outcome") == "user_error").alias("user_errors"),
        count_if(col("http_status") == 429).alias("rate_limited"),
    )
