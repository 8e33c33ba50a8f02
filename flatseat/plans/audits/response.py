"""Audits of response validity and consistency with the request. Only violations are returned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import SERVICE_PATH, explode_pricings
from flatseat.functions.arrays import (
    array_length,
    count_equal,
    count_where,
    flatten_nested,
    distinct_non_null,
    or_empty,
)
from flatseat.functions.pricings import ID_PREFIX, ROW_PREFIX, VERSION_PREFIX
from flatseat.functions.scalars import (
    all_matching_labels,
    amount,
    first_matching_label,
    lenient_int,
)
from flatseat.functions.seats import AVAILABLE, has_status, leg_seats, message_seats
from flatseat.operators.columns import compute_once
from flatseat.operators.filters import filter_null
from flatseat.operators.unnest import unnest, unnest_indexed_path, unnest_zip_indexed
from flatseat.schema import ANNOTATIONS, PRICES, SEATS, SERVICES
from flatseat.sources.tables import read_messages

_PRICING_ID_PATTERN = r"^[0-9]{3}[A-Z]{3}\z"
_SIBLING_PREFIXES = {
    "id_count": f"{ID_PREFIX}_",
    "row_count": f"{ROW_PREFIX}_",
    "ver_count": f"{VERSION_PREFIX}_",
}
_AMOUNT_SUM_TYPE = "decimal(22,2)"


def seat_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs whose available seat count in the request does not match the response seat map."""
    messages = read_messages(
        spark,
        data_dir,
        "segments.seatmaps.exitavailableseatcount",
        "segments.seatmaps.regularavailableseatcount",
        f"{SEATS}.features",
    )
    leg_arrays = {
        "request_legs": "segments.seatmaps",
        "response_legs": "response_segments.seatmaps",
    }
    segments = unnest_zip_indexed(messages, leg_arrays, "seg_idx")
    legs = unnest_zip_indexed(
        segments,
        {"asked": "request_legs", "answered": "response_legs"},
        "seg_seatMaps_idx",
    )
    # A null leg still occupies an index, so check presence against the array length.
    in_request, in_response = (
        F.col("seg_seatMaps_idx") < array_length(name) for name in leg_arrays
    )
    available_count = count_where(
        leg_seats(F.col("answered")), lambda seat: has_status(seat, [AVAILABLE])
    )
    counts = compute_once(
        legs,
        "message_id",
        "seg_idx",
        "seg_seatMaps_idx",
        requested=in_request,
        stated=F.col("asked.exitavailableseatcount")
        + F.col("asked.regularavailableseatcount"),
        counted=F.when(in_response, available_count).cast("bigint"),
    )
    problem = first_matching_label(
        request_only=F.isnull("counted"),
        response_only=~F.col("requested"),
        not_stated=F.isnull("stated"),
        differs=F.col("stated") != F.col("counted"),
    )
    return _filter_problem_rows(counts, problem).select(
        "message_id", "seg_idx", "seg_seatMaps_idx", "problem", "stated", "counted"
    )


def pricing_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pricing ids that are missing, duplicated or not referenced by any seat in a response."""
    ids = compute_once(
        read_messages(
            spark, data_dir, f"{SEATS}.pricingreferences", "pricings.pricingid"
        ),
        "message_id",
        referenced=or_empty(
            flatten_nested(message_seats(), "pricingreferences")["pricingid"]
        ),
        offered=or_empty("pricings.pricingid"),
    )
    pricing_id = F.col("pricingId")
    exploded_ids = unnest(ids, F.array_union("referenced", "offered"), "pricingId")
    counts = filter_null(exploded_ids, pricing_id).withColumns(
        {
            "seat_references": count_equal("referenced", pricing_id).cast("bigint"),
            "pricings": count_equal("offered", pricing_id).cast("bigint"),
        }
    )
    problem = first_matching_label(
        missing_pricing=F.col("pricings") == 0,
        repeated_pricing=F.col("pricings") > 1,
        unreferenced=F.col("seat_references") == 0,
    )
    return _filter_problem_rows(counts, problem).select(
        "message_id", "pricingId", "problem", "seat_references", "pricings"
    )


def annotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog tables without exactly one id, version and integer row annotation per service."""

    def extract_table_code(name: Column) -> Column:
        return F.coalesce(
            *(
                F.when(name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1)))
                for prefix in _SIBLING_PREFIXES.values()
            )
        )

    service_key = ("message_id", "pricing_idx", "service_idx")
    services = compute_once(
        unnest_indexed_path(read_messages(spark, data_dir, *ANNOTATIONS), SERVICE_PATH),
        *service_key,
        names=F.col("service.annotations.name"),
        values=F.col("service.annotations.values"),
        codes=distinct_non_null(
            F.transform("service.annotations.name", extract_table_code)
        ),
    )
    sibling_names = {
        count_col: F.concat(F.lit(p), "table_code")
        for count_col, p in _SIBLING_PREFIXES.items()
    }
    row_position = F.array_position("names", sibling_names["row_count"]).cast("int") - 1
    tables = compute_once(
        unnest(services, "codes", "table_code"),
        *service_key,
        "table_code",
        row_values=F.get("values", row_position),
        **{
            count_col: count_equal("names", name)
            for count_col, name in sibling_names.items()
        },
    )
    problem = first_matching_label(
        incomplete=F.least(*sibling_names) == 0,
        repeated=F.greatest(*sibling_names) > 1,
        value_count=array_length("row_values") != 1,
        not_integer=lenient_int(F.get("row_values", 0)).isNull(),
    )
    return _filter_problem_rows(tables, problem).select(
        *service_key, "table_code", "problem", *sibling_names
    )


def offer_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed pricing check: id format, service presence, subcode, price or total."""
    fields = ("subcode", "displayprice", "displaytotal", "taxes.displayprice")
    messages = read_messages(
        spark, data_dir, *PRICES, *(f"{SERVICES}.{name}" for name in fields)
    )
    pricing_id = F.col("pricing.pricingid")
    has_service = array_length("pricing.optionalservices") > 0
    # A missing or invalid amount makes the sum null, which skips the total check.
    price_with_taxes = F.aggregate(
        or_empty("service.taxes.displayprice"),
        amount("service.displayprice").cast(_AMOUNT_SUM_TYPE),
        lambda acc, tax: (acc + amount(tax)).cast(_AMOUNT_SUM_TYPE),
    )
    problems = all_matching_labels(
        bad_id=pricing_id.isNull() | ~pricing_id.rlike(_PRICING_ID_PATTERN),
        no_service=~has_service,
        subcode=has_service & ~F.equal_null("service.subcode", "seat_type"),
        bad_price=has_service & ~(amount("service.price") >= 0).eqNullSafe(True),
        total=amount("service.displaytotal") != price_with_taxes,
    )
    return explode_pricings(messages).select(
        "message_id",
        "pricing_idx",
        F.explode(problems).alias("problem"),
        pricing_id.alias("pricingId"),
    )


def _filter_problem_rows(df: DataFrame, problem: Column) -> DataFrame:
    return filter_null(df.withColumn("problem", problem), "problem")
