"""Resolve a crawl's "not modified" revisit records to their original content.

When a server returns 304, the archive stores no payload. The content comes from the latest prior
full response for the same URL, provided that the cache validators match. Its headers are updated
from the 304 following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize
from offerloom.llm.salting import salted_join
from offerloom.llm.urls import canonical_url

RESOLVED = "resolved"

# Headers that a 304 must not update, because they describe the stored payload or are hop-by-hop.
IMMUTABLE_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_TIME_BUCKET_SECONDS = 3600
_HAS_URL_AND_TIMESTAMP = "url IS NOT NULL AND captured_at IS NOT NULL"


def _is_full_response() -> Column:
    return F.expr(
        "lower(record_type) = 'response' AND http_status IN (200, 203) AND is_whole"
    )


def _is_not_modified() -> Column:
    not_modified_sql = (
        "profile LIKE '%/revisit/server-not-modified%' OR http_status = 304"
    )
    return F.expr(
        f"lower(record_type) IN ('revisit', 'response') AND ({not_modified_sql})"
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the revisit ``count`` and latest prior response (``original``) per URL and timestamp.

    The as-of join is a running maximum, computed within each hour and then across a URL's hours.
    This spreads a heavily captured URL over many tasks and avoids enumerating pairs of captures.
    """
    candidate = F.struct("captured_at", "record_id", "content_hash", "row")
    per_timestamp = materialize(
        captures.filter(_HAS_URL_AND_TIMESTAMP)
        .groupBy("url", "captured_at")
        .agg(
            F.max(F.when(~F.col("is_revisit"), candidate)).alias("latest"),
            F.count_if("is_revisit").alias("count"),
        )
        .withColumn(
            "period", F.floor(F.unix_seconds("captured_at") / _TIME_BUCKET_SECONDS)
        )
    )

    def get_prior_response_row(window: Window) -> Column:
        return F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))[
            "row"
        ]

    per_period = per_timestamp.groupBy("url", "period").agg(
        F.max("latest").alias("latest")
    )
    latest_before_period = per_period.select(
        "url",
        "period",
        get_prior_response_row(Window.partitionBy("url").orderBy("period")).alias(
            "carried"
        ),
    )
    latest_within_period = get_prior_response_row(
        Window.partitionBy("url", "period").orderBy("captured_at")
    )
    return (
        per_timestamp.withColumn("within", latest_within_period)
        .filter(F.col("count") > 0)
        .join(latest_before_period, ["url", "period"])
        .select(
            "url",
            "captured_at",
            "count",
            F.coalesce("within", "carried").alias("original"),
        )
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _first_header_value(headers: Column, name: str) -> Column:
    return F.nullif(F.trim(F.get(_header_values(headers, name), 0)), F.lit(""))


def _compare_cache_validators(
    revisit_headers: Column, stored_headers: Column
) -> Column:
    """Return the resolution status, using ETag if both sides have one and else Last-Modified."""
    etag = _first_header_value(revisit_headers, "etag")
    stored_etag = _first_header_value(stored_headers, "etag")
    date = _first_header_value(revisit_headers, "last-modified")
    stored_date = _first_header_value(stored_headers, "last-modified")
    # A weak ETag also matches its strong form, while a strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    date_matches = F.lower(date) == F.lower(stored_date)
    return (
        F.when(F.col("url").isNull() | F.col("captured_at").isNull(), "no URL or date")
        .when(F.col("response").isNull(), "no earlier response")
        .when(~etag_matches, "etag differs")
        .when(etag_matches | date_matches, RESOLVED)
        .when(~date_matches, "last-modified differs")
        .when(F.coalesce(etag, date, stored_etag, stored_date).isNull(), RESOLVED)
        .otherwise("no common validator")
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge a 304's headers into the stored headers, skipping those it must not update."""
    empty_headers = F.array().cast("array<struct<name: string, value: string>>")
    stored_headers, revisit_headers = F.coalesce(
        stored_headers, empty_headers
    ), F.coalesce(revisit_headers, empty_headers)
    hop_by_hop_names = F.split(
        F.lower(F.array_join(_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    excluded_names = F.concat(F.lit(list(IMMUTABLE_HEADERS)), hop_by_hop_names)
    updated_names = F.array_except(
        F.transform(revisit_headers["name"], lambda name: F.lower(name)), excluded_names
    )

    def apply_updates(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(names, F.lower(header["name"])).eqNullSafe(True)

        unchanged_headers = F.filter(stored_headers, lambda header: ~is_updated(header))
        return F.concat(unchanged_headers, F.filter(revisit_headers, is_updated))

    # Bind the names to a lambda variable so they are evaluated once rather than per header.
    return F.transform(F.array(updated_names), apply_updates)[0]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per not-modified record of :func:`~offerloom.llm.warc.parse_records`.

    ``original_id`` and ``original_captured_at`` name the latest strictly earlier response for the
    canonical ``url`` that is whole and has status 200 or 203. Of responses at the same moment the
    highest record id counts. If ``status`` is "resolved", ``payload`` is that response's and
    ``http_headers`` are merged. Otherwise both are null and ``status`` says why; an older response
    is never tried. Two sides without any validator agree, as they do for a cache.

    A revisit without a URL or date is reported as such, and a response without them is never
    used. Null headers are none, an empty payload is a payload, and repeated revisits each get a
    row. Other columns and other kinds of record are ignored.
    """
    return resolve_captures(materialize(select_relevant_captures(records)))


def select_relevant_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding a canonical URL and a row id."""
    return records.filter(_is_full_response() | _is_not_modified()).select(
        "record_id",
        "target_uri",
        canonical_url(F.col("target_uri")).alias("url"),
        "captured_at",
        "http_headers",
        "payload",
        _is_not_modified().eqNullSafe(True).alias("is_revisit"),
        F.xxhash64("http_headers", "payload").alias("content_hash"),
        F.monotonically_increasing_id().alias("row"),
    )


def resolve_captures(captures: DataFrame) -> DataFrame:
    """Resolve revisits from the materialized output of :func:`select_relevant_captures`.

    Equivalent to :func:`resolve_revisits`, but does not read the archives.
    """
    responses = captures.filter(~F.col("is_revisit")).select(
        F.col("row").alias("original"),
        F.struct("record_id", "captured_at", "http_headers", "payload").alias(
            "response"
        ),
    )
    prior_responses = materialize(_find_latest_prior_responses(captures))
    revisits = captures.filter("is_revisit")
    join_keys = ["url", "captured_at"]
    with_original_row = (
        salted_join(
            revisits.filter(_HAS_URL_AND_TIMESTAMP),
            prior_responses,
            join_keys,
            prior_responses,
            spread_by=["row"],
        ).unionByName(
            revisits.filter(f"NOT ({_HAS_URL_AND_TIMESTAMP})"), allowMissingColumns=True
        )
        # Avoid null-key skew: unmatched revisits use their own row id, which matches no response.
        .withColumn("original", F.coalesce("original", "row"))
    )
    joined = salted_join(
        with_original_row, responses, ["original"], prior_responses, spread_by=["row"]
    )

    revisit_headers = F.col("http_headers")
    stored_headers = F.col("response.http_headers")
    is_resolved = F.col("status") == RESOLVED
    return joined.withColumn(
        "status", _compare_cache_validators(revisit_headers, stored_headers)
    ).select(
        *("record_id", "target_uri", "url", "captured_at", "status"),
        F.col("response.record_id").alias("original_id"),
        F.col("response.captured_at").alias("original_captured_at"),
        F.when(is_resolved, merge_headers(stored_headers, revisit_headers)).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )
