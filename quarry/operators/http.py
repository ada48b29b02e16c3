"""Operators over tables of HTTP requests and responses: URL resolution and
policy, request keys and response reuse, response guards, body decoding,
verdicts and retry selection.

Only URL reference resolution, IP-literal classification and strict JSON
checks run in Python (Arrow-batched); everything else is Spark expressions.
Response reuse looks back in one ordering of requests and responses, so a hot
request key never pairs its requests with its responses.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions import payload_parsing as pp
from quarry.functions.text import decode_utf8, has_header, header_value
from quarry.functions.time import MICROS_PER_SECOND, micros
from quarry.session import ship_package

RETRY_STATUSES = (429, 500, 502, 503, 504)
RETRY_METHODS = ("GET", "HEAD", "OPTIONS")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
CORRELATION_HEADERS = ("x-correlation-id", "x-request-id", "correlation-id")
# IPv4 shared address space, which is neither private nor global.
SHARED_ADDRESS_SPACE = ipaddress.ip_network("100.64.0.0/10")

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


# -------------------------------------------------------------------- URLs


@pandas_udf(T.StringType())
def _urljoin_udf(base: pd.Series, url: pd.Series) -> pd.Series:
    return pd.Series([_joined(b, u) if b is not None and u is not None else None for b, u in zip(base, url)])


def _joined(base: str, url: str) -> str | None:
    """Null for URLs that cannot be parsed.  Spark also calls this for rows
    whose result it then ignores."""
    try:
        return urljoin(base, url)
    except ValueError:
        return None


def url_host(url: Column) -> Column:
    """Host of an absolute URL: lower-cased, without user info, port or
    IPv6 brackets."""
    auth = F.regexp_extract(url, _AUTHORITY, 1)
    hostport = F.regexp_replace(auth, r"^.*@", "")
    host = F.when(hostport.startswith("["), F.regexp_extract(hostport, r"^\[([^\]]*)\]", 1)).otherwise(
        F.regexp_replace(hostport, r":[^:]*$", "")
    )
    return F.when(url.rlike(_AUTHORITY), F.lower(host))


def resolved_url(url: Column, base_url: Column) -> Column:
    """The URL resolved against its base (RFC 3986 reference resolution, in
    Python only for relative URLs that have a base); null when it is
    relative without a base or its scheme is not http or https."""
    absolute = url.rlike(_ABSOLUTE)
    has_base = base_url.isNotNull() & (base_url != "")
    resolved = F.when(absolute, url).when(has_base, _urljoin_udf(base_url, url))
    scheme = F.lower(F.regexp_extract(resolved, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    return F.when(scheme.isin("http", "https"), resolved)


def resolve_urls(manifest: DataFrame) -> DataFrame:
    """Each request URL resolved against its base (RFC 3986 reference
    resolution for relative URLs); relative URLs without a base and non-HTTP
    schemes give ``ConfigurationError``."""
    ship_package(manifest.sparkSession)
    u = F.col("url")
    resolved = resolved_url(u, F.col("base_url"))
    ok = resolved.isNotNull()
    r = manifest.filter(u.isNotNull()).select("request_id", resolved.alias("r"), ok.alias("ok"))
    return r.select(
        "request_id",
        F.when(F.col("ok"), F.col("r")).alias("resolved"),
        F.when(~F.col("ok"), F.lit("ConfigurationError")).alias("error"),
    )


def _simple_glob(pattern: str) -> str:
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def filter_allowlist(resolved: DataFrame, allowed_hosts: Sequence[str] = (), allowed_url_patterns: Sequence[str] = ()) -> DataFrame:
    """Whether each resolved URL is allowed: its host matches a glob, or the
    URL contains a match of a pattern.  No rules allows everything."""
    for p in allowed_url_patterns:
        re.compile(p)
    host = url_host(F.col("resolved"))
    conds = [host.rlike(_simple_glob(h.lower())) for h in allowed_hosts]
    conds += [F.col("resolved").rlike(p) for p in allowed_url_patterns]
    if conds:
        allowed = F.coalesce(conds[0], F.lit(False))
        for c in conds[1:]:
            allowed = allowed | F.coalesce(c, F.lit(False))
    else:
        allowed = F.lit(True)
    return resolved.filter(F.col("error").isNull()).select("request_id", host.alias("host"), allowed.alias("allowed"))


def host_is_blocked(host: str | None) -> bool:
    """``localhost`` or an IP literal that is private, loopback, link-local,
    multicast, unspecified, reserved or shared address space."""
    if host is None:
        return False
    h = host.strip().lower()
    if h == "localhost":
        return True
    try:
        ip = ipaddress.ip_address(h.split("%", 1)[0])
    except ValueError:
        return False
    if ip.version == 6 and ip.ipv4_mapped is not None:
        if host_is_blocked(str(ip.ipv4_mapped)):
            return True
    return bool(
        ip.is_private
        or ip.is_loopback
        or ip.is_link_local
        or ip.is_multicast
        or ip.is_unspecified
        or ip.is_reserved
        or (ip.version == 4 and ip in SHARED_ADDRESS_SPACE)
    )


@pandas_udf(T.BooleanType())
def _blocked_udf(hosts: pd.Series) -> pd.Series:
    return pd.Series([host_is_blocked(h) for h in hosts], dtype=bool)


def blocked_host(host: Column) -> Column:
    """Blocked-host test.  Hosts that cannot be IP literals or
    ``localhost`` reach the Arrow-batched check as null, so Python does no
    work for ordinary names."""
    maybe_ip = host.rlike(r"^[0-9.]+$") | host.contains(":") | (F.lower(host) == "localhost")
    return F.coalesce(_blocked_udf(F.when(maybe_ip, host)), F.lit(False))


def filter_private_hosts(resolved: DataFrame) -> DataFrame:
    ship_package(resolved.sparkSession)
    host = url_host(F.col("resolved"))
    r = resolved.filter(F.col("error").isNull()).select("request_id", host.alias("host"))
    return r.select("request_id", "host", blocked_host(F.col("host")).alias("blocked"))


# -------------------------------------------------------- request keys


def request_key(vary_headers: Sequence[str] = ("Accept",)) -> Column:
    """Digest of method, URL, sorted parameters, chosen header values and
    the body with JSON keys sorted; parameter order, header-name case and
    body key order do not change it."""
    params = F.coalesce(F.array_sort(F.map_entries("params")), F.array())
    hdrs = F.array(*[F.coalesce(header_value("headers", h), F.lit("")) for h in vary_headers])
    parsed = F.try_parse_json("body")
    body = F.when(F.col("body").isNull(), F.lit("")).when(parsed.isNotNull(), F.to_json(parsed)).otherwise(F.col("body"))
    parts = F.struct(
        F.upper("method").alias("m"), F.col("url").alias("u"), params.alias("p"), hdrs.alias("h"),
        F.sha2(body, 256).alias("b"),
    )
    return F.sha2(F.to_json(parts), 256)


def dedupe_requests(manifest: DataFrame, methods: Sequence[str] = ("GET",), vary_headers: Sequence[str] = ("Accept",)) -> DataFrame:
    """Requests collapsed by key: representative (lowest id) and member
    count.  The grouping combines map-side, so a hot key costs one row per
    task in the shuffle."""
    m = manifest.filter(F.col("url").isNotNull() & F.upper("method").isin(*methods))
    return m.select("request_id", request_key(vary_headers).alias("k")).groupBy("k").agg(
        F.min("request_id").alias("representative"), F.count(F.lit(1)).alias("members")
    ).select("representative", "members")


def final_attempts(responses: DataFrame) -> DataFrame:
    """The highest-numbered attempt of each request."""
    best = responses.groupBy("request_id").agg(F.max_by("response_id", F.struct("attempt", "response_id")).alias("response_id"))
    return responses.join(best.select("response_id"), "response_id", "left_semi")


def reuse_responses(manifest: DataFrame, responses: DataFrame, ttl_seconds: int = 60,
                    vary_headers: Sequence[str] = ("Accept",)) -> DataFrame:
    """For each GET request, the latest stored response with its key fetched
    at most ``ttl_seconds`` before it was submitted (not its own).

    A request stores its final attempt, and nothing when that attempt got no
    status.  Requests and responses of a key are put in one order of time, cut
    into spans of ``ttl_seconds``, so no request meets more than the last two
    responses of its own span and of the span before: one of the two may be its own.
    """
    if ttl_seconds <= 0:
        raise ValueError("ttl_seconds must be positive")
    width = ttl_seconds * MICROS_PER_SECOND
    span = F.floor(F.col("t") / F.lit(width)).alias("span")
    gets = manifest.filter(F.col("url").isNotNull() & (F.upper("method") == "GET")).select(
        "request_id", micros("submitted_at").alias("t"), request_key(vary_headers).alias("k")
    )
    final = responses.groupBy("request_id").agg(F.max(F.struct("attempt", "response_id", "fetched_at", "status_code")).alias("f"))
    final = final.filter("f.status_code is not null and f.fetched_at is not null").join(gets.select("request_id", "k").distinct(), "request_id")
    stored = final.select(micros("f.fetched_at").alias("t"), "f.response_id", F.col("request_id").alias("owner"), "k")

    own = F.struct("t", "response_id", "owner")
    before = F.lag(own).over(Window.partitionBy("k", "span").orderBy("t", "response_id"))
    stored = stored.select("*", span).withColumn("last_two", F.array_compact(F.array(own, before)))
    ended = stored.groupBy("k", (F.col("span") + 1).alias("span")).agg(
        F.max_by("last_two", F.struct("t", "response_id")).alias("span_before")
    )
    rows = gets.select("*", span).unionByName(stored.select("k", "t", "span", "response_id", "last_two"), allowMissingColumns=True)
    # a response fetched at the very time of a request comes after it
    order = Window.partitionBy("k", "span").orderBy("t", F.col("last_two").isNotNull(), "response_id")
    latest = F.last("last_two", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    asked = rows.withColumn("latest", latest).filter(F.col("last_two").isNull()).join(ended, ["k", "span"], "left")
    known = F.concat(F.coalesce("latest", F.array()), F.coalesce("span_before", F.array()))
    fresh = F.filter(known, lambda r: (r["owner"] != F.col("request_id")) & (r["t"] >= F.col("t") - F.lit(width)))
    return asked.select("request_id", F.get(fresh, F.lit(0))["response_id"].alias("hit_response_id"))


def with_correlation_id(manifest: DataFrame) -> DataFrame:
    """Correlation id from the manifest, else the first correlation header,
    else a new id derived from the request id (stable across reruns)."""
    given = F.when(F.col("correlation_id").isNotNull() & (F.col("correlation_id") != ""), F.col("correlation_id"))
    from_header = F.coalesce(*[header_value("headers", h) for h in CORRELATION_HEADERS])
    h = F.sha2(F.concat(F.lit("correlation:"), F.col("request_id").cast("string")), 256)
    generated = F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))
    cid = F.coalesce(given, from_header, generated)
    src = F.when(given.isNotNull(), "manifest").when(from_header.isNotNull(), "header").otherwise("generated")
    return manifest.select("request_id", cid.alias("correlation_id"), src.alias("source"), cid.alias("out_header"))


# --------------------------------------------------------------- responses


def body_format(headers: str = "headers") -> Column:
    ct = F.lower(header_value(headers, "content-type"))
    return F.when(ct.contains("json"), "json").when(ct.isNull() | ct.contains("text"), "text").otherwise("bytes")


@pandas_udf(T.BooleanType())
def _json_ok_udf(text: pd.Series) -> pd.Series:
    return pd.Series([pp.parse_json(t)[0] if t is not None else False for t in text], dtype=bool)


def json_ok(text: Column) -> Column:
    return _json_ok_udf(text)


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Body decoded by content type; bad JSON is a TransformationError."""
    ship_package(responses.sparkSession)
    fmt = body_format()
    r = responses.filter(F.col("content").isNotNull()).select(
        "response_id", fmt.alias("format"), F.when(fmt != "bytes", decode_utf8("content")).alias("text"),
        F.octet_length("content").cast("long").alias("byte_length"),
    )
    ok = F.when(F.col("format") == "json", json_ok(F.col("text")))
    r = r.select("response_id", "format", "text", ok.alias("json_ok"), "byte_length")
    return r.select(
        "response_id", "format", "text", "json_ok",
        F.when(F.col("json_ok") == F.lit(False), F.lit("TransformationError")).alias("error"), "byte_length",
    )


def validate_response(
    responses: DataFrame,
    expected_statuses: Sequence[int] = (200,),
    min_content_length: int | None = 1,
    max_content_length: int | None = 1048576,
    required_headers: Sequence[str] = ("Content-Type",),
) -> DataFrame:
    """Status, body size (bytes) and required-header verdict per response;
    a large body only warns."""
    n = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    missing = F.filter(F.array(*[F.lit(h) for h in required_headers]).cast("array<string>"),
                       lambda h: ~F.coalesce(F.exists(F.map_keys("headers"), lambda k: F.lower(k) == F.lower(h)), F.lit(False)))
    errs = (~F.col("status_code").isin(*expected_statuses)).cast("int") + (F.size(missing) > 0).cast("int")
    if min_content_length is not None:
        errs = errs + (n < min_content_length).cast("int")
    warn = (n > max_content_length).cast("int") if max_content_length is not None else F.lit(0)
    return responses.filter(F.col("status_code").isNotNull()).select(
        "response_id", "status_code", n.alias("content_length"), missing.alias("missing_headers"),
        errs.cast("int").alias("error_count"), warn.cast("int").alias("warning_count"), (errs == 0).alias("is_valid"),
    )


def guard_responses(
    responses: DataFrame, follow_redirects: bool = False, max_content_length: int | None = 1048576,
    allowed_hosts: Sequence[str] = (), allowed_url_patterns: Sequence[str] = (),
) -> DataFrame:
    """First rejection reason of each fetched response, in policy order."""
    if follow_redirects and not (allowed_hosts or allowed_url_patterns):
        raise ValueError("following redirects needs an allowlist")
    ship_package(responses.sparkSession)
    final_host = url_host(F.col("final_url"))
    cl = header_value("headers", "content-length")
    cl_t = F.trim(cl)
    valid_cl = cl_t.rlike(r"^[0-9]+$")
    n = F.coalesce(F.octet_length("content"), F.lit(0))
    reason = F.when(blocked_host(final_host), "private_final_url")
    if allowed_hosts or allowed_url_patterns:
        conds = [F.coalesce(final_host.rlike(_simple_glob(h.lower())), F.lit(False)) for h in allowed_hosts]
        conds += [F.coalesce(F.col("final_url").rlike(p), F.lit(False)) for p in allowed_url_patterns]
        ok = conds[0]
        for c in conds[1:]:
            ok = ok | c
        reason = reason.when(~ok, "disallowed_final_url")
    if not follow_redirects:
        reason = reason.when(F.col("status_code").isin(*REDIRECT_STATUSES), "redirect")
    if max_content_length is not None:
        reason = (
            reason.when(cl.isNotNull() & ~F.coalesce(valid_cl, F.lit(False)), "invalid_length")
            # a length that no decimal can hold is too large as well
            .when(cl.isNotNull() & F.coalesce(cl_t.try_cast("decimal(38,0)") > max_content_length, F.lit(True)), "declared_too_large")
            .when(n > F.lit(max_content_length), "too_large")
        )
    return responses.filter(F.col("status_code").isNotNull()).select(
        "response_id", reason.alias("reason"), reason.isNotNull().alias("rejected")
    )


def select_http_retries(
    responses: DataFrame, max_attempts: int = 3, backoff_factor: float = 0.5, max_backoff: float = 10.0,
    jitter: float = 0.0, methods: Sequence[str] = RETRY_METHODS,
) -> DataFrame:
    """Retryable attempts and the delay before the next one: exponential
    backoff capped at ``max_backoff``, raised to any Retry-After."""
    ra = F.trim(header_value("headers", "retry-after"))
    secs = F.when(ra.rlike(r"^[0-9]+$"), ra.try_cast("double"))
    date_text = F.regexp_replace(ra, r"^[A-Za-z]{3},\s*", "")
    when_ts = F.try_to_timestamp(date_text, F.lit("dd MMM yyyy HH:mm:ss zzz"))
    from_date = F.greatest(
        (micros(when_ts) - micros("fetched_at")) / F.lit(float(MICROS_PER_SECOND)), F.lit(0.0)
    )
    retry_after = F.coalesce(secs, F.when(when_ts.isNotNull(), from_date))
    retryable = (
        F.upper("method").isin(*[m.upper() for m in methods])
        & (F.col("status_code").isNull() | F.col("status_code").isin(*RETRY_STATUSES))
        & (F.col("attempt") < max_attempts)
    )
    backoff = F.least(F.lit(backoff_factor) * F.pow(F.lit(2.0), F.col("attempt") - 1), F.lit(float(max_backoff)))
    delay = F.greatest(backoff, F.coalesce(retry_after, backoff)) + F.lit(float(jitter))
    return responses.select(
        "response_id", retryable.alias("retryable"), retry_after.alias("retry_after_s"),
        F.when(retryable, delay).alias("delay_s"),
    )


def http_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Per host: requests, requests retried, attempts, final 200s and their
    share.  Requests are reduced to one row each before grouping by host."""
    per_req = responses.groupBy("request_id").agg(
        F.max_by(F.struct("status_code", "url"), F.struct("attempt", "response_id")).alias("final"),
        F.count(F.lit(1)).alias("n"),
    )
    per_host = per_req.select(
        url_host(F.col("final.url")).alias("host"), (F.col("n") > 1).alias("retried"), "n",
        F.coalesce(F.col("final.status_code") == 200, F.lit(False)).alias("ok"),
    ).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("retried").alias("retried"), F.sum("n").alias("attempts"),
        F.count_if("ok").alias("final_ok"),
    )
    return per_host.select(
        "host", "requests", F.col("retried").cast("long"), F.col("attempts").cast("long"),
        F.col("final_ok").cast("long"), (F.col("final_ok") / F.col("requests")).alias("ok_ratio"),
    )


def ingest_rest_responses(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Per REST request with responses: final attempt's status, body format,
    size, verdict and attempt status."""
    ship_package(responses.sparkSession)
    reqs = manifest.filter(F.lower(F.regexp_replace("adapter_type", r"^\s+|\s+$", "")) == "rest").select(
        "request_id", "source_id", "correlation_id"
    )
    fin = final_attempts(responses).join(reqs, "request_id")
    fmt = body_format()
    f = fin.select(
        "request_id", "source_id", "correlation_id", "fetched_at", "status_code", fmt.alias("body_format"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("content_length"),
        decode_utf8("content").alias("text"), "content",
    )
    bad_json = (F.col("body_format") == "json") & ~json_ok(F.coalesce(F.col("text"), F.lit("")))
    etype = F.when(F.col("status_code").isNull(), "CollectionError").when(bad_json, "TransformationError")
    return f.select(
        "*", F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("is_valid"), etype.alias("error_type")
    ).withColumn("status", F.when(F.col("error_type").isNull(), "success").otherwise("error"))
