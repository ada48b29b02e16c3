"""HTTP sources: run a table of REST requests, or fetch a table of page URLs.

The plan has two halves.  Policy runs first as Spark expressions: each URL
is resolved against its base, its scheme must be http(s), its host must not
be private (unless allowed) and must pass the allowlist, and the method must
be supported.  Only the rows that pass reach the Arrow-batched Python pass,
which calls a *transport* for every attempt and retries by policy.  Rejected
rows come out as one error row each, so every request is accounted for.

The transport is a callable ``HttpRequest -> HttpResponse``.  The default
uses the standard library, does not follow redirects, and stops reading a
body at the size limit.  Tests and replays pass their own.  Fetching is a
side effect: a task that Spark re-runs fetches again, so write the result
before branching on it, and make non-idempotent methods opt in
(``allow_methods``).
"""

from __future__ import annotations

import base64
import datetime as dt
import email.utils
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.http import RETRY_METHODS, RETRY_STATUSES, _simple_glob, blocked_host, resolved_url, url_host
from quarry.functions.text import decode_utf8
from quarry.session import ship_package
from quarry.sources.office_files import _rows

# Methods a REST request may use; pages use GET or HEAD.
REST_METHODS = ("GET", "POST", "PUT", "PATCH", "DELETE")
PAGE_METHODS = ("GET", "HEAD")
MAX_TIMEOUT_S = 300.0


@dataclass(frozen=True)
class HttpRequest:
    method: str
    url: str
    headers: dict
    body: bytes | None
    timeout: float
    attempt: int
    max_content_length: int | None = None
    context: dict = field(default_factory=dict)


@dataclass
class HttpResponse:
    status_code: int | None
    headers: dict
    content: bytes
    final_url: str
    elapsed_ms: int
    error: str | None = None


Transport = Callable[[HttpRequest], HttpResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries of transport failures and of statuses 429, 500, 502, 503 and
    504 on idempotent methods.  The delay after attempt ``n`` is
    ``min(backoff_factor * 2**(n-1), max_backoff)``, raised to a
    ``Retry-After`` (seconds or HTTP date), plus up to ``jitter`` seconds."""

    max_attempts: int = 3
    backoff_factor: float = 0.5
    max_backoff: float = 10.0
    jitter: float = 0.0
    statuses: tuple = RETRY_STATUSES
    methods: tuple = RETRY_METHODS

    def delay(self, attempt: int, response: HttpResponse, now: dt.datetime) -> float:
        d = min(self.backoff_factor * 2 ** (attempt - 1), self.max_backoff)
        ra = retry_after_seconds(response.headers, now)
        if ra is not None:
            d = max(d, ra)
        if self.jitter > 0:
            d += random.uniform(0, self.jitter)
        return d

    def should_retry(self, method: str, attempt: int, response: HttpResponse) -> bool:
        failed = response.error is not None or response.status_code in self.statuses
        return failed and method.upper() in self.methods and attempt < self.max_attempts


def retry_after_seconds(headers: dict, now: dt.datetime) -> float | None:
    value = next((v for k, v in headers.items() if k.lower() == "retry-after"), None)
    if value is None or not str(value).strip():
        return None
    value = str(value).strip()
    if value.isdigit():
        return float(value)
    try:
        when = email.utils.parsedate_to_datetime(value)
    except (TypeError, ValueError):
        return None
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return max((when - now).total_seconds(), 0.0)


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


def urllib_transport(req: HttpRequest) -> HttpResponse:
    """One HTTP exchange with the standard library; redirects are returned,
    not followed; a transport failure is named in ``error``."""
    opener = urllib.request.build_opener(_NoRedirect)
    r = urllib.request.Request(req.url, data=req.body, headers=req.headers, method=req.method)
    t0 = time.perf_counter()
    limit = req.max_content_length
    try:
        try:
            resp = opener.open(r, timeout=req.timeout)
        except urllib.error.HTTPError as he:
            resp = he
        with resp:
            body = resp.read() if limit is None else resp.read(limit + 1)
            return HttpResponse(resp.status if hasattr(resp, "status") else resp.code, dict(resp.headers.items()),
                                b"" if req.method == "HEAD" else body, resp.geturl() or req.url,
                                int((time.perf_counter() - t0) * 1000))
    except (urllib.error.URLError, TimeoutError, OSError, ValueError) as exc:
        name = "Timeout" if isinstance(exc, TimeoutError) or "timed out" in str(exc) else "ConnectionError"
        return HttpResponse(None, {}, b"", req.url, int((time.perf_counter() - t0) * 1000), name)


# ------------------------------------------------------------ policy


def checked_requests(
    requests: DataFrame,
    methods: Sequence[str] = REST_METHODS,
    allow_private_networks: bool = False,
    allowed_hosts: Sequence[str] = (),
    allowed_url_patterns: Sequence[str] = (),
) -> DataFrame:
    """The request rows with ``target`` (the resolved URL) and
    ``policy_error`` (null when the request may be sent).  Column
    expressions with no shuffle; relative-URL resolution and IP-literal
    classification are Arrow-batched pandas UDFs."""
    ship_package(requests.sparkSession)
    target = resolved_url(F.col("url"), F.col("base_url") if "base_url" in requests.columns else F.lit(None).cast("string"))
    host = url_host(target)
    method = F.upper(F.trim(F.coalesce(F.col("method"), F.lit("GET"))))
    allowed: Column = F.lit(True)
    conds = [F.coalesce(host.rlike(_simple_glob(h.lower())), F.lit(False)) for h in allowed_hosts]
    conds += [F.coalesce(target.rlike(p), F.lit(False)) for p in allowed_url_patterns]
    if conds:
        allowed = conds[0]
        for c in conds[1:]:
            allowed = allowed | c
    err = (
        F.when(target.isNull(), F.lit("ConfigurationError: URL must be absolute http(s) or have a base URL"))
        .when(host.isNull() | (host == ""), F.lit("ConfigurationError: URL has no host"))
        .when(~method.isin(*methods), F.concat(F.lit("ConfigurationError: unsupported method "), method))
    )
    if not allow_private_networks:
        err = err.when(blocked_host(host), F.lit("CollectionError: private or reserved network address"))
    err = err.when(~allowed, F.lit("CollectionError: URL is not in the allowlist"))
    return requests.withColumn("target", target).withColumn("method", method).withColumn("policy_error", err)


# ------------------------------------------------------------- fetch

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("content", T.BinaryType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("retry_delay_s", T.DoubleType()),
    ]
)


def _body(text) -> tuple[bytes | None, bool]:
    """Request body bytes and whether it is JSON (sent with its type)."""
    if text is None:
        return None, False
    try:
        json.loads(text)
        return str(text).encode("utf-8"), True
    except ValueError:
        return str(text).encode("utf-8"), False


def _with_params(url: str, params) -> str:
    if not params:
        return url
    pairs = list(params.items()) if isinstance(params, dict) else list(params)
    query = urllib.parse.urlencode(pairs)
    return url + ("&" if "?" in url else "?") + query


def _auth_header(auth: dict | None) -> str | None:
    if not auth:
        return None
    kind = auth.get("type", "bearer").lower()
    if kind == "bearer" and auth.get("token"):
        return f"Bearer {auth['token']}"
    if kind == "basic" and auth.get("username") is not None:
        raw = f"{auth['username']}:{auth.get('password') or ''}".encode()
        return "Basic " + base64.b64encode(raw).decode("ascii")
    raise ValueError("auth must be {'type': 'bearer', 'token': ...} or {'type': 'basic', 'username': ..., 'password': ...}")


def fetch_http(
    requests: DataFrame,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retry: RetryPolicy | None = None,
    auth: dict | None = None,
    max_content_length: int | None = None,
    allow_methods: Sequence[str] = REST_METHODS,
    allow_private_networks: bool = False,
    allowed_hosts: Sequence[str] = (),
    allowed_url_patterns: Sequence[str] = (),
    context_columns: Sequence[str] = (),
    sleep: Callable[[float], None] = time.sleep,
    partitions: int | None = None,
) -> DataFrame:
    """Run a table of requests (``request_id, method, url`` and optionally
    ``base_url, params, headers, body``) and return one row per attempt.

    Headers are sent as given; ``auth`` adds a bearer or basic
    ``Authorization`` unless the row already has one (any case).  A JSON body
    is sent with ``Content-Type: application/json``.  Retries are off unless
    ``retry`` is given.  Rows refused by policy are one row with ``error``
    and no attempt at the network.  ``context_columns`` are handed to the
    transport untouched (for replays and tracing).
    """
    if not (0 < timeout <= MAX_TIMEOUT_S):
        raise ValueError(f"timeout must be in (0, {MAX_TIMEOUT_S:g}] seconds")
    auth_value = _auth_header(auth)
    policy = retry or RetryPolicy(max_attempts=1)
    send = transport or urllib_transport
    ship_package(requests.sparkSession)
    checked = checked_requests(requests, allow_methods, allow_private_networks, allowed_hosts, allowed_url_patterns)
    cols = ["request_id", "method", "target", "policy_error"]
    cols += [c for c in ("params", "headers", "body") if c in requests.columns]
    cols += [c for c in context_columns if c not in cols]
    n = partitions or max(requests.sparkSession.sparkContext.defaultParallelism * 2, 1)
    prepared = checked.select(*cols).repartition(n, "request_id")
    extra = list(context_columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[tuple] = []
            for row in _rows(pdf):
                rid, method = int(row["request_id"]), row["method"]
                now = dt.datetime.now(dt.timezone.utc)
                if row["policy_error"] is not None:
                    out.append((rid, None, row["target"], None, method, None, {}, None, 0, now,
                                row["policy_error"], None))
                    continue
                url = _with_params(row["target"], row.get("params"))
                headers = dict(row.get("headers") or ())
                body, is_json = _body(row.get("body"))
                lower = {k.lower() for k in headers}
                if auth_value and "authorization" not in lower:
                    headers["Authorization"] = auth_value
                if is_json and "content-type" not in lower:
                    headers["Content-Type"] = "application/json"
                ctx = {c: row.get(c) for c in extra}
                attempt = 1
                while True:
                    req = HttpRequest(method, url, headers, body, timeout, attempt, max_content_length, ctx)
                    started = dt.datetime.now(dt.timezone.utc)
                    resp = send(req)
                    content = resp.content
                    error = resp.error
                    if max_content_length is not None and content is not None and len(content) > max_content_length:
                        content, error = content[:max_content_length], error or "CollectionError: response exceeds the size limit"
                    again = policy.should_retry(method, attempt, resp)
                    delay = policy.delay(attempt, resp, started) if again else None
                    out.append((rid, attempt, url, resp.final_url, method, resp.status_code,
                                {str(k): str(v) for k, v in (resp.headers or {}).items()}, content,
                                int(resp.elapsed_ms), started, error, delay))
                    if not again:
                        break
                    sleep(delay)
                    attempt += 1
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())

    return prepared.mapInPandas(run, RESPONSE_SCHEMA)


def final_responses(attempts: DataFrame) -> DataFrame:
    """The last attempt of each request (the one that stands)."""
    last = attempts.groupBy("request_id").agg(F.max_by(F.struct(*[c for c in attempts.columns if c != "request_id"]),
                                                       F.coalesce(F.col("attempt"), F.lit(0))).alias("r"))
    return last.select("request_id", "r.*")


def fetch_pages(
    urls: DataFrame,
    method: str = "GET",
    transport: Transport | None = None,
    timeout: float = 30.0,
    max_content_length: int | None = None,
    allow_private_networks: bool = False,
    allowed_hosts: Sequence[str] = (),
    allowed_url_patterns: Sequence[str] = (),
    context_columns: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Fetch a table of page URLs (``request_id, url`` and optionally
    ``base_url``) with GET or HEAD, one attempt each, without following
    redirects or links.  HEAD gives empty content.  Returns one row per page:
    ``request_id, url, final_url, status_code, headers, content, html,
    elapsed_ms, fetched_at, error``."""
    m = method.upper()
    if m not in PAGE_METHODS:
        raise ValueError("page fetches use GET or HEAD")
    req = urls.withColumn("method", F.lit(m))
    r = fetch_http(
        req, transport, timeout, None, None, max_content_length, PAGE_METHODS, allow_private_networks,
        allowed_hosts, allowed_url_patterns, context_columns, partitions=partitions,
    )
    content = F.when(F.col("method") == "HEAD", F.lit(b"").cast("binary")).otherwise(F.col("content"))
    return r.select(
        "request_id", "url", "final_url", "status_code", "headers", content.alias("content"),
        decode_utf8(content).alias("html"),
        "elapsed_ms", "fetched_at", "error",
    )
