"""Looking domains up at the reputation service.

The service is pluggable:

* :class:`ReplyTableService` answers from a table of recorded replies (one row per
  domain ever asked). Resolving is then a join, distributed like any other.
* :class:`HttpService` POSTs one request per domain from the executors
  (``mapInPandas``), one HTTP client per task, with a timeout and an optional rate
  limit split across tasks. The transport is injectable for tests.

Either way the caller passes *distinct* domains, so each domain costs one call per
batch however many activities carry it, and a failed call becomes data (``raised``
and ``error``), never an exception that kills the job.

Classification follows the prefix rule: a successful (2xx) reply whose body starts
with the two characters ``{}`` is clean; every other reply is suspect. A raised call
is a failure (KO) and stores no verdict.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.domains import json_string_content

OUTCOME_OK = "OK"
OUTCOME_KO = "KO"

PLACEHOLDER = "%DOMAIN%"


def placeholder_count(body: Column) -> Column:
    return ((F.length(body) - F.length(F.replace(body, F.lit(PLACEHOLDER), F.lit(""))))
            / F.lit(len(PLACEHOLDER))).cast("int")


def fill_template(body: Column, domain: Column) -> Column:
    """Every placeholder replaced, literally, by the domain as JSON string content."""
    return F.replace(body, F.lit(PLACEHOLDER), json_string_content(domain))


def render_requests(domains: DataFrame, templates: DataFrame,
                    template_id: int | None = None) -> DataFrame:
    """One row per (template_id, domain): ``placeholders`` and the filled ``request``.

    Every domain meets every template, as the result asks for; templates are the small side.
    """
    t = templates.select(F.col("template_id").cast("long"), F.col("body").alias("_body"))
    if template_id is not None:
        t = t.where(F.col("template_id") == F.lit(template_id))
    return domains.select("domain").crossJoin(t).select(
        "template_id", "domain", placeholder_count(F.col("_body")).alias("placeholders"),
        fill_template(F.col("_body"), F.col("domain")).alias("request"))


def with_request(domains: DataFrame, templates: DataFrame, template_id: int = 1) -> DataFrame:
    """Add the ``request`` body of one template to each domain row; it must exist."""
    row = templates.where(F.col("template_id") == F.lit(template_id)).select("body").first()
    if row is None:
        raise ValueError(f"there is no request template {template_id}")
    return domains.withColumn("request", fill_template(F.lit(row["body"]), F.col("domain")))


class ReplyTableService:
    """The service as a table of recorded replies (domain, status, body, error).

    Asking for a domain returns the row whose domain equals it exactly. The call raises
    if there is none, if an error is recorded, or if the reply has no status.
    """

    def __init__(self, replies: DataFrame):
        self.replies = replies.select("domain", "status", "body", "error")

    def resolve(self, domains: DataFrame) -> DataFrame:
        """Add status, body, error and raised to distinct ``domain`` rows."""
        r = self.replies.select("domain", "status", "body", "error",
                                F.lit(True).alias("_found"))
        joined = domains.join(r, "domain", "left")
        raised = F.col("_found").isNull() | F.col("error").isNotNull() | F.col("status").isNull()
        return joined.select(
            *[c for c in domains.columns],
            F.when(~raised, F.col("status")).alias("status"),
            F.when(~raised, F.col("body")).alias("body"),
            F.when(F.col("_found").isNull(), F.lit("no reply recorded for this domain"))
             .when(raised, F.coalesce("error", F.lit("the reply has no status"))).alias("error"),
            raised.alias("raised"))


def _urllib_post(url: str, body: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json",
                                          "Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:  # a reply with a non-2xx status
        return err.code, err.read().decode("utf-8", "replace")


class HttpService:
    """POST each domain's request body to an HTTP endpoint from the executors.

    ``transport(url, body, timeout) -> (status, body)`` performs one call; it may
    raise. Then the call is tried again, up to ``attempts`` times with growing pauses, and
    recorded as failed after the last. Each task has up to ``in_flight`` calls open at once.
    ``max_rate`` (calls per second for the whole job, repeated ones included) is split evenly
    over ``parallelism`` tasks.
    """

    def __init__(self, url: str, parallelism: int = 8, timeout: float = 10.0,
                 max_rate: float | None = None,
                 transport: Callable[[str, str, float], tuple[int, str]] | None = None,
                 in_flight: int = 8, attempts: int = 3):
        self.url = url
        self.parallelism = parallelism
        self.timeout = timeout
        self.max_rate = max_rate
        self.transport = transport or _urllib_post
        self.in_flight = in_flight
        self.attempts = attempts

    def resolve(self, domains: DataFrame) -> DataFrame:
        """Add status, body, error and raised to distinct rows with ``domain`` and
        ``request`` columns."""
        url, timeout, transport = self.url, self.timeout, self.transport
        in_flight, attempts = self.in_flight, self.attempts
        spacing = self.parallelism / self.max_rate if self.max_rate else 0.0

        def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lock, free_at = threading.Lock(), 0.0

            def wait_for_turn() -> None:
                nonlocal free_at
                with lock:
                    now = time.monotonic()
                    turn = max(now, free_at)
                    free_at = turn + spacing
                time.sleep(turn - now)

            def call(request: str) -> tuple[int | None, str | None, str | None]:
                error = None
                for attempt in range(attempts):
                    if attempt:
                        time.sleep(0.1 * 2 ** attempt)
                    wait_for_turn()
                    try:
                        status, body = transport(url, request, timeout)
                        return int(status), body, None
                    except Exception as exc:  # the call raised: recorded, not fatal
                        error = f"{type(exc).__name__}: {exc}"
                return None, None, error

            with ThreadPoolExecutor(in_flight) as pool:
                for pdf in batches:
                    replies = list(pool.map(call, pdf["request"]))
                    out = pdf.copy()
                    out["status"] = pd.array([r[0] for r in replies], dtype="Int32")
                    out["body"] = [r[1] for r in replies]
                    out["error"] = [r[2] for r in replies]
                    out["raised"] = [r[2] is not None for r in replies]
                    yield out

        schema = (", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in domains.schema.fields)
                  + ", status int, body string, error string, raised boolean")
        return domains.repartition(self.parallelism).mapInPandas(call_all, schema)


def classify(status: Column, body: Column, failed: Column,
             http_errors: str = "suspect") -> tuple[Column, Column]:
    """(outcome, suspect) of one reply by the prefix rule.

    ``failed`` marks a raised call. A reply without status is also a failure.
    With ``http_errors="retry"`` a non-2xx status is a failure too.
    """
    ok_status = status.between(200, 299)
    ko = failed | status.isNull()
    if http_errors == "retry":
        ko = ko | ~ok_status
    elif http_errors != "suspect":
        raise ValueError("http_errors must be 'suspect' or 'retry'")
    outcome = F.when(ko, F.lit(OUTCOME_KO)).otherwise(F.lit(OUTCOME_OK))
    clean = (~ko) & ok_status & F.coalesce(body.startswith("{}"), F.lit(False))
    return outcome, ~clean


def resolve_and_classify(domains: DataFrame, service, http_errors: str = "suspect",
                         now_text: Column | None = None) -> DataFrame:
    """Resolve distinct domains and add ``outcome``, ``suspect`` (null on KO) and
    ``stamp`` (``now_text`` for OK, else null)."""
    replies = service.resolve(domains)
    outcome, suspect = classify(F.col("status"), F.col("body"), F.col("raised"), http_errors)
    out = replies.withColumn("outcome", outcome)
    ok = F.col("outcome") == F.lit(OUTCOME_OK)
    out = out.withColumn("suspect", F.when(ok, suspect))
    if now_text is not None:
        out = out.withColumn("stamp", F.when(ok, now_text))
    return out
