"""Read the paginated feed from its request log.

A pull fetches pages from page 1 until one reports no more pages, with a limited number of attempts
per page. The log determines which pulls succeeded and which records they returned.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.json_text import parse_json_strict, quote_numbers
from riskframe.operators.skew import top_n_per_group, sum_preceding
from riskframe.schemas import RAW_EVENT
from riskframe.storage.scratch import materialize

OK = 200
BUSY = 503

_PAGE_SCHEMA = f"struct<results: array<struct<{RAW_EVENT}>>>"
_PAGE_ENVELOPE_SCHEMA = (
    "struct<has_more: variant, total_pages: variant, results: array<struct<>>>"
)


def parse_page_envelope(body: Column | str) -> Column:
    """Parse a page's envelope, skipping record fields. Null unless it is a valid JSON object."""
    return parse_json_strict(body, _PAGE_ENVELOPE_SCHEMA)


def has_more_pages(envelope: Column) -> Column:
    """Return whether ``has_more`` is the JSON value ``true``."""
    return F.to_json(envelope.has_more).eqNullSafe("true")


class FeedLog:
    """Reconstructs pulls from a table of feed responses, using up to ``max_attempts`` per page.

    Whether a pull reaches a page, and the page's record offset, depend on all earlier pages.
    These running totals are computed within spans of ``pages_per_span`` pages and then across
    spans, so that a long pull is never shuffled to a single task. Response bodies are dropped first.
    """

    def __init__(
        self,
        responses: DataFrame,
        pages_per_span: int = 4096,
        max_attempts: int = rules.ATTEMPTS_PER_PAGE,
    ):
        if max_attempts < 1:
            raise ValueError("a page needs at least one attempt")
        self._max_attempts = max_attempts
        self._responses = responses
        self._pages_per_span = pages_per_span

    def outcomes(self) -> DataFrame:
        """Return one row per pull with its outcome: ``live``, ``page_failed`` or ``health_failed``.

        The totals for pages read, failed attempts and wait time cover only the pages it reached.
        """
        metrics = ("pages_read", "failed_attempts", "wait_seconds")
        included = F.col("healthy") & F.col("span_reached")
        pulls = (
            self._spans()
            .groupBy("pull_id", "healthy", "live")
            .agg(
                *(
                    F.sum(F.when(included, F.col(name)).otherwise(0)).alias(name)
                    for name in metrics
                )
            )
        )
        page_failed = F.col("healthy") & ~F.col("live")
        outcome = F.when(F.col("live"), "live").when(page_failed, "page_failed")
        return pulls.select(
            "pull_id",
            outcome.otherwise("health_failed").alias("outcome"),
            F.when(page_failed, F.col("pages_read") + 1)
            .cast("int")
            .alias("failed_page"),
            F.col("pages_read").cast("int"),
            F.col("failed_attempts").cast("int"),
            "wait_seconds",
        )

    def live_record_counts(self) -> DataFrame:
        """Count the ``records`` of each successful pull without exploding them."""
        spans = self._spans().filter("span_reached AND live")
        return spans.groupBy("pull_id").agg(F.sum("span_records").alias("records"))

    def records(self, live_only: bool = False) -> DataFrame:
        """Return the raw records from the pages each pull reached, numbered sequentially per pull.

        Pages read before a pull failed are included unless ``live_only`` is set.
        """
        spans = self._spans().filter(
            "span_reached AND live" if live_only else "span_reached"
        )
        response_offsets = (
            self._pages.filter("reached_in_span AND records > 0")
            .join(spans, ["pull_id", "span"])
            .select(
                "response_id",
                (F.col("span_offset") + F.col("page_offset")).alias("offset"),
            )
        )
        bodies = (
            self._responses.filter((F.col("http_status") == OK) & (F.col("page") >= 1))
            .select("response_id", "pull_id", "page", "body")
            .dropDuplicates(["response_id"])
        )
        results = parse_json_strict(quote_numbers("body"), _PAGE_SCHEMA).results
        record_no = (F.col("offset") + F.col("index") + 1).cast("int")
        return (
            bodies.join(response_offsets, "response_id")
            .select(
                "pull_id",
                "page",
                "offset",
                F.posexplode(results).alias("index", "record"),
            )
            .select("pull_id", record_no.alias("record_no"), "page", "record.*")
        )

    def _attempts(self) -> DataFrame:
        """Return deduplicated attempts within the retry limit, with status flags but no bodies."""
        status = F.col("http_status")
        envelope = F.col("outline")
        busy_delay = F.coalesce("retry_after", F.lit(rules.BUSY_WAIT_SECONDS))
        requests = (
            self._responses.withColumn(
                "outline", F.when(status == OK, parse_page_envelope("body"))
            )
            .select(
                "pull_id",
                "page",
                "response_id",
                status.eqNullSafe(OK).alias("answered"),
                envelope.isNotNull().alias("good"),
                has_more_pages(envelope).alias("has_more"),
                F.coalesce(F.array_size(envelope.results), F.lit(0)).alias("records"),
                F.when(status == BUSY, busy_delay)
                .otherwise(rules.RETRY_WAIT_SECONDS)
                .alias("wait"),
            )
            .distinct()
        )
        return top_n_per_group(
            requests,
            ["pull_id", "page"],
            ["response_id"],
            self._max_attempts,
            "attempt",
        )

    @cached_property
    def _pages(self) -> DataFrame:
        """One row per requested page, with its first valid response and offset within its span."""
        is_valid, page = F.col("good"), F.col("page")
        successes_before = sum_preceding(
            is_valid.cast("int"), ["pull_id", "page"], "response_id"
        )
        pages = (
            self._attempts()
            .withColumn("successes_before", successes_before)
            .filter("successes_before = 0")
            .groupBy("pull_id", "page")
            .agg(
                F.min_by("answered", "attempt").alias("answered_at_once"),
                F.max(F.when(is_valid, F.col("response_id"))).alias("response_id"),
                F.max("has_more").alias("has_more"),
                F.max("records").alias("records"),
                F.count_if(~is_valid).alias("failed_attempts"),
                F.sum(F.when(is_valid, 0).otherwise(F.col("wait"))).alias(
                    "wait_seconds"
                ),
            )
            .withColumn("span", F.floor((page.cast("long") - 1) / self._pages_per_span))
        )
        span_keys = ["pull_id", "span"]
        # A page is reached if every preceding page is present and has ``has_more`` set.
        has_more_count = sum_preceding(F.col("has_more").cast("int"), span_keys, "page")
        return materialize(
            pages.withColumns(
                {
                    "reached_in_span": (page >= 1)
                    & (has_more_count == (page - 1) % self._pages_per_span),
                    "page_offset": sum_preceding("records", span_keys, "page"),
                }
            )
        )

    def _spans(self) -> DataFrame:
        """Return one row per span of pages, with its record offset and the pull's status."""

        def sum_reached(value: Column) -> Column:
            return F.sum(F.when(F.col("reached_in_span"), value).otherwise(0))

        health_passed = (F.col("page") == rules.HEALTH_CHECK_PAGE) & F.col(
            "answered_at_once"
        )
        spans = self._pages.groupBy("pull_id", "span").agg(
            F.max(health_passed).alias("health_passed"),
            sum_reached(F.col("has_more").cast("int")).alias("leads"),
            sum_reached(F.col("response_id").isNotNull().cast("int")).alias(
                "pages_read"
            ),
            sum_reached(F.col("records")).alias("span_records"),
            sum_reached(F.col("failed_attempts")).alias("failed_attempts"),
            sum_reached(F.col("wait_seconds")).alias("wait_seconds"),
        )
        pull_window = Window.partitionBy("pull_id")
        has_more_count = sum_preceding("leads", ["pull_id"], "span")
        has_last_page = F.col("span_reached") & (F.col("pages_read") > F.col("leads"))
        return spans.withColumns(
            {
                "span_reached": has_more_count == F.col("span") * self._pages_per_span,
                "span_offset": sum_preceding("span_records", ["pull_id"], "span"),
                "healthy": F.max("health_passed").over(pull_window),
            }
        ).withColumn("live", F.col("healthy") & F.max(has_last_page).over(pull_window))
