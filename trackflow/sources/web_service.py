"""Client for the tracking web service, which returns one animal's history as CSV per request."""

from __future__ import annotations

import base64
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import materialize_table

STATUS_OK = 200
# The service returns HTTP 500 when it has no data for an animal.
STATUS_NO_DATA = 500
# Recorded when no response is received, so an outage fails the species rather than the whole job.
STATUS_UNREACHABLE = 599

# Takes a study ID and an animal name; returns the HTTP status and response body.
Transport = Callable[[int, str], tuple[int, str]]


@dataclass(frozen=True)
class HttpTransport:
    """Send one GET request per animal, using basic authentication."""

    url: str
    username: str
    password: str = field(repr=False)
    timeout_seconds: float = 60

    def __call__(self, study_id: int, name: str) -> tuple[int, str]:
        # Query parameters that select the events of a single animal.
        query = {
            "entity_type": "event",
            "study_id": study_id,
            "individual_local_identifier": name,
        }
        request = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(query)}")
        credentials = base64.b64encode(
            f"{self.username}:{self.password}".encode()
        ).decode()
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)


def fetch_responses(
    requests_df: DataFrame,
    transport: Transport,
    max_connections: int = 8,
    max_attempts: int = 3,
) -> DataFrame:
    """Fetch the response for each ``study_id`` and ``individual_id`` pair on the executors.

    At most ``max_connections`` requests run concurrently. Responses are materialized before use,
    because refetching them after an executor failure could return different data.
    """

    def fetch_with_retries(study_id: int, name: str) -> tuple[int, str]:
        for _ in range(max_attempts):
            try:
                status, body = transport(study_id, name)
            except (OSError, HTTPException) as error:
                status, body = STATUS_UNREACHABLE, str(error)
            if status <= STATUS_NO_DATA:
                break
        return status, body

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for study_id, name in batch.itertuples(index=False):
                requested_at = pd.Timestamp.now("UTC")
                yield pd.DataFrame(
                    [
                        (
                            study_id,
                            name,
                            requested_at,
                            *fetch_with_retries(study_id, name),
                        )
                    ]
                )

    responses_df = (
        requests_df.select("study_id", "individual_id")
        .repartition(max_connections)
        .mapInPandas(
            fetch_partition,
            "study_id long, individual_local_identifier string, requested_at timestamp, "
            "http_status int, payload string",
        )
    )
    return materialize_table(
        responses_df.withColumn("request_id", F.monotonically_increasing_id())
    )
