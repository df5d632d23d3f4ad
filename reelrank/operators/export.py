"""Search documents: one JSON object per movie, built and written by executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import MOVIE_COLUMNS


def search_documents(movies: DataFrame, tags_per_movie: DataFrame) -> DataFrame:
    """(mid, doc): the movie's fields and its tags as one JSON object.

    ``movies`` should hold one record per mid (see ``canonical_movies``). NULL
    fields are left out of the document, so untagged movies have no ``tags``
    key. Text is written as UTF-8, not escaped.
    """
    joined = movies.join(tags_per_movie, "mid", "left")
    return joined.select("mid", F.to_json(F.struct(*MOVIE_COLUMNS, "tags")).alias("doc"))


def bulk_index_lines(docs: DataFrame, index: str) -> DataFrame:
    """Newline-delimited bulk-index body: an action line with ``_id = mid``, then the document.

    Indexing by id makes a re-export replace documents instead of adding copies.
    """
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("mid").cast("string").alias("_id")).alias("index"))
    )
    return docs.select("mid", F.concat_ws("\n", action, F.col("doc")).alias("value"))


def bulk_pairs(lines: DataFrame) -> DataFrame:
    """(mid, action, doc) from the lines of bulk-index bodies, brought together by movie id."""
    target = F.get_json_object("value", "$.index._id")
    return (
        lines.select(
            F.coalesce(target, F.get_json_object("value", "$.mid")).cast("bigint").alias("mid"),
            F.when(target.isNotNull(), F.col("value")).alias("action"),
            F.when(target.isNull(), F.col("value")).alias("doc"),
        )
        .groupBy("mid")
        .agg(F.max("action").alias("action"), F.max("doc").alias("doc"))
    )


class BulkRejected(RuntimeError):
    """A bulk request kept failing after every retry."""


def http_bulk_sender(url: str, timeout: float = 10.0):
    """A sender that POSTs a bulk body to ``<url>/_bulk`` and fails on any item error."""

    def send(body: str) -> None:
        import json
        import urllib.request

        request = urllib.request.Request(
            url.rstrip("/") + "/_bulk",
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        with urllib.request.urlopen(request, timeout=timeout) as response:
            reply = json.loads(response.read().decode("utf-8") or "{}")
        if reply.get("errors"):
            raise BulkRejected("bulk request reported item errors")

    return send


def publish_bulk(
    docs: DataFrame,
    send,
    index: str,
    docs_per_request: int = 500,
    max_attempts: int = 5,
    backoff_seconds: float = 0.5,
) -> DataFrame:
    """Send the documents in bulk requests from the executors; returns one row per request.

    Each task cuts its rows into requests of at most ``docs_per_request``
    documents and calls ``send(body)``, retrying with exponential backoff. A
    request that still fails fails the task, and Spark retries the task;
    because every action carries ``_id = mid``, a resend replaces documents and
    never duplicates them. Report columns: (first_mid, docs, attempts).
    """
    lines = bulk_index_lines(docs, index)
    schema = "first_mid bigint, docs int, attempts int"

    def publish(batches):
        import time

        import pandas as pd

        for pdf in batches:
            for start in range(0, len(pdf), docs_per_request):
                chunk = pdf.iloc[start : start + docs_per_request]
                body = "\n".join(chunk["value"].tolist()) + "\n"
                attempt = 0
                while True:
                    attempt += 1
                    try:
                        send(body)
                        break
                    except Exception:
                        if attempt >= max_attempts:
                            raise
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
                yield pd.DataFrame(
                    {"first_mid": [int(chunk["mid"].iloc[0])], "docs": [len(chunk)], "attempts": [attempt]}
                )

    return lines.mapInPandas(publish, schema)
