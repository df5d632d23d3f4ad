"""Labelled texts for fitting small models on the driver.

A model is fitted on at most ``rows`` labelled texts of at most ``longest``
characters: both bounds are parameters, so the fit takes the same memory
whatever the corpus holds. Scoring always reads every whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 4_000
FIT_LONGEST = 20_000


def remainder(key: str, modulus: int) -> Column:
    """A stable fold number of a row: CRC-32 of its key as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string")) % modulus


def sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    rows: int = FIT_ROWS,
    longest: int = FIT_LONGEST,
) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of up to ``rows`` rows of each label, chosen by hash.

    ``labels`` holds only rows that may be learned from. Rows without a key,
    label or text are left out, and so are texts of more than ``longest``
    characters. Only the chosen keys are broadcast, never a whole table.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = part if picked is None else picked.unionAll(part)
    texts = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= longest)
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", "text", "label")
        # Not the hash that rows were chosen by: it would put the rarer label last.
        .orderBy(F.xxhash64(F.lit("order"), "doc_id"), "doc_id", "text")
        .limit(4 * rows)
        .collect()
    )
    return [r.text for r in texts], [r.label for r in texts]
