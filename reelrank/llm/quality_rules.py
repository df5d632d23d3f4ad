"""Rule-based quality filter: fixed base rules, then a calibrated n-gram classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labels import FIT_LONGEST, FIT_ROWS, sample
from reelrank.llm.linear import HashedLogistic, char_slots, word_slots
from reelrank.llm.text_arrays import SMALL_PIECE_BYTES, SpanHasher, Texts, byte_set, sums_by_text, window_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Least calibrated probability of good quality that a text is kept with.
MIN_PROBABILITY = 0.3
SLOT_BITS = 18
CHARS = 4
EPOCHS = 6

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the values that their owner has twice or more."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    same = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    marked = np.zeros(len(h), dtype=bool)
    marked[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(h) else False
    return marked


def text_counts(texts: Texts, hasher: SpanHasher) -> dict[str, np.ndarray]:
    """The counts that the base rules use, for each text."""
    start, end, first = texts.words()
    hasher.over(texts)
    n_words = np.diff(first)
    letters = (texts.data & 0xC0) != 0x80
    total = np.zeros(len(letters) + 1, np.int64)
    np.cumsum(letters, out=total[1:])
    word_chars = sums_by_text(total[end] - total[start], first)

    line_start, line_end, line_first = texts.lines()
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    owner = np.repeat(np.arange(len(texts)), np.diff(line_first))[filled]
    lines = hasher(line_start[filled], line_end[filled])
    order = np.lexsort((lines, owner))
    again = (lines[order][1:] == lines[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    n_dup_lines = np.bincount(owner[order][1:][again], minlength=len(texts))

    windows, at = window_hashes(hasher(start, end), first, 3)
    twice = at[_repeats(windows, np.searchsorted(first, at, "right") - 1)]
    covered = np.zeros(len(start), dtype=bool)
    for j in range(3):
        covered[twice + j] = True
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": texts.count(byte_set(SYMBOLS)[texts.data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": sums_by_text(covered, first),
    }


def _features(texts: Texts, hasher: SpanHasher):
    return [
        word_slots(texts, hasher, 1, SLOT_BITS),
        word_slots(texts, hasher, 2, SLOT_BITS),
        char_slots(texts, CHARS, SLOT_BITS),
    ]


def fit(texts: list[str], labels: list[int]) -> HashedLogistic:
    """Fit on four fifths of the rows and calibrate on the rest.

    Without labelled rows, or with one label only, the model gives every text
    a probability near the share of good rows, or one half.
    """
    model = HashedLogistic(families=3, bits=SLOT_BITS)
    if not texts:
        return model
    hasher, truth = SpanHasher(), np.asarray(labels, np.float64)
    batches = []
    for a in range(0, len(texts), 128):
        batches.append((_features(Texts.of(pa.array(texts[a : a + 128], pa.string())), hasher), truth[a : a + 128]))
    fitted = batches[: max(1, len(batches) * 4 // 5)]
    rest = batches[len(fitted) :] or fitted
    model.fit(fitted, EPOCHS)
    return model.calibrate(np.concatenate([model.logits(f) for f, _ in rest]), np.concatenate([y for _, y in rest]))


def verdicts(texts: Texts, model: HashedLogistic, hasher: SpanHasher) -> list[np.ndarray]:
    """The rule columns of each text, in the order of ``COLUMNS``."""
    counts = text_counts(texts, hasher)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    p = model.probability(_features(texts, hasher))
    return [*counts.values(), failed, p, ~failed & (p >= MIN_PROBABILITY)]


def judge(documents: DataFrame, model: HashedLogistic, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key and the rule columns) of every row.

    A null text counts as an empty one: no words, so the base rules reject it.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            parts = [verdicts(piece, model, hasher) for _, piece in Texts.of(batch.column(1)).pieces(SMALL_PIECE_BYTES)]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c).cast(t) for c, t in zip(columns, types))], ["id", *names]
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"id {kind}, {COLUMNS}").withColumnRenamed("id", key)


def keep_good(documents: DataFrame, model: HashedLogistic, text: str = "text") -> DataFrame:
    """The rows that the rules keep, as they are."""
    place = documents.columns.index(text)

    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            parts = [verdicts(piece, model, hasher)[-1] for _, piece in Texts.of(batch.column(place)).pieces(SMALL_PIECE_BYTES)]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts)))

    return documents.mapInArrow(run, documents.schema)


def learn(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS // 2, longest: int = FIT_LONGEST) -> HashedLogistic:
    """Fit on at most ``rows`` texts of each label and ``longest`` characters."""
    return fit(*sample(documents, labels.where(F.col("quality").isNotNull()), "quality", rows, longest))
