"""Hidden Markov language model over words.

A hidden state emits a spelling class (from a word's first and last two bytes),
and the class emits one of its words by how often the corpus has it:
``P(word | state) = P(class | state) * P(word | class)``. The first factor is
learned by Baum-Welch: every task sums expected counts over its texts, and the
sums are added up once per round. The second comes from word counts over all
training texts. Texts are worked on in lots: a lot sends each of its words once,
with a count, to the fragment of the word's hash range, and the fragment answers
with the word's count in the corpus. However many texts have a word, no task
sees more of them than a lot holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text_arrays import SpanHasher, Texts
from reelrank.sources.workspace import checkpoint

STATES = 4
CLASS_BITS = 10
CLASSES = 1 << CLASS_BITS
# Rounds of Baum-Welch over the whole corpus go on until one gains less than this, in nats a token.
SETTLED = 1e-3
# The first model comes from so many different texts of at most this length.
START_TEXTS, START_CHARS, START_ROUNDS = 400, 20_000, 25
# Sequences are worked on in segments of this length, all at once.
SEGMENT = 128
# Distinct (text, word) pairs a task gathers before it hands them to the fragments.
FLUSH_WORDS = 3_000_000
LEAST_FRAGMENTS = 64


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def unlearned(cls, seed: int = 3) -> Model:
        rng = np.random.default_rng(seed)
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        emit = rng.dirichlet(np.full(CLASSES, 2.0), STATES)
        return cls(np.full(STATES, 1 / STATES), move, emit)

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """Expected counts to probabilities, with a little for what was not seen."""
        rows = [start[None] + 0.1, move + 0.1, emit + 0.01]
        start, move, emit = (x / x.sum(1, keepdims=True) for x in rows)
        return cls(start[0], move, emit)


def tokens(texts: Texts, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts and the first word of each text.

    A key's low bits are the word's spelling class, its other bits a hash. Class
    0 is left to the end of a text.
    """
    texts = texts.lower()
    start, end, first = texts.words()
    keys = hasher.over(texts)(start, end)
    if len(start):
        data = texts.data.astype(np.uint32)
        second, last = np.minimum(start + 1, end - 1), np.maximum(end - 2, start)
        shape = data[start] | data[second] << np.uint32(8) | data[last] << np.uint32(16) | data[end - 1] << np.uint32(24)
        kind = (shape * np.uint32(0x9E3779B1)) >> np.uint32(8)
        keys = keys & ~np.uint64(CLASSES - 1) | (kind % np.uint32(CLASSES - 1) + np.uint32(1)).astype(np.uint64)
    return keys, first


def sequences(texts: Texts, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, each text closed by class 0, and the first token of each text."""
    keys, first = tokens(texts, hasher)
    starts = first + np.arange(len(first))
    classes = np.zeros(starts[-1], np.int64)
    classes[np.arange(len(keys)) + np.repeat(np.arange(len(texts)), np.diff(first))] = keys & np.uint64(CLASSES - 1)
    return classes, starts


def segments(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences cut into rows of ``SEGMENT`` tokens, padded with -1: (rows, text of each, whether it opens the text)."""
    size = np.diff(starts)
    count = -(-size // SEGMENT)
    text = np.repeat(np.arange(len(size)), count)
    opens = np.concatenate(([0], np.cumsum(count)))
    rows = np.full(int(opens[-1]) * SEGMENT, -1, np.int64)
    rows[np.arange(len(classes)) + np.repeat(opens[:-1] * SEGMENT - starts[:-1], size)] = classes
    first = np.zeros(len(text), bool)
    first[opens[:-1]] = True
    return rows.reshape(-1, SEGMENT), text, first


def expected_counts(model: Model, classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Forward-backward over all segments at once: expected starts, moves and emissions, and the log-likelihood.

    A segment within a text starts from the states' overall shares.
    """
    rows, _, first = segments(classes, starts)
    n = len(rows)
    share = np.linalg.matrix_power(model.move, 64)[0]
    emit = np.vstack([model.emit.T, np.ones(STATES)])
    forward = np.empty((SEGMENT, n, STATES))
    scale = np.empty((SEGMENT, n))
    state = np.where(first[:, None], model.start, share)
    for t in range(SEGMENT):
        state = (state @ model.move if t else state) * emit[rows[:, t]]
        scale[t] = state.sum(1)
        state = state / scale[t][:, None]
        forward[t] = state
    move, emitted = np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
    back = np.ones((n, STATES))
    for t in range(SEGMENT - 1, -1, -1):
        here = rows[:, t] >= 0
        weight = forward[t] * back
        for s in range(STATES):
            emitted[s] += np.bincount(rows[here, t], weight[here, s], CLASSES)
        if t:
            ahead = emit[rows[:, t]] * back / scale[t][:, None]
            move += model.move * (forward[t - 1][here].T @ ahead[here])
            back = ahead @ model.move.T
    return (forward[0] * back)[first].sum(0), move, emitted, float(np.log(scale).sum())


def log_likelihood(model: Model, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Exact natural log-likelihood of each class sequence, by scaled forward recursion.

    Every segment is first run from each possible state, all segments side by
    side; the segments of a text are then chained, so length costs no more steps.
    """
    rows, text, first = segments(classes, starts)
    n = len(rows)
    emit = np.vstack([model.emit.T, np.ones(STATES)])
    step = np.vstack([model.move.reshape(1, -1), np.eye(STATES).reshape(1, -1)]).reshape(2, STATES, STATES)
    run = np.broadcast_to(np.eye(STATES), (n, STATES, STATES)).copy()
    logs = np.zeros(n)
    for t in range(SEGMENT):
        here = rows[:, t] >= 0
        moved = (run.reshape(-1, STATES) @ step[0]).reshape(run.shape)
        if t == 0:
            moved[first] = run[first]
        run = np.where(here[:, None, None], moved * emit[rows[:, t]][:, None, :], run)
        if t % 8 == 7:
            size = run.max((1, 2))
            run /= size[:, None, None]
            logs += np.log(size)
    total = np.bincount(text, logs, len(starts) - 1)
    state = np.tile(model.start, (len(starts) - 1, 1))
    place = np.arange(n) - np.flatnonzero(first)[text] if n else np.zeros(0, np.int64)
    order = np.argsort(place, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        if len(part):
            own = text[part]
            state[own] = np.einsum("ns,nst->nt", state[own], run[part])
            size = state[own].sum(1)
            state[own] /= size[:, None]
            total[own] += np.log(size)
    return total


def _start_texts(training: DataFrame, text: str) -> list[str]:
    """Up to ``START_TEXTS`` different texts, the same ones however often each is repeated."""
    short = training.where(F.length(text) <= START_CHARS).select(F.xxhash64(text).alias("place"), F.col(text).alias("text"))
    first = short.select("place").distinct().orderBy("place").limit(START_TEXTS)
    chosen = short.join(F.broadcast(first), "place").groupBy("place").agg(F.min("text").alias("text"))
    return [r.text for r in sorted(chosen.collect(), key=lambda r: r.place)]


def baum_welch(training: DataFrame, text: str = "text", settled: float = SETTLED) -> Model:
    """Learn states from all texts of ``training``; each round adds up the counts of all tasks.

    The first model comes from a few different texts, which saves rounds over
    the corpus. Those go on until the likelihood of all texts settles.
    """
    model = Model.unlearned()
    some = _start_texts(training, text)
    start = sequences(Texts.of(pa.array(some, pa.string())), SpanHasher())
    for _ in range(START_ROUNDS if some else 0):
        model = Model.from_counts(*expected_counts(model, *start)[:3])
    coded = checkpoint(training.select(text).mapInArrow(_code, "classes binary, starts binary"))
    last = -np.inf
    while True:
        counts = coded.mapInArrow(_count_task(model), "counts array<double>")
        added = (
            counts.select(F.posexplode("counts").alias("place", "count"))
            .groupBy("place").agg(F.sum("count").alias("count"))
            .toPandas().sort_values("place")["count"].to_numpy()
        )
        if not len(added):
            return model
        a, b = STATES, STATES + STATES * STATES
        start, move, emit = added[:a], added[a:b].reshape(STATES, -1), added[b:-1].reshape(STATES, -1)
        likelihood = added[-1] / emit.sum()
        if likelihood - last < settled:
            return model
        last, model = likelihood, Model.from_counts(start, move, emit)


def _code(batches):
    """The class sequences of all texts, which every round reads."""
    hasher = SpanHasher()
    for batch in batches:
        for _, piece in Texts.of(batch.column(0)).pieces():
            classes, starts = sequences(piece, hasher)
            yield pa.RecordBatch.from_arrays(
                [pa.array([classes.astype(np.uint16).tobytes()]), pa.array([starts.astype(np.int64).tobytes()])], ["classes", "starts"]
            )


def _count_task(model: Model):
    def run(batches):
        total = 0.0
        for batch in batches:
            for classes, starts in zip(batch.column(0), batch.column(1)):
                coded = np.frombuffer(classes.as_py(), np.uint16).astype(np.int64), np.frombuffer(starts.as_py(), np.int64)
                total = total + np.concatenate([np.ravel(x) for x in expected_counts(model, *coded)])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["counts"])

    return run


def text_key(texts: Texts) -> np.ndarray:
    """A 64-bit name of each text: equal texts have equal keys."""
    hasher = SpanHasher().over(texts)
    return hasher(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)


def _deal_words(fragments: int):
    """Texts in lots, and each lot's distinct words dealt to the fragments of their hash range.

    One row for a lot and fragment has sorted words and how often the lot's
    training texts use them. One more row for the lot has the keys of its texts
    and, in the order of all its words, how many texts have each word (``owners``),
    which these are (``places``) and how often they do (``uses``).
    """
    names = ["fragment", "lot", "words", "counts", "owners", "places", "uses", "texts"]
    types = [pa.int32(), pa.int64()] + [pa.binary()] * 6

    def run(batches):
        hasher = SpanHasher()
        lot = TaskContext.get().partitionId() << 24
        held, count, n_texts, keys = [], 0, 0, []

        def flush():
            words, places, uses, learned = map(np.concatenate, zip(*held))
            order = np.argsort(words, kind="stable")
            words, places, uses, learned = words[order], places[order], uses[order], learned[order]
            first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))[: len(words)])
            ends = np.append(first, len(words))
            counts = np.diff(np.concatenate(([0], np.cumsum(learned, dtype=np.int64)))[ends])
            words, owners = words[first], np.diff(ends).astype(np.uint32)
            cuts = (np.arange(1, fragments, dtype=np.float64) / fragments * 2.0**64).astype(np.uint64)
            at = [0, *np.searchsorted(words, cuts), len(words)]
            rows = [
                (f, lot, _planes(words[a:b]), _planes(counts[a:b]), None, None, None, None)
                for f, (a, b) in enumerate(zip(at, at[1:])) if b > a
            ]
            rows.append((None, lot, None, None, *map(_planes, (owners, places, uses)), np.concatenate(keys).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            trained = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint32)
            for row, piece in Texts.of(batch.column(0)).pieces():
                words, first = tokens(piece, hasher)
                owner = np.repeat(np.arange(len(piece), dtype=np.uint32), np.diff(first))
                order = np.lexsort((words, owner))
                words, owner = words[order], owner[order]
                fresh = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))[: len(words)])
                uses = np.diff(np.append(fresh, len(words))).astype(np.uint32)
                owner = owner[fresh]
                held.append((words[fresh], owner + np.uint32(n_texts), uses, uses * trained[row : row + len(piece)][owner]))
                keys.append(text_key(piece))
                count, n_texts = count + len(fresh), n_texts + len(piece)
                if count >= FLUSH_WORDS:
                    yield from flush()
                    held, count, n_texts, keys, lot = [], 0, 0, [], lot + 1
        if held:
            yield from flush()

    return run, "fragment int, lot long, words binary, counts binary, owners binary, places binary, uses binary, texts binary"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, which compresses sorted and small numbers well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplanes(data: bytes, dtype) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(dtype).reshape(-1)


def _count_words(table: pa.Table) -> pa.Table:
    """Training counts of a fragment's words, answered to each lot in the order it sent them."""
    rows = table.to_pylist()
    words = [_unplanes(r["words"], np.uint64) for r in rows]
    distinct, word = np.unique(np.concatenate(words), return_inverse=True)
    sent = np.concatenate([_unplanes(r["counts"], np.int64) for r in rows])
    counts = np.bincount(word, sent, len(distinct)).astype(np.int64)
    kind = (distinct & np.uint64(CLASSES - 1)).astype(np.int64)
    class_tokens = np.bincount(kind, counts, CLASSES).astype(np.int64)
    class_words = np.bincount(kind, counts > 0, CLASSES).astype(np.int64)
    cuts = np.cumsum([len(w) for w in words])[:-1]
    out = [(r["fragment"], r["lot"], _planes(c), None, None, None) for r, c in zip(rows, np.split(counts[word], cuts))]
    used = np.flatnonzero(class_tokens)
    out.append((None, None, None, used.tolist(), class_tokens[used].tolist(), class_words[used].tolist()))
    types = [pa.int32(), pa.int64(), pa.binary()] + [pa.list_(pa.int64())] * 3
    names = ["fragment", "lot", "counts", "classes", "class_tokens", "class_words"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _add_up(table: pa.Table) -> pa.Table:
    """(text_key, log_counts, n_known) of one lot's texts, from the counts of all fragments."""
    rows = table.to_pylist()
    own = next(r for r in rows if r["texts"] is not None)
    answers = sorted((r for r in rows if r["texts"] is None), key=lambda r: r["fragment"])
    counts = np.concatenate([np.zeros(0, np.int64), *(_unplanes(r["counts"], np.int64) for r in answers)])
    keys, owners = np.frombuffer(own["texts"], np.int64), _unplanes(own["owners"], np.uint32)
    places, uses = _unplanes(own["places"], np.uint32), _unplanes(own["uses"], np.uint32)
    logs = np.bincount(places, uses * np.repeat(np.log10(counts + 1.0), owners), len(keys)).astype(np.float64)
    known = np.bincount(places, uses * np.repeat(counts > 0, owners), len(keys)).astype(np.int64)
    return pa.table([pa.array(keys), pa.array(logs), pa.array(known)], ["text_key", "log_counts", "n_known"])


def score(documents: DataFrame, trained: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every row's text under two models learned from the rows marked ``trained``.

    Returns (key, n_tokens, n_known, train_tokens, base_score, score). Tokens
    are the text's words without the case of A to Z, and one end. ``base_score``
    is that of single words with add-one counts, ``score`` the hidden Markov
    model's. A null text counts as an empty one: it is its end only. A null
    mark counts as false; without training rows every word is unknown.
    """
    model = baum_welch(documents.where(F.col(trained)), text)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal, dealt = _deal_words(max(LEAST_FRAGMENTS, 2 * partitions))
    lots = checkpoint(documents.select(text, trained).mapInArrow(deal, dealt))
    counted = checkpoint(
        lots.where("fragment is not null").select("fragment", "lot", "words", "counts").groupBy("fragment").applyInArrow(
            _count_words,
            "fragment int, lot long, counts binary, classes array<long>, class_tokens array<long>, class_words array<long>",
        )
    )
    totals = (
        counted.where("lot is null")
        .select(F.explode(F.arrays_zip("classes", "class_tokens", "class_words")).alias("n"))
        .groupBy(F.col("n.classes").alias("class")).agg(F.sum("n.class_tokens").alias("tokens"), F.sum("n.class_words").alias("words"))
        .toPandas().set_index("class").reindex(range(CLASSES), fill_value=0)
    )
    class_tokens, class_words = totals["tokens"].to_numpy(copy=True), totals["words"].to_numpy(copy=True)
    ends = documents.where(F.col(trained)).count()
    class_tokens[0], class_words[0] = ends, ends > 0
    n, v = int(class_tokens.sum()), int(class_words.sum())
    within = np.log10(class_tokens + class_words + 1.0)
    sums = (
        lots.where("fragment is null").select("fragment", "lot", "owners", "places", "uses", "texts")
        .unionByName(counted.where("lot is not null").select("fragment", "lot", "counts"), allowMissingColumns=True)
        .groupBy("lot")
        .applyInArrow(_add_up, "text_key long, log_counts double, n_known long")
        .groupBy("text_key").agg(F.max("log_counts").alias("log_counts"), F.max("n_known").alias("n_known"))
    )

    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            parts = []
            for _, piece in Texts.of(batch.column(1)).pieces():
                classes, starts = sequences(piece, hasher)
                logs = log_likelihood(model, classes, starts) / np.log(10) - np.add.reduceat(within[classes], starts[:-1])
                parts.append((text_key(piece), np.diff(starts), logs))
            columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64())))],
                ["id", "text_key", "n_tokens", "classes"],
            )

    kind = documents.schema[key].dataType.simpleString()
    logs = F.col("log_counts") + F.lit(float(np.log10(ends + 1)))
    return (
        documents.select(F.col(key), F.col(text))
        .mapInArrow(run, f"id {kind}, text_key long, n_tokens long, classes double")
        .join(sums, "text_key", "left")
        .select(
            F.col("id").alias(key),
            "n_tokens",
            (F.col("n_known") + int(ends > 0)).alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
            (logs + F.col("classes")).alias("score"),
        )
    )
