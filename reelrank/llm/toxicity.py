"""Toxicity from a weighted finite-state grammar of clauses.

Five small transducers read a clause word by word: insults add their weight,
threats count when someone intends them and someone is their target, naming a
target makes an insult worse, and negation and reported speech take both back. Their composition
scores whole clauses, so a word counts by how it is used. A text's score is a
calibrated function of its clause scores.

Insults are learned: words and word beginnings that labelled toxic texts use
significantly more often, in many different contexts, than others do.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labels import FIT_LONGEST, FIT_ROWS, sample
from reelrank.llm.linear import platt, sigmoid
from reelrank.llm.text_arrays import SpanHasher, Texts, byte_set

LETTERS = byte_set([*range(48, 58), *range(97, 123), 39, *range(128, 256)])
CLAUSE_ENDS = byte_set(b".!?;:\n")
# Lengths in bytes of the word beginnings that may be insults.
STEMS = (4, 5, 6, 7, 8, 10)
SLOT_BITS = 22
# Contexts a learned insult must have, and its log-likelihood ratio against chance.
MIN_CONTEXTS, MIN_EVIDENCE = 5, 18.0

# Function words that the grammar looks for, in the four languages it knows.
# Targets may also be a clause's subject, objects may not.
TARGETS = "you your you're he she they du ihr sie tu vous tú usted ustedes ellos".split()
OBJECTS = "him her them dich dir euch toi te".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says called calls wrote writes quoted sagte nannte dit appelle dijo llamó".split()
INTENTS = "will i'll gonna going werde werden vais vas va voy vamos".split()
THREATS = "kill hurt destroy burn shoot stab strangle töten umbringen tuer frapper matar golpear".split()
KINDS = {
    "target": TARGETS, "object": OBJECTS, "negation": NEGATIONS, "report": REPORTS, "intent": INTENTS, "threat": THREATS,
}
SYMBOLS = {w: kind for kind, words in KINDS.items() for w in words}


@dataclass(frozen=True)
class Transducer:
    """``moves``: (state, symbol) to (state, weight); ``other`` stands for any other symbol."""

    start: object
    moves: dict = field(hash=False)

    def step(self, state, symbol):
        return self.moves.get((state, symbol)) or self.moves.get((state, "other")) or (state, 0.0)


class Composed(Transducer):
    """Two transducers reading the same words: states pair up and weights add."""

    def __init__(self, a: Transducer, b: Transducer):
        super().__init__((a.start, b.start), {})
        object.__setattr__(self, "parts", (a, b))

    def step(self, state, symbol):
        if (state, symbol) not in self.moves:
            (x, u), (y, v) = (p.step(s, symbol) for p, s in zip(self.parts, state))
            self.moves[state, symbol] = ((x, y), u + v)
        return self.moves[state, symbol]


def all_of(symbols: set[str], weight: float, before_target: set[str] = frozenset()) -> Transducer:
    """Adds ``weight`` once a clause has had each of the symbols, in any order.

    A target passes for an object, but only after the symbols ``before_target``.
    """
    wanted = frozenset(symbols)
    states = [frozenset(s) for n in range(len(wanted)) for s in combinations(wanted, n)]
    moves = {(s, x): (s | {x}, weight if s | {x} == wanted else 0.0) for s in states for x in wanted}
    return Transducer(frozenset(), moves | {(s, "target"): moves[s, "object"] for s in states if s >= before_target})


INSULT_WEIGHT, THREAT_WEIGHT = 4.0, 5.0
# What takes an insult or a threat back where a clause denies or only reports it.
TAKEN_BACK = {"insult": -INSULT_WEIGHT, "threat": -THREAT_WEIGHT}
# How many words a negation reaches.
REACH = 3

INSULT = Transducer(0, {(0, "insult"): (0, INSULT_WEIGHT)})
TARGET = all_of({"object", "insult"}, 1.0)
# "I will kill you" is a threat, "you will kill time" is not.
THREAT = all_of({"intent", "threat", "object"}, THREAT_WEIGHT, before_target={"threat"})
NEGATION = Transducer(
    0,
    {(s, "negation"): (REACH, 0.0) for s in range(REACH + 1)}
    | {(s, "other"): (s - 1, 0.0) for s in range(1, REACH + 1)}
    | {(s, x): (s - 1, w) for s in range(1, REACH + 1) for x, w in TAKEN_BACK.items()},
)
REPORT = Transducer(
    "own", {("own", "report"): ("reported", 0.0)} | {("reported", x): ("reported", w) for x, w in TAKEN_BACK.items()}
)


def grammar() -> Transducer:
    return reduce(Composed, (INSULT, TARGET, THREAT, NEGATION, REPORT))


def clause_score(machine: Transducer, symbols: list[str]) -> float:
    state, total = machine.start, 0.0
    for symbol in symbols:
        state, weight = machine.step(state, symbol)
        total += weight
    return max(total, 0.0)


@dataclass
class Model:
    """Slots of the learned insults, and the calibration of a text's score."""

    insults: np.ndarray
    scale: float = 1.0
    shift: float = -2.0


def _words(texts: Texts, hasher: SpanHasher):
    texts = texts.lower()
    start, end, first = texts.runs(LETTERS[texts.data])
    hasher.over(texts)
    return texts, start, end, first


def _slots(hasher: SpanHasher, start: np.ndarray, end: np.ndarray):
    """For the whole word and each beginning: (which words are long enough, their slots)."""
    shift = np.uint64(64 - SLOT_BITS)
    yield np.arange(len(start)), ((hasher(start, end) ^ np.uint64(1 << 63)) >> shift).astype(np.int64)
    for n in STEMS:
        at = np.flatnonzero(end - start > n)
        yield at, (hasher(start[at], start[at] + n) >> shift).astype(np.int64)


def learn_insults(texts: list[str], labels: list[int]) -> np.ndarray:
    """Slots of words and beginnings that toxic texts use significantly more.

    Uses are counted by distinct following word, so a passage that many texts
    copy counts once.
    """
    hasher = SpanHasher()
    wanted, uses, totals = None, {}, {1: 0, 0: 0}
    for value in (1, 0):
        seen = []
        column = pa.array([t for t, y in zip(texts, labels) if y == value], pa.string())
        for _, piece in Texts.of(column).pieces():
            _, start, end, _ = _words(piece, hasher)
            if len(start) == 0:
                continue
            totals[value] += len(start)
            following = np.roll(hasher(start, end), -1) >> np.uint64(SLOT_BITS)
            for at, slots in _slots(hasher, start, end):
                if wanted is not None:
                    at, slots = at[wanted[slots]], slots[wanted[slots]]
                seen.append(np.unique(slots.astype(np.uint64) << np.uint64(64 - SLOT_BITS) | following[at]))
        seen = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
        uses[value] = np.bincount((seen >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS)
        if value == 1:
            wanted = uses[1] >= MIN_CONTEXTS
    slots = np.flatnonzero(wanted)
    toxic, clean = uses[1][slots], uses[0][slots]
    share = max(totals[1], 1) / max(totals[1] + totals[0], 2)
    part = toxic / (toxic + clean)
    evidence = toxic * np.log(part / share) + clean * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
    return slots[(evidence >= MIN_EVIDENCE) & (part > 1 - (1 - share) / 20)]


def clause_scores(texts: Texts, insults: np.ndarray, hasher: SpanHasher, machine: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """(text, score) of every clause that holds an insult or a threat."""
    texts, start, end, first = _words(texts, hasher)
    known = np.zeros(1 << SLOT_BITS, bool)
    known[insults] = True
    insult = np.zeros(len(start), bool)
    for at, slots in _slots(hasher, start, end):
        insult[at] |= known[slots]
    threat = np.isin(hasher(start, end), hash_words(THREATS))
    ends = np.cumsum(CLAUSE_ENDS[texts.data])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    clause = (ends[start] + owner) if len(start) else np.zeros(0, np.int64)
    at = np.flatnonzero(np.isin(clause, np.unique(clause[insult | threat])))
    data = texts.data.tobytes()
    found: dict[int, list[str]] = {}
    whose: dict[int, int] = {}
    for i in at.tolist():
        symbol = "insult" if insult[i] else SYMBOLS.get(data[start[i] : end[i]].decode("utf-8", "replace"), "other")
        found.setdefault(int(clause[i]), []).append(symbol)
        whose[int(clause[i])] = int(owner[i])
    return np.array([whose[c] for c in found], np.int64), np.array([clause_score(machine, s) for s in found.values()])


def hash_words(words: list[str]) -> np.ndarray:
    texts = Texts.of(pa.array(words))
    return SpanHasher().over(texts)(texts.offsets[:-1], texts.offsets[1:])


def strengths(texts: Texts, insults: np.ndarray, hasher: SpanHasher, machine: Transducer) -> np.ndarray:
    """Strongest clause of each text, and a little for the others."""
    owner, scores = clause_scores(texts, insults, hasher, machine)
    best, total = np.zeros(len(texts)), np.zeros(len(texts))
    np.maximum.at(best, owner, scores)
    np.add.at(total, owner, scores)
    return best + 0.5 * np.log1p(total)


def fit(texts: list[str], labels: list[int]) -> Model:
    """Learn insults and calibration; without toxic rows only threats score."""
    model = Model(learn_insults(texts, labels))
    if texts:
        hasher, machine = SpanHasher(), grammar()
        x = [strengths(p, model.insults, hasher, machine) for _, p in Texts.of(pa.array(texts, pa.string())).pieces()]
        model.scale, model.shift = platt(np.concatenate(x), np.asarray(labels, np.float64))
    return model


def learn(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, longest: int = FIT_LONGEST) -> Model:
    """Fit on at most ``rows`` texts of each label and ``longest`` characters."""
    return fit(*sample(documents, labels.where(F.col("toxic").isNotNull()), "toxic", rows, longest))


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row: the probability that its text is toxic. A null text counts as an empty one."""

    def run(batches):
        hasher, machine = SpanHasher(), grammar()
        for batch in batches:
            parts = [strengths(p, model.insults, hasher, machine) for _, p in Texts.of(batch.column(1)).pieces()]
            x = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sigmoid(model.scale * x + model.shift))], ["id", "score"]
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", key)
