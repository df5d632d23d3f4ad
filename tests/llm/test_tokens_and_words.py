"""Packing, token alignment and spelling variants against plain brute-force versions."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelrank.llm import byte_bpe, sequence_packing, spelling_variants, token_alignment
from reelrank.llm.vocabularies import BYTE_LEVEL, PIECES, ByteLevel, segments

TEXTS = [
    "", None, " ", "plain words and  two spaces", "Ünïcödé straße 漢字 🎈🎈\n\t1234,5", "x" * 3000, "a▁b", "<|endoftext|> </s>",
    "the quick brown fox " * 200, "tail \n ",
]


@pytest.fixture(scope="module")
def byte_level():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_segments_encode_like_the_whole(byte_level):
    data = open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), "rb").read()
    text = " ".join(t for t in TEXTS if t) + "   end"
    parts = list(segments(text, 50))
    assert len(parts) > 10 and "".join(parts) == text
    ids = np.concatenate(ByteLevel(data).encode(parts)).tolist()
    assert ids == byte_level.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("segment", [40, 500_000])
def test_alignment(spark, byte_level, monkeypatch, segment):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    byte_of = {c: i for i, c in enumerate(ByteLevel.letters())}

    def spans(tokens):
        ends = np.cumsum([0, *map(len, tokens)]).tolist()
        return list(zip(ends, ends[1:]))

    links, want, counts = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        links[i], want[i] = [], (0, 0, 0, "")
        if not text:
            continue
        a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        tokens_a = [bytes(byte_of[c] for c in byte_level.id_to_token(x)) for x in a]
        names = [pieces.id_to_piece(x) for x in b]
        tokens_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(x) else n.replace("▁", " ").encode() for x, n in zip(b, names)]
        if not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            continue
        a, b = list(zip(a, spans(tokens_a))), list(zip(b, spans(tokens_b)))
        links[i] = [(x, y) for x, (s, e) in a for y, (t, f) in b if s < f and t < e]
        counts.update(links[i])
        groups, start = [], 0
        for end in sorted({e for _, (_, e) in a} & {e for _, (_, e) in b}):
            groups.append("|".join(",".join(str(x) for x, (_, e) in side if start < e <= end) for side in (a, b)))
            start = end
        want[i] = (len(a), len(b), len(groups), ";".join(groups))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)

    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    if segment < 500:
        # Long texts are aligned segment by segment; here every text is long.
        aligner = token_alignment.Aligner
        monkeypatch.setattr(token_alignment, "CHUNK", 60)
        data = [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in (BYTE_LEVEL, PIECES)]
        monkeypatch.setattr(token_alignment, "segments", lambda t: segments(t, segment))
        a, b = ByteLevel(data[0]), token_alignment.Pieces(data[1])
        for i, found in enumerate(token_alignment._aligned_texts(TEXTS, a, b, aligner(a.tokens, b.tokens))):
            n_a, n_b, written, groups, pairs, times = found
            assert (n_a, n_b, groups, written.decode()) == want[i]
            assert dict(zip(pairs.tolist(), times.tolist())) == {x << token_alignment.ID_BITS | y: n for (x, y), n in Counter(links[i]).items()}
        return
    found = {r.doc_id: r for r in token_alignment.align(documents).collect()}
    for i in want:
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == want[i]
        assert r.n_links == len(links[i]) and r.count_sum == sum(counts[x] for x in links[i])
        assert r.n_best == sum(counts[x] == best[x[1]] for x in links[i])


def test_packed_sequences(spark, byte_level):
    texts = [*TEXTS, *("word " * n for n in range(1, 900, 7))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sequence_packing.pack(sequence_packing.cut(documents, length=256), length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, np.uint32) for r in sorted(pieces[i], key=lambda r: r.start)])
        assert ids.tolist() == [*byte_level.encode(text or "", add_special_tokens=False).ids, sequence_packing.END]
        assert {r.doc_tokens for r in pieces[i]} == {len(ids)}
    padding = tokens = 0
    for packed in sequences.values():
        packed.sort(key=lambda r: r.offset)
        assert [r.offset for r in packed] == np.cumsum([0, *(r.length for r in packed)])[:-1].tolist()
        total = sum(r.length for r in packed)
        assert total <= 256
        padding += sequence_packing.padded(total, 256) - total
        tokens += total
    assert padding < 0.02 * tokens


def test_plan_covers_each_length():
    random.seed(5)
    for demand in ({7: 1}, {1000: 50, 25: 3}, {1024: 3}, dict(Counter(random.randint(1, 1024) for _ in range(30_000)))):
        packed = Counter()
        for pattern, times in sequence_packing.plan(demand):
            assert sum(pattern) <= 1024 and times > 0
            packed.update({s: n * times for s, n in Counter(pattern).items()})
        assert packed == demand


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    random.seed(7)
    words = ["harbour", "harbors", "Ärgerlich", "lantern", "lanterns", "umbrella", "aaaaaaa"]
    for word in list(words) * 6:
        i = random.randrange(len(word))
        words += [word[:i] + word[i + 1 :], word[:i] + random.choice("aeéz") + word[i:], word[:i] + random.choice("aeéz") + word[i + 1 :]]
    texts = [" ".join(random.choices(words, [300, 5] + [3] * (len(words) - 2), k=60)).title() + " ok" for _ in range(60)]
    counts = Counter()
    for i, text in enumerate(texts):
        for word in text.split():
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 31 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    beside = {w: [v for v in known if v != w and near(w, v)] for w in known}
    form = {}
    for w, others in beside.items():
        usual = min(others, key=lambda v: (-known[v], v), default=None)
        if usual and known[usual] >= 10 * known[w]:
            form[w] = usual
    assert form
    # Many levels and few words to a task, as in a large corpus.
    for levels in (1, 4):
        monkeypatch.setattr(spelling_variants, "upper_levels", lambda n: levels)
        monkeypatch.setattr(spelling_variants, "TASK_WORDS", 20)
        documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        found = {r.word: r for r in spelling_variants.spelling_variants(documents).collect()}
        assert found.keys() == known.keys()
        for w, r in found.items():
            root = w
            while root in form:
                root = form[root]
            assert (r.n, r.n_near, r.form, r.form_n, r.root) == (known[w], len(beside[w]), form.get(w), known.get(form.get(w)), root)


def test_long_texts_are_encoded_a_few_at_a_time():
    texts = ["a word " * 10_000, None, "short", "ü" * 150_000, *["some more words " * 4_000] * 20]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(byte_bpe.slices(batch))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(sum(len((t or "").encode()) for t in p.to_pydict()["text"]) for p in parts if len(p) > 1) <= byte_bpe.SLICE_BYTES
