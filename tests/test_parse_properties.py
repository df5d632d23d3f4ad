"""The line parsers agree with a plain statement of the rules on generated lines."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators import feeds

CONTROL = "".join(chr(i) for i in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_rating(line):
    if line.strip(CONTROL) == "":
        return "blank", None
    f = line.split(",")
    if len(f) < 4:
        return "fields", None
    t = [x.strip(CONTROL) for x in f[:4]]

    def as_int(x):
        return int(x) if INTEGER.fullmatch(x) and -(2**63) <= int(x) < 2**63 else None

    uid, mid, ts = as_int(t[0]), as_int(t[1]), as_int(t[3])
    score = float(t[2]) if DECIMAL.fullmatch(t[2]) else None
    if None in (uid, mid, ts, score):
        return "value", None
    return None, (uid, mid, score, ts)


# Generated, made-up field values, many of them malformed on purpose.
field = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.sampled_from(["4.0", ".5", "4e0", "4.", "-1", "+7", "four", "", " 3 ", "\t9\r", "1e", "\ufeff1", "NaN"]),
    st.text(alphabet="0123456789 .e-+x\t", max_size=6),
)
line = st.one_of(
    st.lists(field, min_size=0, max_size=6).map(",".join),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_rating_parser_matches_rules(spark, lines):
    rows = [("f", i + 1, text, None) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string, received_at timestamp_ntz")
    got = {r.line_no: (r.reason, None if r.reason else (r.uid, r.mid, r.score, r.timestamp))
           for r in feeds.classify_ratings(df).collect()}
    for i, text in enumerate(lines):
        assert got[i + 1] == expected_rating(text), text


def expected_tag(line):
    if line.strip(CONTROL) == "":
        return "blank", None
    f = line.split(",")
    if len(f) < 4:
        return "fields", None
    t = [x.strip(CONTROL) for x in f[:4]]

    def as_int(x):
        return int(x) if INTEGER.fullmatch(x) and -(2**63) <= int(x) < 2**63 else None

    uid, mid, ts = as_int(t[0]), as_int(t[1]), as_int(t[3])
    if None in (uid, mid, ts):
        return "value", None
    return None, (uid, mid, t[2], ts)


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_tag_parser_matches_rules(spark, lines):
    rows = [("f", i + 1, text, None) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string, received_at timestamp_ntz")
    got = {r.line_no: (r.reason, None if r.reason else (r.uid, r.mid, r.tag, r.timestamp))
           for r in feeds.classify_tags(df).collect()}
    for i, text in enumerate(lines):
        assert got[i + 1] == expected_tag(text), text
