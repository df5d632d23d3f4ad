"""URL filter: host and path rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed 3-, 4- and 5-byte n-grams of
host and path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.linear import HashedLogistic, char_slots
from reelrank.llm.text_arrays import Texts

# Words in the names of sites that do not belong in training text, by what they
# offer. Names are made of two words of one line.
BLOCKED_WORDS = """
casino poker roulette blackjack jackpot slots gambling bookmaker betting wager bingo lottery
porn xxx sex nude escort hentai camgirls fetish milf hookup erotic
viagra cialis pharmacy steroids painkillers xanax tramadol weightloss
payday loan quickcash bitcoin doubler forex profit giveaway prize
crack keygen warez torrent serial nulled cheats
backlinks seo traffic followers clickbait popunder adserver banner tracking doorway
replica rolex fake handbags diploma passport
""".strip().splitlines()
# Well-known sites of many kinds, and common words of ordinary names.
ALLOWED_HOSTS = """
wikipedia.org wiktionary.org archive.org gutenberg.org github.com gitlab.com stackoverflow.com python.org debian.org
kernel.org mozilla.org w3.org ietf.org postgresql.org arxiv.org nature.com science.org plos.org nasa.gov noaa.gov nih.gov
loc.gov europa.eu un.org who.int unesco.org worldbank.org oecd.org bbc.co.uk theguardian.com nytimes.com reuters.com
apnews.com lefigaro.fr liberation.fr spiegel.de zeit.de faz.net elpais.com elmundo.es corriere.it nrc.nl dn.se yle.fi
ox.ac.uk cam.ac.uk ed.ac.uk mit.edu stanford.edu berkeley.edu ethz.ch tum.de uu.se sorbonne.fr uab.cat metmuseum.org
louvre.fr britishmuseum.org imdb.com goodreads.com allrecipes.com nationalgeographic.com weather.com openstreetmap.org
deutsche-bahn.de sncf.com redcross.org mayoclinic.org healthline.com khanacademy.org coursera.org britannica.com
merriam-webster.com duden.de larousse.fr rae.es chess.com espn.com fifa.com olympics.com medium.com wordpress.com
""".split()
ALLOWED_WORDS = """
city daily garden history library school music river travel kitchen science forum village market north weather family
health sports office studio group design energy bakery hotel farm church radio photo book
""".split()
# So many names say nothing at all; sites with such names are allowed.
MEANINGLESS = 400
ENDINGS = ("com", "net", "info", "org", "biz", "co", "de", "fr", "es", "online")
FRONTS = ("", "www.", "m.", "blog.")
PATHS = ("", "/", "/index.html", "/{}/{}", "/{}-{}.html", "/2024/05/{}-{}", "/{}?id={}", "/category/{}/{}/")

# (host, path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
WIDTHS = (3, 4, 5)
SLOT_BITS = 16


def meaningless_names() -> list[str]:
    """Names of random letters, a vowel after one or two consonants, in all endings by turns."""
    rng = np.random.default_rng(3)
    consonants, vowels = list("bcdfghjklmnprstvwz"), list("aeiouy")
    names = []
    for i in range(MEANINGLESS):
        parts = ["".join(rng.choice(consonants, rng.integers(1, 3))) + rng.choice(vowels) for _ in range(rng.integers(1, 5))]
        names.append("".join(parts) + rng.choice(["", *consonants]) + f".{ENDINGS[i % len(ENDINGS)]}")
    return names


def labelled_urls() -> tuple[list[str], list[int]]:
    """Host and path of URLs to learn from, with 1 for those to block."""

    def named(words: list[str], step: int) -> list[str]:
        """Names of two words, with and without a hyphen, in all endings by turns."""
        pairs = [(a, words[(i + k) % len(words)]) for i, a in enumerate(words) for k in range(1, step + 1)]
        return [f"{a}{'-' * (i % 2)}{b}.{ENDINGS[i % len(ENDINGS)]}" for i, (a, b) in enumerate(pairs)]

    blocked = [host for line in BLOCKED_WORDS for host in named(line.split(), 4)]
    allowed = ALLOWED_HOSTS + named(ALLOWED_WORDS, 5) + meaningless_names()
    urls, labels = [], []
    for label, hosts in ((1, blocked), (0, allowed)):
        for i, host in enumerate(hosts):
            for j, front in enumerate(FRONTS):
                # Paths are made of ordinary words on either side, so that they tell nothing.
                words = ALLOWED_WORDS[(7 * i + j) % len(ALLOWED_WORDS)], ALLOWED_WORDS[(3 * i + 5 * j) % len(ALLOWED_WORDS)]
                urls.append(front + host + PATHS[(i + 3 * j) % len(PATHS)].format(*words))
                labels.append(label)
    return urls, labels


def _features(texts: Texts):
    return [char_slots(texts, w, SLOT_BITS) for w in WIDTHS]


def fit(urls: list[str], labels: list[int]) -> HashedLogistic:
    model = HashedLogistic(families=len(WIDTHS), bits=SLOT_BITS, gain=10.0)
    order = np.random.default_rng(5).permutation(len(urls))
    batches = []
    for a in range(0, len(urls), 64):
        part = order[a : a + 64]
        batches.append((_features(Texts.of(pa.array([urls[i] for i in part]))), np.array([labels[i] for i in part], float)))
    return model.fit(batches, epochs=40, rate=0.2)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty if the URL is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules=RULES, model: HashedLogistic | None = None, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, score) of every row.

    ``rules`` is a short list kept by hand. A rule fits its host and all hosts
    below it if the path starts with the rule's path; the longest rule wins and
    its verdict holds. Without a rule the classifier decides: ``block`` from a
    probability of one half. URLs without host and path are allowed.
    """
    model = model or fit(*labelled_urls())

    def run(batches):
        for batch in batches:
            joined = [f"{h}{p}" for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            texts = Texts.of(pa.array(joined, pa.string()))
            scores = [model.probability(_features(piece)) for _, piece in texts.pieces()]
            scores = np.where(np.diff(texts.offsets) > 0, np.concatenate(scores), 0.0) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    host, path = host_and_path(url)
    rows = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.mapInArrow(run, f"id {kind}, host string, path string, score double")
    fits = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{h}") & F.col("path").startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in rules
    ]
    longest = reduce(lambda a, b: F.greatest(a, b), fits[1:], fits[0]) if fits else F.lit(None)
    if fits:
        rows = rows.withColumn("fit", longest)
        rule, verdict = F.col("fit.rule"), F.col("fit.verdict")
    else:
        rule = verdict = F.lit(None).cast("string")
    decided = F.coalesce(verdict, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return rows.select(F.col("id").alias(key), "host", "path", rule.alias("rule"), decided.alias("verdict"), "score")
