import pytest

from reelrank.operators import catalog, genres
from reelrank.plans import catalog as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.canonical_movies, catalog.CANONICAL_MOVIES_SQL),
    (plans.movie_tags, catalog.MOVIE_TAGS_SQL),
    (plans.movies_with_tags, catalog.MOVIES_WITH_TAGS_SQL),
    (plans.movies_with_scores, catalog.MOVIES_WITH_SCORES_SQL),
    (plans.orphan_references, catalog.ORPHAN_REFERENCES_SQL),
    (plans.genre_membership, genres.GENRE_MEMBERSHIP_SQL),
    (plans.genre_membership_token, genres.GENRE_MEMBERSHIP_TOKEN_SQL),
    (plans.genre_counts, genres.GENRE_COUNTS_SQL),
    (plans.genre_top_movies, genres.GENRE_TOP_MOVIES_SQL),
    (plans.genre_top_movies_token, genres.GENRE_TOP_MOVIES_TOKEN_SQL),
    (plans.genre_top_movies_min_ratings, genres.GENRE_TOP_MOVIES_MIN_RATINGS_SQL),
    (plans.genre_top_movies_data_labels, genres.GENRE_TOP_MOVIES_DATA_LABELS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


# Made-up catalogue records for the test.
MOVIES = [
    (1, " Far Orbit (1999) ", "A crew drifts", "101 minutes", "May 2, 2000", "1999", "English", "Action|Sci-Fi", "Ana Roe|Bo Lin", "Cy Dahl"),
    (2, "Tap Riot (2001)", "", "95 minutes", "June 9, 2002", "2001", "English", "Action|Musical", "Bo Lin", "Di Park"),
    (3, "Lab Nine (2003)", 'A "safe" test', "88 minutes", "July 4, 2004", "2003", "French", "Science Fiction|TV Movie", "Eli Voss", "Cy Dahl"),
    (4, "Paper Fox (2005)", "A fox folds", "70 minutes", "May 5, 2006", "2005", "English", "Children", "Fay Wu", "Di Park"),
    (5, "Unseen (2007)", "Nobody rates it", "90 minutes", "May 6, 2008", "2007", "English", "Action", "Gil Tam", "Di Park"),
    (6, "No Genre", None, None, None, None, None, None, None, None),
]
MOVIE_SCHEMA = ", ".join(
    ["mid bigint"] + [f"{c} string" for c in ("name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors")]
)
RATINGS = [(1, 1, 4.0, 1260759144), (2, 1, 5.0, 1262303999), (2, 1, 3.0, 1262304000),
           (1, 2, 4.0, 1262304000), (3, 3, 5.0, 1264982400), (3, 4, 2.5, 1264982400), (3, 99, 1.0, 1264982400)]


@pytest.fixture
def small(spark):
    movies = spark.createDataFrame(MOVIES, MOVIE_SCHEMA)
    ratings = spark.createDataFrame(RATINGS, "uid bigint, mid bigint, score double, timestamp bigint")
    tags = spark.createDataFrame(
        [(1, 1, "space", 1), (2, 1, "space", 2), (2, 1, "Space", 3), (1, 2, " dance ", 4),
         (3, 99, "orphan", 5), (4, 2, "", 6), (4, 2, None, 7)],
        "uid bigint, mid bigint, tag string, timestamp bigint",
    )
    return movies, ratings, tags


def test_genre_top_small(small):
    from reelrank.operators.statistics import average_scores

    movies, ratings, _ = small
    top = genres.genre_top_movies(genres.genre_membership(movies), average_scores(ratings))
    got = sorted((r.genres, r["rank"], r.mid, r.score) for r in top.collect())
    assert got == [("Action", 1, 1, 4.0), ("Action", 2, 2, 4.0), ("Music", 1, 2, 4.0),
                   ("Science", 1, 3, 5.0), ("Tv", 1, 3, 5.0)]
    token = genres.genre_top_movies(genres.genre_membership(movies, match=genres.TOKEN), average_scores(ratings))
    assert sorted((r.genres, r.mid) for r in token.collect()) == [("Action", 1), ("Action", 2)]
    nested = genres.nest_ranked(top).where("genres = 'Action'").collect()[0]
    assert [(e.mid, e.score) for e in nested.recs] == [(1, 4.0), (2, 4.0)]


def test_tags_small(small):
    movies, _, tags = small
    tagged = {r.mid: r.tags for r in catalog.movies_with_tags(movies, catalog.movie_tags(tags)).collect()}
    assert tagged == {1: "Space|space", 2: "dance", 3: None, 4: None, 5: None, 6: None}


def test_canonical_prefers_greatest_record(spark):
    movies = spark.createDataFrame(
        [(1, "B", None, None, None, None, None, None, None, None),
         (1, "B", "x", None, None, None, None, None, None, None),
         (1, "A", "z", None, None, None, None, None, None, None),
         (2, "Ü", None, None, None, None, None, None, None, None),
         (2, "Z", None, None, None, None, None, None, None, None)],
        MOVIE_SCHEMA,
    )
    got = {r.mid: (r.name, r.descri) for r in catalog.canonical_movies(movies).collect()}
    assert got == {1: ("B", "x"), 2: ("Ü", None)}


def test_no_cartesian_product_in_genre_ranking(spark, sf0001):
    plan = plans.genre_top_movies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan
