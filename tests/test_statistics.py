import pytest
from pyspark.sql import functions as F

from reelrank.functions.time import year_month
from reelrank.operators import statistics as stats
from reelrank.plans import statistics as plans
from reelrank.sql import register_year_month
from tests.oracle import assert_same, duck

CASES = [
    (plans.rating_counts, stats.RATING_COUNTS_SQL),
    (plans.average_scores, stats.AVERAGE_SCORES_SQL),
    (plans.ratings_by_month, stats.RATINGS_BY_MONTH_SQL),
    (plans.monthly_rating_counts, stats.MONTHLY_RATING_COUNTS_SQL),
    (plans.top_movies, stats.TOP_MOVIES_SQL),
    (plans.recent_top_movies, stats.RECENT_TOP_MOVIES_SQL),
    (plans.trending_movies, stats.TRENDING_MOVIES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_small_fixture(spark):
    ratings = spark.createDataFrame(
        [
            (1, 1, 4.0, 1260759144),
            (2, 1, 5.0, 1262303999),
            (2, 1, 3.0, 1262304000),
            (1, 2, 4.0, 1262304000),
            (3, 3, 5.0, 1264982400),
            (3, 4, 2.5, 1264982400),
            (3, 99, 1.0, 1264982400),
            (4, 4, 3.0, None),
        ],
        "uid bigint, mid bigint, score double, timestamp bigint",
    )
    counts = {r.mid: r["count"] for r in stats.rating_counts(ratings).collect()}
    assert counts == {1: 3, 2: 1, 3: 1, 4: 2, 99: 1}
    monthly = {(r.yearmonth, r.mid): r["count"] for r in stats.monthly_rating_counts(ratings).collect()}
    assert monthly == {
        ("200912", 1): 2, ("201001", 1): 1, ("201001", 2): 1,
        ("201002", 3): 1, ("201002", 4): 1, ("201002", 99): 1,
    }
    avgs = {r.mid: r["avg"] for r in stats.average_scores(ratings).collect()}
    assert avgs == {1: 4.0, 2: 4.0, 3: 5.0, 4: 2.75, 99: 1.0}
    top = [(r["rank"], r.mid) for r in stats.top_movies(stats.rating_counts(ratings), 3).orderBy("rank").collect()]
    assert top == [(1, 1), (2, 4), (3, 2)]


def test_year_month_edges(spark):
    from pyspark.sql import functions as F

    from reelrank.functions.time import year_month

    df = spark.createDataFrame(
        [(1260759144,), (1262304000,), (1262303999,), (0,), (-1,), (4102444800,), (951782400,), (None,), (1797654093000,)],
        "t bigint",
    )
    got = [r[0] for r in df.select(year_month(F.col("t"))).collect()]
    assert got == ["200912", "201001", "200912", "197001", "196912", "210001", "200002", None, "5893505"]


def test_monthly_counts_sum_to_counts(spark, sf0001):
    ratings = spark.read.parquet(f"{sf0001}/rating_log.parquet")
    monthly = stats.monthly_rating_counts(ratings).groupBy("mid").sum("count")
    dated = ratings.where("timestamp IS NOT NULL").groupBy("mid").count()
    diff = monthly.join(dated, "mid", "full").where("`sum(count)` IS DISTINCT FROM `count`")
    assert diff.count() == 0


def test_statistics_plans_stay_in_the_jvm(spark, sf0001):
    from reelrank.operators import catalog
    from reelrank.plans import inputs, jobs

    ratings, movies = inputs.ratings(spark, sf0001), inputs.movies(spark, sf0001)
    tables = jobs.statistics_tables(stats.rating_rollup(ratings), movies)
    for df in list(tables.values()) + [stats.monthly_rating_counts(ratings), catalog.canonical_movies(movies)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas"):
            assert node not in plan


def test_every_timestamp_has_a_month(spark):
    times = [0, -1, 951782400, 253402300800, 1_600_000_000_000_000, 2**63 - 1, -(2**63), None]
    register_year_month(spark)
    rows = spark.createDataFrame([(t,) for t in times], "t bigint").select("t", year_month("t").alias("m"), F.expr("year_month(t)").alias("q"))
    found = {r.t: r.m for r in rows.collect() if r.m == r.q}
    assert len(found) == len(times) and found[None] is None and None not in [found[t] for t in times[:-1]]
    assert [found[t] for t in times[:4]] == ["197001", "196912", "200002", "1000001"]
