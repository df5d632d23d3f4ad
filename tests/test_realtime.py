import pytest
from reelrank.plans import realtime as plans

RATING = "uid bigint, mid bigint, score double, timestamp bigint"
NEIGHBOURS = "mid bigint, neighbor bigint, similarity double"


def test_recommendations_rank_and_exclusions(spark, sf0001):
    recs = plans.realtime_recommendations(spark, sf0001)
    cands = plans.realtime_candidates(spark, sf0001)
    assert recs.groupBy("uid").count().where("count > 10").count() == 0
    assert recs.join(cands, ["uid", "mid"], "left_anti").count() == 0
