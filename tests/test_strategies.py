import pytest

from blotter.operators import joins
from blotter.operators.joins import BROADCAST_ROWS, PLAN_NODES, STRATEGIES, join_with_strategy, validate_strategy
from blotter.plans import enrichment
from blotter.sources.tables import Tables
from helpers import normalise


def test_unknown_strategy_is_rejected():
    with pytest.raises(ValueError):
        validate_strategy("hash")


def test_long_tables_are_not_broadcast_by_the_hint(spark):
    joined = [join_with_strategy(spark.range(10), spark.range(n).selectExpr("id", "repeat('x', 2000) as note"), "id",
                                 "broadcast") for n in (BROADCAST_ROWS, BROADCAST_ROWS + 1)]
    hinted = ["rightHint=(strategy=broadcast)" in df._jdf.queryExecution().optimizedPlan().toString() for df in joined]
    assert hinted == [True, False]
    assert [df.count() for df in joined] == [10, 10]


def test_wide_tables_are_not_broadcast_by_the_hint(spark, monkeypatch):
    wide = spark.range(10).selectExpr("id", "repeat('é', 1000) as note", "array(id) as list")
    for limit, fits in ((20_500, True), (20_000, False)):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
        assert joins.fits_broadcast(wide) == fits
    assert joins.fits_broadcast(wide.limit(0))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_each_strategy_gives_same_rows_and_its_own_join(spark, tiny, strategy):
    t = Tables(spark, tiny)
    jobs = [
        lambda s: enrichment.enrich_income_zip(t.older, t.geocodes, t.incomes, s),
        lambda s: enrichment.enrich_assigned_station(t.incidents, t.stations, s),
        lambda s: enrichment.enrich_nearest_distance(t.incidents, t.stations, s),
    ]
    for job in jobs:
        df = job(strategy)
        assert PLAN_NODES[strategy] in enrichment.physical_plan(df)
        assert normalise(df.collect()) == normalise(job("broadcast").collect())


def test_growing_tables_are_never_paired_row_by_row(spark, tiny):
    t = Tables(spark, tiny)
    plan = enrichment.enrich_income_zip(t.older, t.geocodes, t.incomes, "shuffle_replicate_nl")._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("strategy=shuffle_replicate_nl") == 1


def test_outputs_are_compared_as_multisets(spark):
    of = lambda *values: spark.createDataFrame([(v,) for v in values], "v double")
    found = enrichment.compared_outputs({"a": of(1.0, 1.0, None), "b": of(None, 1.0, 1.0), "c": of(1.0, None, None), "d": of()}, "a")
    assert found == [("a", 3, True), ("b", 3, True), ("c", 3, False), ("d", 0, False)]
    assert enrichment.compared_outputs({"a": of(), "b": of()}, "a") == [("a", 0, True), ("b", 0, True)]
