"""Risk bands against hand-made scores."""

from dossier.plans.score_bands import risk_bands

SCHEMA = "SK_ID_CURR long, TARGET long, SCORE double"


def test_bands_follow_rank_with_ties_by_id(spark):
    rows = [(i, int(i % 3 == 0), 0.5 if i < 8 else 1.0 / i) for i in range(1, 26)]
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    bands = {}
    for rank, row in enumerate(ranked, 1):
        bands.setdefault(-(-10 * rank // 25), []).append(row)
    found = {r["BAND"]: r for r in risk_bands(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(bands)
    caught = 0
    for band in sorted(bands):
        own, r = bands[band], found[band]
        caught += sum(x[1] for x in own)
        assert (r["APPLICANTS"], r["DEFAULTS"]) == (len(own), sum(x[1] for x in own))
        assert (r["MAX_SCORE"], r["MIN_SCORE"]) == (own[0][2], own[-1][2])
        assert abs(r["CAUGHT_SHARE"] - caught / 8) < 1e-12


def test_few_applicants_and_no_defaults(spark):
    few = risk_bands(spark.createDataFrame([(1, 0, 0.2), (2, 0, 0.4)], SCHEMA)).collect()
    assert {(r["BAND"], r["MAX_SCORE"], r["CAUGHT_SHARE"]) for r in few} == {(5, 0.4, None), (10, 0.2, None)}
    assert risk_bands(spark.createDataFrame([], SCHEMA)).isEmpty()
