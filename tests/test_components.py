from boreline.operators.components import connected_components
from boreline.operators.series import trailing_means


def test_a_long_chain_and_a_hub_settle(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1400)] + [(7, 7), (5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 301)}, **{k: 1000 for k in range(1001, 1400)}}


def test_a_no_data_value_changes_only_its_frames(spark):
    rows = [(1, k + 1, 1e30 if k == 5 else 0.0 if k > 7 else 2.0) for k in range(20)]
    frame = spark.createDataFrame(rows, "well long, pos long, rop double")
    got = {r.pos: r.m for r in trailing_means(frame, ["well"], ["rop"], 3, block_rows=6, suffix="_m")
           .selectExpr("pos", "rop_m as m").collect()}
    assert [got[k] for k in (1, 2, 3, 4, 5)] == [None, None, 2, 2, 2] and all(got[k] > 3e29 for k in (6, 7, 8))
    assert (got[9], got[10]) == (4 / 3, 2 / 3) and all(got[k] == 0 for k in range(11, 21))
