"""Round trips of every reader and writer."""

import os

from starling.sources import ratings as rsrc
from starling.sources.results import write_csv_rows


def test_raw_ratings_csv_round_trip_is_exact(spark, scratch):
    rows = [(None, "B1", " 4.0", "12"), ("", "B2", "5.0 ", None), ("A,1", 'B"3', "", "1"),
            (" A2 ", "B4", "NaN", "x"), ("\tA", "B\\5", '"', 'a"b')]
    df = spark.createDataFrame(rows, rsrc.RAW_RATING_SCHEMA)
    rsrc.write_raw_ratings_csv(df, f"{scratch}/raw")
    back = rsrc.read_raw_ratings_csv(spark, f"{scratch}/raw")
    assert sorted((tuple(r)[:4] for r in back.collect()), key=repr) == sorted(rows, key=repr)
    assert all(r.src_file.endswith(".csv") for r in back.collect())


def test_split_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2, 3.5), (0, 7, 1.0)], rsrc.SPLIT_SCHEMA)
    rsrc.write_split_csv(df, f"{scratch}/train")
    first = open(next(f"{scratch}/train/{p}" for p in os.listdir(f"{scratch}/train") if p.startswith("part-")
                      and os.path.getsize(f"{scratch}/train/{p}") > 0)).readline().strip()
    assert first == "user_id,item_id,rating"
    assert sorted(tuple(r) for r in rsrc.read_split_csv(spark, f"{scratch}/train").collect()) == [(0, 7, 1.0), (1, 2, 3.5)]


def test_scores_csv_written_in_rank_order(spark, scratch):
    df = spark.createDataFrame([(2, "d2", 0.5), (1, "d1", 0.75), (3, "d3", 0.0)], "rank int, doc_id string, score double")
    write_csv_rows(df, f"{scratch}/scores", "rank", ["doc_id", "score"])
    part = next(p for p in os.listdir(f"{scratch}/scores") if p.startswith("part-"))
    assert open(f"{scratch}/scores/{part}").read().splitlines() == ["d1,0.75", "d2,0.5", "d3,0.0"]


def test_malformed_export_lines_are_rows_not_failures(spark, scratch):
    from starling.operators.ratings import clean_ratings, quarantined_ratings
    os.makedirs(f"{scratch}/exports")
    with open(f"{scratch}/exports/ratings-20000101.csv", "w") as f:
        f.write("u1,i1,4.0,100\nu2,i2\nu3,i3,5.0,200,extra\n\n")
    raw = rsrc.read_raw_ratings_csv(spark, f"{scratch}/exports")
    assert sorted((r.user_id, r.rating) for r in clean_ratings(raw).collect()) == [("u1", 4.0), ("u3", 5.0)]
    assert [(r.user_id, r.reason) for r in quarantined_ratings(raw).collect()] == [("u2", "bad_rating")]
