"""Streaming jobs: arrival order, late files, restarts and re-delivery leave the result exact."""

import os
import shutil

from starling.operators import ratings as ops
from starling.operators.profile import user_activity
from starling.sources.ratings import read_raw_ratings_csv
from starling.streaming import ratings

# Export files: name -> lines (user,item,rating,ts). Includes bad rows, a repeated
# row and a late file whose rows are older than those of an earlier file.
EXPORTS = {
    "ratings-20000103.csv": ["u1,i1,4.0,946857600", "u1,i1,4.0,946857600", "u2,i1,five,946857600"],
    "ratings-20000105.csv": ["u1,i1,2.0,947030400", "u3,i2, 3.0 ,947030400", ",i2,1.0,947030400"],
    "ratings-20000101.csv": ["u1,i1,5.0,946684800", "u2,i2,1.0,NULL", "u2,i2,1.0,946684800"],
    "ratings-20000107.csv": ["u3,i2,5.0,947030400", "u3,i2,4.0,947030400"],
}


def _arrive(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(EXPORTS[name]) + "\n")


def _all_raw(spark, scratch):
    _arrive(f"{scratch}/all", list(EXPORTS))
    return read_raw_ratings_csv(spark, f"{scratch}/all")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_survives_restarts_and_late_files(spark, scratch):
    incoming = f"{scratch}/in"
    args = (f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/cp")
    _arrive(incoming, ["ratings-20000103.csv", "ratings-20000105.csv"])
    ratings.ingest_ratings(spark, incoming, *args, max_files=1)
    _arrive(incoming, ["ratings-20000101.csv", "ratings-20000107.csv"])
    ratings.ingest_ratings(spark, incoming, *args, max_files=1)
    ratings.ingest_ratings(spark, incoming, *args, max_files=1)
    raw = _all_raw(spark, scratch)
    assert _rows(ratings.ingested_ratings(spark, f"{scratch}/table")) == _rows(ops.clean_ratings(raw))
    quarantined = spark.read.parquet(f"{scratch}/quarantine").drop("batch_id")
    assert _rows(quarantined) == _rows(ops.quarantined_ratings(raw))


def test_upsert_keeps_latest_whatever_the_order(spark, scratch):
    incoming = f"{scratch}/in"
    args = (f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/cp")
    _arrive(incoming, ["ratings-20000107.csv", "ratings-20000105.csv"])
    ratings.upsert_ratings(spark, incoming, *args, max_files=1)
    _arrive(incoming, ["ratings-20000101.csv", "ratings-20000103.csv"])
    ratings.upsert_ratings(spark, incoming, *args, max_files=2)
    # a file delivered again under the same name is not read twice
    shutil.copy(f"{incoming}/ratings-20000101.csv", f"{scratch}/copy.csv")
    os.replace(f"{scratch}/copy.csv", f"{incoming}/ratings-20000101.csv")
    ratings.upsert_ratings(spark, incoming, *args, max_files=2)
    expected = ops.latest_rating_per_pair(ops.clean_ratings(_all_raw(spark, scratch)))
    assert _rows(ratings.current_ratings(spark, f"{scratch}/table")) == _rows(expected)
    assert dict(((r.user_id, r.item_id), r.rating) for r in expected.collect())[("u3", "i2")] == 5.0


def test_late_file_with_old_modification_time_is_read(spark, scratch):
    incoming = f"{scratch}/in"
    args = (f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/cp")
    _arrive(incoming, ["ratings-20000105.csv"])
    ratings.ingest_ratings(spark, incoming, *args)
    _arrive(incoming, ["ratings-20000101.csv"])
    # an archive tool has left the late file without a modification time
    late = f"{incoming}/ratings-20000101.csv"
    os.utime(late, (0, 0))
    ratings.ingest_ratings(spark, incoming, *args)
    files = {r.src_file for r in ratings.ingested_ratings(spark, f"{scratch}/table").collect()}
    assert files == {"ratings-20000105.csv", "ratings-20000101.csv"}
