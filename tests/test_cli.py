"""The command-line entry points on small files."""

import glob
import json
import os

from starling import cli


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def _part_lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        out += open(p).read().splitlines()
    return out


def test_word_count_and_initial_letters(spark, scratch):
    _write(f"{scratch}/in/a/one.txt", ["to be  or", ""])
    _write(f"{scratch}/in/two.txt", ["be x"])
    cli.main(["word-count", f"{scratch}/in", f"{scratch}/wc", "--mode", "space"])
    assert sorted(_part_lines(f"{scratch}/wc")) == sorted(["(to,1)", "(be,2)", "(,2)", "(or,1)", "(x,1)"])
    cli.main(["initial-letters", f"{scratch}/in", f"{scratch}/il"])
    assert _part_lines(f"{scratch}/il") == ["(b,2)", "(o,1)", "(t,1)", "(x,1)"]


def test_search_writes_ranked_lines(spark, scratch):
    reviews = [{"reviewer_id": "A", "asin": "1", "review_text": "apple apple pie", "summary": "good"},
               {"reviewer_id": "B", "asin": "2", "review_text": "pear", "summary": None},
               {"reviewer_id": "C", "asin": "3", "review_text": "the apple", "summary": "tart"}]
    _write(f"{scratch}/reviews/part.json", [json.dumps(r) for r in reviews])
    _write(f"{scratch}/stopwords.txt", ["the, a"])
    _write(f"{scratch}/q.txt", ["Apple"])
    cli.main(["search", f"{scratch}/reviews", f"{scratch}/stopwords.txt", f"{scratch}/q.txt", f"{scratch}/out",
              "--k", "3"])
    lines = _part_lines(f"{scratch}/out")
    assert [line.split(",")[0] for line in lines] == ["C-3", "A-1", "B-2"]


def test_prepare_ratings_writes_splits_and_maps(spark, scratch):
    rows = [f"u{u},i{i},{1 + (u + i) % 5}.0,{1000 + i}" for u in range(6) for i in range(8)] + ["u9,i1,bad,1"]
    _write(f"{scratch}/exports/ratings-20000101.csv", rows)
    cli.main(["prepare-ratings", f"{scratch}/exports", f"{scratch}/prepared", "--seed", "42"])
    for sub in ("train", "test", "user_map", "item_map", "quarantine"):
        assert os.path.isdir(f"{scratch}/prepared/{sub}")
    assert spark.read.parquet(f"{scratch}/prepared/quarantine").count() == 1
    train = spark.read.option("header", "true").csv(f"{scratch}/prepared/train")
    test = spark.read.option("header", "true").csv(f"{scratch}/prepared/test")
    assert train.columns == ["user_id", "item_id", "rating"] and train.count() + test.count() == 48
