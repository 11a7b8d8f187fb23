"""Command-line entry points for the whole jobs.

    python -m starling.cli word-count INPUT OUTPUT [--mode space|word]
    python -m starling.cli initial-letters INPUT OUTPUT
    python -m starling.cli search REVIEWS STOPWORDS QUERY OUTPUT [--k 20]
    python -m starling.cli index-reviews REVIEWS STOPWORDS INDEX
    python -m starling.cli search-index INDEX QUERIES OUTPUT [--k 20]
    python -m starling.cli validate-ratings INPUT OUTPUT
    python -m starling.cli activity-report INPUT OUTPUT
    python -m starling.cli prepare-ratings INPUT OUTPUT [--seed 42] [--split random|latest]
    python -m starling.cli als-conversion PREPARED MODEL [--seed 42] [--blocks N]
    python -m starling.cli publish-recommendations INPUT OUTPUT [--k 10]
    python -m starling.cli recommend-to-newcomers INPUT OUTPUT [--k 10]
    python -m starling.cli score-products INPUT OUTPUT
    python -m starling.cli learn-stars REVIEWS STOPWORDS OUTPUT
    python -m starling.cli evaluate-stored LISTS TABLES
    python -m starling.cli ingest-stream INPUT TABLE QUARANTINE CHECKPOINT [--keep-running]
    python -m starling.cli upsert-stream INPUT TABLE QUARANTINE CHECKPOINT [--keep-running]
    python -m starling.cli chart-stream  INPUT TABLE QUARANTINE CHECKPOINT [--keep-running]
    python -m starling.cli search-stream REVIEWS TERMS INDEX CHECKPOINT [--keep-running]
    python -m starling.cli user-activity-stream INPUT TABLE CHECKPOINT [--keep-running]
    python -m starling.cli word-count-stream INPUT TABLE CHECKPOINT [--mode word|space] [--keep-running]

Paths may be any Hadoop file system URI. The session comes from the usual
``spark-submit`` settings; ``spark.checkpoint.dir`` must name shared storage on a
cluster.
"""

from __future__ import annotations

import argparse

from starling.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starling")
    sub = p.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--mode", choices=["space", "word"], default="space")
    il = sub.add_parser("initial-letters")
    il.add_argument("input")
    il.add_argument("output")
    s = sub.add_parser("search")
    for name in ("reviews", "stopwords", "query", "output"):
        s.add_argument(name)
    s.add_argument("--k", type=int, default=20)
    ix = sub.add_parser("index-reviews")
    for name in ("reviews", "stopwords", "index"):
        ix.add_argument(name)
    si = sub.add_parser("search-index")
    for name in ("index", "queries", "output"):
        si.add_argument(name)
    si.add_argument("--k", type=int, default=20)
    for name in ("validate-ratings", "activity-report", "score-products"):
        c = sub.add_parser(name)
        c.add_argument("input")
        c.add_argument("output")
    pr = sub.add_parser("prepare-ratings")
    pr.add_argument("input")
    pr.add_argument("output")
    pr.add_argument("--seed", type=int, default=42)
    pr.add_argument("--split", choices=["random", "latest"], default="random")
    al = sub.add_parser("als-conversion")
    al.add_argument("prepared")
    al.add_argument("model")
    al.add_argument("--seed", type=int, default=42)
    al.add_argument("--blocks", type=int, help="blocks of users and of items; by default from the number of ratings")
    sw = sub.add_parser("als-sweep")
    sw.add_argument("prepared")
    sl = sub.add_parser("als-stored-lists")
    for name in ("prepared", "model", "lists"):
        sl.add_argument(name)
    for name in ("publish-recommendations", "recommend-to-newcomers"):
        pb = sub.add_parser(name)
        pb.add_argument("input")
        pb.add_argument("output")
        pb.add_argument("--k", type=int, default=10)
    lt = sub.add_parser("learn-stars")
    for name in ("reviews", "stopwords", "output"):
        lt.add_argument(name)
    ev = sub.add_parser("evaluate-stored")
    ev.add_argument("lists")
    ev.add_argument("tables")
    ss = sub.add_parser("search-stream")
    for name in ("reviews", "terms", "index", "checkpoint"):
        ss.add_argument(name, help="folder with stopwords.txt and queries/" if name == "terms" else None)
    ss.add_argument("--keep-running", action="store_true")
    for name in ("ingest-stream", "upsert-stream", "chart-stream"):
        st = sub.add_parser(name)
        for arg in ("input", "table", "quarantine", "checkpoint"):
            st.add_argument(arg)
        st.add_argument("--keep-running", action="store_true")
    for name in ("user-activity-stream", "word-count-stream"):
        cs = sub.add_parser(name)
        for arg in ("input", "table", "checkpoint"):
            cs.add_argument(arg)
        if name == "word-count-stream":
            cs.add_argument("--mode", choices=["space", "word"], default="word")
        cs.add_argument("--keep-running", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"starling-{args.command}")
    from starling.plans import evaluation, ratings, recommend, search, stars, text
    from starling.sources.text import read_term_files
    from starling.streaming import charts
    from starling.streaming import counts as count_streams
    from starling.streaming import ratings as streams
    from starling.streaming import search as search_streams

    c = args.command
    if c == "word-count":
        text.word_count_files(spark, args.input, args.output, args.mode)
    elif c == "initial-letters":
        text.initial_letter_count_files(spark, args.input, args.output)
    elif c == "search":
        search.review_search_files(spark, args.reviews, args.stopwords, args.query, args.output, args.k).show(args.k)
    elif c == "index-reviews":
        search.index_reviews_files(spark, args.reviews, args.stopwords, args.index)
    elif c == "search-index":
        search.search_index_files(spark, args.index, args.queries, args.output, args.k).show(args.k)
    elif c == "validate-ratings":
        ratings.validate_files(spark, args.input, args.output)
    elif c == "activity-report":
        ratings.activity_report_files(spark, args.input, args.output)
    elif c == "prepare-ratings":
        ratings.prepare_ratings_files(spark, args.input, args.output, args.seed, args.split)
    elif c == "als-conversion":
        recommend.conversion_files(spark, args.prepared, args.model, args.seed, args.blocks).show()
    elif c == "als-sweep":
        recommend.sweep_job(spark, args.prepared).show()
    elif c == "als-stored-lists":
        recommend.stored_lists_conversion_job(spark, args.prepared, args.model, args.lists).show()
    elif c == "publish-recommendations":
        recommend.publish_files(spark, args.input, args.output, args.k)
    elif c == "recommend-to-newcomers":
        recommend.newcomers_files(spark, args.input, args.output, args.k)
    elif c == "score-products":
        stars.score_products_files(spark, args.input, args.output)
    elif c == "learn-stars":
        stars.learn_stars_files(spark, args.reviews, args.stopwords, args.output).show()
    elif c == "evaluate-stored":
        evaluation.stored_recs_conversion_files(spark, args.lists, args.tables).show()
    elif c == "search-stream":
        files = read_term_files(spark, [f"{args.terms}/stopwords.txt", f"{args.terms}/queries"], base=args.terms)
        query = search_streams.index_reviews(spark, args.reviews, files, args.index, args.checkpoint,
                                             available_now=not args.keep_running)
        if args.keep_running:
            query.awaitTermination()
    elif c in ("ingest-stream", "upsert-stream", "chart-stream"):
        job = {"ingest-stream": streams.ingest_ratings, "upsert-stream": streams.upsert_ratings, "chart-stream": charts.chart_ratings}[c]
        query = job(spark, args.input, args.table, args.quarantine, args.checkpoint,
                    available_now=not args.keep_running)
        if args.keep_running:
            query.awaitTermination()
    elif c in ("user-activity-stream", "word-count-stream"):
        if c == "user-activity-stream":
            query = count_streams.count_user_activity(spark, args.input, args.table, args.checkpoint,
                                                      available_now=not args.keep_running)
        else:
            query = count_streams.count_words(spark, args.input, args.table, args.checkpoint, args.mode,
                                              available_now=not args.keep_running)
        if args.keep_running:
            query.awaitTermination()


if __name__ == "__main__":
    main()
