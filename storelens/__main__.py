"""Command line for the file-to-file jobs.

    python -m storelens click-counts <click log folder> <output folder>
    python -m storelens purchase-counts <purchase log folder> <output folder>
    python -m storelens success-rates <click log folder> <purchase log folder> <output folder>
    python -m storelens success-rate-chain <click log folder> <purchase log folder> <work folder>
    python -m storelens top-words-by-rating <review collection> <output folder> [--format parquet]
    python -m storelens top-rated-report <review collection> <product collection> <report folder>

Output folders must not exist yet (the report folder is appended to).  Spark settings come from
spark-submit or the environment; ``--master`` sets the master for a local run.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m storelens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, args in [("click-counts", ["input", "output"]), ("purchase-counts", ["input", "output"]),
                       ("success-rates", ["clicks", "buys", "output"]),
                       ("success-rate-chain", ["clicks", "buys", "work"]),
                       ("top-words-by-rating", ["reviews", "output"]),
                       ("top-rated-report", ["reviews", "products", "report"])]:
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        if name in ("top-words-by-rating", "top-rated-report"):
            p.add_argument("--format", default="parquet", help="format of the collections")
    ns = parser.parse_args(argv)

    from storelens.jobs import clickstream as JC
    from storelens.jobs import reviews as JR
    from storelens.session import build_session
    from storelens.sources.collections import read_collection
    from storelens.sources.logs import read_event_log
    spark = build_session("storelens-cli", master=ns.master)
    if ns.job == "click-counts":
        JC.run_click_counts(spark, ns.input, ns.output)
    elif ns.job == "purchase-counts":
        JC.run_purchase_counts(spark, ns.input, ns.output)
    elif ns.job == "success-rates":
        JC.run_top_success_rates(spark, ns.clicks, ns.buys, ns.output)
    elif ns.job == "success-rate-chain":
        JC.run_success_rate_chain(spark, read_event_log(spark, ns.clicks), read_event_log(spark, ns.buys), ns.work)
    elif ns.job == "top-words-by-rating":
        JR.run_top_words_by_rating(spark, read_collection(spark, ns.reviews, ns.format), ns.output)
    elif ns.job == "top-rated-report":
        JR.run_top_rated_per_category(spark, read_collection(spark, ns.reviews, ns.format),
                                      read_collection(spark, ns.products, ns.format), ns.report)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
