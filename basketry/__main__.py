"""Run a basketry job from the command line.

    python -m basketry bestseller_matrix /shared/shop --output /shared/recs
    python -m basketry click_recommendations /shared/shop --param as_of=2018-07-01

Publishing jobs write their dated copy and live result under ``--output``;
other jobs are written there as a Parquet table named after the job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from basketry.plans import backtest, bestsellers, clicks, coverage, histories, households, order_lines, product_pages, sales_files, visits
from basketry.runtime import OUTPUT_DIR_CONF, apply_scale_conf
from basketry.sources import sinks
from basketry.streaming import carts, funnel
from basketry.streaming import sessions as streaming

def _is_job(fn) -> bool:
    """A job takes (spark, data_dir) and nothing else that lacks a default."""
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


JOBS = {
    name: fn
    for module in (backtest, bestsellers, clicks, coverage, histories, households, order_lines, product_pages, sales_files, visits)
    for name, fn in vars(module).items()
    if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__ and _is_job(fn)
}
JOBS.update(
    streaming_visitor_clicks=streaming.streaming_visitor_clicks,
    streaming_visitor_transactions=streaming.streaming_visitor_transactions,
    streaming_order_lines_ingest=streaming.streaming_order_lines_ingest,
    streaming_click_recommendations=streaming.streaming_click_recommendations,
    streaming_daily_funnel=funnel.streaming_daily_funnel,
    streaming_abandoned_carts=carts.streaming_abandoned_carts,
)
PUBLISHING = {"bestseller_matrix", "click_recommendations", "instore_favourites", "user_profiles",
              "merged_sales_history", "order_line_rejects", "streaming_click_recommendations",
              "bought_together", "homepage_feed", "list_attribution", "sales_files_load", "trending_products"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one Parquet table per input")
    parser.add_argument("--output", required=True, help="shared folder results are written to")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value, e.g. as_of=2018-07-01")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    apply_scale_conf(spark)
    spark.conf.set(OUTPUT_DIR_CONF, args.output)
    defaults = {name: p.default for name, p in inspect.signature(JOBS[args.job]).parameters.items()}
    params = {name: int(value) if isinstance(defaults.get(name), int) else value for name, value in (p.split("=", 1) for p in args.param)}
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.job not in PUBLISHING:
        sinks.write_table(result, f"{args.output.rstrip('/')}/{args.job}")


if __name__ == "__main__":
    main()
