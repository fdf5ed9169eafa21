"""Command-line entry points, one subcommand per job.

    spark-submit strata/cli.py <job> <arguments...>
    python -m strata <job> <arguments...>

Inputs are files or folders in the job's raw format (text, JSON lines,
headerless CSV, Parquet); outputs are written in the format the job
produces. Run ``python -m strata --help`` for the list.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from strata.plans import colours, comments, graph, logs, pageviews, temperature, weather, words
from strata.session import build_session
from strata.sinks.files import (write_csv, write_json, write_json_arrays, write_lines,
                                write_split, write_tab_separated)
from strata.sources import files as src
from strata.sources.keyed import append_table, read_keyed, read_table, write_keyed
from strata.streaming import regression


def _table(spark, args):
    """Either a keyed table in a connector (``--format``) or Parquet at a path."""
    if args.format == "parquet":
        return read_keyed(spark, f"{args.keyspace}/{args.table}")
    return read_table(spark, args.format, keyspace=args.keyspace, table=args.table)


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="strata")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, *params, **flags):
        sp = sub.add_parser(name)
        for prm in params:
            sp.add_argument(prm.rstrip("?"), nargs="?" if prm.endswith("?") else None)
        for flag, default in flags.items():
            sp.add_argument("--" + flag.replace("_", "-"), default=default,
                            type=type(default) if default is not None else str)
        return sp

    job("word-count-whitespace", "input", "output")
    job("word-count", "input", "output")
    job("average-score", "input", "output")
    job("split-comments", "input", "output")
    job("relative-score", "input", "output", strategy="auto")
    job("latest-comments", "input", "output")
    job("upsert-comments", "batch", "table")
    job("hourly-max-views", "input", "output")
    job("hourly-top-page", "input", "output")
    job("hourly-top-pages", "input", "output")
    job("daily-page-archive", "input", "output")
    job("weather-tmax", "input", "output", prefix="CA")
    job("max-temp-range", "input", "output")
    job("parse-access-logs", "input", "output")
    job("load-access-logs", "input", "keyspace", "table", format="parquet", id_expr=None)
    job("traffic-correlation", "input?", keyspace=None, table=None, format="parquet")
    job("total-bytes", "keyspace", "table", format="parquet")
    job("shortest-path", "input", "output", "start", "target", max_hops=6)
    job("colour-classifier", "input", "model", features="rgb")
    job("train-tmax-model", "input", "model")
    job("evaluate-tmax-model", "model", "input")
    job("forecast-tomorrow", "model", "input")
    job("stream-regression", "topic", bootstrap_servers="localhost:9092",
        checkpoint=None, timeout=float(regression.DEFAULT_TIMEOUT))
    a = p.parse_args(argv)
    spark = build_session(f"strata-{a.job}")
    j = a.job

    if j == "word-count-whitespace":
        r = words.word_count_whitespace(src.read_lines(spark, a.input))
        write_tab_separated(r, a.output, ["word", "count"])
    elif j == "word-count":
        r = words.word_count(src.read_lines(spark, a.input))
        write_lines(r, a.output, F.format_string("%s %d", "word", "count"))
    elif j == "average-score":
        write_csv(comments.average_score(src.read_comments(spark, a.input)), a.output)
    elif j == "split-comments":
        write_split(comments.split_comments(src.read_comments(spark, a.input)), "polarity", a.output)
    elif j == "relative-score":
        r = comments.relative_score(src.read_comments(spark, a.input), a.strategy)
        write_json_arrays(r, a.output, ["relative_score", "author"])
    elif j == "latest-comments":
        write_keyed(comments.latest_comments(src.read_comments(spark, a.input)), a.output, ["id"])
    elif j == "upsert-comments":
        comments.upsert_comments(spark, a.table, src.read_comments(spark, a.batch))
    elif j in ("hourly-max-views", "hourly-top-page", "hourly-top-pages"):
        pc = pageviews.parse_pagecounts(src.read_pagecount_files(spark, a.input))
        if j == "hourly-max-views":
            write_tab_separated(pageviews.hourly_max_views(pc), a.output, ["hour", "views"])
        elif j == "hourly-top-page":
            r = pageviews.hourly_top_page(pc)
            write_lines(r, a.output, F.format_string("%s\t(%d, '%s')", "hour", "views", "title"))
        else:
            write_json(pageviews.hourly_top_pages(pc), a.output)
    elif j == "daily-page-archive":
        pageviews.daily_page_archive(src.read_pagecount_files(spark, a.input), a.output)
    elif j == "weather-tmax":
        r = weather.weather_tmax(src.read_observations(spark, a.input), a.prefix)
        write_json(r, a.output, compression="gzip")
    elif j == "max-temp-range":
        write_csv(weather.max_temp_range(src.read_observations(spark, a.input)), a.output)
    elif j == "parse-access-logs":
        logs.parse_access_logs(src.read_lines(spark, a.input)).write.mode("overwrite").parquet(a.output)
    elif j == "load-access-logs":
        lines = src.read_lines(spark, a.input)
        if a.format == "parquet":
            logs.load_access_logs(lines, f"{a.keyspace}/{a.table}", a.id_expr)
        else:
            rows = logs.with_ids(logs.parse_access_logs(lines), a.id_expr)
            append_table(rows.repartitionByRange("host", "id"), a.format,
                         keyspace=a.keyspace, table=a.table)
    elif j == "traffic-correlation":
        data = (_table(spark, a) if a.table else
                logs.parse_access_logs(src.read_lines(spark, a.input)))
        row = logs.traffic_correlation(data).first()
        print(f"r = {row['r']}\nr^2 = {row['r2']}")
    elif j == "total-bytes":
        print(logs.total_bytes(_table(spark, a)).first()["bytes"])
    elif j == "shortest-path":
        edges = graph.parse_adjacency(src.read_adjacency(spark, a.input))
        reached = graph.bfs_distances(edges, a.start, a.target, a.max_hops, snapshot_dir=a.output)
        path = graph.path_to(reached, a.start, a.target)
        write_csv(path, f"{a.output.rstrip('/')}/path", files=1)
    elif j == "colour-classifier":
        _, acc = colours.colour_classifier(src.read_colours(spark, a.input), a.features, a.model)
        print(f"Validation accuracy for {a.features} model: {acc.first()['accuracy']}")
    elif j == "train-tmax-model":
        _, scores = temperature.train_tmax_model(src.read_tmax(spark, a.input), a.model)
        s = scores.first()
        print(f"r2 = {s['r2']}\nrmse = {s['rmse']}")
    elif j == "evaluate-tmax-model":
        model = PipelineModel.load(a.model)
        s = temperature.evaluate_tmax_model(model, src.read_tmax(spark, a.input)).first()
        print(f"r2 = {s['r2']}\nrmse = {s['rmse']}")
        temperature.feature_importances(model).show()
    elif j == "forecast-tomorrow":
        model = PipelineModel.load(a.model)
        temperature.forecast_tomorrow(model, src.read_tmax(spark, a.input)).show(truncate=False)
    elif j == "stream-regression":
        messages = regression.subscribe(spark, a.topic, a.bootstrap_servers)
        ckpt = a.checkpoint or f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/{a.topic}"
        regression.run_for(regression.start_regression(messages, ckpt), a.timeout)
    return 0


if __name__ == "__main__":
    sys.exit(main())
