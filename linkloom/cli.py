"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.jobs import (
    archives,
    edge_files,
    extract,
    hosts,
    models,
    rank,
    records,
    refresh,
)
from linkloom.operators.page_links import ON_ERROR
from linkloom.plans import catalog
from linkloom.runtime import files
from linkloom.runtime.session import get_session
from linkloom.sinks.text import FORMATS
from linkloom.sources.archives import Crawl, look_up_records
from linkloom.streaming import backlinks, graphs, pages
from linkloom.streaming import records as record_streams
from linkloom.streaming.feeds import FileStreamSource

COMMANDS: dict[str, Callable[..., Any]] = {
    "query": catalog.run_query,
    "list-records": archives.list_records,
    "count-range": archives.count_range,
    "audit-download": archives.audit_download,
    "index-archives": archives.index_archives,
    "look-up-records": look_up_records,
    "export-archives": archives.export_domain_archives,
    "extract-pages": extract.extract_page_graphs,
    "extract-hosts": extract.extract_host_graph,
    "extract-ranges": extract.extract_in_ranges,
    "extract-host-ranges": extract.extract_hosts_in_ranges,
    "check-records": records.check_records,
    "store-links": records.store_links,
    "store-history": hosts.store_link_history,
    "links-as-of": hosts.links_as_of,
    "merge-edges": edge_files.merge_edge_files,
    "route-edges": edge_files.route_edge_files,
    "export-graph": edge_files.export_indexed_graph,
    "extend-graph": edge_files.extend_indexed_graph,
    "sample-graph": edge_files.sample_indexed_graph,
    "rank-edges": rank.rank_edge_file,
    "rank-graph": rank.rank_indexed_graph,
    "rank-pages": rank.rank_crawl_pages,
    "rank-hosts": rank.rank_crawl_hosts,
    "rank-manifest-hosts": rank.rank_manifest_hosts,
    "rank-domains": hosts.rank_registered_domains,
    "rank-without-spam": hosts.rank_without_spam,
    "rank-resumably": rank.rank_resumably,
    "upsert-links": refresh.upsert_links,
    "refresh-ranks": refresh.refresh_rank_table,
    "add-links": refresh.add_links_and_rerank,
    "classify-spam": models.classify_spam,
    "train-rank-estimator": models.train_rank_estimator,
    "estimate-ranks": models.apply_rank_estimator,
    "backtest-links": models.backtest_link_prediction,
    "find-communities": models.store_communities,
    "watch-archives": graphs.start_archive_page_graphs,
    "watch-edge-files": graphs.start_rank_refresh,
    "watch-host-edges": record_streams.start_host_edge_counts,
    "watch-counters": record_streams.start_crawl_counters,
    "watch-host-graph": pages.start_current_host_graph,
    "watch-frontier": pages.start_crawl_frontier,
    "watch-new-backlinks": backlinks.start_new_backlinks,
    "watch-backlink-windows": backlinks.start_backlink_windows,
}

OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"help": "output folder"},
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "model": {"help": "the model.json of a training run"},
    "folder": {"help": "input folder"},
    "manifest": {"help": "text file with one archive path per line"},
    "prefix": {"help": "folder to which the manifest's paths are relative"},
    "first": {"type": int, "help": "first manifest line, from 0"},
    "last": {"type": int, "help": "last manifest line, included"},
    "domains": {
        "nargs": "+",
        "help": "the chosen domains in matching order, or @FILE with one per line",
    },
    "endings": {
        "nargs": "*",
        "help": "two-label endings under which domains are registered",
    },
    "urls": {"help": "the URLs to look up, in the column url"},
    "history": {"help": "a stored link history"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "a time such as 2025-04-01T00:00Z",
    },
    "on_error": {"choices": ON_ERROR, "help": "what a failing link costs"},
    "full_names": {"action": "store_true", "help": "label outputs by the whole domain"},
    "format": {"choices": FORMATS, "help": "format of the main output"},
    "sort": {
        "action": "store_true",
        "help": "write the edges in order, which costs one more shuffle",
    },
    "ranges": {"type": int, "help": "number of manifest ranges"},
    "edges": {"help": "text files of URL pairs"},
    "arcs": {"help": "the arcs of the graph"},
    "index": {"help": "the names of the graph's vertices, or the index of archives"},
    "records": {"help": "raw crawl records"},
    "pages": {"help": "fetched pages with their link lists"},
    "links": {"help": "sightings of links between hosts"},
    "labels": {"help": "verdicts on hosts"},
    "strict": {"action": "store_true", "help": "fail on any bad line"},
    "iterations": {"type": int, "help": "number of rank updates"},
    "tolerance": {"type": float, "help": "largest rank change that is not passed on"},
    "reset": {"type": float, "help": "reset probability"},
    "max_steps": {"type": int, "help": "pause after so many steps"},
    "share": {"type": float, "help": "share of the sites to keep"},
    "hold_out_every": {"type": int, "help": "hold out the ids divisible by this"},
    "k": {"type": int, "help": "length of each list"},
    "days": {"type": int, "help": "length of a window"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "interval": {"help": "keep watching at this interval, such as '1 minute'"},
}

# Parameters that are built from several options.
OPTION_GROUPS = {"crawl": Crawl, "feed": FileStreamSource}


def _get_cli_parameters(job: Callable[..., Any]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the keyword-only hooks intended for Python callers."""
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if p.kind != p.KEYWORD_ONLY
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    for name, parameter in _get_cli_parameters(job).items():
        if name in OPTION_GROUPS:
            _add_options(parser, OPTION_GROUPS[name])
        elif name != "spark":
            option = dict(OPTIONS[name])
            if parameter.annotation == "DataFrame":
                option["help"] += ", as Parquet"
            if parameter.default is parameter.empty:
                option["required"] = True
            else:
                option.update(
                    default=parameter.default,
                    help=option["help"] + " (default: %(default)s)",
                )
            parser.add_argument("--" + name.replace("_", "-"), **option)


def _returns_dataframe(job: Callable[..., Any]) -> bool:
    return inspect.signature(job).return_annotation == "DataFrame"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    summary = "Extract, rank and analyse web link graphs."
    parser = argparse.ArgumentParser(
        prog="linkloom", description=summary, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=catalog.describe_queries() if job is catalog.run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        if _returns_dataframe(job):
            subparser.add_argument(
                "--output", required=True, help="folder for the result, as Parquet"
            )
    return parser


def _run_job(
    job: Callable[..., Any], spark: SparkSession, options: dict[str, Any]
) -> Any:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.name == "spark":
            return spark
        if parameter.name in OPTION_GROUPS:
            return _run_job(OPTION_GROUPS[parameter.name], spark, options)
        if parameter.annotation == "DataFrame":
            df = spark.read.parquet(options[parameter.name])
            return df.withColumnsRenamed({"src_host": "src", "dst_host": "dst"})
        return options[parameter.name]

    return job(
        **{
            name: resolve_argument(parameter)
            for name, parameter in _get_cli_parameters(job).items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Reports are printed as JSON; streaming queries run until they catch up or are stopped."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    job = COMMANDS[options["command"]]
    spark = get_session(f"linkloom {options['command']}")
    if _returns_dataframe(job):
        files.require_new_output(spark, options["output"])
    result = _run_job(job, spark, options)
    if isinstance(result, DataFrame):
        result.write.parquet(options["output"])
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(json.dumps(result))
