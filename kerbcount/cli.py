"""Road-traffic analytics on Spark. Paths may be on any file system that Spark supports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbcount.catalog import jobs
from kerbcount.plans.feed.manual import submit_entries
from kerbcount.plans.history import reports
from kerbcount.plans.history.ingest import export_wire_lines, load_history
from kerbcount.session import get_session
from kerbcount.sources.sockets import DEFAULT_PORT, Gateway
from kerbcount.sources.storage import persistent_folder
from kerbcount.sources.text_files import read_history_files, read_lines
from kerbcount.streaming import live
from kerbcount.streaming.app import StreamApp
from kerbcount.streaming.lines import union_sources
from kerbcount.streaming.monitor.application import Monitor, replay_history
from kerbcount.streaming.monitor.validated import start_validated_monitor
from kerbcount.streaming.replay import Replay

Arguments = argparse.Namespace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exits with status 2 on invalid arguments and 1 on job failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32} {_get_docstring_summary(job)}")
        return
    try:
        arguments.run(spark or get_session(f"kerbcount {arguments.command}"), arguments)
    except KeyboardInterrupt:
        raise SystemExit("Interrupted") from None


def _hourly_report(spark: SparkSession, arguments: Arguments) -> None:
    """Write the average volume by hour of day from history files to a new folder."""
    reports.publish_hourly_report(spark, arguments.input, arguments.output)


def _weather_report(spark: SparkSession, arguments: Arguments) -> None:
    """Write the average volume by weather condition from history files to a new folder."""
    reports.publish_weather_report(spark, arguments.input, arguments.output)


def _refresh_reports(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild and print both reports, overwriting previous versions."""
    reports_df = reports.refresh_reports(spark, arguments.input, arguments.output)
    for report, position, line in reports_df.orderBy(
        "report", "position"
    ).toLocalIterator():
        print(f"== {report} ==\n{line}" if position == 1 else line)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Load history files into a typed table and a quarantine, overwriting any previous load."""
    load_history(read_history_files(spark, arguments.input), arguments.output)


def _export_wire(spark: SparkSession, arguments: Arguments) -> None:
    """Convert history files to the feed's wire format."""
    export_wire_lines(read_lines(spark, arguments.input), arguments.output)


def _submit_entries(spark: SparkSession, arguments: Arguments) -> None:
    """Validate manual entry files: append valid lines to a feed folder and quarantine the rest."""
    submit_entries(
        read_lines(spark, arguments.input), arguments.feed, arguments.quarantine
    )


def _monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Monitor a TCP feed, or a folder of text files, until interrupted."""
    monitor = Monitor(
        arguments.threshold, arguments.batch_seconds, arguments.window_seconds
    )
    app = _create_stream_app(spark, arguments, monitor.batch_seconds)
    if arguments.folder:
        live.run_live(
            app, live.live_feed(live.text_lines(spark, arguments.folder)), monitor.start
        )
    else:
        gateways = [Gateway(host, arguments.port) for host in arguments.host]
        lateness = arguments.lateness_seconds
        live.run_on_sockets(app, gateways, monitor.start, lateness_seconds=lateness)


def _validated_monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Validate and monitor lines from a sensor folder and a manual entry folder."""
    lines = union_sources(
        sensor=live.text_lines(spark, arguments.sensor_folder),
        manual=live.text_lines(spark, arguments.manual_folder),
    )
    app = _create_stream_app(spark, arguments, Monitor.batch_seconds)
    live.run_live(app, live.live_feed(lines), start_validated_monitor)


def _replay_history(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill history files through the monitor, in the order they were written."""
    lines = read_history_files(spark, arguments.input)
    replay_history(
        lines, Monitor(), Replay(arguments.output, echo=_get_print_callback(arguments))
    )


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run any job on the input tables, and show its result or write it as Parquet."""
    job = jobs()[arguments.job]
    folder = arguments.folder
    candidate_kwargs = {
        "output": folder,
        "runner": Replay(folder),
        "replay": Replay(folder),
    }
    kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if _has_parameter(job, name)
    }
    result_df = job(spark, arguments.data_dir, **kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _follow(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on feed lines arriving in a landing folder, until interrupted."""
    app = StreamApp(spark, arguments.checkpoint, echo=_get_print_callback(arguments))
    runner = live.Follow(arguments.feed_folder, app, arguments.lateness_seconds)
    jobs()[arguments.job](spark, arguments.data_dir, runner)


def _has_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _create_stream_app(
    spark: SparkSession, arguments: Arguments, batch_seconds: int
) -> StreamApp:
    checkpoint_dir = arguments.checkpoint or persistent_folder(spark, arguments.command)
    log.info("State, results and messages are kept in %s", checkpoint_dir)
    return StreamApp(
        spark, checkpoint_dir, batch_seconds, _get_print_callback(arguments)
    )


def _get_print_callback(arguments: Arguments) -> Callable[[str], None] | None:
    return (
        (lambda text: print(text + "\n", end="", flush=True))
        if arguments.print
        else None
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbcount", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    add_command("hourly-report", _hourly_report, "input", "output")
    add_command("weather-report", _weather_report, "input", "output")
    add_command("refresh-reports", _refresh_reports, "input", "output")
    add_command("ingest", _ingest, "input", "output")
    add_command("export-wire", _export_wire, "input", "output")
    add_command("submit-entries", _submit_entries, "input", "feed", "quarantine")

    monitor_parser = add_command("monitor", _monitor)
    source_group = monitor_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--host", nargs="+", default=[Gateway.host], help="default: localhost"
    )
    source_group.add_argument(
        "--folder", help="watch this folder for text files instead"
    )
    for option, default in [
        ("--port", DEFAULT_PORT),
        ("--threshold", Monitor.threshold),
        ("--batch-seconds", Monitor.batch_seconds),
        ("--window-seconds", Monitor.window_seconds),
    ]:
        monitor_parser.add_argument(
            option, type=int, default=default, help="default: %(default)s"
        )

    validated_parser = add_command(
        "validated-monitor", _validated_monitor, "sensor_folder", "manual_folder"
    )
    backfill_parser = add_command("replay-history", _replay_history, "input", "output")
    for subparser in (monitor_parser, validated_parser):
        subparser.add_argument(
            "--checkpoint",
            help="folder for state and results; default: under spark.checkpoint.dir",
        )

    subparsers.add_parser("jobs", help="List the jobs that `run` accepts.")
    run_parser = add_command("run", _run)
    follow_parser = add_command("follow", _follow)
    streaming_jobs = [
        name for name, job in jobs().items() if _has_parameter(job, "runner")
    ]
    for subparser, job_names in [(run_parser, jobs()), (follow_parser, streaming_jobs)]:
        subparser.add_argument("job", choices=job_names, metavar="job")
        subparser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--folder", help="where the job keeps its tables; use it again to continue"
    )
    run_parser.add_argument("--result", help="a new folder for the result")
    follow_parser.add_argument(
        "feed_folder", help="Parquet files with the layout of feed_lines"
    )
    follow_parser.add_argument("checkpoint", help="folder for state and results")
    for subparser in (monitor_parser, follow_parser):
        subparser.add_argument(
            "--lateness-seconds",
            type=int,
            default=live.LANDING_SECONDS,
            help="how late a line may land and still count in windows; default: %(default)s",
        )

    for subparser in (monitor_parser, validated_parser, backfill_parser, follow_parser):
        subparser.add_argument(
            "--print", action="store_true", help="also print every stored message"
        )
    return parser
