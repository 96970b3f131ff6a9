"""The command line: `python -m wherewhen <command>`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wherewhen.models.evaluation import METRICS
from wherewhen.operators.excess import class_excess
from wherewhen.operators.views import exploratory_view, materialize_supervised_view
from wherewhen.plans.answering import build_request_menus
from wherewhen.plans.calibration import run_calibration
from wherewhen.plans.clustering import run_clustering
from wherewhen.plans.exploration import run_class_point_cloud, run_exploration
from wherewhen.plans.feature_study import (
    SCALINGS,
    FEATURE_CONFIGS,
    Setup,
    run_feature_study,
)
from wherewhen.plans.fill_impact import run_fill_impact
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.plans.maps import GRIDS, run_maps
from wherewhen.plans.modelling import run_model_comparison
from wherewhen.plans.preparation import prepare_workbook_folder
from wherewhen.plans.refresh import run_refresh
from wherewhen.plans.stability import SEEDS, run_stability
from wherewhen.plans.study import run_study
from wherewhen.queries.inputs import read_report_layouts
from wherewhen.runtime import build_session
from wherewhen.settings import CITY_CODE, FEATURES, RECENT_YEAR
from wherewhen.sources.tables import read_prepared, write_table

PATH_ARGUMENT_HELP = {
    "pattern": "the XLSX files to read; quote it if it has wildcards",
    "destination": "the CSV folder to write, compressed if its name ends in .bz2",
    "source": "the prepared table: Parquet, .csv or .csv.bz2",
    "landed": "the folder of the tables reports_old.parquet and reports_new.parquet",
    "scenarios": "a Parquet table of named places and hours",
    "requests": "a Parquet table of menu requests",
    "out": "the folder to write to",
    "models": "the folder of the saved model",
}


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn published workbooks into the prepared table."""
    return (
        prepare_workbook_folder(spark, args.pattern, args.destination, args.city)
        .groupBy("file_name")
        .count()
    )


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole study."""
    return run_study(
        spark,
        args.source,
        spark.read.parquet(args.scenarios),
        args.out,
        args.quick,
        args.splittable,
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the tables of the exploratory charts."""
    return run_exploration(spark, args.source, args.out).groupBy("chart").count()


def maps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the map layers."""
    return run_maps(spark, args.source, args.out).groupBy("layer").count()


def excess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write where each class is commoner than the local volume of reports explains, and show the clearest cases."""
    points = exploratory_view(resolve_clean_table(spark, args.source, read_once=True))
    return write_table(class_excess(points, args.step), args.out).orderBy(
        "z", ascending=False
    )


def cloud(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the points of the three-dimensional view."""
    return (
        run_class_point_cloud(spark, args.source, args.out)
        .groupBy("plot_class")
        .count()
    )


def cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the clustering study."""
    return run_clustering(spark, args.source, args.out).drop("centre")


def stability(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure how far independent k-means fits agree, and which clusters come back."""
    return run_stability(spark, args.source, args.out, args.k, args.seeds).drop(
        "centres"
    )


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster on chosen features, or else compare the four usual choices."""
    chosen = Setup(args.columns or FEATURES, args.scaling, args.indicators, args.top)
    setups = (
        FEATURE_CONFIGS
        if chosen == Setup() and not args.columns
        else {"chosen": chosen}
    )
    return run_feature_study(spark, args.source, args.out, setups, args.k).drop(
        "centres"
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the classifiers and save the best."""
    return run_model_comparison(
        spark, args.source, args.out, args.models, args.test_share, args.select_by
    )


def calibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit, calibrate and save the class-balanced classifier."""
    rows = materialize_supervised_view(
        resolve_clean_table(spark, args.source, read_once=True), *FEATURES
    )
    return run_calibration(rows, args.out, args.models).groupBy("role").count()


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add landed reports to the prepared table, retrain, and keep the better model."""
    return run_refresh(
        read_prepared(spark, args.source),
        read_report_layouts(spark, args.landed),
        args.out,
        args.test_from,
    )


def fills(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the map and the model with and without filled coordinates."""
    return run_fill_impact(
        read_report_layouts(spark, args.landed), args.out, args.test_from
    )


def menus(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Word the menu of every request with a saved model."""
    return write_table(
        build_request_menus(spark.read.parquet(args.requests), args.models).rows,
        args.out,
    )


def build_parser() -> argparse.ArgumentParser:
    """A parser with one command for each of the functions above."""
    parser = argparse.ArgumentParser(
        prog="wherewhen", description="Space-time analytics for incident reports."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in paths:
            added.add_argument(name, help=PATH_ARGUMENT_HELP[name])
        return added

    command(prepare, "pattern", "destination").add_argument(
        "--city", type=int, default=CITY_CODE, help="its code"
    )
    whole = command(study, "source", "scenarios", "out")
    whole.add_argument(
        "--quick",
        action="store_true",
        help="leave out the maps, the point cloud and the clustering",
    )
    whole.add_argument(
        "--splittable",
        action="store_true",
        help="no cell of the CSV source holds a line break",
    )
    choice = command(features, "source", "out")
    choice.add_argument("--columns", nargs="+", help="the numeric features")
    choice.add_argument("--scaling", choices=SCALINGS, default="standard")
    choice.add_argument(
        "--indicators", help="a text column to add as indicator features"
    )
    choice.add_argument(
        "--top", type=int, help="lump all but so many of its commonest values"
    )
    choice.add_argument("-k", type=int, default=9, help="the number of clusters")
    for run in (explore, maps, cloud, cluster):
        command(run, "source", "out")
    training = command(train, "source", "out", "models")
    training.add_argument("--test-share", type=float, default=0.25)
    training.add_argument("--select-by", choices=METRICS, default="accuracy")
    command(calibrate, "source", "out", "models")
    cells = command(excess, "source", "out")
    cells.add_argument(
        "--step",
        type=float,
        default=GRIDS["density_by_period"].step,
        help="a cell's side in degrees",
    )
    restarts = command(stability, "source", "out")
    restarts.add_argument("-k", type=int, default=9, help="the number of clusters")
    restarts.add_argument(
        "--seeds", type=int, nargs="+", default=SEEDS, help="one for each fit"
    )
    for backtested in (
        command(refresh, "source", "landed", "out"),
        command(fills, "landed", "out"),
    ):
        backtested.add_argument(
            "--test-from",
            type=int,
            default=RECENT_YEAR,
            help="the first year of the test rows",
        )
    command(menus, "requests", "models", "out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show a summary of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wherewhen").setLevel(logging.INFO)
    try:
        args.run(build_session(), args).show(truncate=False)
    except (FileNotFoundError, FileExistsError, PermissionError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
