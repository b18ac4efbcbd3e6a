"""Bin one column of delimited files so that its bins separate the classes of another."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from classbins.file_job import discretize_files
from classbins.functions.values import Classes
from classbins.operators.observations import Nulls


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the file discretization job."""
    parser = argparse.ArgumentParser(prog="classbins", description=__doc__)
    add_arg = parser.add_argument
    add_arg(
        "--delimiter", required=True, help="the field separator of input and output"
    )
    add_arg(
        "--input-path",
        required=True,
        help="a file with a header, or a folder of such files",
    )
    add_arg("--table-output", required=True, help="a new folder for the binned table")
    add_arg("--cuts-output", required=True, help="a new file for the cut points")
    add_arg("--label", required=True, help="the class column")
    add_arg("--feature", required=True, help="the column to bin")
    add_arg(
        "--classes",
        type=Classes,
        choices=list(Classes),
        default=Classes.WHOLE,
        help="whole: the label's whole-number part is the class (default); exact: any label is one",
    )
    add_arg(
        "--nulls",
        type=Nulls,
        choices=list(Nulls),
        default=Nulls.SKIP,
        help="skip: fit without empty values and labels (default); zero: count them as 0",
    )
    args = parser.parse_args(argv)
    discretize_files(
        SparkSession.builder.appName("classbins").getOrCreate(), **vars(args)
    )
