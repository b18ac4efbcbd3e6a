"""Tests for delimited input, cut point files and the file discretization job."""

import itertools
import math
from pathlib import Path

import pytest

from classbins import NothingToFit, discretize_files
from classbins.cli import main
from tests.helpers import INF, rows, table


@pytest.fixture
def options(tmp_path) -> dict[str, str]:
    source = tmp_path / "input.csv"
    source.write_text(
        'id;x;y;note\n1;0.5;0;a\n2;1.5;0;"b;c"\n3;2.5;1;d\n4;4.0;1;e\n5;n/a;1;f\n'
    )
    return {
        "delimiter": ";",
        "input_path": str(source),
        "table_output": str(tmp_path / "table"),
        "cuts_output": str(tmp_path / "cuts.txt"),
        "label": "y",
        "feature": "x",
    }


def build_cli_args(options: dict[str, str]) -> list[str]:
    return [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]


def test_cli_writes_table_and_cut_point_file(spark, options):
    main(build_cli_args(options))
    [part_file] = Path(options["table_output"]).glob("*.csv")
    assert (
        part_file.read_text()
        == 'id;x;y;note\n1;1;0;a\n2;1;0;"b;c"\n3;2;1;d\n4;2;1;e\n5;;1;f\n'
    )
    assert Path(options["cuts_output"]).read_text() == (
        "cutPoint 0.5, ID = 0\ncutPoint 1.5, ID = 1\ncutPoint 4.0, ID = 2\n"
    )


def test_fit_excludes_malformed_numbers_that_cast_would_accept(spark, options):
    with open(options["input_path"], "a") as source:
        source.write("6;7d;1;g\n7;2f;0;h\n8;inf;1;i\n9;9;1d;j\n10;1;?;k\n")
    result = discretize_files(spark, **options)
    assert result.boundaries == [0.5, 1.5, 4]
    appended_rows = rows(result.table.filter("id > 5"), "x", "y")
    assert appended_rows == [(None, "0"), (None, "1"), (None, "1"), (1, "?"), (2, "1d")]


def test_double_column_keeps_infinity_and_excludes_suffixed_numbers(spark, options):
    Path(options["input_path"]).write_text(
        "x;y\n-Infinity;0\n1.5;0\n2;1\nNaN;1\n3e0;1\n7d;1\n"
    )
    assert discretize_files(spark, **options).boundaries == [-INF, 1.5, 3]


def test_error_names_missing_option(spark, options, capsys):
    with pytest.raises(ValueError, match="Missing option: cuts_output"):
        discretize_files(spark, **options | {"cuts_output": ""})
    del options["label"]
    with pytest.raises(SystemExit):
        main(build_cli_args(options))
    assert "required: --label" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("taken", "other"),
    [("table_output", "cuts_output"), ("cuts_output", "table_output")],
)
def test_writes_nothing_if_any_output_exists(spark, options, taken, other):
    Path(options[taken]).write_text("keep me")
    with pytest.raises(FileExistsError):
        discretize_files(spark, **options)
    assert Path(options[taken]).read_text() == "keep me"
    assert not Path(options[other]).exists()


def test_string_labels_require_exact_class_mode(spark, options):
    with pytest.raises(NothingToFit):
        discretize_files(spark, **options | {"label": "note"})
    result = discretize_files(spark, **options | {"label": "note"}, classes="exact")
    assert result.boundaries == [0.5, 0.5, 1.5, 4]


# Synthetic lines, most deliberately malformed, mapped to their expected error (None if valid).
EXPECTED_LINE_ERRORS = {
    "x;y;note": None,
    ' -1.5e3 ;2;"a \\"b\\";c"': None,
    ".5;1.;": None,
    "": "empty_line",
    "1;2": "wrong_width",
    "1;2;a;b": "wrong_width",
    ";x;a": "missing_feature",
    "1,25;x;a": "bad_feature",
    "NaN;1;a": "bad_feature",
    "1;;a": "bad_class",
    "1;two;a": "bad_class",
}


@pytest.fixture
def lines(spark):
    records = [(n, "one/a b.csv", line) for n, line in enumerate(EXPECTED_LINE_ERRORS)]
    records.append((99, "b.csv", "x;y;note"))
    return table(
        spark, reversed(records), "line_id int, file_name string, raw_line string"
    )
