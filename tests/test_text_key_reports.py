"""Reports with text keys over small delivered files; all lines are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.test_hand_fixture import END, START, sales_line, store_line
from tillroll import cli
from tillroll.plans.line_reports import MalformedLineError
from tillroll.plans.text_key_reports import run_all_reports

SALES = [sales_line("2451400", "A12", "04", "2", "1e3", "5."),
         sales_line("2451400", "a12", "4", "+3", " 10.50 ", ".5"),
         sales_line("2451401", "A12", "4", "3000000000", "-1.25", "NaN"),
         sales_line("2451401", "B", "X", "", "9.25", "1"),
         sales_line("24514O1", "B", "X", "5", "1", "1"), sales_line("1", "B", "X", "bad", "bad", "bad"), "", "2451400|short"]


@pytest.fixture
def files(scratch):
    folder = Path(scratch)
    stores = [store_line("4", "70"), store_line("4", "90"), store_line("04", "wide")]
    for name, lines in (("sales", SALES), ("stores", stores)):
        (folder / name).mkdir()
        (folder / name / f"{name}.dat").write_text("\r\n".join(lines) + "\n")
    return folder


def test_keys_stay_text_and_amounts_are_exact(spark, files):
    out = files / "out"
    found = run_all_reports(spark, 10, START, END, f"{files}/sales", f"{files}/stores", str(out))
    rows = {(r.report, r["rank"]): (r.key, r.total, r.floor_space) for r in found.collect()}
    assert rows == {
        ("stores", 1): ("04", 1000.0, None), ("stores", 2): ("X", 9.25, None),
        ("items", 1): ("a12", 3.0, None), ("items", 2): ("A12", 2.0, None),
        ("days", 1): ("2451400", 5.5, None), ("days", 2): ("2451401", 1.0, None),
        ("floor_space", 1): ("4", 9.25, 90), ("floor_space", 2): ("04", 1000.0, 0), ("floor_space", 3): ("X", 9.25, 0)}
    written = lambda name: [x for p in sorted((out / name).glob("part-*")) for x in p.read_text().splitlines()]
    assert written("ranking/floor_space")[0].split("\t")[0] == "4"
    start = [sum(len(x) + 2 for x in SALES[:i]) for i in range(len(SALES))]
    rejected = {tuple(x.split("\t")[:3]) for x in written("rejected")}
    assert rejected == {("items", "sales.dat", str(start[2])), ("days", "sales.dat", str(start[2])),
                        *((r, "sales.dat", str(start[4])) for r in ("stores", "items", "days", "floor_space")),
                        ("floor_space", "stores.dat", str(2 * len(store_line("4", "70")) + 4))}


def test_strict_mode_stops_before_writing(spark, files):
    with pytest.raises(MalformedLineError, match="sales.dat at byte"):
        run_all_reports(spark, 10, START, END, f"{files}/sales", f"{files}/stores", f"{files}/out", strict=True)
    assert not (files / "out").exists()
    paths = [f"{files}/{x}" for x in ("sales", "stores", "out")]
    assert cli.main(["--strict", "all", "10", str(START), str(END), *paths]) == 1
