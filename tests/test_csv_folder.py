"""Import of vehicle CSV files against their lines listed by hand."""

from __future__ import annotations

import pytest

from fuelgrid import jobs
from fuelgrid.sources import csv_folder, exports
from tests.test_parsing import NARROW, WIDE, lines_df

# Invented exports: two layouts, an empty file and one that holds only a header.
FILES = {
    "a/111.csv": [WIDE, *(f"2024-01-01 00:00:{i % 60:02d}.500,x,{i},{i}.0,,,{500 + i}.0,12.0" for i in range(400))],
    "b/222.csv": [NARROW, "2024-01-01 00:00:02,x,1, 20.5 ,700.0", "", "not a time,x,2,1,2"],
    "b/333.csv": [NARROW],
    "b/444.csv": [],
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imported_folder_equals_its_lines(spark, tmp_path, line_end):
    for name, lines in FILES.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_end for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # several blocks for the longest file
    try:
        csv_folder.import_folder(spark, str(tmp_path / "in"), str(tmp_path / "tables"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    stored = exports.load_table(spark, str(tmp_path / "tables"), "export_lines")
    found = sorted(("/".join(r.file_path.split("/")[-2:]), r.line_no, r.line) for r in stored.collect())
    assert found == sorted((name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1))
    listed = exports.load_table(spark, str(tmp_path / "tables"), "export_files").collect()
    assert {r.vehicle_id: r.n_lines for r in listed} == {"111": 401, "222": 4, "333": 1, "444": 0}

    columns = [c for c in exports.TELEMETRY_COLUMNS if c != "file_path"]
    telemetry = jobs.read_telemetry(spark, str(tmp_path / "tables")).select(columns)
    by_hand = exports.read_telemetry(lines_df(spark, FILES)).select(columns)
    assert sorted(map(repr, telemetry.collect())) == sorted(map(repr, by_hand.collect()))


def test_telemetry_of_a_folder(spark, tmp_path):
    """Paths are relative to the folder, blank lines count but give no rows, and line ends don't matter."""
    folder = tmp_path / "fleet 100%+x"
    for i, (name, lines) in enumerate({**FILES, "b/c d+e%20.csv": FILES["b/222.csv"]}.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + ("\n", "\r\n")[i % 2] for line in lines).encode())
    found = csv_folder.read_telemetry(spark, str(folder)).collect()
    by_hand = exports.read_telemetry(lines_df(spark, FILES)).where("NOT (file_path = 'b/222.csv' AND line_no = 3)").collect()
    odd = [r for r in found if r.file_path == "b/c d+e%20.csv"]
    assert sorted(map(repr, by_hand)) == sorted(repr(r) for r in found if r not in odd)
    assert sorted((r.line_no, r.vehicle_id, r.gps_speed) for r in odd) == [(2, "c d+e%20", 20.5), (4, "c d+e%20", 1.0)]
