"""The merge of export files against Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import os
from collections import defaultdict

import pandas as pd
import pytest

from bizprofile.plans import exports as jobs


def cells(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline="")), [])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def files(request, data_root):
    tables = os.path.join(data_root, request.param)
    found = defaultdict(dict)
    for r in pd.read_parquet(os.path.join(tables, "export_records.parquet")).itertuples():
        found[r.file_name][r.record_no] = cells(r.record.removeprefix("\ufeff") if r.record_no == 0 else r.record)
    columns = list(dict.fromkeys(name for f in sorted(found) for name in found[f].get(0, [])))
    return tables, found, columns if "source_file" in columns else [*columns, "source_file"]


def value(file_name: str, header: list[str], record: list[str], column: str) -> str:
    if column not in header:
        return file_name if column == "source_file" else ""
    place = header.index(column)
    return record[place] if place < len(record) else ""


def test_merged_cells(spark, files):
    tables, found, columns = files
    want = {(f, n, k): (c, value(f, records.get(0, []), record, c))
            for f, records in found.items() for n, record in records.items() if n for k, c in enumerate(columns)}
    got = jobs.merge_exports(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r.file_name, r.record_no, r.col_pos): (r.column_name, r.value) for r in got} == want


def test_source_files_and_summary(spark, files):
    tables, found, columns = files
    want = {(f, n): (value(f, records.get(0, []), record, "source_file"), "source_file" in records.get(0, []))
            for f, records in found.items() for n, record in records.items() if n}
    got = jobs.tag_source_file(spark, tables).collect()
    assert len(got) == len(want) and {(r.file_name, r.record_no): (r.source_file, r.own_column) for r in got} == want
    assert tuple(jobs.merge_summary(spark, tables).first()) == (
        len(found), len(want), len(columns), sum(set(records) == {0} for records in found.values()))
