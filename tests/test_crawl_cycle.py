"""The crawl cycle against the brute-force lookup model, and what its jobs leave behind."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pandas as pd
import pytest

from bizprofile.plans import crawl_cycle as C
from bizprofile.plans import progress as progress_jobs
from bizprofile.sources import folders
from bizprofile.sources import tables as T
from tests.compare import duck

RUN_TIME = pd.Timestamp("2026-04-01", tz="UTC")
CYCLE = ["log_file", "company_name", "part_num", "status", "error_type", "business_url", "in_old_log", "in_new_log"]


def part_of(name: str) -> int:
    digits = name.rpartition("_part_")[2].split(".")[0]
    return int(digits) if digits.isdigit() else 0


def pending_names(tables: str) -> list[tuple[int, str]]:
    """(part, name) of the rows that the stored progress leaves to do."""
    names = pd.read_parquet(os.path.join(tables, "company_names.parquet")).sort_values(["file_name", "line_no"])
    names["row_idx"] = names.groupby("file_name").cumcount()
    todo = duck(progress_jobs.PENDING_PARTS_SQL, tables)[["file_name", "processed_rows"]]
    rows = names.merge(todo, on="file_name")
    rows = rows[rows["row_idx"] >= rows["processed_rows"]]
    return [(part_of(f), n or "") for f, n in zip(rows["file_name"], rows["company_name"].where(rows["company_name"].notna(), None))]


def old_pairs(tables: str) -> dict[tuple[str, str], pd.Timestamp]:
    logs = pd.read_parquet(os.path.join(tables, "failure_logs.parquet"))
    times = pd.to_datetime(logs["logged_at"], format="%Y-%m-%d %H:%M:%S").dt.tz_localize("UTC")
    return times.groupby([logs["log_file"], logs["company_name"].fillna("")]).max().to_dict()


def test_second_retry_starts_from_the_first(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    first = {(r.log_file, r.company_name): r.status for r in C.retry_run(spark, tables, scratch).collect()}
    results = C.result_store(spark, scratch, None)
    recovered = results.read().count()
    second = C.retry_run(spark, tables, scratch)
    assert {(r.log_file, r.company_name) for r in second.collect()} == {k for k, status in first.items() if status == "failed"}
    assert results.read().count() >= recovered > 0


# A small crawl made up for these tests: Alpha is found, Beta has no results, Gamma was never fetched.
FETCHED = datetime(2026, 5, 1, tzinfo=timezone.utc)


def made_up_fetches(spark):
    def search(i, name, body):
        return i, f"https://reviews.example/search?query={name}", 1, f"<title>s</title>{body}", None, FETCHED

    card = '<a name="business-unit-card" href="/review/alpha.example">A</a>'
    page = (9, "https://reviews.example/review/alpha.example", 1, "<title>p</title><h1>Alpha</h1>", None, FETCHED)
    return spark.createDataFrame([search(1, "Alpha", card), search(2, "Beta", "none"), page],
                                 "fetch_id long, url string, attempt int, html string, error string, fetched_at timestamp")


def write(folder: str, **files: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name.replace("_csv", ".csv").replace("_json", ".json")), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_run_over_a_folder_of_files(spark, scratch):
    folder = write(
        os.path.join(scratch, "names"),
        names_part_1_csv='any,header\nAlpha,1\n\n\n""\n"Be\nta"\nGamma,"x,y"\n',
        names_part_2_csv="company_name\nAlpha\nBeta\n", names_part_3_csv="company_name\n", names_part_4_csv="", names_part_10_csv="n\nAlpha",
        checkpoint_part_2_json='{"processed_rows": 1}', checkpoint_part_10_json='{"processed_rows": 1, "completed": true}', checkpoint_part_1_json="{")
    out, fetches = os.path.join(scratch, "out"), made_up_fetches(spark)
    first = {r.file_name: tuple(r[1:]) for r in C.run_folder(spark, folder, fetches, out, max_parts=1).collect()}
    assert first == {"names_part_1.csv": (1, 4, 4, 1, 0, 3, 4), "names_part_2.csv": (2, 2, 0, 0, 0, 0, 1), "names_part_3.csv": (3, 0, 0, 0, 0, 0, 0),
                     "names_part_4.csv": (4, 0, 0, 0, 0, 0, 0), "names_part_10.csv": (10, 1, 0, 0, 0, 0, 1)}
    second = {r.file_name: tuple(r[3:]) for r in C.run_folder(spark, folder, fetches, out).collect()}
    assert second["names_part_1.csv"] == (0, 0, 0, 0, 4) and second["names_part_2.csv"] == (1, 0, 1, 0, 2)
    assert all(r.n_pending == 0 for r in C.run_folder(spark, folder, fetches, out).collect())
    store = C.progress_store(spark, out, folders.progress_files(spark, folder)).read()
    bodies = {r.file_name: r.body for r in store.collect()}
    assert json.loads(bodies["checkpoint_part_1.json"]) == {"current_file": "names_part_1.csv", "processed_rows": 4, "completed": True}
    # A file that gets more records is taken up again where it ended once its progress says so.
    assert set(bodies) == {f"checkpoint_part_{n}.json" for n in (1, 2, 3, 4, 10)}


LOG = 'company_name,error_type,error_message,timestamp\n'


@pytest.mark.parametrize("records", [None, 1, 2])
def test_a_resumed_retry_ends_alike_wherever_it_stops(spark, scratch, records):
    when = "2026-04-01 00:00:00"
    folder = write(
        os.path.join(scratch, "logs"),
        failed_companies_part_1_csv=LOG + f'Alpha,EXCEPTION,,{when}\nGamma,BOT_BLOCK,"a\nb",{when}\n"",EXCEPTION,,{when}\nGamma,EXCEPTION,,{when}\n',
        failed_companies_part_2_csv=LOG + f"Alpha,EXCEPTION,,{when}\nBeta,EXCEPTION,,{when}\n",
        failed_companies_part_3_csv=LOG + f"Gamma,EXCEPTION,,{when}\n",
        checkpoint_failed_part_2_json='{"processed_rows": 1}', checkpoint_failed_part_3_json='{"processed_rows": 1, "completed": true}')
    out, fetches, rows = os.path.join(scratch, "out"), made_up_fetches(spark), []
    while True:
        got = C.resume_retry(spark, folder, fetches, out, records).collect()
        if not got:
            break
        rows += [(r.log_file[-5], r.row_idx, r.company_name, r.status) for r in got]
    assert sorted(rows) == [("1", 0, "Alpha", "success"), ("1", 1, "Gamma", "failed"), ("1", 2, "", "failed"), ("1", 3, "Gamma", "failed"),
                            ("2", 1, "Beta", "no_results")]
    logs = C.failure_store(spark, out, folders.failure_logs(spark, folder)).read().collect()
    assert sorted((r.log_file[-5], r.company_name or "") for r in logs) == [("1", ""), ("1", "Gamma"), ("3", "Gamma")]
    progress = C.progress_store(spark, out, folders.progress_files(spark, folder)).read().collect()
    assert [r.file_name for r in progress] == ["checkpoint_failed_part_3.json"]
    assert [r.source_url for r in C.result_store(spark, out, None).read().collect()] == ["Alpha"]
