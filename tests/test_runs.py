"""Invariants of the lookup and of the runs that write: statuses sum to the
input, results do not depend on partitioning, a resumed run equals a single
run, publishing twice equals publishing once, CSV sinks survive awkward values
and the incremental stream equals the batch lookup."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from bizprofile.operators import enrich as E
from bizprofile.operators import names as N
from bizprofile.operators.publish import publish_parts
from bizprofile.plans import crawl_cycle, runs
from bizprofile.schemas import BUSINESS_FIELDS
from bizprofile.sources import csv_io
from bizprofile.sources import tables as T
from bizprofile.streaming.enrich import run_enrich_stream

KEY = ["file_name", "row_idx"]
OUT = ["file_name", "part_num", "row_idx", "company_name", "status", "error_type",
       "business_url"]


def _rows(df, cols):
    pdf = df.select(*cols).toPandas()
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in pdf.itertuples(index=False))


def test_publish_twice_equals_once(spark):
    fields = ", ".join(f"{f} string" for f in BUSINESS_FIELDS)

    def record(url, name, source, rating):
        values = {f: None for f in BUSINESS_FIELDS}
        values.update(business_url=url, business_name=name, source_url=source, rating=rating)
        return values

    old = [dict(file_name="p_1.csv", **record("u1", "A", "a", "1,0")),
           dict(file_name="p_1.csv", **record("u2", "B", "b", "2,0")),
           dict(file_name="p_1.csv", **record("u2", "B", "b", "2,0")),
           dict(file_name="p_1.csv", **record("u9", "N", None, "3,0")),
           dict(file_name="p_2.csv", **record("u3", "C", "c", "3,0")),
           dict(file_name="p_2.csv", **record("u3", "C", "c", "3,0"))]
    new = [dict(file_name="p_1.csv", row_idx=4, part_num=1, **record("u1", "A2", "a", "4,5")),
           dict(file_name="p_1.csv", row_idx=7, part_num=1, **record("u1", "A3", "a", "4,6")),
           dict(file_name="p_1.csv", row_idx=8, part_num=1, **record("u7", "E", "", "1,1"))]
    published = spark.createDataFrame(old, f"file_name string, {fields}")
    fresh = spark.createDataFrame(new, f"file_name string, row_idx bigint, part_num int, {fields}")
    cols = ["file_name", "business_url", "business_name", "source_url", "rating"]
    once = publish_parts(published, fresh)
    twice = publish_parts(once, fresh)
    assert _rows(once, cols) == _rows(twice, cols)
    assert _rows(once, cols) == sorted([
        ("p_1.csv", "u1", "A3", "a", "4,6"),           # the newest record of a repeated name
        ("p_1.csv", "u2", "B", "b", "2,0"),            # an untouched old row, once
        ("p_1.csv", "u7", "E", "", "1,1"),
        ("p_2.csv", "u3", "C", "c", "3,0"),            # a file without new records, as it was
        ("p_2.csv", "u3", "C", "c", "3,0")], key=lambda r: tuple(str(v) for v in r))


def test_csv_sink_round_trip(spark):
    awkward = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '  padded  ',
               'no break 49 %', 'trailing newlines\n\n', '', None, 'é * ~ &']
    rows = [("f_1.csv", v, f"{i}") for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows, "file_name string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_io.write_partitioned_csv(df, path, ["file_name"], ["a", "b"], "overwrite")
    back = csv_io.read_partitioned_csv(spark, path, ["a", "b"]).toPandas()
    got = {r.b: (None if pd.isna(r.a) else r.a) for r in back.itertuples()}
    # Empty fields read back as NULL; every other value is kept exactly.
    want = {f"{i}": (v if v else None) for i, v in enumerate(awkward)}
    assert got == want


def test_stream_equals_batch_across_restarts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    raw = T.company_names(spark, sf0001)
    landing = os.path.join(work, "landing")
    first, later = raw.where(F.col("line_no") % 2 == 0), raw.where(F.col("line_no") % 2 == 1)
    first.repartitionByRange(3, "file_name", "line_no").write.parquet(landing, mode="append")
    fetches = T.page_fetches(spark, sf0001)
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    run_enrich_stream(spark, landing, fetches, out, ckpt)
    # A restart with no new input repeats nothing.
    run_enrich_stream(spark, landing, fetches, out, ckpt)
    # Rows added later are processed by a later run, in other batch sizes.
    later.repartitionByRange(2, "file_name", "line_no").write.parquet(landing, mode="append")
    result = run_enrich_stream(spark, landing, fetches, out, ckpt, batch_bytes=1)
    batches = [d for d in os.listdir(os.path.join(out, "outcomes")) if d.startswith("batch_id=")]
    assert len(batches) == 3  # one for the first files, then one for each later file
    names = N.scan_company_names(raw)
    batch = E.enrich_companies(names, fetches)
    assert result.count() == raw.count()
    assert _rows(result, OUT) == _rows(batch, OUT)


def test_published_parts_equal_the_merge_in_memory(spark, sf0001):
    got = crawl_cycle.publish_parts_run(spark, sf0001)
    want = publish_parts(T.published_results(spark, sf0001), runs.new_records(spark, sf0001)).select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_a_sink_writes_one_file_per_part(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).selectExpr("concat('part_', id % 5) AS file_name", "string(id) AS name")
    path = os.path.join(scratch, "sink")
    csv_io.write_partitioned_csv(rows, path, ["file_name"], ["name"])
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".csv")]
    assert len(files) == 5
    assert csv_io.read_partitioned_csv(spark, path, ["name"]).distinct().count() == 4000
