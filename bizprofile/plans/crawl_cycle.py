"""The crawl cycle: look up pending names, log failures, retry them, publish what was found.

Every job keeps its state below one folder, ``out``, and goes on from there:

* ``pages``: the parsed pages (a stored fetch is parsed when a lookup first needs it);
* ``progress``: progress files by name, over those that were there at the start;
* ``failure_logs``: failure logs, replaced or removed as a whole after a retry;
* ``results``: published records by result file.

Progress is written last, so a job that breaks off repeats its last step at most.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import enrich as E
from bizprofile.operators import failures as FL
from bizprofile.operators import names as N
from bizprofile.operators import page_store
from bizprofile.operators import progress as P
from bizprofile.operators.fetches import equal_fetches
from bizprofile.operators.ordinals import dense_ordinal
from bizprofile.operators.publish import failures_file, publish_parts, success_records
from bizprofile.plans.runs import CARRY, failure_rows, new_records, progress_files, stage
from bizprofile.rules import DEFAULT_RULES, SiteRules
from bizprofile.schemas import BUSINESS_FIELDS, FAILURE_FIELDS
from bizprofile.session import new_work_dir
from bizprofile.sources import csv_io, folders
from bizprofile.sources import tables as T
from bizprofile.sources.part_store import PartStore

# Names that failed again wait in a log with this ending until theirs is through.
WAITING = ".retry"
# Between the early fetches and the later crawl rounds.
RUN_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)


def progress_store(spark: SparkSession, out: str, before: DataFrame) -> PartStore:
    """Progress files as texts, over those (file_name, body) from before the first run."""
    return PartStore(spark, os.path.join(out, "progress"), "file_name", ["body"], before, texts=True)


def failure_store(spark: SparkSession, out: str, before: DataFrame) -> PartStore:
    """Failure logs, over those from before the first run (with ``logged_at`` as their time)."""
    return PartStore(spark, os.path.join(out, "failure_logs"), "log_file", FAILURE_FIELDS,
                     before.withColumnRenamed("logged_at", "timestamp"))


def result_store(spark: SparkSession, out: str, before: DataFrame | None) -> PartStore:
    """Published records by result file, over those published earlier."""
    return PartStore(spark, os.path.join(out, "results"), "file_name", BUSINESS_FIELDS, before)


def publish(store: PartStore, records: DataFrame) -> None:
    """Add records to the result files they belong to and replace only these files."""
    touched = records.select("file_name").distinct()
    store.replace(publish_parts(store.read().join(touched, "file_name", "left_semi"), records), touched)


def look_up_pending(names: DataFrame, manifest: DataFrame, progress: DataFrame, facts: DataFrame, work: str,
                    max_parts: int | None = None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Outcomes of the names (file_name, part_num, row_idx, company_name) that ``progress`` leaves to do, stored in ``work``."""
    pending = P.pending_parts(manifest, progress, max_parts)
    rows = P.resume_rows(names, pending).join(pending.select("file_name", F.col("processed_rows").alias("batch_start")), "file_name")
    search, pages = page_store.resolved(facts, CARRY, rules)
    return stage(E.lookup(rows, search, pages, ["file_name", "row_idx"], rules), os.path.join(work, "outcomes"), ["part_num"])


def run_folder(spark: SparkSession, folder: str, fetches: DataFrame, out: str | None = None, max_parts: int | None = None,
               rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Look up the pending names of a folder with names files and progress files.

    ``max_parts`` limits the run to the first pending files. Successes and failures
    are written as CSV files per part, under the row at which the run began: a run
    repeated after a crash replaces them. Progress follows, as JSON files.

    Returns one row per names file, completed and empty ones included: its records,
    how many were pending, and how these ended. The next run with the same ``out``
    finds only what is new.
    """
    out = out or new_work_dir(spark, "run_folder")
    work = new_work_dir(spark, "run_folder_work")
    names = stage(N.scan_company_names(folders.company_names(spark, folder)), os.path.join(work, "names"))
    files = folders.file_names(spark, folder)
    manifest = stage(files.join(names.groupBy("file_name").agg(F.count("*").alias("n_rows")), "file_name", "left").select(
        N.part_number(F.col("file_name")).alias("part_num"), "file_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows")),
        os.path.join(work, "manifest"))
    store = progress_store(spark, out, folders.progress_files(spark, folder))
    before = P.scan_checkpoints(store.read())
    facts = page_store.add_chosen_pages(fetches, os.path.join(out, "pages"), rules)
    outcomes = look_up_pending(names, manifest, before, facts, work, max_parts, rules)

    csv_io.write_partitioned_csv(success_records(outcomes, rules, keep=["batch_start"]), os.path.join(out, "new_results"),
                                 ["file_name", "batch_start"], BUSINESS_FIELDS, "overwrite")
    csv_io.write_partitioned_csv(failure_rows(outcomes, _now(), failures_file(F.col("part_num"), rules), keep=["batch_start"]),
                                 os.path.join(out, "new_failures"), ["log_file", "batch_start"], FAILURE_FIELDS, "overwrite")
    started = P.pending_parts(manifest, before, max_parts).select("file_name")
    after = stage(P.progress_from_outcomes(manifest, before, outcomes), os.path.join(work, "progress"))
    changed = progress_files(after.join(started, after.current_file == started.file_name, "left_semi"), rules.progress_file)
    store.replace(changed, changed)

    status = F.col("status")
    counts = outcomes.groupBy("file_name").agg(
        F.count("*").alias("n_pending"), F.count_if(status == "success").alias("n_success"),
        F.count_if(status == "no_results").alias("n_no_results"), F.count_if(status == "failed").alias("n_failed"))
    return (manifest.join(counts, "file_name", "left").join(after.select(F.col("current_file").alias("file_name"), "processed_rows"), "file_name")
            .select("file_name", "part_num", "n_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns[1:]], "processed_rows"))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _retry(pairs: DataFrame, fetches: DataFrame, pages: str, path: str, rules: SiteRules) -> DataFrame:
    """Outcomes of failure pairs among later fetches, stored in ``path``.

    Only the pages of these names are parsed into the store ``pages``: their search
    pages, then the business pages that these lead to.
    """
    asked = pairs.select(N.search_url(F.col("company_name"), rules).alias("url"))
    searches = page_store.add_pages(equal_fetches(fetches, asked), pages, rules).where("kind = 'search'")
    hits = searches.join(asked, "url", "left_semi").where("hit_href is not null").select(F.concat(F.lit(rules.base_url), "hit_href").alias("url"))
    found = page_store.add_pages(equal_fetches(fetches, hits), pages, rules).where("kind != 'search'")
    looked = FL.retry_among(pairs, searches, found, CARRY, rules)
    return stage(looked.withColumn("row_idx", F.lit(0).cast("long")), path)


def run_and_retry(names: DataFrame, progress: DataFrame, logs: DataFrame, fetches: DataFrame, run_time: datetime,
                  published: DataFrame | None = None, out: str | None = None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One closed cycle: look up pending names at ``run_time``, then retry all failures.

    ``names`` are raw names rows, ``progress`` and ``logs`` the progress files and
    failure logs so far, ``published`` the records published so far. The first part
    sees the fetches up to ``run_time`` and adds its failures to the logs. The second
    part reads the logs back and looks every name up again among fetches later than
    its last failure. Fresh and recovered records go to their result files. Each log
    keeps the names that failed again; one without any is gone.

    Returns one row per log and name: how the retry ended, and whether the old logs
    and this run had logged it.
    """
    spark = names.sparkSession
    out = out or new_work_dir(spark, "crawl_cycle")
    work = new_work_dir(spark, "crawl_cycle_work")
    keyed, manifest = N.scan_company_names(names), N.part_manifest(names)
    progress_files_store, failures = progress_store(spark, out, progress), failure_store(spark, out, logs)
    results, pages = result_store(spark, out, published), os.path.join(out, "pages")

    before = P.scan_checkpoints(progress_files_store.read())
    seen = F.col("fetched_at") <= F.lit(run_time)
    facts = page_store.add_chosen_pages(fetches.where(seen), pages, rules).where(seen)
    outcomes = look_up_pending(keyed, manifest, before, facts, work, rules=rules)
    old = stage(FL.retry_pairs(failures.read().withColumnRenamed("timestamp", "logged_at")), os.path.join(work, "old_pairs"))
    failed = failure_rows(outcomes.withColumn("decided_at", F.lit(run_time)), run_time, failures_file(F.col("part_num"), rules))
    fresh = failed.select("log_file", "company_name").distinct()
    failures.append(failed)
    publish(results, success_records(outcomes, rules))
    after = stage(P.progress_from_outcomes(manifest, before, outcomes), os.path.join(work, "progress"))
    written = progress_files(after, rules.progress_file)
    progress_files_store.replace(written, written)

    pairs = stage(FL.retry_pairs(failures.read().withColumnRenamed("timestamp", "logged_at")), os.path.join(work, "pairs"))
    retried = _retry(pairs, fetches, pages, os.path.join(work, "retried"), rules)
    publish(results, success_records(retried, rules))
    failures.replace(failure_rows(retried, _now(), F.col("log_file")), retried)
    key = ["log_file", "company_name"]
    return (retried.select(*key, "part_num", "status", "error_type", "business_url")
            .join(old.select(*key, F.lit(True).alias("in_old_log")), key, "left")
            .join(fresh.withColumn("in_new_log", F.lit(True)), key, "left")
            .select("log_file", "part_num", "company_name", "status", "error_type", "business_url",
                    F.coalesce("in_old_log", F.lit(False)).alias("in_old_log"), F.coalesce("in_new_log", F.lit(False)).alias("in_new_log")))


def resume_retry(spark: SparkSession, folder: str, fetches: DataFrame, out: str | None = None, max_records: int | None = None,
                 published: DataFrame | None = None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Retry the records of a folder's failure logs that an earlier retry had not reached.

    The folder holds failure logs and the progress files of their retries. With
    ``max_records``, each log goes on by so many records at most; a later call with
    the same ``out`` does the rest. Until a log is through, names that fail again
    wait in a log of their own. Then they replace it, or it is gone if there are none,
    and its retry progress goes too. A log that is through is not begun again.

    Returns one row per record retried now, repeated names included. A name counts as
    failed since its last entry in the whole log.
    """
    out = out or new_work_dir(spark, "resume_retry")
    work = new_work_dir(spark, "resume_retry_work")
    records = stage(dense_ordinal(folders.failure_logs(spark, folder), "log_file", "line_no", "row_idx")
                    .withColumn("company_name", F.coalesce("company_name", F.lit(""))), os.path.join(work, "records"))
    logs, results = failure_store(spark, out, records), result_store(spark, out, published)
    progress = progress_store(spark, out, folders.progress_files(spark, folder))
    done_file = PartStore(spark, os.path.join(out, "finished_logs"), "log_file", ["finished"])

    before, after = rules.retry_progress_file.split("{part}")
    sizes = (records.groupBy("log_file").agg(F.count("*").alias("n"))
             .join(done_file.read(), "log_file", "left_anti")
             .withColumn("part_num", N.part_number(F.col("log_file")))
             .withColumn("file_name", F.concat(F.lit(before), F.col("part_num").cast("string"), F.lit(after))))
    state = P.scan_checkpoints(progress.read()).select("file_name", "processed_rows", "completed")
    todo = stage(sizes.join(state, "file_name", "left").where(~F.coalesce("completed", F.lit(False)))
                 .withColumn("first", F.coalesce("processed_rows", F.lit(0)))
                 .withColumn("end", F.least("n", F.col("first") + max_records) if max_records else F.col("n")), os.path.join(work, "todo"))
    rows = records.join(todo.select("log_file", "first", "end"), "log_file").where("row_idx >= first AND row_idx < end")
    rows = stage(rows.select("log_file", "row_idx", "company_name"), os.path.join(work, "rows"))
    key = ["log_file", "company_name"]
    pairs = FL.retry_pairs(records).join(rows.select(*key).distinct(), key, "left_semi")
    retried = _retry(pairs, fetches, os.path.join(out, "pages"), os.path.join(work, "retried"), rules)

    publish(results, success_records(retried, rules))
    again = failure_rows(retried, _now(), F.concat("log_file", F.lit(WAITING)))
    waiting = logs.read().where(F.col("log_file").endswith(WAITING))
    tried = retried.select(F.concat("log_file", F.lit(WAITING)).alias("log_file"), "company_name")
    waiting = (waiting.withColumn("company_name", F.coalesce("company_name", F.lit(""))).join(tried, key, "left_anti")
               .unionByName(again.select(waiting.columns)))
    waiting = stage(waiting, os.path.join(work, "waiting"))
    through = todo.where(F.col("end") >= F.col("n"))
    whole = F.regexp_replace("log_file", WAITING.replace(".", r"\.") + "$", "")
    finished = waiting.withColumn("log_file", whole).join(through, "log_file", "left_semi")
    still = waiting.join(through.select(F.concat("log_file", F.lit(WAITING)).alias("log_file")), "log_file", "left_anti")
    both = through.select("log_file").unionByName(todo.select(F.concat("log_file", F.lit(WAITING)).alias("log_file")))
    logs.replace(finished.unionByName(still), both)
    done_file.replace(through.select("log_file", F.lit("true").alias("finished")), through)
    moved = todo.where("end < n").select("part_num", F.col("log_file").alias("current_file"), F.col("end").alias("processed_rows"),
                                         F.lit(False).alias("completed"))
    progress.replace(progress_files(moved, rules.retry_progress_file), todo)
    return rows.join(retried.select(*key, "part_num", "status", "error_type", "business_url"), key).select(
        "log_file", "row_idx", "part_num", "company_name", "status", "error_type", "business_url")


def run_then_retry(spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME, out: str | None = None) -> DataFrame:
    """One closed crawl cycle over the tables, with the normal run at ``run_time``."""
    return run_and_retry(T.company_names(spark, tables_dir), T.checkpoints(spark, tables_dir), T.failure_logs(spark, tables_dir),
                         T.page_fetches(spark, tables_dir), run_time, T.published_results(spark, tables_dir), out)


def retry_run(spark: SparkSession, tables_dir: str, out: str | None = None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Retry run: look up logged failures again among fetches later than the failure.

    Recovered records join their part's results. Each log is replaced by the names
    that failed again; recovered names and those without results leave it, and an
    emptied log is gone. A second retry with the same ``out`` starts from there.
    """
    out = out or new_work_dir(spark, "retry_run")
    logs, results = failure_store(spark, out, T.failure_logs(spark, tables_dir)), result_store(spark, out, None)
    work = new_work_dir(spark, "retry_run_work")
    pairs = stage(FL.retry_pairs(logs.read().withColumnRenamed("timestamp", "logged_at")), os.path.join(work, "pairs"))
    retried = _retry(pairs, T.page_fetches(spark, tables_dir), os.path.join(out, "pages"), os.path.join(work, "retried"), rules)
    publish(results, success_records(retried, rules))
    logs.replace(failure_rows(retried, _now(), F.col("log_file")), retried)
    done = retried.groupBy("part_num", F.col("log_file").alias("current_file")).agg(F.count("*").alias("processed_rows"))
    files = progress_files(done.withColumn("completed", F.lit(True)), rules.retry_progress_file)
    progress_store(spark, out, files.limit(0)).replace(files, files)
    return retried.select("log_file", "part_num", "company_name", "status", "error_type", "business_url")


def reconcile_failures(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The failure logs after a retry has replaced them: only names that failed again, with the new error."""
    out = out or new_work_dir(spark, "reconcile_failures")
    retry_run(spark, tables_dir, out)
    left = failure_store(spark, out, T.failure_logs(spark, tables_dir)).read()
    return left.select("log_file", F.coalesce("company_name", F.lit("")).alias("company_name"), "error_type")


def publish_run(spark: SparkSession, tables_dir: str, out: str | None = None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Publish the success records of all name rows into the published result files.

    Only files that receive records are written anew; the others are read from
    where they are.
    """
    out = out or new_work_dir(spark, "publish_run")
    results = result_store(spark, out, T.published_results(spark, tables_dir))
    publish(results, stage(new_records(spark, tables_dir, rules), os.path.join(new_work_dir(spark, "publish_run_work"), "records")))
    return results.read()


def publish_parts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main columns of the published rows after adding the new records to their parts."""
    return publish_run(spark, tables_dir).select("file_name", "business_url", "business_name", "source_url", "rating", "review_count")
