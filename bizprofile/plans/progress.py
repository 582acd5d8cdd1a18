"""Progress and names-input jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizprofile.operators import names as N
from bizprofile.operators import progress as P
from bizprofile.sources import tables as T


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.part_manifest(T.company_names(spark, tables_dir))


def _checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scan_checkpoints(T.checkpoints(spark, tables_dir))


def scan_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress files as a table; corrupt or missing content means nothing done."""
    return _checkpoints(spark, tables_dir)


def pending_parts(spark: SparkSession, tables_dir: str, max_parts: int | None = None) -> DataFrame:
    """Names files still to work on, in part order."""
    return P.pending_parts(_manifest(spark, tables_dir), _checkpoints(spark, tables_dir),
                           max_parts)


def resume_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name rows a resumed run still has to process."""
    names = N.scan_company_names(T.company_names(spark, tables_dir))
    return P.resume_rows(names, pending_parts(spark, tables_dir))


def advance_progress(spark: SparkSession, tables_dir: str, batch_rows: int = 1000) -> DataFrame:
    """Each part's progress after one bounded batch."""
    return P.advance_progress(_manifest(spark, tables_dir), _checkpoints(spark, tables_dir),
                              batch_rows)


def progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each names file has come and what remains."""
    return P.progress_report(_manifest(spark, tables_dir), _checkpoints(spark, tables_dir))


def checkpoint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress files classified as ok, empty, corrupt or orphan."""
    names_files = T.company_names(spark, tables_dir).select(F.col("file_name").alias("name"))
    log_files = T.failure_logs(spark, tables_dir).select(F.col("log_file").alias("name"))
    return P.checkpoint_audit(T.checkpoints(spark, tables_dir),
                              names_files.distinct(), log_files.distinct())


def names_input_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, empty, repeated, untrimmed and multi-line names per names file."""
    return P.names_input_audit(T.company_names(spark, tables_dir))


# Reference SQL (DuckDB) for the progress jobs.
_PART = ("COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^.*_part_([0-9]+)', 1), '') "
         "AS INTEGER), 0)")
_CHECKPOINTS = f"""
WITH ck AS (
  SELECT file_name, body,
         COALESCE(json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$.processed_rows') IN ('BIGINT', 'UBIGINT'), false) AS ok
  FROM checkpoints
), scanned AS (
  SELECT file_name, {_PART.format(c='file_name')} AS part_num,
         starts_with(file_name, 'checkpoint_failed_') AS is_retry,
         CASE WHEN ok THEN json_extract_string(body, '$.current_file') END AS current_file,
         CASE WHEN ok THEN json_extract(body, '$.processed_rows')::BIGINT ELSE 0 END
           AS processed_rows,
         CASE WHEN ok THEN COALESCE(json_type(body, '$.completed') = 'BOOLEAN'
                                    AND json_extract(body, '$.completed')::BOOLEAN, false)
              ELSE false END AS completed
  FROM ck
)"""

SCAN_CHECKPOINTS_SQL = _CHECKPOINTS + "\nSELECT * FROM scanned"

_MANIFEST = f"""
, manifest AS (
  SELECT {_PART.format(c='file_name')} AS part_num, file_name, COUNT(*)::BIGINT AS n_rows
  FROM company_names GROUP BY file_name
), prog AS (
  SELECT part_num, MAX(processed_rows) AS processed_rows, BOOL_OR(completed) AS completed
  FROM scanned WHERE NOT is_retry GROUP BY part_num
), m AS (
  SELECT manifest.*, COALESCE(prog.processed_rows, 0)::BIGINT AS processed_rows,
         COALESCE(prog.completed, false) AS completed
  FROM manifest LEFT JOIN prog USING (part_num)
)"""

PENDING_PARTS_SQL = _CHECKPOINTS + _MANIFEST + """
SELECT (ROW_NUMBER() OVER (ORDER BY part_num, file_name))::INTEGER AS rank, part_num, file_name,
       n_rows, processed_rows
FROM m WHERE NOT completed
"""

PROGRESS_REPORT_SQL = _CHECKPOINTS + _MANIFEST + """
SELECT part_num, file_name, n_rows, processed_rows, completed,
       (CASE WHEN completed THEN 0 ELSE n_rows - LEAST(processed_rows, n_rows) END)::BIGINT
         AS remaining,
       processed_rows > n_rows AS overrun
FROM m
"""

ADVANCE_PROGRESS_SQL = _CHECKPOINTS + _MANIFEST + """
, nxt AS (
  SELECT part_num, file_name, n_rows, completed,
         CASE WHEN completed THEN processed_rows
              ELSE GREATEST(processed_rows, LEAST(n_rows, processed_rows + 1000)) END AS p
  FROM m
)
SELECT part_num, file_name AS current_file, p::BIGINT AS processed_rows,
       completed OR p >= n_rows AS completed
FROM nxt
"""

NAMES_INPUT_AUDIT_SQL = r"""
SELECT file_name, COUNT(*)::BIGINT AS n_rows,
       (MAX(line_no) - COUNT(*))::BIGINT AS n_blank_lines,
       COUNT(*) FILTER (WHERE company_name IS NULL OR company_name = '')::BIGINT AS n_empty,
       COUNT(DISTINCT company_name) FILTER (WHERE company_name <> '')::BIGINT AS n_distinct,
       (COUNT(*) FILTER (WHERE company_name <> '')
        - COUNT(DISTINCT company_name) FILTER (WHERE company_name <> ''))::BIGINT AS n_repeats,
       COUNT(*) FILTER (WHERE regexp_matches(company_name, '^[\s\p{Z}\x1c-\x1f]|[\s\p{Z}\x1c-\x1f]$'))::BIGINT
         AS n_untrimmed,
       COUNT(*) FILTER (WHERE regexp_matches(company_name, '[\n\r]'))::BIGINT AS n_multiline
FROM company_names GROUP BY file_name
"""
