"""Personal data in documents: fixed formats, and identifiers found by their context.

Emails, IP addresses, card and phone numbers are found by format. Credentials
have no single format, so they are bootstrapped: strings that look like one
(long and hexadecimal) are seeds. Labels in front of seeds, such as ``token = "``,
become patterns. Patterns and the identifiers behind them form a graph, on which
confidence spreads in a few rounds; identifiers of any format behind a trusted
pattern are then reported as ``secret`` too.

Everything is DataFrame expressions. A match's position is the summed length of
what ``split`` and ``regexp_extract_all`` return in front of it. Texts may be of any
length: nothing is done once per match over the whole text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizprofile.llm.graph import staged
from bizprofile.session import stable
from bizprofile.sources.tables import read_table

# Look-behinds and possessive runs keep long runs of one kind linear; they match
# what the plain greedy expressions match.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMATS, "secret"]
SHORTEST = 8
CONTEXT = 40
# Without a digit it is a word.
IDENTIFIER = rf"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{{SHORTEST},}}+"
LABEL = r"([\p{L}_][\p{L}\p{N}_-]*[\"']?\s{0,3}[=:#]\s{0,3}[\"'(\[]?)$"
SEED = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
PAGE = 4096
ROUNDS = 3
TRUST = 0.7
SUPPORT = 3


def _matches(rows: DataFrame, pattern: str) -> DataFrame:
    """One row per match in ``text``: row_key, start (in code points), hit and up to 40 characters before it.

    The stretches before the matches become rows of their own, and a running sum
    gives the positions, so the work grows with the text's length alone.
    """
    found = rows.select(
        "row_key", F.monotonically_increasing_id().alias("text_no"),
        F.transform(F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(CONTEXT)).alias("end"))).alias("gap"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hit"))
    steps = (found.select("row_key", "text_no", F.posexplode(F.arrays_zip("gap", "hit")).alias("no", "m"))
             .select("row_key", "text_no", "no", "m.hit", F.col("m.gap.length").alias("gap"), F.col("m.gap.end").alias("gap_end"))
             .where("hit is not null"))
    order = Window.partitionBy("text_no").orderBy("no")
    ends = F.sum(F.col("gap") + F.length("hit")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # What stands before a match ends with the last few matches, each of which has a length.
    tail = F.concat("gap_end", F.right("hit", F.lit(CONTEXT)))
    before = F.concat(*[F.coalesce(F.lag(tail, k).over(order), F.lit("")) for k in range(CONTEXT // SHORTEST, 0, -1)], "gap_end")
    return steps.select("row_key", (ends - F.length("hit")).cast("int").alias("start"), "hit", F.right(before, F.lit(CONTEXT)).alias("before"))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, gives a checksum of 0."""
    places = F.split(F.reverse(digits), "")
    values = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                         .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: Column, hit: Column) -> Column:
    digits = _digits(hit)
    parts = F.transform(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.try_to_number(p, F.lit("999")) <= 255))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def _spans_of(rows: DataFrame, kind: str, pattern: str, needs: str) -> DataFrame:
    return (_matches(rows.where(F.col("text").rlike(needs)), pattern)
            .select("row_key", F.lit(kind).alias("kind"), "start", (F.col("start") + F.length("hit")).alias("end"),
                    "hit", "before"))


def trusted_labels(found: DataFrame) -> DataFrame:
    """Labels that mostly stand before secrets, by confidence spread over the label-identifier graph.

    ``found`` has label and hit. An identifier is as sure as its surest label, a
    label as its identifiers are on average; seeds are always sure.
    """
    edges = stable(found.select("label", F.xxhash64("hit").alias("id"), F.col("hit").rlike(SEED).cast("double").alias("sure"))
                   .where("label <> ''").distinct())
    labels = None
    for _ in range(ROUNDS):
        known = edges if labels is None else (
            edges.drop("sure").join(
                edges.join(labels, "label").groupBy("id").agg(F.max(F.greatest("sure", "trust")).alias("sure")), "id"))
        labels = stable(known.groupBy("label").agg((F.sum("sure") / (F.count("*") + 0.5)).alias("trust"), F.count("*").alias("n")))
        labels = labels.withColumn("trust", F.when(F.col("trust") >= TRUST, F.col("trust")).otherwise(0.0))
    return labels.where((F.col("trust") >= TRUST) & (F.col("n") >= SUPPORT)).select("label")


def find_spans(docs: DataFrame) -> DataFrame:
    """All personal data in ``docs`` (doc_id, text): row_key, kind, start, end.

    row_key is a hash of doc_id and text, so repeated rows share their spans.
    Null and empty texts have none. Positions count code points from 0.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").where(F.col("text").rlike("[0-9@]"))
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
    base = reduce(DataFrame.unionByName, [_spans_of(rows, k, p, needs[k]) for k, p in FORMATS.items()])
    base = base.where(_valid(F.col("kind"), F.col("hit"))).select("row_key", "kind", "start", "end")

    named = staged(_spans_of(rows, "secret", IDENTIFIER, r"[0-9]")
                   .where((F.length(_digits(F.col("hit"))) >= 3))
                   .withColumn("label", F.lower(F.regexp_extract("before", LABEL, 1)))
                   .where((F.col("label") != "") | F.col("hit").rlike(SEED)).drop("before"), "identifiers")
    behind = named.join(trusted_labels(named), "label", "left_semi")
    secrets = named.where(F.col("hit").rlike(SEED)).select("row_key", "kind", "start", "end").unionByName(
        behind.select("row_key", "kind", "start", "end"))
    return base.unionByName(secrets).distinct()


def span_lists(docs: DataFrame) -> DataFrame:
    """Per row_key with any personal data: its spans as structs (start, kind number, end), sorted."""
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    return (find_spans(docs).groupBy("row_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", number.alias("kind"), "end"))).alias("found")))


def united_spans(docs: DataFrame) -> DataFrame:
    """Per row_key with any personal data: its stretches as sorted structs (start, kind number, end).

    Overlapping spans are one stretch under the first one's kind.
    """
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    spans = find_spans(docs).select("row_key", F.struct("start", number.alias("kind"), "end").alias("s"))
    order = Window.partitionBy("row_key").orderBy("s")
    reached = F.max("s.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("s.start") >= reached, F.lit(True)).cast("int"))
    stretches = opened.withColumn("no", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row_key", "no").agg(
        F.min("s").alias("first"), F.max("s.end").alias("end"))
    return stretches.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("first.start", "first.kind", "end"))).alias("found"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each stretch of personal data replaced by its kind, as ``<EMAIL>``.

    Overlapping spans are replaced together under the first one's kind. All
    columns are kept; an n_chars column is set to the new length where a text changed.
    """
    suspect = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    rows = docs.where(suspect).select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    labels = ", ".join(f"'<{k.upper()}>'" for k in KINDS)

    def between(start: str, end: str) -> str:
        """SQL for a stretch of the text, read from the few pages that hold it."""
        return (f"substring(array_join(slice(pages, cast(({start}) div {PAGE} as int) + 1, cast(({end}) div {PAGE} - ({start}) div {PAGE} as int) + 1), ''), "
                f"({start}) % {PAGE} + 1, ({end}) - ({start}))")

    before = "if(i = 0, 0, found[i - 1].end)"
    pieces = F.expr(f"""concat(array_join(transform(found, (s, i) -> concat({between(before, 's.start')}, array({labels})[s.kind])), ''),
        {between('found[size(found) - 1].end', 'length(row.text)')})""")
    rows = (rows.join(united_spans(docs), "row_key", "left")
            .select("row", "found", F.when(F.col("found").isNotNull(), F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))).alias("pages"))
            .select("row", F.coalesce(pieces, "row.text").alias("clean")))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("clean") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("clean"))
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    rows = rows.select([changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
    return rows.unionByName(docs.where(~suspect))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many emails, IP addresses, card and phone numbers it has, and where.

    base_sha256 is the checksum of the format-based spans as text, spans lists
    those and the secrets found by context.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    lists = span_lists(docs)
    names = ", ".join(f"'{k}'" for k in KINDS)
    def joined(spans: str) -> str:
        return (f"array_join(transform({spans}, s -> concat(array({names})[s.kind], ':', s.start, ':', s.end)), ',')")
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = {i})) as long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).join(lists, "row_key", "left")
            .withColumn("found", F.coalesce("found", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")))
            .select("doc_id", *counts[:4],
                    F.sha2(F.expr(joined("filter(found, s -> s.kind < 4)")), 256).alias("base_sha256"),
                    F.expr(joined("found")).alias("spans"), counts[4]))
