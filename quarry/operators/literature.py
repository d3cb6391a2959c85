"""Bibliographic record jobs: keyword ETL, SQL export, search and batching.

Loose JSON is parsed into Spark's VARIANT type and inspected with
``schema_of_variant``, so scalar-or-array fields, numbers standing in for
strings and duplicate keys are told apart without Python. Batches and ordered
numbering use :mod:`quarry.operators.ranking`; every batch holds at most the
batch size of rows, so collecting one batch's rows into a statement is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_text import parse_json_text
from quarry.operators.ranking import with_global_position

# White space removed around a PMID: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def judge_keyword_json(lines: DataFrame, json_col: str = "json", id_col: str = "line_no") -> DataFrame:
    """``id_col, json_col, reason, pmid, ot`` from lines holding one JSON object each.

    PMID: a string trimmed of white space or a
    number's digits; a missing, null or blank PMID drops the line. OT: an array
    kept as is (elements that are not strings become their JSON text, nulls
    stay null), a single value as a one-element array, missing or null as an
    empty array.

    ``reason`` is null for lines to keep, else ``invalid_json`` (unparsable,
    or a key repeated in one object), ``not_object`` or ``missing_pmid``.
    """
    v = parse_json_text(F.col(json_col))
    parsed = lines.select(id_col, json_col, v.alias("v"))
    kind = F.schema_of_variant(F.col("v"))
    pmid_v = F.variant_get(F.col("v"), "$.PMID", "variant")
    pmid_kind = F.schema_of_variant(pmid_v)
    pmid = (
        F.when(pmid_kind == "STRING", _trim_ws(F.variant_get(F.col("v"), "$.PMID", "string")))
        .when(pmid_kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL)"), F.variant_get(F.col("v"), "$.PMID", "string"))
        .when(
            pmid_kind.isin("DOUBLE", "FLOAT"),
            F.regexp_replace(F.try_variant_get(F.col("v"), "$.PMID", "decimal(38,9)").cast("string"), r"\.?0*$", ""),
        )
    )
    ot_v = F.variant_get(F.col("v"), "$.OT", "variant")
    ot_kind = F.schema_of_variant(ot_v)
    ot = (
        F.when(ot_kind.startswith("ARRAY"), F.try_variant_get(F.col("v"), "$.OT", "array<string>"))
        .when(ot_v.isNull() | (ot_kind == "VOID"), F.array().cast("array<string>"))
        .otherwise(F.array(F.variant_get(F.col("v"), "$.OT", "string")))
    )
    return parsed.select(
        id_col,
        json_col,
        F.when(F.col("v").isNull(), F.lit("invalid_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_object"))
        .when(F.coalesce(pmid, F.lit("")) == "", F.lit("missing_pmid"))
        .alias("reason"),
        pmid.alias("pmid"),
        ot.alias("ot"),
    )


def clean_keyword_json(lines: DataFrame, json_col: str = "json", id_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """``(kept, rejects)`` of :func:`judge_keyword_json`: ``id_col, pmid, ot`` and ``id_col, json_col, reason``."""
    tagged = judge_keyword_json(lines, json_col, id_col)
    kept = tagged.where(F.col("reason").isNull()).select(id_col, "pmid", "ot")
    rejects = tagged.where(F.col("reason").isNotNull()).select(id_col, json_col, "reason")
    return kept, rejects


def json_string_array(arr: Column) -> Column:
    """JSON text of an array of strings, elements separated by ', ', non-ASCII kept as is.

    Each element is written by ``to_json``, which escapes quotes, backslashes
    and control characters; the escapes of control characters get lower-case
    hexadecimal digits, the common form.
    """
    def element(x: Column) -> Column:
        j = F.to_json(F.array(x))
        text = F.substring(j, 2, F.length(j) - 2)
        lowered = text
        for code in (c for c in range(32) if f"{c:x}" != f"{c:X}"):
            # An even number of backslashes before it belongs to the keyword itself.
            lowered = F.regexp_replace(lowered, rf"(?<!\\)((?:\\\\)*)\\u{code:04X}", rf"$1\\u{code:04x}")
        return F.when(text.contains("\\u00"), lowered).otherwise(text)

    return F.concat(F.lit("["), F.array_join(F.transform(arr, element), ", "), F.lit("]"))


def sql_quote(c: Column) -> Column:
    """Text for a single-quoted SQL literal: backslashes and quotes doubled."""
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))


def insert_statements(
    rows: DataFrame,
    order_col: str,
    batch_size: int = 100,
    table: str = "pubmed_raw",
) -> DataFrame:
    """``batch_no, row_count, statement``: multi-row INSERTs of ``(pmid, ot)`` in ``order_col`` order.

    Rows are numbered in order and cut into batches of ``batch_size``; each
    batch becomes ``INSERT INTO <table> (PMID, OT) VALUES`` followed by its
    value rows ``('PMID', CAST('OT_JSON' AS JSON))`` joined by ``,`` and a
    newline, and ``;``. No rows give no statements.
    """
    numbered = with_global_position(rows, [F.col(order_col).asc()], "__quarry_pos")
    value_row = F.format_string(
        "('%s', CAST('%s' AS JSON))", sql_quote(F.col("pmid")), sql_quote(json_string_array(F.col("ot")))
    )
    valued = numbered.select(
        F.floor(F.col("__quarry_pos") / batch_size).cast("int").alias("batch_no"),
        F.col("__quarry_pos").alias("pos"),
        value_row.alias("value_row"),
    )
    batches = valued.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.array_sort(F.collect_list(F.struct("pos", "value_row"))).alias("rows"),
    )
    statement = F.concat(
        F.lit(f"INSERT INTO {table} (PMID, OT) VALUES\n"),
        F.array_join(F.transform(F.col("rows"), lambda r: r["value_row"]), ",\n"),
        F.lit(";\n"),
    )
    return batches.select("batch_no", "row_count", statement.alias("statement"))


def keyword_frequency(kw: DataFrame, id_col: str = "line_no") -> DataFrame:
    """``keyword, n_lines, n_pmids``: lines and distinct PMIDs carrying each exact keyword."""
    per_line = kw.select(id_col, "pmid", F.explode(F.array_distinct("ot")).alias("keyword"))
    return per_line.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("pmid").alias("n_pmids")
    )


def keyword_pairs(kw: DataFrame) -> DataFrame:
    """``keyword_a, keyword_b, n_pmids``: publications carrying both keywords, for each pair that one carries.

    Keywords are compared trimmed and in lower case; blank ones are left out.
    ``keyword_a`` is the smaller one.
    """
    each = kw.select("pmid", F.explode("ot").alias("raw"))
    each = each.select("pmid", F.lower(F.trim("raw", F.lit(" \t\r\n"))).alias("keyword_a")).where("keyword_a != ''").distinct()
    pairs = each.join(each.withColumnRenamed("keyword_a", "keyword_b"), "pmid").where("keyword_a < keyword_b")
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("n_pmids"))


def search(records: DataFrame, phrase: str, year: int) -> DataFrame:
    """Distinct ``pmid`` of records of ``year`` whose title, abstract or a keyword contains ``phrase``, ignoring case."""
    p = F.lit(phrase.lower())
    hit = (
        F.coalesce(F.lower("title").contains(p), F.lit(False))
        | F.coalesce(F.lower("abstract").contains(p), F.lit(False))
        | F.coalesce(F.exists("keywords", lambda k: F.lower(k).contains(p)), F.lit(False))
    )
    return records.where((F.col("year") == F.lit(year)) & F.col("pmid").isNotNull() & hit).select("pmid").distinct()


def hit_count(hits: DataFrame, phrase: str, year: int) -> DataFrame:
    """One row: ``phrase, year, hits``."""
    return hits.agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit(phrase).alias("phrase"), F.lit(year).cast("int").alias("year"), "hits"
    )


def id_batches(records: DataFrame, size: int = 100) -> DataFrame:
    """``pmid, batch_no``: distinct PMIDs in numeric order, ``size`` per batch."""
    ids = records.where(F.col("pmid").isNotNull()).select("pmid").distinct()
    numeric = F.col("pmid").try_cast("decimal(38,0)")  # ids that are not numbers sort last, by text
    numbered = with_global_position(ids, [numeric.asc_nulls_last(), F.col("pmid").asc()], "__quarry_pos")
    return numbered.select("pmid", F.floor(F.col("__quarry_pos") / size).cast("long").alias("batch_no"))


def latest_records(records: DataFrame) -> DataFrame:
    """``pmid, record_id, copies``: the latest fetch of each PMID, ties to the larger record id."""
    return records.where(F.col("pmid").isNotNull()).groupBy("pmid").agg(
        F.max_by("record_id", F.struct("fetched_at", "record_id")).alias("record_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def year_counts(records: DataFrame) -> DataFrame:
    """``year, n_pmids``: distinct PMIDs per publication year, null year a group."""
    return records.where(F.col("pmid").isNotNull()).groupBy("year").agg(F.countDistinct("pmid").alias("n_pmids"))
