"""MEDLINE text records as typed rows, parsed with Spark's regular-expression functions.

A record is lines of ``TAG - value`` with the tag padded to four characters; a
line starting with six spaces continues the previous field. Lines may end in
LF or CRLF. Parsing is a per-row projection (no shuffle), so it scales with the
number of records and keeps whole texts: no prefix is cut from any field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tags read into typed columns: the PubMed id, publication date, title, abstract,
# author and other-term (keyword) fields.
TAGS = ["PMID", "DP", "TI", "AB", "AU", "OT"]


def unfold(text: Column) -> Column:
    """Turn CRLF line ends into LF and join continuation lines to their field with one space."""
    lf = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    return F.regexp_replace(lf, r"[ \t]*\n {6}[ \t]*", " ")


def tag_values(unfolded: Column, tag: str) -> Column:
    """All trimmed values of ``tag``, in record order."""
    # Only LF ends a line; other separators may be part of a value.
    pattern = rf"(?md)^{tag} *-(.*)$"
    return F.transform(F.regexp_extract_all(unfolded, F.lit(pattern), 1), lambda v: F.regexp_replace(v, r"\A\s+|\s+\z", ""))


def first_value(unfolded: Column, tag: str) -> Column:
    """The first trimmed value of ``tag``, null when absent or blank."""
    v = F.try_element_at(tag_values(unfolded, tag), F.lit(1))
    return F.when(F.length(v) > 0, v)


def parse_records(records: DataFrame, text_col: str = "medline", keep: list[str] | None = None) -> DataFrame:
    """One typed row per record: the ``keep`` columns plus pmid, title, abstract, year, authors, keywords.

    ``pmid`` is null when the PMID line is missing or blank; ``year`` is the
    first four digits of DP; ``keywords`` keeps order, repeats and case, and is
    empty when the record has none.
    """
    keep = list(keep or [c for c in records.columns if c != text_col])
    u = "__quarry_unfolded"
    parsed = records.select(*keep, unfold(F.col(text_col)).alias(u))
    year = F.regexp_extract(F.coalesce(first_value(F.col(u), "DP"), F.lit("")), r"^(\d{4})", 1)
    return parsed.select(
        *keep,
        first_value(F.col(u), "PMID").alias("pmid"),
        first_value(F.col(u), "TI").alias("title"),
        first_value(F.col(u), "AB").alias("abstract"),
        F.when(year != "", year.cast("int")).alias("year"),
        tag_values(F.col(u), "AU").alias("authors"),
        tag_values(F.col(u), "OT").alias("keywords"),
    )


def read_medline_files(spark: SparkSession, path: str) -> DataFrame:
    """Read MEDLINE export files, where records are separated by a blank line.

    Each record becomes one ``medline`` text row; ``record_file`` names the
    source file. Files are split on blank lines by the text reader itself, so
    large exports are read in parallel.
    """
    raw = spark.read.option("lineSep", "\n\n").text(path)
    rows = raw.where(F.trim(F.col("value")) != "").select(
        F.col("_metadata.file_path").alias("record_file"), F.col("value").alias("medline")
    )
    return rows
