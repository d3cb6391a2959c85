"""Bibliographic jobs over ``medline_records`` and ``keyword_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import literature as lit
from quarry.session import work_path
from quarry.sources.json_arrays import keyword_records, read_files
from quarry.sources.medline import parse_records
from quarry.sources.releases import Release, store_judged
from quarry.sources.tables import read_table

RECORD_COLUMNS = ["record_id", "pmid", "title", "abstract", "year", "authors", "keywords"]

# Default search of the literature jobs: a phrase and a publication year.
SEARCH_PHRASE = "ledger graph"
SEARCH_YEAR = 2024


def parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched record parsed, with ``record_id``, ``fetched_at`` and null ``pmid`` where absent."""
    raw = read_table(spark, base_dir, "medline_records").select("record_id", "fetched_at", "medline")
    return parse_records(raw, "medline", ["record_id", "fetched_at"])


def medline_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records with a PMID, written as JSON Lines; records without one go to a reject table."""
    path = work_path(spark, "medline_records_parsed")
    parsed_records(spark, base_dir).write.mode("errorifexists").parquet(path)
    parsed = spark.read.parquet(path)
    good = parsed.where(F.col("pmid").isNotNull()).select(*RECORD_COLUMNS)
    rejects = parsed.where(F.col("pmid").isNull()).select("record_id", "fetched_at")
    out = work_path(spark, "medline_records_json")
    good.write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
    rejects.write.mode("errorifexists").parquet(work_path(spark, "medline_records_without_pmid"))
    return good


def medline_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """PMID and keyword list per record, written as JSON Lines."""
    parsed = parsed_records(spark, base_dir)
    out = parsed.where(F.col("pmid").isNotNull()).select("record_id", "pmid", F.col("keywords").alias("ot"))
    path = work_path(spark, "medline_keywords_json")
    out.write.mode("errorifexists").json(path)
    return spark.read.schema(out.schema).json(path)


def cleaned_keywords(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, base_dir, "keyword_records")
    return lit.clean_keyword_json(raw, "json", "line_no")


def keyword_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed PMID and keyword-list table from the JSON export; unreadable lines are rejected."""
    judged = lit.judge_keyword_json(read_table(spark, base_dir, "keyword_records"))
    kept, _ = store_judged(judged, work_path(spark, "keyword_records"))
    return kept.select("line_no", "pmid", "ot")


def load_keyword_files(spark: SparkSession, path: str, root: str | None = None, key: str = "file") -> DataFrame:
    """``key, position, pmid, ot`` from files at ``path`` that each hold a JSON array of keyword records.

    Files and elements that can't be read are stored apart with a reason. Both
    tables lie in the folder that the newest release below ``root`` names ``elements``.
    """
    release = Release(spark, root or work_path(spark, "keyword_files"))
    kept, _ = store_judged(keyword_records(read_files(spark, path), key), release.path("elements"))
    release.publish()
    return kept.drop("json")


def literature_keyword_load(
    spark: SparkSession, base_dir: str, phrase: str = SEARCH_PHRASE, year: int = SEARCH_YEAR, root: str | None = None
) -> DataFrame:
    """Keyword table of the publications that a search finds, each taken from its latest record.

    The matching records are stored as JSON and read back, their ids and
    keywords are stored as JSON and read back, and the keyword table and its SQL
    statements come from those. The outputs ``records``, ``keywords``, ``table``
    and ``statements`` are published together below ``root``.
    """
    release = Release(spark, root or work_path(spark, "keyword_load"))
    scratch = work_path(spark, "parsed_records")
    _with_pmid(spark, base_dir).write.parquet(scratch)
    parsed = spark.read.parquet(scratch)
    chosen = lit.latest_records(parsed).join(lit.search(parsed, phrase, year), "pmid", "left_semi").select("record_id")
    found = parsed.join(chosen, "record_id", "left_semi").select(*RECORD_COLUMNS)
    found.write.option("ignoreNullFields", "false").json(release.path("records"))

    records = spark.read.schema(found.schema).json(release.outputs["records"])
    keywords = records.select("pmid", F.coalesce("keywords", F.array().cast("array<string>")).alias("ot"))
    keywords.write.json(release.path("keywords"))

    spark.read.schema(keywords.schema).json(release.outputs["keywords"]).write.parquet(release.path("table"))
    table = spark.read.parquet(release.outputs["table"])
    _write_statements(lit.insert_statements(table, "pmid"), release.path("statements"))
    release.publish()
    return table


def _write_statements(statements: DataFrame, path: str) -> None:
    """One text with all statements in order. Each ends in a newline, which the text writer adds back."""
    text = F.regexp_replace("statement", r"\n$", "")
    statements.orderBy("batch_no").select(text.alias("value")).write.mode("errorifexists").text(path)


def keyword_sql_export(spark: SparkSession, base_dir: str, batch_size: int = 100) -> DataFrame:
    """Batched multi-row INSERT statements for the cleaned keyword table, written as a text file."""
    kept, _ = cleaned_keywords(spark, base_dir)
    statements = lit.insert_statements(kept, "line_no", batch_size)
    _write_statements(statements, work_path(spark, "pubmed_inserts_sql"))
    return statements


def keyword_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and distinct PMIDs carrying each keyword of the cleaned keyword table."""
    kept, _ = cleaned_keywords(spark, base_dir)
    return lit.keyword_frequency(kept)


def keyword_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of publications carrying each pair of keywords of the cleaned keyword table."""
    kept, _ = cleaned_keywords(spark, base_dir)
    return lit.keyword_pairs(kept)


def _with_pmid(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_records(spark, base_dir).where(F.col("pmid").isNotNull())


def literature_search(
    spark: SparkSession, base_dir: str, phrase: str = SEARCH_PHRASE, year: int = SEARCH_YEAR
) -> DataFrame:
    """Distinct PMIDs of a year's records mentioning a phrase in title, abstract or keywords."""
    return lit.search(_with_pmid(spark, base_dir), phrase, year)


def search_hit_count(
    spark: SparkSession, base_dir: str, phrase: str = SEARCH_PHRASE, year: int = SEARCH_YEAR
) -> DataFrame:
    """Number of distinct records the phrase-and-year search finds."""
    return lit.hit_count(literature_search(spark, base_dir, phrase, year), phrase, year)


def search_id_batches(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Distinct PMIDs in numeric order, cut into fetch batches of ``size``."""
    return lit.id_batches(_with_pmid(spark, base_dir), size)


def medline_latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per PMID: the latest fetched record and the number of copies."""
    return lit.latest_records(_with_pmid(spark, base_dir))


def publication_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct PMIDs per publication year."""
    return lit.year_counts(_with_pmid(spark, base_dir))
