"""Measurement jobs over ``mart_measurements``, ``measurement_facts`` and ``concepts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import measurements as m
from quarry.session import work_path
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "mart_measurements"),
        read_table(spark, base_dir, "measurement_facts"),
        read_table(spark, base_dir, "concepts"),
    )


def change_from_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's body-weight changes from their first mart weight, in calendar days."""
    return m.change_from_baseline(*_inputs(spark, base_dir), date_diff="days")


_BASELINE_SQL = """
WITH start AS (
  SELECT person_id, measurement_date AS day0, value_as_number AS kg0 FROM mart_measurements
  WHERE lower(concept_name) = 'body weight'
  QUALIFY measurement_date = min(measurement_date) OVER (PARTITION BY person_id)),
change AS (
  SELECT person_id, value_as_number - kg0 AS weight_change, day0, measurement_date AS day1
  FROM measurement_facts JOIN start USING (person_id)
  WHERE value_as_number <> 0
    AND measurement_concept_id IN (SELECT concept_id FROM concepts WHERE contains(lower(concept_name), 'body weight')))
SELECT DISTINCT person_id, weight_change, {days} AS days_between FROM change WHERE weight_change <> 0
"""

CHANGE_FROM_BASELINE_SQL = _BASELINE_SQL.format(
    days="CAST(date_diff('day', day0, day1) AS INTEGER)"
)


def change_from_baseline_numeric_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change-from-baseline result with day gaps as differences of yyyymmdd numbers."""
    return m.change_from_baseline(*_inputs(spark, base_dir), date_diff="yyyymmdd")


CHANGE_FROM_BASELINE_NUMERIC_DATES_SQL = _BASELINE_SQL.format(
    days="CAST(strftime(day1, '%Y%m%d') AS BIGINT) - CAST(strftime(day0, '%Y%m%d') AS BIGINT)"
)


def first_weight_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body-weight mart rows dated on each person's first body-weight date."""
    mart = read_table(spark, base_dir, "mart_measurements")
    return m.first_dated_rows(mart).select("mart_row_id", "person_id", "value_as_number", "measurement_date")


FIRST_WEIGHT_ROWS_SQL = """
WITH bw AS (SELECT * FROM mart_measurements WHERE lower(concept_name) = 'body weight')
SELECT mart_row_id, bw.person_id, value_as_number, measurement_date FROM bw
JOIN (SELECT person_id, min(measurement_date) AS first_date FROM bw GROUP BY person_id) firsts
  ON bw.person_id = firsts.person_id AND bw.measurement_date = firsts.first_date
"""


def weight_change_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean change in body weight since the first recorded weight, per 30-day period."""
    return m.change_curve(*_inputs(spark, base_dir))


WEIGHT_CHANGE_CURVE_SQL = """
WITH start AS (
  SELECT person_id, measurement_date AS start_date, avg(CAST(value_as_number AS DOUBLE)) FILTER (value_as_number <> 0) AS start_weight
  FROM (SELECT DISTINCT * FROM mart_measurements WHERE lower(concept_name) = 'body weight' AND measurement_date IS NOT NULL)
  GROUP BY person_id, measurement_date QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY measurement_date) = 1),
readings AS (
  SELECT DISTINCT * FROM measurement_facts WHERE value_as_number <> 0
    AND measurement_concept_id IN (SELECT concept_id FROM concepts WHERE lower(concept_name) LIKE '%body weight%')),
persons AS (
  SELECT person_id, (measurement_date - start_date) // 30 AS period, avg(CAST(value_as_number AS DOUBLE) - start_weight) AS change
  FROM readings JOIN start USING (person_id) WHERE measurement_date >= start_date AND start_weight IS NOT NULL GROUP BY ALL)
SELECT CAST(period AS INTEGER) AS period, count(*) AS n_persons, avg(change) AS mean_change FROM persons GROUP BY ALL
"""


def mart_concept_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw mart concept names with their row and person counts and exact-match flag."""
    return m.concept_name_variants(read_table(spark, base_dir, "mart_measurements"))


MART_CONCEPT_NAME_VARIANTS_SQL = """
SELECT concept_name, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
       coalesce(lower(concept_name) = 'body weight', false) AS is_body_weight
FROM mart_measurements GROUP BY concept_name
"""


def measurement_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject reasons per fact row; clean rows and rejects are stored as two tables."""
    _, facts, concepts = _inputs(spark, base_dir)
    clean, rejects, _ = m.quarantine_facts(facts, concepts)
    clean.write.mode("errorifexists").parquet(work_path(spark, "measurement_facts_clean"))
    path = work_path(spark, "measurement_facts_quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("measurement_id", F.explode("reasons").alias("reason"))


MEASUREMENT_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM measurement_facts)
SELECT measurement_id, 'unknown_concept' AS reason FROM d
WHERE measurement_concept_id NOT IN (SELECT concept_id FROM concepts)
UNION ALL SELECT measurement_id, 'null_value' FROM d WHERE value_as_number IS NULL
UNION ALL SELECT measurement_id, 'null_date' FROM d WHERE measurement_date IS NULL
"""


def measurement_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per measurement id."""
    return m.dedup_facts(read_table(spark, base_dir, "measurement_facts"))


MEASUREMENT_DEDUP_SQL = "SELECT DISTINCT * FROM measurement_facts"


def concept_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each concept is used in the facts, with its name."""
    _, facts, concepts = _inputs(spark, base_dir)
    return m.concept_usage(facts, concepts)


CONCEPT_USAGE_COUNTS_SQL = """
SELECT f.measurement_concept_id AS concept_id, c.concept_name,
       count(DISTINCT f.measurement_id) AS n_measurements, count(DISTINCT f.person_id) AS n_persons
FROM measurement_facts f LEFT JOIN concepts c ON f.measurement_concept_id = c.concept_id
GROUP BY f.measurement_concept_id, c.concept_name
"""


def significant_weight_loss(spark: SparkSession, base_dir: str, percent: float = 5, days: int = 180) -> DataFrame:
    """Persons who lost ``percent`` or more of their body weight within ``days`` days."""
    _, facts, concepts = _inputs(spark, base_dir)
    return m.significant_losses(facts, concepts, percent, days)


SIGNIFICANT_WEIGHT_LOSS_SQL = """
WITH r AS (
  SELECT DISTINCT person_id, measurement_date AS d, value_as_number AS v FROM measurement_facts
  WHERE value_as_number > 0 AND measurement_date IS NOT NULL
    AND measurement_concept_id IN (SELECT concept_id FROM concepts WHERE lower(concept_name) LIKE '%body weight%'))
SELECT b.person_id, min(b.d) AS first_date, max(CAST(100 * (a.v - b.v) AS DOUBLE) / CAST(a.v AS DOUBLE)) AS max_loss_percent
FROM r a JOIN r b ON a.person_id = b.person_id AND b.d - a.d BETWEEN 1 AND 180
WHERE 100 * (a.v - b.v) >= 5 * a.v GROUP BY b.person_id
"""


def person_weight_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: span, count and range of body-weight readings in the fact table."""
    _, facts, concepts = _inputs(spark, base_dir)
    return m.weight_summary(facts, concepts)


PERSON_WEIGHT_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT f.* FROM measurement_facts f
  WHERE f.value_as_number IS NOT NULL
    AND f.measurement_concept_id IN (SELECT concept_id FROM concepts WHERE lower(concept_name) LIKE '%body weight%'))
SELECT person_id, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       count(*) AS n_readings, min(value_as_number) AS min_weight, max(value_as_number) AS max_weight
FROM r GROUP BY person_id
"""
