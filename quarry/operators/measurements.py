"""Clinical measurement jobs: change from a baseline weight, cleaning and summaries.

Inputs are a denormalised mart (``person_id, concept_name, value_as_number,
measurement_date``), a fact table keyed by ``measurement_id`` with a concept
id, and the concept dimension. Per-person work is expressed as aggregates,
which combine map-side, and joins on ``person_id`` together with a date or a
salt, so no person's rows are sorted or buffered in a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BODY_WEIGHT = "body weight"
SALTS = 16  # join keys that one person's readings are dealt over


def is_exactly(name: Column, text: str) -> Column:
    """``name`` equals ``text`` ignoring case only (no trimming); false for null."""
    return F.coalesce(F.lower(name) == F.lit(text.lower()), F.lit(False))


def mentions(name: Column, text: str) -> Column:
    """``name`` contains ``text`` ignoring case; false for null."""
    return F.coalesce(F.lower(name).contains(text.lower()), F.lit(False))


def first_dated_rows(mart: DataFrame, concept: str = BODY_WEIGHT) -> DataFrame:
    """Mart rows of ``concept`` dated on their person's earliest such date, ties and repeats kept.

    The earliest date is a per-person ``min`` (partial aggregation), and rows
    are matched back with a semi join on ``(person_id, measurement_date)``,
    whose hash spreads a busy person over all of their dates.
    """
    rows = mart.where(is_exactly(F.col("concept_name"), concept))
    firsts = rows.where(F.col("measurement_date").isNotNull()).groupBy("person_id").agg(
        F.min("measurement_date").alias("measurement_date")
    )
    return rows.join(firsts, ["person_id", "measurement_date"], "left_semi")


def concept_ids(concepts: DataFrame, text: str = BODY_WEIGHT) -> DataFrame:
    """Ids of concepts whose name mentions ``text`` ignoring case."""
    return concepts.where(mentions(F.col("concept_name"), text)).select("concept_id").distinct()


def follow_up_rows(facts: DataFrame, concepts: DataFrame, text: str = BODY_WEIGHT) -> DataFrame:
    """Fact rows of concepts mentioning ``text`` with a non-null, non-zero value."""
    ids = concept_ids(concepts, text)
    rows = facts.where(F.col("value_as_number").isNotNull() & (F.col("value_as_number") != 0))
    return rows.join(ids, rows["measurement_concept_id"] == ids["concept_id"], "left_semi")


def yyyymmdd(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def change_from_baseline(
    mart: DataFrame,
    facts: DataFrame,
    concepts: DataFrame,
    concept: str = BODY_WEIGHT,
    date_diff: str = "days",
) -> DataFrame:
    """Distinct ``(person_id, weight_change, days_between)`` against each person's first weight.

    Baselines are :func:`first_dated_rows` of the mart; follow-ups are every
    :func:`follow_up_rows` reading of the fact table. Every baseline pairs with
    every follow-up of the same person; pairs with a null or zero change are
    dropped. ``date_diff='days'`` counts calendar days; ``'yyyymmdd'`` subtracts
    dates written as yyyymmdd integers, the legacy way.

    As the output is distinct, each side is reduced to its distinct
    ``(person_id, value, date)`` before the pairing join, so repeated readings
    do not multiply the pairs. A person's follow-ups are dealt over ``SALTS``
    join keys and the few baseline rows are repeated for each of them, so one
    person with very many readings is spread over several tasks.
    """
    base = (
        first_dated_rows(mart, concept)
        .where(F.col("value_as_number").isNotNull())
        .select("person_id", F.col("value_as_number").alias("base_value"), F.col("measurement_date").alias("base_date"))
        .distinct()
    )
    follow = (
        follow_up_rows(facts, concepts, concept)
        .select("person_id", F.col("value_as_number").alias("value"), F.col("measurement_date").alias("date"))
        .distinct()
    )
    base = base.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    follow = follow.withColumn("salt", F.pmod(F.xxhash64("value", "date"), F.lit(SALTS)).cast("int"))
    pairs = base.join(follow, ["person_id", "salt"], "inner")
    change = (F.col("value") - F.col("base_value")).alias("weight_change")
    if date_diff == "days":
        days = F.datediff(F.col("date"), F.col("base_date")).cast("int")
    elif date_diff == "yyyymmdd":
        days = yyyymmdd(F.col("date")) - yyyymmdd(F.col("base_date"))
    else:
        raise ValueError(f"date_diff must be 'days' or 'yyyymmdd', not {date_diff!r}")
    out = pairs.select("person_id", change, days.alias("days_between"))
    return out.where(F.col("weight_change") != 0).distinct()


def change_curve(mart: DataFrame, facts: DataFrame, concepts: DataFrame, concept: str = BODY_WEIGHT, days: int = 30) -> DataFrame:
    """``period, n_persons, mean_change``: mean change from the start weight per period of ``days`` days.

    The start weight is the mean of a person's non-zero values on their first
    date. Each person counts once in a period, with the mean of their changes
    there. Exact repeats count once; readings before the first date or without
    a date are left out.
    """
    value = F.col("value_as_number").cast("double")
    start = first_dated_rows(mart, concept).distinct().where(value != 0).groupBy("person_id").agg(
        F.avg(value).alias("start_weight"), F.min("measurement_date").alias("start_date")
    )
    start = start.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    follow = follow_up_rows(facts, concepts, concept).distinct().select(
        "person_id", value.alias("value"), F.col("measurement_date").alias("date")
    )
    follow = follow.withColumn("salt", F.pmod(F.xxhash64("value", "date"), F.lit(SALTS)).cast("int"))
    since = F.datediff("date", "start_date")
    changes = follow.join(start, ["person_id", "salt"]).where(since >= 0).select(
        "person_id", F.floor(since / days).cast("int").alias("period"), (F.col("value") - F.col("start_weight")).alias("change")
    )
    per_person = changes.groupBy("person_id", "period").agg(F.avg("change").alias("change"))
    return per_person.groupBy("period").agg(F.count(F.lit(1)).alias("n_persons"), F.avg("change").alias("mean_change"))


def dedup_facts(facts: DataFrame, key: str = "measurement_id") -> DataFrame:
    """One row per ``key``; rows sharing a key are identical deliveries."""
    return facts.dropDuplicates([key])


def quarantine_facts(facts: DataFrame, concepts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(clean, rejects, reasons)`` for distinct fact rows.

    A row is rejected for each of: ``unknown_concept`` (concept id not in the
    dimension), ``null_value`` and ``null_date``. ``reasons`` has one row per
    ``(measurement_id, reason)``; ``rejects`` holds each rejected row once with
    the array of its reasons; ``clean`` holds the rows with none.
    """
    known = concepts.select(F.col("concept_id").alias("__quarry_known")).distinct()
    rows = dedup_facts(facts)
    tagged = rows.join(known, rows["measurement_concept_id"] == known["__quarry_known"], "left")
    checks = [
        ("unknown_concept", F.col("__quarry_known").isNull()),
        ("null_value", F.col("value_as_number").isNull()),
        ("null_date", F.col("measurement_date").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull())
    tagged = tagged.select(*[rows[c] for c in rows.columns], reasons.alias("reasons"))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejects = tagged.where(F.size("reasons") > 0)
    per_reason = rejects.select("measurement_id", F.explode("reasons").alias("reason"))
    return clean, rejects, per_reason


def concept_usage(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per concept id used in the facts: its name, distinct measurements and distinct persons."""
    rows = dedup_facts(facts)
    usage = rows.groupBy(F.col("measurement_concept_id").alias("concept_id")).agg(
        F.count(F.lit(1)).alias("n_measurements"), F.countDistinct("person_id").alias("n_persons")
    )
    names = concepts.select("concept_id", "concept_name")
    return usage.join(names, "concept_id", "left").select("concept_id", "concept_name", "n_measurements", "n_persons")


def weight_summary(facts: DataFrame, concepts: DataFrame, concept: str = BODY_WEIGHT) -> DataFrame:
    """Per person: first and last date, number of readings and weight range of ``concept`` readings."""
    ids = concept_ids(concepts, concept)
    # Copies of a reading are equal, so the few body-weight rows are picked before removing repeats.
    rows = facts.where(F.col("value_as_number").isNotNull())
    readings = rows.join(ids, rows["measurement_concept_id"] == ids["concept_id"], "left_semi")
    return summarise_readings(dedup_facts(readings))


def significant_losses(
    facts: DataFrame, concepts: DataFrame, percent: float = 5, days: int = 180, concept: str = BODY_WEIGHT
) -> DataFrame:
    """``person_id, first_date, max_loss_percent`` of persons who lost ``percent`` or more within ``days`` days.

    Readings of one day are first reduced to the least and the greatest, so a
    person has one row a day at most. The greatest of the days before decides whether a reading is a loss.
    """
    ids = concept_ids(concepts, concept)
    known = facts.where((F.col("value_as_number") > 0) & F.col("measurement_date").isNotNull())
    daily = known.join(ids, known["measurement_concept_id"] == ids["concept_id"], "left_semi").groupBy("person_id", "measurement_date").agg(
        F.min("value_as_number").alias("least"), F.max("value_as_number").alias("greatest")
    )
    before = Window.partitionBy("person_id").orderBy(F.unix_date("measurement_date")).rangeBetween(-days, -1)
    compared = daily.withColumn("earlier", F.max("greatest").over(before))
    lost = 100 * (F.col("earlier") - F.col("least"))
    return compared.where(lost >= F.lit(Decimal(str(percent))) * F.col("earlier")).groupBy("person_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max(lost.cast("double") / F.col("earlier").cast("double")).alias("max_loss_percent"),
    )


def summarise_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("person_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("value_as_number").alias("min_weight"),
        F.max("value_as_number").alias("max_weight"),
    )


def concept_name_variants(mart: DataFrame, concept: str = BODY_WEIGHT) -> DataFrame:
    """Raw concept names of the mart with row and person counts and whether they match exactly."""
    return mart.groupBy("concept_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("person_id").alias("n_persons"),
    ).withColumn("is_body_weight", is_exactly(F.col("concept_name"), concept))
