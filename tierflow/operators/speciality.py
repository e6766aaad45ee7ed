"""Provider specialities: one primary speciality per doctor and one speciality per practice.

The taxonomy (subspecialities, with their specialities and keywords) is a small lookup that is
broadcast after a size check; what is derived from it is left to adaptive execution.  Doctors, their links and relations grow with the marketplace, so
they shuffle by doctor and by practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions import month_start
from .generic import broadcast_if_small, keyed_lookup


def held_specialities(doctors: DataFrame, links: DataFrame, subspecialities: DataFrame,
                      params: ReportParams = DEFAULT) -> DataFrame:
    """Distinct (doctor_id, speciality) pairs: a live link from a published doctor to a live
    subspeciality of a live speciality."""
    live = params.live_status
    taxonomy = (subspecialities.filter((F.col("status") == live)
                                       & (F.col("speciality_status") == live))
                .select("subspeciality_id", "speciality"))
    published = doctors.select("doctor_id")
    return (links.filter(F.col("status") == live)
            .join(published, "doctor_id", "left_semi")
            .join(broadcast_if_small(taxonomy), "subspeciality_id")
            .select("doctor_id", "speciality").distinct())


def speciality_popularity(held: DataFrame) -> DataFrame:
    """Specialities by distinct holders, most first; ties by name.  ``priority`` is distinct.

    The ranking window has no partition key, which is safe because its input holds one row per
    speciality name, a number fixed by the taxonomy rather than by the data volume.
    """
    counts = held.groupBy("speciality").agg(F.count(F.lit(1)).alias("doctors"))
    order = Window.orderBy(F.col("doctors").desc(), F.col("speciality").asc())
    return counts.withColumn("priority", F.row_number().over(order).cast("bigint"))


def doctor_primary_speciality(held: DataFrame, popularity: DataFrame,
                              subspecialities: DataFrame) -> DataFrame:
    """Each holding doctor's most widely held speciality, once per search keyword of it.

    The keywords of a speciality are the distinct non-null keywords of any of its taxonomy rows,
    whatever their status; a speciality without one is its own keyword.
    """
    primary = (held.join(popularity.select("speciality", "priority"), "speciality")
               .groupBy("doctor_id").agg(F.min_by("speciality", "priority").alias("speciality")))
    keywords = (subspecialities.filter(F.col("keyword").isNotNull())
                .select("speciality", "keyword").distinct())
    return (primary.join(keywords, "speciality", "left")
            .select("doctor_id", "speciality",
                    F.coalesce("keyword", "speciality").alias("keyword")))


def doctor_directory(doctors: DataFrame, cities: DataFrame, primary: DataFrame,
                     params: ReportParams = DEFAULT) -> DataFrame:
    """Doctors of the served countries with city, country and primary speciality ('Others'
    when unknown).  Rows are made distinct with the keyword and slug, which are then dropped,
    so a doctor with two keywords keeps two equal rows."""
    served = broadcast_if_small(
        cities.filter(F.col("country_id").isin(list(params.countries)))
        .select("city_id", "city", "country_id"))
    located = doctors.join(served, "city_id").select("doctor_id", "city", "country_id", "slug")
    return (located.join(primary, "doctor_id", "left")
            .select("doctor_id", "city", "country_id", "slug", "keyword",
                    F.coalesce("speciality", F.lit("Others")).alias("speciality"))
            .distinct()
            .select("doctor_id", "city", "country_id", "speciality"))


def practice_speciality(relations: DataFrame, directory: DataFrame,
                        params: ReportParams = DEFAULT) -> DataFrame:
    """One speciality per practice from its live relations: the only distinct non-null
    speciality, or 'Others' when there are several; none gives no row."""
    live = relations.filter(F.col("status") == params.live_status).select("practice_id",
                                                                          "doctor_id")
    specs = directory.select("doctor_id", "speciality").distinct()
    return (live.join(specs, "doctor_id", "left")
            .groupBy("practice_id")
            .agg(F.count_distinct("speciality").alias("_n"), F.max("speciality").alias("_one"))
            .filter(F.col("_n") > 0)
            .select("practice_id",
                    F.when(F.col("_n") > 1, F.lit("Others")).otherwise(F.col("_one"))
                    .alias("speciality")))


def speciality_backfill(eligible: DataFrame, practice_spec: DataFrame) -> DataFrame:
    """Transactions without a doctor relation (relation_id 0) take their practice's speciality,
    null when the practice has none; other rows keep theirs."""
    lookup = practice_spec.select("practice_id", F.col("speciality").alias("_practice_spec"))
    needs = F.col("relation_id") == 0
    joined = keyed_lookup(eligible, lookup, needs, ["practice_id"], "txn_id")
    return joined.select("txn_id", "practice_id", "relation_id",
                         F.when(needs, F.col("_practice_spec")).otherwise(F.col("speciality"))
                         .alias("speciality"))


def practice_speciality_by_month(txns: DataFrame, relations: DataFrame, directory: DataFrame) -> DataFrame:
    """practice_id, month and ``held``: the specialities that the practice had then, each with the time
    it had them (speciality, first, last).

    Nothing dates a doctor's work at a practice, so transactions do: a relation lasts from the first to
    the last transaction that names it, whatever its status today.  Times are cut to the month, so doctors
    who were there throughout add one entry per speciality.
    """
    lasted = (txns.filter(F.col("relation_id") != 0).groupBy("relation_id")
              .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last")))
    specs = directory.filter(F.col("speciality").isNotNull()).select("doctor_id", "speciality").distinct()
    months = F.explode(F.sequence(month_start("first"), month_start("last"), F.expr("INTERVAL 1 MONTH")))
    start = F.col("month").cast("timestamp_ntz")
    end = F.add_months("month", 1).cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")
    return (relations.select("relation_id", "practice_id", "doctor_id").filter(F.col("practice_id").isNotNull())
            .join(lasted, "relation_id").join(specs, "doctor_id")
            .select("practice_id", "speciality", "first", "last", months.alias("month"))
            .groupBy("practice_id", "month").agg(F.collect_set(F.struct(
                "speciality", F.greatest("first", start).alias("first"), F.least("last", end).alias("last"))).alias("held")))


def speciality_backfill_as_of(eligible: DataFrame, by_month: DataFrame) -> DataFrame:
    """Transactions without a doctor relation take the speciality their practice had at that moment:
    the only one, 'Others' for several, null for none; other rows keep theirs."""
    needs = F.col("relation_id") == 0
    joined = keyed_lookup(eligible.withColumn("_month", month_start("event_ts")), by_month.withColumnRenamed("month", "_month"),
                          needs, ["practice_id", "_month"], "txn_id")
    then = F.array_distinct(F.transform(
        F.filter("held", lambda h: F.col("event_ts").between(h["first"], h["last"])), lambda h: h["speciality"]))
    held = F.when(F.size(then) > 1, F.lit("Others")).otherwise(F.get(then, F.lit(0)))
    return joined.select("txn_id", "event_ts", "practice_id", "relation_id",
                         F.when(needs, held).otherwise(F.col("speciality")).alias("speciality"))


# SQL statements of the speciality steps, for checking the operators on another engine; the
# tables are visible under their names.
HELD_SPECIALITIES_SQL = """
SELECT DISTINCT ds.doctor_id, s.speciality
FROM doctor_subspecialities ds
JOIN subspecialities s ON s.subspeciality_id = ds.subspeciality_id
WHERE ds.status = 'LIVE' AND s.status = 'LIVE' AND s.speciality_status = 'LIVE'
  AND ds.doctor_id IN (SELECT doctor_id FROM doctors)
"""

SPECIALITY_POPULARITY_SQL = """
SELECT speciality, COUNT(*) AS doctors,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, speciality) AS priority
FROM (""" + HELD_SPECIALITIES_SQL + """)
GROUP BY speciality
"""

DOCTOR_PRIMARY_SPECIALITY_SQL = """
WITH held AS (""" + HELD_SPECIALITIES_SQL + """),
pop AS (""" + SPECIALITY_POPULARITY_SQL + """),
primary_spec AS (
  SELECT h.doctor_id, arg_min(h.speciality, p.priority) AS speciality
  FROM held h JOIN pop p ON p.speciality = h.speciality
  GROUP BY h.doctor_id
),
keywords AS (
  SELECT DISTINCT speciality, keyword FROM subspecialities WHERE keyword IS NOT NULL
)
SELECT DISTINCT ps.doctor_id, ps.speciality, COALESCE(k.keyword, ps.speciality) AS keyword
FROM primary_spec ps LEFT JOIN keywords k ON k.speciality = ps.speciality
"""

DOCTOR_DIRECTORY_SQL = """
WITH primary_spec AS (""" + DOCTOR_PRIMARY_SPECIALITY_SQL + """)
SELECT doctor_id, city, country_id, speciality
FROM (
  SELECT DISTINCT d.doctor_id, c.city, c.country_id, d.slug, p.keyword,
         COALESCE(p.speciality, 'Others') AS speciality
  FROM doctors d
  JOIN cities c ON c.city_id = d.city_id
  LEFT JOIN primary_spec p ON p.doctor_id = d.doctor_id
  WHERE c.country_id IN (1, 8, 15)
)
"""

PRACTICE_SPECIALITY_SQL = """
WITH directory AS (""" + DOCTOR_DIRECTORY_SQL + """)
SELECT r.practice_id,
       CASE WHEN COUNT(DISTINCT d.speciality) > 1 THEN 'Others' ELSE MAX(d.speciality) END
         AS speciality
FROM relations r LEFT JOIN directory d ON d.doctor_id = r.doctor_id
WHERE r.status = 'LIVE'
GROUP BY r.practice_id
HAVING COUNT(DISTINCT d.speciality) >= 1
"""
