"""Census statistics: conditional counts, shares, grouped descriptions.

One row per surveyed adult. Values compare exactly (case-sensitive). Grouped
reports drop NULL group keys, as a pandas ``groupby`` would; a NULL value in a
counted column is skipped by the aggregate. Every report is a single scan with
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import describe_by, implication_check, share
from sparkwright.sources.tables import read_table

HIGH = ">50K"
LOW = "<=50K"
# Degrees counted as higher education.
HIGHER_DEGREES = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]
# Marital statuses counted as married.
MARRIED = ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"]


def _high() -> Column:
    return F.col("salary") == HIGH


def sex_counts(people: DataFrame) -> DataFrame:
    return people.agg(F.count_if(F.col("sex") == "Male").alias("male_rows"),
                      F.count_if(F.col("sex") == "Female").alias("female_rows"))


def male_mean_age(people: DataFrame) -> DataFrame:
    return people.agg(F.avg(F.when(F.col("sex") == "Male", F.col("age"))).alias("mean_age"))


def country_share(people: DataFrame, country: str = "United-States") -> DataFrame:
    return people.agg(share(F.col("native_country") == country,
                            F.col("native_country")).alias("share"))


def age_by_salary(people: DataFrame) -> DataFrame:
    return (people.where(F.col("salary").isin(HIGH, LOW)).groupBy("salary")
            .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age")))


def high_earners_educated(people: DataFrame, degrees=HIGHER_DEGREES) -> DataFrame:
    """Whether every ``>50K`` row holds one of ``degrees`` (true when there is none)."""
    checked = implication_check(people, _high(), F.col("education").isin(degrees))
    return checked.select(F.col("holds").alias("all_educated"),
                          F.col("premise_rows").alias("high_earners"),
                          F.col("both_rows").alias("educated_high_earners"))


def age_profile(people: DataFrame) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max of age per race and sex."""
    keyed = people.where(F.col("race").isNotNull() & F.col("sex").isNotNull())
    return describe_by(keyed, ["race", "sex"], "age")


def age_percentiles_approx(people: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per race and sex (rank error about ``1/accuracy``).

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group as the exact percentile's value map does.
    """
    keyed = people.where(F.col("race").isNotNull() & F.col("sex").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (keyed.groupBy("race", "sex").agg(q.alias("q"), F.count("age").alias("n"))
            .where(F.col("n") > 0)
            .select("race", "sex", *[F.col("q")[i].cast("int").alias(name)
                                      for i, name in enumerate(["p25", "p50", "p75"])]))


def high_earners_by_marriage(people: DataFrame, married=MARRIED) -> DataFrame:
    """``>50K`` counts among married statuses and among all others, NULL included."""
    is_married = F.coalesce(F.col("marital_status").isin(married), F.lit(False))
    return people.agg(F.count_if(_high() & is_married).alias("married_high"),
                      F.count_if(_high() & ~is_married).alias("other_high"))


def max_hours(people: DataFrame) -> DataFrame:
    """Largest weekly hours, how many work them, how many of those earn ``>50K``: always one row.

    Rows are first counted per hours value (a tiny aggregate), then the top
    value is picked from it: one scan, no second pass for the maximum. If no
    hours are known, the counts are 0 and the other columns NULL.
    """
    per_hours = (people.where(F.col("hours_per_week").isNotNull())
                 .groupBy(F.col("hours_per_week").alias("max_hours"))
                 .agg(F.count(F.lit(1)).alias("workers"), F.count_if(_high()).alias("high_earners")))
    top = per_hours.agg(F.max(F.struct("max_hours", "workers", "high_earners")).alias("top"))
    return top.select("top.max_hours", F.coalesce("top.workers", F.lit(0)).alias("workers"),
                      F.coalesce("top.high_earners", F.lit(0)).alias("high_earners"),
                      (F.col("top.high_earners") / F.col("top.workers")).alias("share"))


def hours_by_country(people: DataFrame) -> DataFrame:
    return (people.where(F.col("salary").isin(HIGH, LOW) & F.col("native_country").isNotNull())
            .groupBy("salary", "native_country")
            .agg(F.avg("hours_per_week").alias("mean_hours")))


def age_group(age: Column, young=(16, 35), adult=(35, 70), retiree=(70, 100)) -> Column:
    """``young`` for [16, 35), ``adult`` for (35, 70), ``retiree`` for (70, 100]; else NULL."""
    return (F.when((age >= young[0]) & (age < young[1]), F.lit("young"))
            .when((age > adult[0]) & (age < adult[1]), F.lit("adult"))
            .when((age > retiree[0]) & (age <= retiree[1]), F.lit("retiree")))


def age_groups(people: DataFrame) -> DataFrame:
    return people.withColumn("age_group", age_group(F.col("age")))


def top_earning_group(people: DataFrame) -> DataFrame:
    """``>50K`` counts per age group with at least one, flagging the largest.

    The flag compares with the maximum over at most three aggregated rows.
    """
    counts = (age_groups(people).where(F.col("age_group").isNotNull())
              .groupBy("age_group").agg(F.count_if(_high()).alias("high_earners"))
              .where(F.col("high_earners") > 0))
    best = F.max("high_earners").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("is_top", F.col("high_earners") == best)


def occupation_counts(people: DataFrame) -> DataFrame:
    return (people.where(F.col("occupation").isNotNull()).groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("rows")))


def occupation_filter(people: DataFrame, min_hours: int = 5, max_mean_age: float = 40) -> DataFrame:
    """Occupations among rows with more than ``min_hours``; every one is returned
    with its mean age and whether that mean is under ``max_mean_age``."""
    return (people.where((F.col("hours_per_week") > min_hours) & F.col("occupation").isNotNull())
            .groupBy("occupation").agg(F.avg("age").alias("mean_age"))
            .withColumn("passes", F.coalesce(F.col("mean_age") < max_mean_age, F.lit(False))))


def summary(people: DataFrame, country: str = "United-States", degrees=HIGHER_DEGREES,
            married=MARRIED) -> DataFrame:
    """The one-row statistics above, fused into a single scan and aggregate.

    Sex counts, the male mean age, the country share, high earners among the
    married and the others, and whether every high earner holds a higher
    degree: each is a conditional aggregate, so one pass computes them all.
    """
    high = _high()
    is_married = F.coalesce(F.col("marital_status").isin(married), F.lit(False))
    educated = F.coalesce(F.col("education").isin(degrees), F.lit(False))
    nc = F.col("native_country")
    out = people.agg(
        F.count_if(F.col("sex") == "Male").alias("male_rows"),
        F.count_if(F.col("sex") == "Female").alias("female_rows"),
        F.avg(F.when(F.col("sex") == "Male", F.col("age"))).alias("male_mean_age"),
        share(nc == country, nc).alias("country_share"),
        F.count_if(high & is_married).alias("married_high"),
        F.count_if(high & ~is_married).alias("other_high"),
        F.count_if(high).alias("high_earners"),
        F.count_if(high & educated).alias("educated_high_earners"))
    return out.withColumn("all_educated", F.col("high_earners") == F.col("educated_high_earners"))


def _census(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "census")


def sex_counts_job(spark, base_dir):
    return sex_counts(_census(spark, base_dir))


def male_mean_age_job(spark, base_dir):
    return male_mean_age(_census(spark, base_dir))


def country_share_job(spark, base_dir):
    return country_share(_census(spark, base_dir))


def age_by_salary_job(spark, base_dir):
    return age_by_salary(_census(spark, base_dir))


def high_earners_educated_job(spark, base_dir):
    return high_earners_educated(_census(spark, base_dir))


def age_profile_job(spark, base_dir):
    return age_profile(_census(spark, base_dir))


def age_percentiles_approx_job(spark, base_dir):
    return age_percentiles_approx(_census(spark, base_dir))


def high_earners_by_marriage_job(spark, base_dir):
    return high_earners_by_marriage(_census(spark, base_dir))


def max_hours_job(spark, base_dir):
    return max_hours(_census(spark, base_dir))


def hours_by_country_job(spark, base_dir):
    return hours_by_country(_census(spark, base_dir))


def age_groups_job(spark, base_dir):
    return age_groups(_census(spark, base_dir))


def top_earning_group_job(spark, base_dir):
    return top_earning_group(_census(spark, base_dir))


def occupation_counts_job(spark, base_dir):
    return occupation_counts(_census(spark, base_dir))


def summary_job(spark, base_dir):
    return summary(_census(spark, base_dir))


def occupation_filter_job(spark, base_dir):
    return occupation_filter(_census(spark, base_dir))


# Reference SQL (DuckDB dialect) -------------------------------------------------

SEX_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE sex = 'Male') AS male_rows,
       count(*) FILTER (WHERE sex = 'Female') AS female_rows FROM census
"""

MALE_MEAN_AGE_SQL = "SELECT avg(age) FILTER (WHERE sex = 'Male') AS mean_age FROM census"

COUNTRY_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE native_country = 'United-States') AS DOUBLE)
       / nullif(count(native_country), 0) AS share FROM census
"""

AGE_BY_SALARY_SQL = """
SELECT salary, avg(age) AS mean_age, stddev_samp(age) AS std_age
FROM census WHERE salary IN ('>50K', '<=50K') GROUP BY salary
"""

HIGH_EARNERS_EDUCATED_SQL = """
SELECT count(*) FILTER (WHERE salary = '>50K')
         = count(*) FILTER (WHERE salary = '>50K' AND education IN
             ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'))
         AS all_educated,
       count(*) FILTER (WHERE salary = '>50K') AS high_earners,
       count(*) FILTER (WHERE salary = '>50K' AND education IN
             ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'))
         AS educated_high_earners
FROM census
"""

AGE_PROFILE_SQL = """
SELECT race, sex, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std,
       min(age) AS min, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, max(age) AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""

HIGH_EARNERS_BY_MARRIAGE_SQL = """
SELECT count(*) FILTER (WHERE salary = '>50K' AND coalesce(marital_status IN
         ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse'), false)) AS married_high,
       count(*) FILTER (WHERE salary = '>50K' AND NOT coalesce(marital_status IN
         ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse'), false)) AS other_high
FROM census
"""

MAX_HOURS_SQL = """
SELECT max(hours_per_week) AS max_hours, count(*) AS workers,
       count(*) FILTER (WHERE salary = '>50K') AS high_earners,
       count(*) FILTER (WHERE salary = '>50K') / nullif(count(*), 0) AS share
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
"""

HOURS_BY_COUNTRY_SQL = """
SELECT salary, native_country, avg(hours_per_week) AS mean_hours
FROM census WHERE salary IN ('>50K', '<=50K') AND native_country IS NOT NULL
GROUP BY salary, native_country
"""

AGE_GROUPS_SQL = """
SELECT *, CASE WHEN age >= 16 AND age < 35 THEN 'young'
               WHEN age > 35 AND age < 70 THEN 'adult'
               WHEN age > 70 AND age <= 100 THEN 'retiree' END AS age_group
FROM census
"""

TOP_EARNING_GROUP_SQL = """
WITH g AS (
  SELECT CASE WHEN age >= 16 AND age < 35 THEN 'young'
              WHEN age > 35 AND age < 70 THEN 'adult'
              WHEN age > 70 AND age <= 100 THEN 'retiree' END AS age_group, salary
  FROM census),
c AS (
  SELECT age_group, count(*) FILTER (WHERE salary = '>50K') AS high_earners
  FROM g WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT age_group, high_earners, high_earners = (SELECT max(high_earners) FROM c) AS is_top
FROM c WHERE high_earners > 0
"""

OCCUPATION_COUNTS_SQL = """
SELECT occupation, count(*) AS rows FROM census
WHERE occupation IS NOT NULL GROUP BY occupation
"""

OCCUPATION_FILTER_SQL = """
SELECT occupation, avg(age) AS mean_age, coalesce(avg(age) < 40, false) AS passes
FROM census WHERE hours_per_week > 5 AND occupation IS NOT NULL GROUP BY occupation
"""

SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE sex = 'Male') AS male_rows,
       count(*) FILTER (WHERE sex = 'Female') AS female_rows,
       avg(age) FILTER (WHERE sex = 'Male') AS male_mean_age,
       CAST(count(*) FILTER (WHERE native_country = 'United-States') AS DOUBLE)
         / nullif(count(native_country), 0) AS country_share,
       count(*) FILTER (WHERE salary = '>50K' AND coalesce(marital_status IN
         ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse'), false)) AS married_high,
       count(*) FILTER (WHERE salary = '>50K' AND NOT coalesce(marital_status IN
         ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse'), false)) AS other_high,
       count(*) FILTER (WHERE salary = '>50K') AS high_earners,
       count(*) FILTER (WHERE salary = '>50K' AND education IN
         ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'))
         AS educated_high_earners,
       count(*) FILTER (WHERE salary = '>50K')
         = count(*) FILTER (WHERE salary = '>50K' AND education IN
             ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'))
         AS all_educated
FROM census
"""
