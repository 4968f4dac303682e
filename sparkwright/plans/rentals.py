"""Video-rental store reports.

Tables: ``film`` (one category by name, cast as ``actor_ids``), ``actor``,
``inventory`` (copies), ``renter`` (customers with their city) and ``rental``
(one row per rental with its payment ``amount``).

Scale notes: ``rental`` is the fact table. Every report that needs rentals per
film first aggregates rentals per ``inventory_id`` (map-side combined), so the
joins to ``inventory`` and ``film`` see one row per copy, not per rental.
Dimension joins are left to adaptive execution, which broadcasts a side only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.relational import rank_top_n, rows_at_max
from sparkwright.sources.tables import read_table


def films_per_category(film: DataFrame) -> DataFrame:
    """Films per non-NULL category, largest first, ties by name."""
    return (film.where(F.col("category").isNotNull())
            .groupBy(F.col("category").alias("name"))
            .agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.desc("films"), F.asc("name")))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, rentals)``: rentals are counted per copy first, then per film."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))


def film_cast(film: DataFrame, actor: DataFrame) -> DataFrame:
    """``(film_id, actor_id)``: distinct cast ids that exist in ``actor``."""
    cast = film.select("film_id", F.explode(F.array_distinct("actor_ids")).alias("actor_id"))
    return cast.join(actor.select("actor_id"), "actor_id", "left_semi")


def top_actors(rental: DataFrame, inventory: DataFrame, film: DataFrame,
               actor: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rented full names; namesakes merge into one entry.

    Films without rentals contribute 0, so names with no rentals still rank.
    """
    per_film = rentals_per_film(rental, inventory)
    cast = film_cast(film, actor)
    credited = (cast.join(per_film, "film_id", "left")
                .groupBy("actor_id").agg(F.sum(F.coalesce("rentals", F.lit(0))).alias("rentals")))
    by_name = (actor.select("actor_id", "first_name", "last_name")
               .join(credited, "actor_id", "left")
               .groupBy("first_name", "last_name")
               .agg(F.sum(F.coalesce("rentals", F.lit(0))).cast("bigint").alias("rent_amount")))
    return (by_name.orderBy(F.desc("rent_amount"), F.asc("first_name"), F.asc("last_name"))
            .limit(k))


def top_revenue_category(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """The category with the largest payment total; ties go to the smaller name."""
    per_copy = (rental.where(F.col("amount").isNotNull())
                .groupBy("inventory_id").agg(F.sum("amount").alias("amount")))
    per_category = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .join(film.where(F.col("category").isNotNull())
                          .select("film_id", F.col("category").alias("name")), "film_id")
                    .groupBy("name").agg(F.sum("amount").cast("decimal(38,2)").alias("amount")))
    return per_category.orderBy(F.desc("amount"), F.asc("name")).limit(1)


def unstocked_films(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in the inventory (an anti join, not left join + IS NULL)."""
    return film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")


def top_category_actors(film: DataFrame, actor: DataFrame, category: str = "Children",
                        n: int = 3) -> DataFrame:
    """Actors by number of films in ``category``; the top ``n`` ranks, ties kept.

    Film ids are unique and each cast list is made distinct, so counting
    ``(film, actor)`` pairs counts distinct films without a distinct aggregate.
    """
    films = film.where(F.col("category") == category)
    counts = (film_cast(films, actor).groupBy("actor_id")
              .agg(F.count(F.lit(1)).alias("films")))
    named = counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    ranked = rank_top_n(named, "films", n)
    return ranked.select("actor_id", "first_name", "last_name", "films",
                         F.col("rank").cast("int").alias("rank"))


def city_activity(renter: DataFrame) -> DataFrame:
    """Active and inactive customers per city id, every city id present.

    Ordered by inactive count ascending, ties by city id.
    """
    return (renter.groupBy("city_id")
            .agg(F.count_if(F.col("active") == 1).alias("active"),
                 F.count_if(F.col("active") == 0).alias("nonactive"))
            .orderBy(F.asc("nonactive"), F.asc("city_id")))


def city_activity_by_customer(renter: DataFrame) -> DataFrame:
    """Each customer with the activity counts of their city name.

    City ids sharing a name merge. The per-name counts are a small aggregate
    joined back to the customers, ordered by city descending, then customer.
    """
    per_city = (renter.groupBy("city")
                .agg(F.count_if(F.col("active") == 1).alias("active_counter"),
                     F.count_if(F.col("active") == 0).alias("nonactive_counter")))
    return (renter.select("customer_id", "city").join(per_city, "city", "left")
            .select("customer_id", "city",
                    F.coalesce("active_counter", F.lit(0)).alias("active_counter"),
                    F.coalesce("nonactive_counter", F.lit(0)).alias("nonactive_counter"))
            .orderBy(F.desc("city"), F.asc("customer_id")))


def longest_rented_category(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                            renter: DataFrame, title_pattern: str = "^A",
                            city_pattern: str = "-") -> DataFrame:
    """Groups ``(title, city, category)`` with the most total rental seconds.

    Titles are matched by ``title_pattern`` (case-sensitive regex) and cities
    by containing ``city_pattern``; both filters apply to the dimensions
    before the joins. Unreturned rentals add nothing; a group of only those is
    NULL and never the maximum.
    """
    films = (film.where(_title_filter(title_pattern))
             .select("film_id", "title", F.col("category").alias("name")))
    renters = (renter.where(F.col("city").contains(city_pattern))
               .select("customer_id", "city"))
    copies = inventory.select("inventory_id", "film_id").join(films, "film_id")
    seconds = F.timestamp_diff("SECOND", F.col("rental_date"), F.col("return_date"))
    groups = (rental.select("inventory_id", "customer_id", "rental_date", "return_date")
              .join(copies, "inventory_id").join(renters, "customer_id")
              .groupBy("title", "city", "name")
              .agg(F.sum(seconds).cast("bigint").alias("rent_seconds")))
    return rows_at_max(groups, "rent_seconds").select("title", "city", "name", "rent_seconds")


def also_rented(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 5) -> DataFrame:
    """For each film the ``k`` films whose customers overlap most with its own.

    ``score`` is the number of customers who rented both over those who rented
    at least one. Each pair is counted once and turned round afterwards; the
    join makes pairs of the films of one customer only, and adaptive execution
    splits customers with very many.
    """
    copies = inventory.select("inventory_id", "film_id")
    rented = rental.select("inventory_id", "customer_id").distinct().join(copies, "inventory_id").select("customer_id", "film_id").distinct()
    other = rented.withColumnRenamed("film_id", "other_film_id")
    shared = (rented.join(other, "customer_id").where("film_id < other_film_id").groupBy("film_id", "other_film_id")
              .agg(F.count("*").alias("shared_customers")))
    customers = rented.groupBy("film_id").agg(F.count("*").alias("customers"))
    of_other = customers.select(F.col("film_id").alias("other_film_id"), F.col("customers").alias("other_customers"))
    either = F.col("customers") + F.col("other_customers") - F.col("shared_customers")
    scored = (shared.join(customers, "film_id").join(of_other, "other_film_id")
              .select("film_id", "other_film_id", "shared_customers", (F.col("shared_customers") / either).alias("score")))
    turned = scored.select(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"), "shared_customers", "score")
    place = F.row_number().over(Window.partitionBy("film_id").orderBy(F.desc("score"), "other_film_id"))
    best = scored.unionByName(turned).withColumn("place", place).where(F.col("place") <= k)
    titles = film.select("film_id", "title")
    return (best.join(titles, "film_id", "left")
            .join(titles.select(F.col("film_id").alias("other_film_id"), F.col("title").alias("other_title")), "other_film_id", "left")
            .select("film_id", "place", "title", "other_film_id", "other_title", "shared_customers", "score"))


def _title_filter(pattern: str):
    """A regex filter; a plain ``^prefix`` becomes ``startswith``, which reaches the scan."""
    import re

    literal = pattern[1:]
    if pattern.startswith("^") and literal and re.fullmatch(r"[A-Za-z0-9 _-]+", literal):
        return F.col("title").startswith(literal)
    return F.col("title").rlike(pattern)


# Runners over a folder of tables ------------------------------------------------

def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def films_per_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return films_per_category(_t(spark, base_dir, "film"))


def top_actors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_actors(_t(spark, base_dir, "rental"), _t(spark, base_dir, "inventory"),
                      _t(spark, base_dir, "film"), _t(spark, base_dir, "actor"))


def top_revenue_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_revenue_category(_t(spark, base_dir, "rental"), _t(spark, base_dir, "inventory"),
                                _t(spark, base_dir, "film"))


def unstocked_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unstocked_films(_t(spark, base_dir, "film"), _t(spark, base_dir, "inventory"))


def top_category_actors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_category_actors(_t(spark, base_dir, "film"), _t(spark, base_dir, "actor"))


def city_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_activity(_t(spark, base_dir, "renter"))


def city_activity_by_customer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_activity_by_customer(_t(spark, base_dir, "renter"))


def longest_rented_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return longest_rented_category(_t(spark, base_dir, "rental"), _t(spark, base_dir, "inventory"),
                                   _t(spark, base_dir, "film"), _t(spark, base_dir, "renter"))


def also_rented_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return also_rented(_t(spark, base_dir, "rental"), _t(spark, base_dir, "inventory"), _t(spark, base_dir, "film"))


# Reference SQL (DuckDB dialect) stating what each report returns ---------------

FILMS_PER_CATEGORY_SQL = """
SELECT category AS name, count(*) AS films
FROM film WHERE category IS NOT NULL
GROUP BY category ORDER BY films DESC, name
"""

TOP_ACTORS_SQL = """
WITH per_film AS (
  SELECT i.film_id, count(*) AS rentals
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY i.film_id),
cast_ids AS (
  SELECT DISTINCT f.film_id, unnest(f.actor_ids) AS actor_id FROM film f),
credited AS (
  SELECT c.actor_id, sum(coalesce(p.rentals, 0)) AS rentals
  FROM cast_ids c LEFT JOIN per_film p ON c.film_id = p.film_id
  GROUP BY c.actor_id)
SELECT a.first_name, a.last_name, CAST(sum(coalesce(cr.rentals, 0)) AS BIGINT) AS rent_amount
FROM actor a LEFT JOIN credited cr ON a.actor_id = cr.actor_id
GROUP BY a.first_name, a.last_name
ORDER BY rent_amount DESC, first_name, last_name
LIMIT 10
"""

TOP_REVENUE_CATEGORY_SQL = """
SELECT f.category AS name, CAST(sum(r.amount) AS DECIMAL(38,2)) AS amount
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
WHERE r.amount IS NOT NULL AND f.category IS NOT NULL
GROUP BY f.category ORDER BY amount DESC, name LIMIT 1
"""

UNSTOCKED_FILMS_SQL = """
SELECT film_id, title FROM film
WHERE film_id NOT IN (SELECT film_id FROM inventory)
"""

TOP_CATEGORY_ACTORS_SQL = """
WITH counts AS (
  SELECT c.actor_id, count(DISTINCT c.film_id) AS films
  FROM (SELECT DISTINCT film_id, unnest(actor_ids) AS actor_id FROM film
        WHERE category = 'Children') c
  JOIN actor a ON a.actor_id = c.actor_id
  GROUP BY c.actor_id),
ranked AS (
  SELECT c.actor_id, a.first_name, a.last_name, c.films,
         CAST(rank() OVER (ORDER BY c.films DESC) AS INTEGER) AS rank
  FROM counts c JOIN actor a ON a.actor_id = c.actor_id)
SELECT * FROM ranked WHERE rank <= 3
"""

CITY_ACTIVITY_SQL = """
SELECT city_id, count(*) FILTER (WHERE active = 1) AS active,
       count(*) FILTER (WHERE active = 0) AS nonactive
FROM renter GROUP BY city_id ORDER BY nonactive, city_id
"""

CITY_ACTIVITY_BY_CUSTOMER_SQL = """
WITH per_city AS (
  SELECT city, count(*) FILTER (WHERE active = 1) AS active_counter,
         count(*) FILTER (WHERE active = 0) AS nonactive_counter
  FROM renter GROUP BY city)
SELECT r.customer_id, r.city, p.active_counter, p.nonactive_counter
FROM renter r JOIN per_city p ON r.city = p.city
ORDER BY r.city DESC, r.customer_id
"""

LONGEST_RENTED_CATEGORY_SQL = """
WITH groups AS (
  SELECT f.title, c.city, f.category AS name,
         CAST(sum(date_diff('second', r.rental_date, r.return_date)) AS BIGINT) AS rent_seconds
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id
  JOIN renter c ON r.customer_id = c.customer_id
  WHERE regexp_matches(f.title, '^A') AND c.city LIKE '%-%'
  GROUP BY f.title, c.city, f.category)
SELECT * FROM groups WHERE rent_seconds = (SELECT max(rent_seconds) FROM groups)
"""

ALSO_RENTED_SQL = """
WITH r AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)),
n AS (SELECT film_id, count(*) AS n FROM r GROUP BY film_id),
p AS (SELECT a.film_id, b.film_id AS other, count(*) AS shared
      FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS score
      FROM p JOIN n x ON x.film_id = p.film_id JOIN n y ON y.film_id = p.other),
b AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY score DESC, other) AS place FROM s)
SELECT b.film_id, CAST(place AS INTEGER) AS place, f.title, other AS other_film_id, o.title AS other_title,
       shared AS shared_customers, score
FROM b LEFT JOIN film f ON f.film_id = b.film_id LEFT JOIN film o ON o.film_id = other WHERE place <= 5
"""
