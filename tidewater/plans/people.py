"""Join and lookup jobs over persons (id, name), person_cities (id, city)
and person_ages (name, age, updated_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import joins
from tidewater.sources.tables import read_table

COLUMNS = ["id", "name", "city"]

# DuckDB oracles over views persons, person_cities and person_ages.
INNER_JOIN_SQL = "SELECT p.id, p.name, c.city FROM persons p JOIN person_cities c ON p.id = c.id"
LEFT_JOIN_SQL = """
SELECT p.id, p.name, CASE WHEN c.id IS NULL THEN 'null' ELSE c.city END AS city
FROM persons p LEFT JOIN person_cities c ON p.id = c.id"""
RIGHT_JOIN_SQL = """
SELECT c.id, CASE WHEN p.id IS NULL THEN 'null' ELSE p.name END AS name, c.city
FROM persons p RIGHT JOIN person_cities c ON p.id = c.id"""
FULL_JOIN_SQL = """
SELECT coalesce(p.id, c.id) AS id,
       CASE WHEN p.id IS NULL THEN 'null' ELSE p.name END AS name,
       CASE WHEN c.id IS NULL THEN 'null' ELSE c.city END AS city
FROM persons p FULL JOIN person_cities c ON p.id = c.id"""
CROSS_JOIN_SQL = "SELECT id, name, n FROM persons, (VALUES (1), (2)) v(n)"
LATEST_AGE_SQL = """
SELECT name, arg_max_null(age, (updated_at, age IS NOT NULL, age)) AS age
FROM person_ages WHERE name IS NOT NULL GROUP BY name"""
AGE_LOOKUP_SQL = f"""
SELECT p.id, p.name, a.age,
       coalesce(p.name, 'null') || ',' || coalesce(CAST(a.age AS VARCHAR), 'null') AS report
FROM persons p LEFT JOIN ({LATEST_AGE_SQL}) a ON p.name = a.name"""
AGE_LOOKUP_MISSES_SQL = """
SELECT id, name FROM persons p
WHERE p.name IS NULL OR NOT EXISTS (SELECT 1 FROM person_ages a WHERE a.name = p.name)"""
PERSON_PROFILE_SQL = f"""
SELECT p.id, p.name, c.city, a.age
FROM persons p LEFT JOIN person_cities c ON p.id = c.id
LEFT JOIN ({LATEST_AGE_SQL}) a ON p.name = a.name"""
AGE_HISTORY_SQL = """
WITH entries AS (SELECT name, updated_at, max(age) AS age FROM person_ages WHERE name IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w AS fresh
           FROM entries WINDOW w AS (PARTITION BY name ORDER BY updated_at))
SELECT name, age, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY name ORDER BY updated_at) AS valid_to
FROM marked WHERE fresh"""
UNION_ALL_SQL = "SELECT id, name AS text FROM persons UNION ALL SELECT id, city AS text FROM person_cities"


def _persons(spark, data_dir):
    return read_table(spark, data_dir, "persons").select("id", "name")


def _cities(spark, data_dir):
    return read_table(spark, data_dir, "person_cities").select("id", "city")


def _ages(spark, data_dir):
    return read_table(spark, data_dir, "person_ages").select("name", "age", "updated_at")


def person_city_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name, city) for every person and city row sharing an id."""
    return joins.inner_join(_persons(spark, data_dir), _cities(spark, data_dir), "id", COLUMNS)


def person_city_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with each city; a person without cities gets city "null"."""
    return joins.left_join(_persons(spark, data_dir), _cities(spark, data_dir), "id", COLUMNS)


def person_city_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row with its person's name; an unknown id gets name "null"."""
    return joins.right_join(_persons(spark, data_dir), _cities(spark, data_dir), "id", COLUMNS)


def person_city_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides kept; the id comes from whichever side is present."""
    return joins.full_join(_persons(spark, data_dir), _cities(spark, data_dir), "id", COLUMNS)


def person_number_cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person paired with each of the numbers 1 and 2: (id, name, n)."""
    return joins.cross_with_values(_persons(spark, data_dir), "n", [1, 2])


def latest_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age lookup reduced to one row per name (latest record wins)."""
    return joins.latest_per_key(_ages(spark, data_dir), "name", "age", "updated_at")


def _changes(entries: DataFrame, by: list[str]) -> DataFrame:
    """Entries whose age differs from the one before, within groups `by`."""
    order = Window.partitionBy(*by).orderBy("updated_at")
    same = F.lag(F.struct("age")).over(order).eqNullSafe(F.struct("age"))
    return entries.withColumn("_same", same).where(~F.col("_same")).drop("_same")


def age_history(ages: DataFrame) -> DataFrame:
    """(name, age, valid_from, valid_to): the periods in which a name's age
    stayed the same; valid_to is null for the current one.

    Unchanged entries go month by month first, so that a name with very many
    records brings only its changes into one task.
    """
    entries = ages.where(F.col("name").isNotNull()).groupBy("name", "updated_at").agg(F.max("age").alias("age"))
    monthly = _changes(entries.withColumn("month", F.trunc("updated_at", "month")), ["name", "month"])
    following = F.lead("updated_at").over(Window.partitionBy("name").orderBy("updated_at"))
    return _changes(monthly, ["name"]).select("name", "age", F.col("updated_at").alias("valid_from"),
                                              following.alias("valid_to"))


def person_age_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of every name's age, to look up an age at any time."""
    return age_history(_ages(spark, data_dir))


def age_lookup(persons: DataFrame, ages: DataFrame, strict: bool = False) -> DataFrame:
    """Attach the latest age of each person's name, with a printed report.

    In strict mode the job fails when some person finds no lookup row.
    """
    if strict:
        misses = joins.lookup_misses(persons, ages, "name")
        if misses.limit(1).count():
            raise ValueError("age lookup: some names have no age record")
    looked_up = joins.lookup(persons, ages, "name", "age")
    report = F.concat_ws(",", F.coalesce("name", F.lit("null")),
                         F.coalesce(F.col("age").cast("string"), F.lit("null")))
    return looked_up.select("id", "name", "age", report.alias("report"))


def person_age_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name, age, report) for every person; age null when unknown."""
    return age_lookup(_persons(spark, data_dir), latest_ages(spark, data_dir))


def age_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose name is null or has no age record: (id, name)."""
    ages = _ages(spark, data_dir).select("name")
    return joins.lookup_misses(_persons(spark, data_dir), ages, "name").select("id", "name")


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name, city, age): each person with each city (or a null city),
    and the latest age of the name."""
    persons = _persons(spark, data_dir)
    with_cities = joins.left_join(persons, _cities(spark, data_dir), "id", COLUMNS, missing=None)
    ages = latest_ages(spark, data_dir)
    return with_cities.join(ages, "name", "left").select("id", "name", "city", "age")


def union_all_id_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons' (id, name) followed by cities' (id, city), as (id, text)."""
    persons = _persons(spark, data_dir).select("id", F.col("name").alias("text"))
    cities = _cities(spark, data_dir).select("id", F.col("city").alias("text"))
    return persons.unionByName(cities)
