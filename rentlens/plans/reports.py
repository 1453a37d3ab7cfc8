"""The three monthly reports as SQL, and their publication as catalog views.

Each report is defined once, over a fact table, the host versions and the property
variants.  Those are DataFrames when a job computes a report, and catalog views when a
session reads it by name.  Fan-out rows are folded with their multiplicity instead of
being materialised, and the fact is joined once: the versions of a host travel as one
array, from which each observation picks those valid on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.store import TableStore

GOLD = ("fact_folded", "dm_host", "dm_property")
TODAY = "current_date()"

_ACTIVE = "availability_30 > 0"
_STAYS = "(30 - availability_30)"
_REVENUE = f"CAST({_STAYS} * price AS DECIMAL(38,2)) * w"

# Sums per group of weighted rows: w is how many combinations of dimension matches a row
# stands for, rating_total and rating_n are the sum and count of ratings over those.
AGGREGATES = {
    "n": "sum(w)",
    "a": f"sum(CASE WHEN {_ACTIVE} THEN w ELSE 0 END)",
    "min_price": f"min(CASE WHEN {_ACTIVE} THEN price END)",
    "max_price": f"max(CASE WHEN {_ACTIVE} THEN price END)",
    "median_price": f"percentile(CASE WHEN {_ACTIVE} THEN CAST(price AS DOUBLE) END, 0.5D, w)",
    "price_sum": f"sum(CASE WHEN {_ACTIVE} THEN price * w END)",
    "price_n": f"sum(CASE WHEN {_ACTIVE} AND price IS NOT NULL THEN w END)",
    "distinct_hosts": "count(DISTINCT host)",
    "superhosts": f"count(DISTINCT CASE WHEN {_ACTIVE} AND superhost THEN host END)",
    "rating_sum": f"sum(CASE WHEN {_ACTIVE} THEN rating_total END)",
    "rating_count": f"sum(CASE WHEN {_ACTIVE} THEN rating_n END)",
    "total_stays": f"CAST(sum(CASE WHEN {_ACTIVE} THEN {_STAYS} * w END) AS BIGINT)",
    "total_estimated_revenue": f"CAST(sum(CASE WHEN {_ACTIVE} THEN {_REVENUE} END) AS DECIMAL(38,2))",
}


def _ratio(num: str, den: str, scale: str = "1.0D") -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0.0D THEN CAST({num} AS DOUBLE) * {scale} / CAST({den} AS DOUBLE) END"


# The thirteen measures from those sums; last_a and last_inactive are the previous month's.
MEASURES = {
    "active_listings_rate": _ratio("a", "n", "100.0D"),
    "min_price": "CAST(min_price AS DECIMAL(18,2))",
    "max_price": "CAST(max_price AS DECIMAL(18,2))",
    "median_price": "median_price",
    "avg_price": _ratio("price_sum", "price_n"),
    "distinct_hosts": "CAST(distinct_hosts AS BIGINT)",
    "superhost_rate": _ratio("superhosts", "distinct_hosts", "100.0D"),
    "avg_review_score": _ratio("rating_sum", "rating_count"),
    "total_stays": "total_stays",
    "pct_change_active": _ratio("a - last_a", "last_a", "100.0D"),
    "pct_change_inactive": _ratio("(n - a) - last_inactive", "last_inactive", "100.0D"),
    "total_estimated_revenue": "total_estimated_revenue",
    "avg_estimated_revenue_per_listing": _ratio("total_estimated_revenue", "a"),
}

PROPERTY_GROUP = {"property_type": "'Unknown'", "room_type": "'Unknown'", "accommodates": "0"}
REPORT_KEYS = {
    "dm_listing_neighbourhood": ["listing_neighbourhood_lga"],
    "dm_property_type": list(PROPERTY_GROUP),
    "dm_host_neighbourhood": ["host_neighbourhood_lga"],
}


def named(expressions: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def _observations(fact: str, host: str, as_of: str, folded: bool) -> str:
    """CTEs up to ``base``: folded fact rows, each with ``vw``, the number of fact rows
    times valid host versions (at least one) that it stands for."""
    columns = "lga_key, scraped_date, price, availability_30, host_key, property_key"
    fold = f"SELECT {columns}, fact_weight FROM {fact}" if folded else f"SELECT {columns}, count(1) AS fact_weight FROM {fact} GROUP BY {columns}"
    return f"""
  folded AS ({fold}),
  hosts AS (
    SELECT host_key AS version_key,
           collect_list(struct(valid_from, coalesce(valid_to, {as_of}) AS valid_to, host_is_superhost AS superhost)) AS versions
    FROM {host} WHERE host_key IS NOT NULL AND valid_from IS NOT NULL GROUP BY host_key),
  dated AS (
    SELECT folded.*, filter(versions, v -> scraped_date BETWEEN v.valid_from AND v.valid_to) AS valid
    FROM folded LEFT JOIN hosts ON host_key = version_key),
  base AS (
    SELECT lga_key, CAST(year(scraped_date) AS INT) AS year, CAST(month(scraped_date) AS INT) AS month, price, availability_30,
           host_key AS host, property_key, exists(valid, v -> v.superhost) AS superhost,
           CAST(greatest(coalesce(size(valid), 0), 1) * fact_weight AS BIGINT) AS vw
    FROM dated)"""


def report_sql(name: str, as_of: str = TODAY, fact: str = "{fact}", host: str = "{host}", property: str = "{property}", folded: bool = False) -> str:
    """The query of a report over the named tables.  Open host versions last until the
    date expression ``as_of``.  A ``folded`` fact counts its repeated rows in ``fact_weight``."""
    base = _observations(fact, host, as_of, folded)
    if name == "dm_host_neighbourhood":
        return f"""WITH {base},
  sums AS (
    SELECT coalesce(lga_key, 'Unknown') AS host_neighbourhood_lga, year, month, CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts,
           CAST(sum(CAST({_STAYS} * price AS DECIMAL(38,2)) * vw) AS DECIMAL(38,2)) AS total_estimated_revenue
    FROM base GROUP BY 1, 2, 3)
SELECT *, {_ratio('total_estimated_revenue', 'distinct_hosts')} AS estimated_revenue_per_host FROM sums"""
    keys = REPORT_KEYS[name]
    by_type = name == "dm_property_type"
    # Variants of a property that fall into one group are folded, so that a row meets each group once.
    kinds = {f"{c}_of": f"coalesce({c}, {default})" for c, default in PROPERTY_GROUP.items()} if by_type else {}
    groups = {c: f"coalesce({c}_of, {default})" for c, default in PROPERTY_GROUP.items()} if by_type else {keys[0]: "coalesce(lga_key, 'Unknown')"}
    key_list = ", ".join(keys)
    return f"""WITH {base},
  variants AS (
    SELECT {named({"variant_key": "property_key"} | kinds)}, count(1) AS variants, sum(review_scores_rating) AS ratings, count(review_scores_rating) AS rated
    FROM {property} GROUP BY {", ".join(["property_key", *kinds.values()])}),
  weighted AS (
    SELECT {named(groups)}, year, month, price, availability_30, host, superhost,
           vw * coalesce(variants, 1) AS w, ratings * vw AS rating_total, coalesce(rated, 0) * vw AS rating_n
    FROM base LEFT JOIN variants ON property_key = variant_key),
  sums AS (SELECT {key_list}, year, month, {named(AGGREGATES)} FROM weighted GROUP BY {key_list}, year, month),
  changes AS (
    SELECT *, lag(a) OVER months AS last_a, lag(n - a) OVER months AS last_inactive FROM sums
    WINDOW months AS (PARTITION BY {key_list} ORDER BY year ASC NULLS LAST, month ASC NULLS LAST))
SELECT {key_list}, year, month, {named(MEASURES)} FROM changes"""


def report(name: str, fact: DataFrame, dm_host: DataFrame, dm_property: DataFrame | None, as_of: str) -> DataFrame:
    """A report over DataFrames."""
    tables = {"fact": fact, "host": dm_host} | ({} if dm_property is None else {"property": dm_property})
    return fact.sparkSession.sql(report_sql(name, f"DATE '{as_of}'", folded="fact_weight" in fact.columns), **tables)


# ---------------------------------------------------------------- publication

def _sorted(name: str, as_of: str, database: str) -> str:
    tables = [f"{database}.gold_{t}" for t in GOLD]
    order = ", ".join(f"{k} ASC NULLS LAST" for k in [*REPORT_KEYS[name], "year", "month"])
    return f"{report_sql(name, as_of, *tables, folded=True)} ORDER BY {order}"


def _stored_rows(store: TableStore, name: str) -> str:
    """A query of the current version of a stored table."""
    files = [p for p in store.data_paths(name) if any(not n.startswith(("_", ".")) for n in store.fs.list_names(p))]
    if not files:
        return f"SELECT {named({c: f'CAST(NULL AS {t})' for c, t in store.read(name).dtypes})} WHERE false"
    return " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in files)


def publish(store: TableStore, database: str) -> None:
    """Publish the reports and the gold tables they read as views in ``database``.

    They are entries of the catalog, hold no rows, and every session that shares the
    catalog resolves them anew on each read.  Each is replaced in one step.  The fact
    is stored with equal rows folded, and ``gold_fact_listings`` repeats them.  Open host
    versions last until the day of reading; ``read_as_of`` sets another day.
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/_catalog'")
    for view, table in zip(GOLD, ("fact_listings", "dm_host", "dm_property")):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.gold_{view} AS {_stored_rows(store, f'gold/{table}')}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.gold_fact_listings AS SELECT * EXCEPT (fact_weight, copy) "
              f"FROM {database}.gold_fact_folded LATERAL VIEW explode(sequence(1L, fact_weight)) AS copy")
    for name in REPORT_KEYS:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {_sorted(name, TODAY, database)}")


def read_as_of(spark: SparkSession, as_of: str, database: str) -> None:
    """Let this session find the published reports by their bare names, as of a date of
    its own.  They still follow every rebuild, whichever session makes it."""
    for name in REPORT_KEYS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {_sorted(name, f'''DATE '{as_of}' ''', database)}")
