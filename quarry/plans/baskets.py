"""Basket and frequent-itemset jobs over the visit pairs and the grocery export.

Visit pairs give user baskets (case 1: sets of businesses) and business
baskets (case 2: sets of users). Grocery lines are cleaned into
customer-day baskets of products. Mining is exact: MLlib's FP-growth for
whole searches, A-Priori levels as DataFrame joins where levels or
candidates are the output, SON's two passes for partition-independent
chunked mining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.session import cut_lineage, table_path, work_dir
from quarry.sources import readers, sinks

VISIT_SUPPORT = 10
GROCERY_MIN_ITEMS = 3
GROCERY_SUPPORT = 10
CANDIDATE_LEVEL = 3
MAX_SIZE = 3
SON_CHUNKS = 4
SON_SEED = 17


# ---------------------------------------------------------------- inputs


def visit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.visit_pairs(spark, table_path(tables_dir, "visits"))


def user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form user baskets: distinct ``basket_id`` (user), ``item`` (business)."""
    return its.basket_items(visit_pairs(spark, tables_dir), "user_id", "business_id")


def business_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form business baskets: distinct ``basket_id`` (business), ``item`` (user)."""
    return its.basket_items(visit_pairs(spark, tables_dir), "business_id", "user_id")


def grocery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.grocery_lines(spark, table_path(tables_dir, "grocery_lines"))


def product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form customer-day baskets of distinct products."""
    cleaned = its.clean_transactions(grocery_lines(spark, tables_dir))
    return its.basket_items(cleaned, "basket_id", "product_id")


# ---------------------------------------------------------------- ingest


def ingest_visit_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed pair table (header lines dropped, repeats kept)."""
    out = out_dir or work_dir(spark, "visit_pairs")
    sinks.write_table(visit_pairs(spark, tables_dir), out)
    return spark.read.parquet(out)


INGEST_VISIT_PAIRS_SQL = """
SELECT user_id, business_id FROM visits
WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')
"""


def ingest_grocery_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``txn_date, customer_id, product_id`` as text (header lines dropped, repeats kept)."""
    out = out_dir or work_dir(spark, "grocery_lines")
    sinks.write_table(grocery_lines(spark, tables_dir), out)
    return spark.read.parquet(out)


INGEST_GROCERY_LINES_SQL = """
SELECT transaction_dt AS txn_date, customer_id, product_id FROM grocery_lines
WHERE transaction_dt IS DISTINCT FROM 'TRANSACTION_DT'
"""


# ---------------------------------------------------------------- baskets


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per user: sorted distinct businesses and their number."""
    return its.build_baskets(visit_pairs(spark, tables_dir), "user_id", "business_id")


_VISITS = "(SELECT * FROM visits WHERE NOT (user_id = 'user_id' AND business_id = 'business_id'))"

USER_BASKETS_SQL = f"""
SELECT user_id AS basket_id, list_sort(list(DISTINCT business_id)) AS items,
       CAST(count(DISTINCT business_id) AS INTEGER) AS size
FROM {_VISITS} GROUP BY user_id
"""


def business_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per business: sorted distinct users and their number."""
    return its.build_baskets(visit_pairs(spark, tables_dir), "business_id", "user_id")


BUSINESS_BASKETS_SQL = f"""
SELECT business_id AS basket_id, list_sort(list(DISTINCT user_id)) AS items,
       CAST(count(DISTINCT user_id) AS INTEGER) AS size
FROM {_VISITS} GROUP BY business_id
"""


def cleaned_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``basket_id, product_id`` per grocery line; also written as the CSV report."""
    cleaned = its.clean_transactions(grocery_lines(spark, tables_dir))
    out_dir = out_dir or work_dir(spark, "cleaned-baskets")
    sinks.write_csv(cleaned, out_dir, header=["DATE-CUSTOMER_ID", "PRODUCT_ID"])
    return cleaned


def _strip_sql(col: str) -> str:
    return f"CASE WHEN ltrim({col}, '0') = '' THEN '0' ELSE ltrim({col}, '0') END"


_CLEANED = f"""(SELECT strftime(strptime(transaction_dt, '%m/%d/%Y'), '%-m/%-d/%y') || '-' || {_strip_sql('customer_id')}
        AS basket_id, {_strip_sql('product_id')} AS product_id
 FROM grocery_lines WHERE transaction_dt IS DISTINCT FROM 'TRANSACTION_DT')"""

CLEANED_BASKETS_SQL = f"SELECT basket_id, product_id FROM {_CLEANED}"


def customer_day_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per customer and day: sorted distinct products."""
    cleaned = its.clean_transactions(grocery_lines(spark, tables_dir))
    return its.build_baskets(cleaned, "basket_id", "product_id")


CUSTOMER_DAY_BASKETS_SQL = f"""
SELECT basket_id, list_sort(list(DISTINCT product_id)) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS size
FROM {_CLEANED} GROUP BY basket_id
"""


def large_customer_day_baskets(spark: SparkSession, tables_dir: str, k: int = GROCERY_MIN_ITEMS) -> DataFrame:
    """Customer-day baskets with strictly more than ``k`` distinct products."""
    return customer_day_baskets(spark, tables_dir).where(F.col("size") > k)


LARGE_CUSTOMER_DAY_BASKETS_SQL = f"SELECT * FROM ({CUSTOMER_DAY_BASKETS_SQL}) WHERE size > {GROCERY_MIN_ITEMS}"


# ---------------------------------------------------------------- single items


def frequent_single_items(spark: SparkSession, tables_dir: str, support: int = VISIT_SUPPORT) -> DataFrame:
    """Businesses in at least ``support`` user baskets."""
    return its.frequent_items(user_items(spark, tables_dir), support).select("item", "support")


FREQUENT_SINGLE_ITEMS_SQL = f"""
SELECT business_id AS item, count(DISTINCT user_id) AS support FROM {_VISITS}
GROUP BY business_id HAVING count(DISTINCT user_id) >= {VISIT_SUPPORT}
"""


def frequent_single_products(spark: SparkSession, tables_dir: str, support: int = GROCERY_SUPPORT) -> DataFrame:
    """Products in at least ``support`` customer-day baskets."""
    return its.frequent_items(product_items(spark, tables_dir), support).select("item", "support")


FREQUENT_SINGLE_PRODUCTS_SQL = f"""
SELECT product_id AS item, count(DISTINCT basket_id) AS support FROM {_CLEANED}
GROUP BY product_id HAVING count(DISTINCT basket_id) >= {GROCERY_SUPPORT}
"""


# ---------------------------------------------------------------- A-Priori levels


def _frequent_level(items: DataFrame, support: int, size: int) -> DataFrame:
    found = its.apriori(items, support, max_size=size)
    return found.where(F.col("size") == size).select("items")


def joined_candidates(
    spark: SparkSession, tables_dir: str, support: int = VISIT_SUPPORT, k: int = CANDIDATE_LEVEL
) -> DataFrame:
    """Every size-k union of two frequent (k-1)-sets of businesses, unpruned."""
    prev = _frequent_level(user_items(spark, tables_dir), support, k - 1)
    return its.joined_candidates(prev, k)


def apriori_candidates(
    spark: SparkSession, tables_dir: str, support: int = VISIT_SUPPORT, k: int = CANDIDATE_LEVEL
) -> DataFrame:
    """Size-k sets of businesses all of whose (k-1)-subsets are frequent."""
    prev = _frequent_level(user_items(spark, tables_dir), support, k - 1)
    return its.apriori_candidates(prev, k)


def itemset_support_counts(
    spark: SparkSession, tables_dir: str, support: int = VISIT_SUPPORT, k: int = CANDIDATE_LEVEL
) -> DataFrame:
    """Support of every level-k A-Priori candidate (0 allowed)."""
    items = user_items(spark, tables_dir)
    prev = _frequent_level(items, support, k - 1)
    return its.count_support(items, its.apriori_candidates(prev, k)).select("items", "support")


def frequent_itemsets_up_to_size(
    spark: SparkSession, tables_dir: str, support: int = VISIT_SUPPORT, max_size: int = MAX_SIZE
) -> DataFrame:
    """Frequent sets of businesses of at most ``max_size`` items, level by level."""
    found = its.apriori(user_items(spark, tables_dir), support, max_size=max_size)
    return its.rank_itemsets(found)


def son_candidates(
    spark: SparkSession,
    tables_dir: str,
    support: int = VISIT_SUPPORT,
    chunks: int = SON_CHUNKS,
    seed: int = SON_SEED,
) -> DataFrame:
    """SON pass 1 over user baskets: sets frequent at the scaled support inside any chunk."""
    return its.son_candidates(user_items(spark, tables_dir), support, chunks, seed)


# ---------------------------------------------------------------- whole searches


def _mine(items: DataFrame, support: int, out_dir: str | None, method: str) -> DataFrame:
    """Frequent sets, ranked; also written, below SON's first-pass candidates, as a text report."""
    items = cut_lineage(items)
    candidates = cut_lineage(its.son_candidates(items, support, SON_CHUNKS, SON_SEED))
    if method == "fpgrowth":
        found = its.fpgrowth_itemsets(items, support)
    elif method == "son":
        found = its.son_itemsets(items, support, SON_CHUNKS, SON_SEED, candidates)
    elif method == "apriori":
        found = its.apriori(items, support)
    else:
        raise ValueError(f"unknown method {method!r}")
    ranked = cut_lineage(its.rank_itemsets(found))
    sinks.write_itemsets_report(candidates, ranked, out_dir or work_dir(items.sparkSession, "itemsets"))
    return ranked


def interaction_itemsets(
    spark: SparkSession,
    tables_dir: str,
    support: int = VISIT_SUPPORT,
    out_dir: str | None = None,
    method: str = "fpgrowth",
) -> DataFrame:
    """All frequent sets of businesses visited by one user (case 1)."""
    return _mine(user_items(spark, tables_dir), support, out_dir, method)


def son_itemsets(
    spark: SparkSession,
    tables_dir: str,
    support: int = VISIT_SUPPORT,
    out_dir: str | None = None,
) -> DataFrame:
    """The frequent sets of businesses by SON: first-pass candidates counted over all baskets."""
    return _mine(user_items(spark, tables_dir), support, out_dir, "son")


def business_itemsets(
    spark: SparkSession,
    tables_dir: str,
    support: int = VISIT_SUPPORT,
    out_dir: str | None = None,
    method: str = "fpgrowth",
) -> DataFrame:
    """All frequent sets of users who visited one business (case 2)."""
    return _mine(business_items(spark, tables_dir), support, out_dir, method)


def basket_itemsets(
    spark: SparkSession,
    tables_dir: str,
    k: int = GROCERY_MIN_ITEMS,
    support: int = GROCERY_SUPPORT,
    out_dir: str | None = None,
    method: str = "fpgrowth",
) -> DataFrame:
    """Frequent product sets among customer-day baskets of more than ``k`` products."""
    kept = its.filter_baskets(product_items(spark, tables_dir), k)
    return _mine(kept, support, out_dir, method)


# ---------------------------------------------------------------- rules and recommendations


def basket_association_rules(spark: SparkSession, tables_dir: str, support: int = GROCERY_SUPPORT) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift``: what at least half of a product set's buyers also take.

    Rules rest on the customer-day baskets that hold all of their products, at
    least ``support`` of them.
    """
    return its.association_rules(product_items(spark, tables_dir), support)


def recommended_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, score``: businesses not yet visited that are most like a user's own.

    Two businesses are as alike as the share of either's users that both have;
    a score sums the likeness to all businesses that the user visited.
    """
    return its.recommended_items(user_items(spark, tables_dir), k).select(
        F.col("basket_id").alias("user_id"), "rank", F.col("item").alias("business_id"), "score"
    )


# ---------------------------------------------------------------- SQL statements


def itemsets_sql(basket_items_sql: str, support: int, max_levels: int = 8) -> str:
    """DuckDB text of all frequent itemsets of up to ``max_levels`` items, ranked.

    Level k+1 extends each basket's occurrences of frequent k-sets by a larger
    item of the same basket; a statement, not a plan, so enumeration is fine.
    """
    parts = [
        f"bi AS (SELECT DISTINCT basket_id AS b, item AS i FROM {basket_items_sql})",
        f"l1 AS (SELECT [i] AS items, count(*) AS support FROM bi GROUP BY i HAVING count(*) >= {support})",
        "o1 AS (SELECT b, [i] AS items, i AS last FROM bi WHERE [i] IN (SELECT items FROM l1))",
    ]
    for k in range(1, max_levels):
        parts.append(
            f"l{k + 1} AS (SELECT list_append(o.items, bi.i) AS items, count(*) AS support "
            f"FROM o{k} o JOIN bi ON o.b = bi.b AND bi.i > o.last GROUP BY 1 HAVING count(*) >= {support})"
        )
        parts.append(
            f"o{k + 1} AS (SELECT o.b, list_append(o.items, bi.i) AS items, bi.i AS last "
            f"FROM o{k} o JOIN bi ON o.b = bi.b AND bi.i > o.last "
            f"WHERE list_append(o.items, bi.i) IN (SELECT items FROM l{k + 1}))"
        )
    union = " UNION ALL ".join(f"SELECT items, support FROM l{k}" for k in range(1, max_levels + 1))
    return (
        "WITH " + ",\n".join(parts) + f",\nall_sets AS ({union})\n"
        "SELECT row_number() OVER (ORDER BY len(items), items) AS rank, items, "
        "CAST(len(items) AS INTEGER) AS size, support FROM all_sets"
    )


_USER_ITEMS = f"(SELECT user_id AS basket_id, business_id AS item FROM {_VISITS})"
_BUSINESS_ITEMS = f"(SELECT business_id AS basket_id, user_id AS item FROM {_VISITS})"
_KEPT_PRODUCTS = f"""(SELECT basket_id, product_id AS item FROM {_CLEANED}
  WHERE basket_id IN (SELECT basket_id FROM {_CLEANED} GROUP BY basket_id
                      HAVING count(DISTINCT product_id) > {GROCERY_MIN_ITEMS}))"""

INTERACTION_ITEMSETS_SQL = itemsets_sql(_USER_ITEMS, VISIT_SUPPORT)
SON_ITEMSETS_SQL = INTERACTION_ITEMSETS_SQL
BUSINESS_ITEMSETS_SQL = itemsets_sql(_BUSINESS_ITEMS, VISIT_SUPPORT)
BASKET_ITEMSETS_SQL = itemsets_sql(_KEPT_PRODUCTS, GROCERY_SUPPORT)
FREQUENT_ITEMSETS_UP_TO_SIZE_SQL = itemsets_sql(_USER_ITEMS, VISIT_SUPPORT, max_levels=MAX_SIZE)

_PREV_LEVEL = f"(SELECT items FROM ({itemsets_sql(_USER_ITEMS, VISIT_SUPPORT, CANDIDATE_LEVEL - 1)}) WHERE size = {CANDIDATE_LEVEL - 1})"

JOINED_CANDIDATES_SQL = f"""
SELECT DISTINCT list_sort(list_distinct(list_concat(a.items, b.items))) AS items
FROM {_PREV_LEVEL} a JOIN {_PREV_LEVEL} b ON a.items < b.items
WHERE len(list_distinct(list_concat(a.items, b.items))) = {CANDIDATE_LEVEL}
"""

APRIORI_CANDIDATES_SQL = f"""
WITH prev AS {_PREV_LEVEL}, cands AS ({JOINED_CANDIDATES_SQL})
SELECT items FROM cands c
WHERE NOT EXISTS (
  SELECT 1 FROM range(1, {CANDIDATE_LEVEL} + 1) r(pos)
  WHERE list_filter(c.items, lambda x, i: i != r.pos) NOT IN (SELECT items FROM prev))
"""

ITEMSET_SUPPORT_COUNTS_SQL = f"""
WITH cands AS ({APRIORI_CANDIDATES_SQL}),
     baskets AS (SELECT basket_id, list(DISTINCT item) AS items FROM {_USER_ITEMS} GROUP BY basket_id)
SELECT c.items, CAST((SELECT count(*) FROM baskets b WHERE list_has_all(b.items, c.items)) AS BIGINT) AS support
FROM cands c
"""

RECOMMENDED_BUSINESSES_SQL = """
WITH v AS (SELECT DISTINCT user_id AS u, business_id AS b FROM visits WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')),
n AS (SELECT b, count(*) AS n FROM v GROUP BY b),
alike AS (
  SELECT x.b AS b, y.b AS c, count(*) / (any_value(nx.n) + any_value(ny.n) - count(*)) AS likeness
  FROM v x JOIN v y ON x.u = y.u AND x.b != y.b JOIN n nx ON nx.b = x.b JOIN n ny ON ny.b = y.b GROUP BY 1, 2),
scores AS (SELECT v.u, alike.c, sum(likeness) AS score FROM v JOIN alike USING (b) GROUP BY 1, 2)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, c) AS INTEGER) AS rank, c AS business_id, score
FROM scores ANTI JOIN v ON v.u = scores.u AND v.b = scores.c QUALIFY rank <= 10
"""

BASKET_ASSOCIATION_RULES_SQL = f"""
WITH sets AS ({itemsets_sql(f"(SELECT basket_id, product_id AS item FROM {_CLEANED})", GROCERY_SUPPORT)}),
rules AS (SELECT items, support, unnest(items) AS consequent FROM sets WHERE size > 1),
parted AS (SELECT list_filter(items, lambda x: x != consequent) AS antecedent, consequent, support FROM rules)
SELECT antecedent, consequent, p.support, p.support / a.support AS confidence,
       p.support / a.support * (SELECT count(DISTINCT basket_id) FROM {_CLEANED}) / c.support AS lift
FROM parted p JOIN sets a ON a.items = p.antecedent JOIN sets c ON c.items = [p.consequent]
WHERE 2 * p.support >= a.support
"""
