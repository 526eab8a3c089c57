"""Web addresses judged by host and path rules held in Bloom filter cascades.

A cascade answers "is this key listed?" exactly for every key of a known
universe, here the candidate keys of the corpus itself. Its first filter holds
the listed keys, the second the universe's keys that the first lets through by
mistake, the third the listed keys that the second mistakes, and so on until
no mistake is left. Judging a page then only tests bits; it needs no join.

A key is a host suffix of whole labels followed by a path prefix. The longest
listed key of a page decides; of two equally long ones that with the longer
host. Addresses that are null or lack ``://`` have an empty host and path and
match no rule. Pages without a rule are allowed. Repeated rows are judged
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bloom import BITS_PER_KEY, build_cascade
from quarry.session import cut_lineage, table_path

#: The query's rules: host, path prefix, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``, both empty where the address has none."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def judge_urls(pages: DataFrame, rules: DataFrame, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page under ``rules`` (host, path, verdict: allow or block)."""
    listed = cut_lineage(rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict"))
    # Rules of one shape have as many host labels and as long a path: a few dozen shapes, however long the list.
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    addressed = with_host_and_path(pages.select("page_id", "url")).drop("url")
    labels = F.size(F.split("host", r"\."))
    keys = [
        F.when(
            (labels >= s["labels"]) & (F.length("path") >= s["length"]),
            F.struct(
                (F.length(F.substring_index("host", ".", -s["labels"])) + s["length"]).alias("length"),
                F.lit(s["labels"]).alias("labels"),
                F.concat(F.substring_index("host", ".", -s["labels"]), F.substring(F.col("path"), 1, s["length"])).alias("key"),
            ),
        )
        for s in shapes
    ]
    if not keys:
        return addressed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    candidates = F.filter(F.array(*keys), lambda c: c.isNotNull())
    universe = addressed.select(F.explode(F.transform(candidates, lambda c: c["key"])).alias("key"))
    known = build_cascade(listed, universe, bits_per_key)
    blocked = build_cascade(listed.where("verdict = 'block'"), listed, bits_per_key)
    rule = F.array_max(F.filter(candidates, lambda c: known.holds(c["key"])))["key"]
    return addressed.withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block").otherwise("allow")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), rules)
