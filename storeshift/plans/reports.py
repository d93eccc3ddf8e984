"""Audits of a catalog export run before the migration: problems, sizes, inventories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeshift.functions import catalog as C
from storeshift.functions.text import decode_entities, has_edge_ws, strip_ws
from storeshift.functions.vectorized import nfkc_flags
from storeshift.operators.ranking import top_k_per_group
from storeshift.schemas import CATALOG_COLUMNS
from storeshift.session import stage_table
from storeshift.sources import tables


def _product_lines(lines: DataFrame) -> DataFrame:
    """Base-language non-variation lines (null SKU and null type included)."""
    return lines.where(~C.is_localized() & ~C.is_variation())


# --- line problems --------------------------------------------------------------------

def flag_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog line with the array of its problems (possibly empty)."""
    raw = tables.select_lines(tables.read_table(spark, data_dir, "catalog_rows"), [*CATALOG_COLUMNS, "attributes"])
    others = [c for c in raw.columns if c != "id"]
    lines = raw.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"),
                                  *[F.first(c).alias(c) for c in others])
    parents = (lines.where(~C.is_variation() & ~C.is_localized() & F.col("sku").isNotNull())
               .select(F.col("blog_id").alias("_pb"), F.col("sku").alias("_psku")).distinct()
               .withColumn("_has_parent", F.lit(True)))
    keyed = lines.withColumn("_pkey", C.parent_key())
    joined = keyed.join(parents, (keyed["blog_id"] == parents["_pb"]) &
                        (keyed["_pkey"] == parents["_psku"]), "left")
    sku, name, typ = F.col("sku"), F.col("name"), F.col("type")
    checks: list[tuple[str, Column]] = [
        ("repeated_line", F.col("_copies") > 1),
        ("null_sku", sku.isNull()),
        ("sku_without_colon", sku.isNotNull() & ~sku.contains(":")),
        ("ref_name", C.has_ref_error(name)),
        ("null_name", name.isNull()),
        ("no_attributes", ~C.has_attributes()),
        ("unknown_type", typ.isNull() | ~typ.isin(*C.KNOWN_TYPES)),
        ("orphan_variation", C.is_variation() & F.col("_has_parent").isNull()),
        ("missing_price", typ.isin("variation", "simple") & F.col("regular_price").isNull()),
        ("sale_above_regular", F.coalesce(F.col("sale_price") > F.col("regular_price"), F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]),
                        lambda p: p.isNotNull())
    return joined.select(*CATALOG_COLUMNS, problems.alias("problems"))


def quarantine_catalog_lines(spark: SparkSession, data_dir: str, quarantine_dir: str) -> DataFrame:
    """Write lines with any problem to a side table; returns the written table."""
    flagged = flag_catalog_lines(spark, data_dir).where(F.size("problems") > 0)
    flagged.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def catalog_quality_report(spark: SparkSession, data_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """One row per (line, problem) over the whole catalog.

    With ``quarantine_dir`` the problem lines are first written there as a side table
    and the report is read from it.
    """
    if quarantine_dir:
        flagged = quarantine_catalog_lines(spark, data_dir, quarantine_dir)
    else:
        flagged = flag_catalog_lines(spark, data_dir)
    return flagged.select("id", "blog_id", F.explode("problems").alias("problem"))


# --- categories, names, vendors, SKUs -------------------------------------------------

def path_prefixes(categories: Column) -> Column:
    """All prefixes of a line's category paths, each an array of names."""
    def clean_names(path: Column) -> Column:
        names = F.transform(F.split(path, ">"), lambda n: decode_entities(strip_ws(n)))
        cut = F.array_position(names, "")
        length = F.when(cut == 0, F.size(names)).otherwise(cut - 1)
        prefixes = F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
                               lambda d: F.slice(names, 1, d))
        return F.when(length >= 1, prefixes).otherwise(F.array().cast("array<array<string>>"))
    return F.flatten(F.transform(F.split(categories, ","), clean_names))


def category_nodes(lines: DataFrame) -> DataFrame:
    """The lines with ``node``, the names of a category-path prefix, once for every such prefix."""
    others = [c for c in lines.columns if c != "categories"]
    return lines.select(*others, F.explode(F.array_distinct(path_prefixes(F.col("categories")))).alias("node"))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's category hierarchy with the number of products at or below each node."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "categories"])
    nodes = category_nodes(_product_lines(lines).where(F.col("categories").isNotNull()))
    counts = nodes.groupBy("blog_id", "node").agg(F.count(F.lit(1)).alias("products"))
    depth = F.size("node")
    return counts.select(
        "blog_id", F.array_join("node", " > ").alias("path"),
        F.element_at("node", -1).alias("name"), depth.cast("int").alias("depth"),
        F.when(depth > 1, F.array_join(F.slice("node", 1, depth - 1), " > ")).alias("parent_path"),
        "products")


def top_repeated_names(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per site, the k product names held by the most products (two or more)."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "name"])
    named = _product_lines(lines).where(F.col("name").isNotNull() & ~C.has_ref_error(F.col("name")))
    counts = named.groupBy("blog_id", "name").agg(F.count(F.lit(1)).alias("products")) \
        .where(F.col("products") >= 2)
    ranked = top_k_per_group(counts, ["blog_id"], [F.col("products").desc(), F.col("name").asc()],
                             k, salt_col="name")
    return ranked.select("blog_id", "name", F.col("rank").cast("int"), "products")


def vendor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors (Manufacturer attribute) each site would bring, with product counts."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "name", "attributes"])
    kept = _product_lines(lines).where(~C.has_ref_error(F.col("name")))
    vendors = kept.select("blog_id", "id", F.explode(F.array_distinct(C.attribute_values("Manufacturer")))
                          .alias("vendor"))
    return vendors.groupBy("blog_id", "vendor").agg(F.count(F.lit(1)).alias("products"))


def duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs held by two or more products of one site."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku"]) \
        .where(F.col("sku").isNotNull())
    grouped = lines.groupBy("blog_id", "sku").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.when(~C.is_variation(), 1)).alias("parents"))
    return grouped.where(F.col("_n") > 1).select(
        "blog_id", "sku", "ids", "parents", F.col("sku").contains(C.LOCALE_MARKER).alias("french"))


def migration_volume_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines, products, variations, French copies, members and profiles per site."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku"])
    catalog = lines.groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(C.is_variation(), 1)).alias("variations"),
        F.count(F.when(~C.is_variation() & ~C.is_localized(), 1)).alias("parents"),
        F.count(F.when(C.is_localized(), 1)).alias("french"))
    members = tables.site_members(spark, data_dir, columns=[])
    profiled = tables.read_table(spark, data_dir, "customer_profiles").select("user_id").distinct() \
        .withColumn("_p", F.lit(1))
    people = members.join(profiled, "user_id", "left").groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("_p").alias("with_profile"))
    sites = tables.sites(spark, data_dir).select("blog_id").distinct()
    out = sites.join(catalog, "blog_id", "left").join(people, "blog_id", "left")
    cols = ["lines", "parents", "variations", "french", "members", "with_profile"]
    return out.select("blog_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def description_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per site: description count and approximate 50/95/99th percentiles of length."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "description"]) \
        .where(F.col("description").isNotNull())
    sized = lines.select("blog_id", F.length("description").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.95, 0.99], accuracy)
    agg = sized.groupBy("blog_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"),
                                       F.max("n").alias("max_length"))
    return agg.select("blog_id", "lines", *[F.col("_q")[i].cast("bigint").alias(name)
                                            for i, name in enumerate(["p50", "p95", "p99"])],
                      F.col("max_length").cast("bigint"))


def approx_distinct_tags_by_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct normalized tags per site (HyperLogLog++)."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "categories", "tags"])
    glued = F.concat(F.coalesce("categories", F.lit("")), F.coalesce("tags", F.lit("")))
    tokens = F.transform(F.split(glued, "[>,]"), lambda t: decode_entities(strip_ws(t)))
    toks = _product_lines(lines).select("blog_id", F.explode(tokens).alias("tag")) \
        .where(F.col("tag") != "")
    counted = toks.groupBy("blog_id").agg(F.approx_count_distinct("tag", rsd).alias("tags"))
    present = _product_lines(lines).select("blog_id").distinct()
    return present.join(counted, "blog_id", "left") \
        .select("blog_id", F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"))


# --- product name audit ---------------------------------------------------------------

_is_nfkc = F.pandas_udf(nfkc_flags, T.BooleanType())


MAX_TITLE_LENGTH = 255


def name_issue_checks(name: Column) -> list[tuple[str, Column]]:
    return [
        ("edge_space", has_edge_ws(name)),
        ("control_char", name.rlike(r"\p{Cc}")),
        ("double_space", name.contains("  ")),
        ("entity", name.rlike(r"&([A-Za-z]+|#[0-9]+|#[xX][0-9A-Fa-f]+);")),
        # only names outside ASCII can differ from their NFKC form
        ("not_nfkc", F.coalesce(~_is_nfkc(F.when(name.rlike(r"[^\x00-\x7F]"), name)), F.lit(False))),
        ("ref_error", name.contains(C.REF_ERROR)),
        ("long", F.length(name) > MAX_TITLE_LENGTH),
    ]


def name_text_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (line, issue) for product names with text problems."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "name"]) \
        .where(F.col("name").isNotNull())
    name = F.col("name")
    issues = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in name_issue_checks(name)]),
                      lambda x: x.isNotNull())
    return lines.select("id", "blog_id", F.explode(issues).alias("issue"), "name")


# --- near-duplicate products ----------------------------------------------------------

def near_duplicates(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate pairs among distinct catalog lines (see ``near_duplicate_products``)."""
    from storeshift.operators.similarity import shingles, similar_pairs, words
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit("")))
    # words get their own column so the n-gram lambda reads it instead of re-splitting
    tokens = _product_lines(lines).select("id", "blog_id", words(text).alias("words"))
    docs = tokens.select("id", "blog_id", shingles(F.col("words")).alias("set")).where(F.size("set") > 0)
    return similar_pairs(docs, "blog_id", threshold).select("blog_id", "id_a", "id_b", "similarity")


def near_duplicate_products(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of English products of one site with nearly the same name and description.

    Likely double listings to merge before migration. Similarity is the Jaccard index
    of the word 3-gram sets of lower-cased name + description with HTML tags removed.
    Candidates come from MinHash banding (every pair at 0.9 or above is found with
    near certainty) and are scored exactly, so no pair under ``threshold`` appears.
    """
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "name", "description"])
    return near_duplicates(lines, threshold)


# --- category suggestions -------------------------------------------------------------

def full_category_paths(categories: Column) -> Column:
    """The distinct full category paths of a line; null without categories."""
    nodes = path_prefixes(categories)
    # a node is a full path when it is no other node's proper prefix on the same line
    shorter = F.transform(F.filter(nodes, lambda n: F.size(n) > 1),
                          lambda n: F.array_join(F.slice(n, 1, F.size(n) - 1), " > "))
    return F.array_except(F.transform(nodes, lambda n: F.array_join(n, " > ")), shorter)


def suggest_categories(lines: DataFrame) -> DataFrame:
    """Category suggestions for uncategorized product lines, from the categorized lines
    of the same site (see ``category_suggestion``)."""
    from storeshift.operators import classify
    from storeshift.operators.similarity import words
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit("")))
    hashed = F.array_distinct(F.transform(words(text), lambda w: F.xxhash64(w)))
    # one pass over the texts: training, suggestions and the result all read the staged words
    docs = stage_table(_product_lines(lines).select(
        "blog_id", "id", "sku", "name", hashed.alias("words"), full_category_paths(F.col("categories")).alias("labels")),
        "category-words")
    best = classify.predict(docs.where("labels is null"), classify.train(docs.where("size(labels) > 0"), "blog_id"),
                            "blog_id")
    return docs.select("blog_id", "id", "sku", "name").join(best, ["blog_id", "id"]).select(
        "blog_id", "id", "sku", "name", F.col("label").alias("suggested_category"),
        F.round("score", 6).alias("score"), "shared_words")


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category path for each English product exported without categories.

    A naive Bayes model per site learns from the words of the names and descriptions
    of the site's categorized products (each full category path is a label) and
    proposes the most likely of the site's paths. Only sites without any categorized product give no row.
    """
    lines = tables.catalog_lines(spark, data_dir, ["id", "blog_id", "type", "sku", "name", "description",
                                                   "categories"], only=~C.is_localized() & ~C.is_variation())
    return suggest_categories(lines)
