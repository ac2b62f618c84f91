"""Maintenance of the product spelling dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_start
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.functions.text import trim_whitespace
from sharetrail.operators.components import connected_components, build_star_edges
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.similarity import join_within_distance, one_edit_patterns
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.runtime import checkpoint_dataframe


def count_spellings(records: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``last_date`` per trimmed ``spelling``, pre-aggregating to trim only distinct names."""
    non_null = records.filter("product_name IS NOT NULL")
    raw_counts = non_null.groupBy("product_name").agg(
        F.count("*").alias("row_count"), F.max("date").alias("last_date")
    )
    return raw_counts.groupBy(trim_whitespace("product_name").alias("spelling")).agg(
        F.sum("row_count").alias("row_count"), F.max("last_date").alias("last_date")
    )


def find_unknown_spellings(
    records: DataFrame, dictionary: ProductDictionary
) -> DataFrame:
    """Summarize sales for each trimmed name missing from the dictionary. Null names are reported as empty strings."""
    unmatched = dictionary.resolve(records).filter("product_name IS NULL")
    return unmatched.groupBy(
        F.coalesce(trim_whitespace("raw_name"), F.lit("")).alias("spelling")
    ).agg(
        F.count("*").alias("row_count"),
        sum_or_zero("unit_sales").alias("unit_sales"),
        F.count_distinct("acct_id").alias("account_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def classify_entry_usage(
    records: DataFrame, dictionary: ProductDictionary
) -> DataFrame:
    """Label each spelling's first entry ``used`` or ``unused``, and any later entries ``repeated`` or ``conflict``."""
    active_entries = dictionary.winners().withColumnsRenamed(
        {"entry_id": "winner_id", "canonical": "winner_canonical"}
    )
    is_active = F.col("entry_id") == F.col("winner_id")
    status = (
        F.when(is_active & (F.col("row_count") > 0), "used")
        .when(is_active, "unused")
        .when(F.col("canonical") == F.col("winner_canonical"), "repeated")
        .otherwise("conflict")
    )
    entries = dictionary.entries.join(active_entries, "spelling").join(
        count_spellings(records), "spelling", "left"
    )
    return entries.select(
        "entry_id",
        "spelling",
        "canonical",
        status.alias("status"),
        zero_if_null(F.when(is_active, F.col("row_count"))).alias("row_count"),
        F.when(is_active, F.col("last_date")).alias("last_date"),
    )


def suggest_entries(
    records: DataFrame, dictionary: ProductDictionary, max_distance: int = 2
) -> DataFrame:
    """Match each unknown spelling to the nearest entry (first on ties) within ``max_distance`` edits, ignoring case."""
    unmatched = checkpoint_dataframe(
        _prepare_spellings_for_matching(records).join(
            dictionary.entries, "spelling", "left_anti"
        )
    )
    entries = dictionary.entries.withColumnRenamed("spelling", "nearest_spelling")
    candidates = join_within_distance(
        unmatched.select("spelling", F.lower("spelling").alias("folded")),
        "folded",
        entries.withColumn("folded_entry", F.lower("nearest_spelling")),
        "folded_entry",
        max_distance,
    )
    best_matches = candidates.groupBy("spelling").agg(
        F.min(F.struct("distance", "entry_id", "nearest_spelling", "canonical")).alias(
            "best"
        )
    )
    return unmatched.join(best_matches, "spelling", "left").select(
        "spelling",
        "row_count",
        "best.nearest_spelling",
        "best.canonical",
        "best.distance",
    )


def revise_dictionary(
    records: DataFrame, dictionary: ProductDictionary
) -> ProductDictionary:
    """Add all matches from :func:`suggest_entries` and reverse precedence so each spelling's last entry applies."""
    suggested = suggest_entries(records, dictionary).filter("canonical IS NOT NULL")
    reversed_entries = dictionary.entries.withColumn(
        "entry_id", F.bitwise_not("entry_id")
    )
    return ProductDictionary(
        checkpoint_dataframe(
            reversed_entries.union(suggested.select(F.lit(0), "spelling", "canonical"))
        )
    )


def compute_revision_impact(
    records: DataFrame, old_dictionary: ProductDictionary
) -> DataFrame:
    """Compare sales resolved with ``old_dictionary`` against the records' ``stored_name``, per product and month.

    Sales count as recovered if their name was previously unknown, and as moved if it mapped to a different product.
    """
    grouped = records.filter("date IS NOT NULL").groupBy(
        "product_name", "stored_name", month_start("date").alias("date")
    )
    sums = old_dictionary.resolve(
        grouped.agg(
            F.count("*").alias("sales"), sum_or_zero("unit_sales").alias("units")
        )
    )
    stack_expr = "stack(2, false, product_name, stored_name, true, stored_name, product_name) AS (is_new, product, other)"
    unpivoted = sums.selectExpr("date", "sales", "units", stack_expr).filter(
        "product IS NOT NULL"
    )
    measures = {
        "old_unit_sales": ("units", "NOT is_new"),
        "new_unit_sales": ("units", "is_new"),
        "recovered_count": ("sales", "is_new AND other IS NULL"),
        "recovered_units": ("units", "is_new AND other IS NULL"),
        "moved_in_count": ("sales", "is_new AND other != product"),
        "moved_out_count": ("sales", "NOT is_new AND other != product"),
    }
    return unpivoted.groupBy(F.col("product").alias("product_name"), "date").agg(
        *(
            sum_or_zero(F.when(F.expr(condition), F.col(col))).alias(name)
            for name, (col, condition) in measures.items()
        )
    )


def cluster_spellings(records: DataFrame) -> DataFrame:
    """Cluster spellings linked by chains of single edits, ignoring case. Name each after its most frequent spelling."""
    spellings = checkpoint_dataframe(
        _prepare_spellings_for_matching(records).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    patterns = one_edit_patterns(
        spellings.withColumn("folded", F.lower("spelling")), "folded", "node"
    )
    components = connected_components(build_star_edges(patterns, "pattern", "node"))
    members = spellings.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    cluster_name = F.min_by(
        "spelling", F.struct(-F.col("row_count"), "spelling")
    ).alias("cluster_name")
    clusters = with_group_aggregates(
        members,
        "component",
        "spelling",
        cluster_name,
        F.count("*").alias("cluster_size"),
    )
    return clusters.select("spelling", "row_count", "cluster_name", "cluster_size")


def _prepare_spellings_for_matching(records: DataFrame) -> DataFrame:
    """Repartition non-empty spelling counts across all cores, even if small: each row yields dozens of match keys."""
    counts = (
        count_spellings(records)
        .select("spelling", "row_count")
        .filter("spelling != ''")
    )
    return counts.repartition(
        records.sparkSession.sparkContext.defaultParallelism, "spelling"
    )
