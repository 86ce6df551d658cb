"""Tag analytics for a Q&A site: popularity, co-occurrence and answer activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmill.functions.dates import utc_date, utc_period_start
from shelfmill.operators.components import label_components
from shelfmill.operators.itemsets import (
    Baskets,
    FrequentSets,
    apply_association_rules,
    item_counts,
    pair_counts,
)
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import (
    latest_per_key,
    build_rank_lookup,
    top_n_per_group,
)
from shelfmill.operators.quantiles import flag_median_rows, median
from shelfmill.operators.sketches import distinct_estimate, distinct_sketch
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import publish

MIN_SUPPORT = 0.002
MIN_BASKETS = 3
MIN_CONFIDENCE = 0.5


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by post_id, keeping the most recently fetched record."""
    return latest_per_key(posts, ["post_id"], ["fetched_at"])


def get_tagged_questions(posts: DataFrame) -> DataFrame:
    """Return questions that have at least one tag, with tags sorted, deduplicated and stripped of nulls."""
    cleaned = posts.withColumn(
        "tags",
        F.sort_array(F.array_except("tags", F.array(F.lit(None).cast("string")))),
    )
    return cleaned.filter((F.col("post_type") == "question") & (F.size("tags") > 0))


def build_tag_baskets(posts: DataFrame) -> Baskets:
    """Build one basket of tags from the latest version of each tagged question."""
    return Baskets.of(
        get_tagged_questions(get_latest_posts(posts)).select("post_id", "tags")
    )


def _explode_tags(questions: DataFrame) -> DataFrame:
    return questions.withColumn("tag", F.explode("tags"))


def rank_topics(posts: DataFrame) -> DataFrame:
    """Aggregate questions, views, score and favorites per tag, and rank tags by question count and by views."""
    sum_columns = {
        "total_views": "view_count",
        "total_score": "score",
        "total_favorites": "favorite_count",
    }
    totals = (
        F.zeroifnull(F.sum(column)).alias(name) for name, column in sum_columns.items()
    )
    tag_stats = materialize(
        _explode_tags(get_tagged_questions(get_latest_posts(posts)))
        .groupBy("tag")
        .agg(F.count("*").alias("n_questions"), *totals)
    )
    use_ranks, view_ranks = run_concurrently(
        posts.sparkSession,
        lambda: build_rank_lookup(tag_stats, "n_questions", "use_rank"),
        lambda: build_rank_lookup(tag_stats, "total_views", "view_rank"),
    )
    ranked = view_ranks.join(
        use_ranks.join(tag_stats, ["n_questions"]), ["total_views"]
    )
    return ranked.select(*tag_stats.columns, "use_rank", "view_rank")


def run_topics(posts: DataFrame, output: str) -> DataFrame:
    """Rank the tags in a posts extract and write the result as the table `<output>/topics`."""
    return publish(rank_topics(posts), f"{output}/topics")


def compute_quarterly_trend(posts: DataFrame) -> DataFrame:
    """Compute each tag's question count, share and rank per UTC quarter, plus its share in the previous quarter."""
    quarter = utc_period_start("created_at", "quarter").alias("quarter_start")
    # Append a null sentinel tag to every question so the same aggregation also computes quarterly totals.
    tag_or_total = F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias(
        "tag"
    )
    question_tags = get_tagged_questions(get_latest_posts(posts)).select(
        tag_or_total, quarter
    )
    counts = materialize(
        question_tags.groupBy("tag", "quarter_start").agg(
            F.count("*").alias("n_questions")
        )
    )
    tag_counts = counts.filter(F.isnotnull("tag"))
    totals, ranks = run_concurrently(
        posts.sparkSession,
        lambda: Lookup.of(
            counts.filter(F.isnull("tag")).select(
                "quarter_start", F.col("n_questions").alias("n_all")
            )
        ),
        lambda: build_rank_lookup(
            tag_counts, "n_questions", "use_rank", by=["quarter_start"]
        ),
    )

    # A tag has at most one row per quarter, so window partition size is bounded by the number of quarters.
    prev_row = F.lag(F.struct("quarter_start", "n_questions")).over(
        Window.partitionBy("tag").orderBy("quarter_start")
    )
    trend = tag_counts.withColumns(
        {"previous_start": F.add_months("quarter_start", -3), "last_use": prev_row}
    )
    trend = ranks.join(
        totals.join(trend, ["quarter_start"]), ["quarter_start", "n_questions"]
    )
    trend = totals.renamed(quarter_start="previous_start", n_all="n_all_before").join(
        trend, ["previous_start"]
    )
    is_consecutive = F.col("last_use.quarter_start") == F.col("previous_start")
    return trend.select(
        "tag",
        "quarter_start",
        "n_questions",
        (F.col("n_questions") / F.col("n_all")).alias("share"),
        (
            F.when(is_consecutive, F.col("last_use.n_questions")).otherwise(0)
            / F.col("n_all_before")
        ).alias("previous_share"),
        "use_rank",
    )


def summarize_answer_activity(posts: DataFrame) -> DataFrame:
    """Count questions, answered questions and answers per tag, and compute the median time to first answer."""
    latest_posts = materialize(
        get_latest_posts(posts).select(
            "post_id", "post_type", "parent_id", "tags", "created_at"
        )
    )
    answers = (
        latest_posts.filter(F.col("post_type") == "answer")
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(F.count("*").alias("n_answers"), F.min("created_at").alias("answered_at"))
    )
    delay = F.unix_micros("answered_at") - F.unix_micros("created_at")
    wait_counts = (
        _explode_tags(
            get_tagged_questions(latest_posts).join(answers, "post_id", "left")
        )
        .groupBy("tag", F.when(delay < 0, 0).otherwise(delay).alias("wait_micros"))
        .agg(
            F.count("*").alias("n_questions"),
            F.count("answered_at").alias("n_answered"),
            F.zeroifnull(F.sum("n_answers")).alias("n_answers"),
        )
    )
    totals = (
        F.sum(name).alias(name) for name in ("n_questions", "n_answered", "n_answers")
    )
    flagged = flag_median_rows(wait_counts, ["tag"], "wait_micros", weight="n_answered")
    return flagged.groupBy("tag").agg(
        *totals, (median("wait_micros") / 1e6).alias("median_wait_seconds")
    )


def _jaccard_similarity() -> Column:
    """Compute Jaccard similarity on `pair_counts` output: questions with both tags over questions with either."""
    return F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))


def find_closest_tags(
    posts: DataFrame, n: int, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return each tag's top `n` related tags by Jaccard similarity, requiring at least `min_baskets` co-occurrences."""
    baskets = build_tag_baskets(posts)
    pairs = pair_counts(baskets, Lookup.of(item_counts(baskets)), min_baskets)
    symmetric_pairs = F.expr("stack(2, item_a, item_b, item_b, item_a)").alias(
        "tag", "related_tag"
    )
    candidates = pairs.select(
        symmetric_pairs, "n_both", _jaccard_similarity().alias("overlap")
    )
    return top_n_per_group(
        candidates, [F.desc("overlap"), "related_tag"], n, by=["tag"]
    )


def group_tags(
    posts: DataFrame, min_baskets: int = MIN_BASKETS, min_similarity: float = 0.1
) -> DataFrame:
    """Cluster tags into topics, returning each tag with its topic and the topic's tag and question counts.

    Two tags share an edge if they co-occur in at least `min_baskets` questions and their Jaccard similarity
    is at least `min_similarity`. Each connected component is a topic, named after its most frequent tag.
    """
    baskets = build_tag_baskets(posts)
    counts = Lookup.of(item_counts(baskets))
    edges = (
        pair_counts(baskets, counts, min_baskets)
        .filter(_jaccard_similarity() >= min_similarity)
        .select("item_a", "item_b")
    )
    topics = Lookup.of(
        label_components(counts.rows, "item", "n_baskets", edges).drop("n_baskets")
    )

    question_topics = topics.join(
        baskets.rows.select("basket_id", F.explode("items").alias("item")),
        ["item"],
        "inner",
    )
    topic_counts = Lookup.of(
        question_topics.groupBy("group_name").agg(
            F.count_distinct("basket_id").alias("n_questions")
        )
    )
    grouped = topic_counts.join(topics.rows, ["group_name"], "inner").select(
        "item", "group_name", "group_size", "n_questions"
    )
    return grouped.toDF("tag", "topic", "n_tags", "n_questions")


def estimate_askers_per_tag(posts: DataFrame) -> DataFrame:
    """Count questions and estimate distinct askers per tag and UTC year, merging the sketches into an 'all' rollup."""
    yearly_sketches = (
        _explode_tags(get_tagged_questions(get_latest_posts(posts)))
        .groupBy("tag", F.year(utc_date("created_at")).alias("year"))
        .agg(
            F.count("*").alias("n_questions"),
            distinct_sketch("owner_id").alias("askers"),
        )
    )
    labelled = yearly_sketches.withColumn(
        "year_label", F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    )
    return labelled.groupBy("tag", "year_label").agg(
        F.sum("n_questions").alias("n_questions"),
        distinct_estimate("askers").alias("approx_askers"),
    )


def popular_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank tags by question count and by views, and write the result as a table."""
    return run_topics(
        read_table(spark, data_dir, "posts"),
        output or new_staging_path(spark, "topics"),
    )


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of any size from question tags."""
    baskets = build_tag_baskets(read_table(spark, data_dir, "posts"))
    itemsets = FrequentSets.mine(baskets, min_support, MIN_BASKETS)
    return itemsets.sets.select(
        F.array_join("itemset", " ").alias("tag_set"),
        F.size("itemset").alias("n_tags"),
        "n_baskets",
        (F.col("n_baskets") / itemsets.n_baskets).alias("support"),
    )


def tag_association_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine tag association rules with support, confidence and lift, and write them as a table."""
    baskets = build_tag_baskets(read_table(spark, data_dir, "posts"))
    rules = FrequentSets.mine(baskets, min_support, MIN_BASKETS).rules(min_confidence)
    formatted = rules.withColumns(
        {side: F.array_join(side, " ") for side in ("antecedent", "consequent")}
    )
    return publish(formatted, f"{output or new_staging_path(spark, 'topics')}/rules")


def suggest_tags(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest additional tags for each question using mined association rules."""
    baskets = build_tag_baskets(read_table(spark, data_dir, "posts"))
    rules = FrequentSets.mine(baskets, min_support, MIN_BASKETS).rules(min_confidence)
    return apply_association_rules(baskets, rules).withColumnsRenamed(
        {"basket_id": "post_id", "item": "tag"}
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of tags."""
    baskets = build_tag_baskets(read_table(spark, data_dir, "posts"))
    pairs = pair_counts(baskets, Lookup.of(item_counts(baskets)))
    lift = (
        F.col("n_both")
        * float(baskets.n_baskets)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.withColumn("lift", lift).withColumnsRenamed(
        {"item_a": "tag_a", "item_b": "tag_b"}
    )


def related_tags(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each tag's top `n` related tags by Jaccard similarity."""
    return find_closest_tags(read_table(spark, data_dir, "posts"), n)


def tag_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter usage trend for each tag."""
    return compute_quarterly_trend(read_table(spark, data_dir, "posts"))


def tag_answer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize answered question counts and time to first answer per tag."""
    return summarize_answer_activity(read_table(spark, data_dir, "posts"))


def topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags into broader topics."""
    return group_tags(read_table(spark, data_dir, "posts"))


def approx_tag_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct askers per tag."""
    return estimate_askers_per_tag(read_table(spark, data_dir, "posts"))
