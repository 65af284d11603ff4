"""Artist collaboration graph built from shared song credits.

A lineup is a distinct artist credit string. Artists in a small lineup are connected by pairwise edges.
To avoid a quadratic number of edges, a large lineup becomes a hub node with one edge per artist,
which gives the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.text import split_artist_names
from tunelift.operators.joins import lookup
from tunelift.operators.linear_systems import solve_symmetric
from tunelift.records.charts import first_record_per_song
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import materialized


def rank_collaborators(
    chart_entries: DataFrame, damping: float = 0.85, crowd: int = 8
) -> DataFrame:
    """Compute artist PageRank, weighting each edge by the number of songs that credit both artists.

    Lineups with more than ``crowd`` artists are represented as hub nodes.
    """
    credits = (
        first_record_per_song(chart_entries)
        .groupBy("artists")
        .agg(F.count("*").alias("n_songs"))
    )
    # Artist names never contain the separator, so this prefix keeps hub IDs from colliding with them.
    hub_id = F.concat(F.lit(", "), F.sha2("artists", 256))
    lineups = materialized(
        credits.select(
            hub_id.alias("hub"), split_artist_names("artists").alias("names"), "n_songs"
        )
    )
    lineups = lineups.withColumn("n_names", F.size("names"))
    artist_credits = lineups.select(
        F.explode("names").alias("artist"), "hub", "n_songs", "n_names"
    )
    hub_edges = artist_credits.filter(F.col("n_names") > crowd).select(
        "artist", "hub", "n_songs"
    )
    direct_edges = (
        lineups.filter(F.col("n_names") <= crowd)
        .withColumn("artist", F.explode("names"))
        .withColumn("partner", F.explode("names"))
        .filter("artist != partner")
        .groupBy("artist", "partner")
        .agg(F.sum("n_songs").alias("n_songs"))
    )
    artists = artist_credits.groupBy("artist").agg(
        F.sum("n_songs").alias("n_songs"),
        F.expr("greatest(sum(n_songs * (n_names - 1)), 1) AS degree"),
    )
    artist_stats = materialized(
        artists.join(
            _compute_unnormalized_pagerank(artists, direct_edges, hub_edges, damping),
            "artist",
        )
        .join(count_partners(direct_edges, hub_edges), "artist", "left")
        .fillna(0, ["n_partners"])
    )
    score = F.col("mass") / artist_stats.agg(F.sum("mass")).scalar()
    return artist_stats.select("artist", "n_songs", "n_partners", score.alias("score"))


def _compute_unnormalized_pagerank(
    artists: DataFrame, direct_edges: DataFrame, hub_edges: DataFrame, damping: float
) -> DataFrame:
    """Return each artist's unnormalized PageRank score as ``mass``.

    Given edge weights W and the diagonal degree matrix D, the scores are D u where (D - damping W) u = 1.
    This system is symmetric, and solving it takes far fewer iterations than power iteration.
    Each hub adds one unknown: the sum of u over its artists. Each artist's own term is subtracted from
    that sum to exclude self-loops.
    """
    damped_weight = damping * F.col("n_songs")
    symmetric_hub_edges = hub_edges.selectExpr(
        "stack(2, artist, hub, hub, artist) AS (node, neighbour)", "n_songs"
    )
    off_diagonal = symmetric_hub_edges.union(direct_edges).withColumn(
        "weight", -damped_weight
    )
    equations = (
        artists.selectExpr("artist AS node", "double(degree) AS diagonal")
        .union(hub_edges.select("artist", damped_weight))
        .groupBy("node")
        .agg(F.sum("diagonal").alias("diagonal"), F.lit(1).alias("target"))
        .union(hub_edges.select("hub", damped_weight, F.lit(0)).distinct())
    )
    solution = solve_symmetric(equations, off_diagonal).withColumnRenamed(
        "node", "artist"
    )
    return artists.join(solution, "artist").selectExpr(
        "artist", "degree * solution AS mass"
    )


def count_partners(direct_edges: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Count distinct collaborators (``n_partners``) from direct and hub edges, omitting artists with none.

    Artists with the same set of hubs form a group (``troupe``). Collaborators in the group's largest hub
    (``main``) are counted from its size alone. Its other hubs contribute only the groups outside that hub.
    A direct edge counts only if its endpoints share no hub.
    """
    with_hub_size = lookup(
        hub_edges, hub_edges.groupBy("hub").agg(F.count("*").alias("size")), ["hub"]
    )
    largest_hub = F.max(F.struct("size", F.col("hub").alias("main"))).alias("largest")
    artist_groups = with_hub_size.groupBy("artist").agg(
        F.bit_xor(F.xxhash64("hub")).alias("troupe"), largest_hub
    )
    artist_groups = materialized(artist_groups.select("artist", "troupe", "largest.*"))
    hub_groups = (
        lookup(hub_edges, artist_groups, ["artist"])
        .groupBy("hub", "troupe", "main")
        .count()
    )
    in_main_hub = hub_groups.selectExpr("hub AS main", "troupe AS other")

    other_hubs = hub_groups.filter("hub != main").drop("count")
    group_pairs = lookup(
        other_hubs,
        hub_groups.selectExpr("hub", "troupe AS other", "count AS n_met"),
        ["hub"],
    ).drop("hub")
    extra_pairs = lookup(
        group_pairs, in_main_hub, ["main", "other"], "left_anti"
    ).distinct()
    extra_counts = lookup(
        artist_groups,
        extra_pairs.groupBy("troupe").agg(F.sum("n_met").alias("n")),
        ["troupe"],
    )

    partner_groups = artist_groups.selectExpr("artist AS partner", "troupe AS other")
    with_groups = lookup(
        lookup(direct_edges, artist_groups, ["artist"], "left"),
        partner_groups,
        ["partner"],
        "left",
    )
    direct_only = lookup(
        lookup(with_groups, in_main_hub, ["main", "other"], "left_anti"),
        extra_pairs,
        ["troupe", "other"],
        "left_anti",
    )
    counts = extra_counts.select("artist", "n").union(
        artist_groups.selectExpr("artist", "size - 1")
    )
    return (
        counts.union(direct_only.select("artist", F.lit(1)))
        .groupBy("artist")
        .agg(F.sum("n").alias("n_partners"))
    )


@report
def artist_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank charting artists by their centrality in the collaboration graph."""
    return rank_collaborators(read_table(spark, data_dir, "chart_entries"))
