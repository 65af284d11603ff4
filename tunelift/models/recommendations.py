"""Track recommendations for channels, using collaborative filtering with MinHash LSH.

To avoid pairwise comparison of channels or tracks, MinHash assigns each channel to several buckets.
Two channels collide with a probability equal to the Jaccard similarity of their track sets. Each
bucket votes for every track that its members use. A track's score for a channel is the mean vote of
the channel's buckets plus the track's global popularity.

The result is the exact top N by that score, but only a prefix of each bucket's ranked list is scanned
(Fagin's threshold algorithm). A channel's scan depth grows only while an unread track could reach its top N.
Each prefix is joined to its channels as a single row of arrays, and only the candidates are expanded into rows.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelift.catalog import report
from tunelift.functions.numbers import zero_if_null
from tunelift.functions.times import MICROS_PER_DAY
from tunelift.operators.joins import shuffled_lookup
from tunelift.operators.ordered import with_row_index
from tunelift.operators.ranking import top_per_key
from tunelift.records.events import TRACK_KEYS, uploads, filter_events_with_tracks
from tunelift.records.history import split_by_time
from tunelift.shipping import ship_package
from tunelift.sources.tables import read_table
from tunelift.storage.workspace import IntermediateTables, materialized

BUCKETS_PER_CHANNEL = 16
HALF_LIFE_DAYS = 10

# Interest is stored as a fixed-point integer (millionths), so that sums and ties are deterministic across runs.
_INTEREST_SCALE = 1_000_000
# Additive smoothing: this many zero-interest members are added to each bucket to shrink the votes of small buckets.
_SMOOTHING_PSEUDOCOUNT = 5
_BUCKET_KEYS = ["hash_no", "emblem"]
# Each task receives the popularity of this many top tracks, which bounds all others. Only affects performance.
_MAX_POPULAR_TRACKS = 4096
# If a channel needs more vote lookups than this multiple of the scan depth, scanning deeper is cheaper.
_LOOKUPS_PER_RANK = 4
_CANDIDATE_SCHEMA = (
    "track_no bigint, seen bigint, unread array<struct<hash_no int, emblem bigint>>"
)


def suggest_tracks(
    track_usage: DataFrame, n: int = 5, first_depth: int = 24
) -> DataFrame:
    """Return the top ``n`` tracks that each channel has not used, given rows of channel_id, track and published_at.

    ``first_depth`` is the initial scan depth for each bucket's ranked list. It only affects performance.
    """
    published_micros = F.unix_micros("published_at")
    latest_micros, n_channels = track_usage.agg(
        F.max(published_micros), F.count_distinct("channel_id")
    ).first()
    half_lives = (F.lit(latest_micros) - F.max(published_micros)) / (
        HALF_LIFE_DAYS * MICROS_PER_DAY
    )
    interests = track_usage.groupBy("channel_id", *TRACK_KEYS).agg(
        F.ceil(_INTEREST_SCALE * F.pow(0.5, half_lives)).alias("interest")
    )
    totals = interests.groupBy(*TRACK_KEYS).agg(
        F.sum("interest").alias("popularity"), (-F.sum("interest")).alias("obscurity")
    )

    def score(votes, popularity):
        return (
            votes / BUCKETS_PER_CHANNEL + popularity / max(n_channels, 1)
        ) / _INTEREST_SCALE

    ship_package(track_usage.sparkSession)
    with IntermediateTables() as staging:
        tracks = staging.write(
            with_row_index(totals, [], ["obscurity", *TRACK_KEYS], "track_no").drop(
                "obscurity"
            )
        )
        usage = staging.write(
            shuffled_lookup(interests, tracks, TRACK_KEYS).select(
                "channel_id", "track_no", "interest"
            )
        )
        minhashes = (
            F.min(F.xxhash64(F.lit(hash_no), "track_no"))
            for hash_no in range(BUCKETS_PER_CHANNEL)
        )
        by_channel = usage.dropna(subset="channel_id").groupBy("channel_id")
        pending = staging.write(by_channel.agg(F.array(*minhashes).alias("emblems")))
        votes = staging.write(_compute_bucket_votes(usage, pending))
        top_tracks = (
            tracks.filter(F.col("track_no") <= _MAX_POPULAR_TRACKS)
            .select(zero_if_null("popularity"))
            .collect()
        )
        popularity = np.array(
            sorted([0, *(row[0] for row in top_tracks)], reverse=True)[
                : _MAX_POPULAR_TRACKS + 1
            ]
        )

        candidate_dfs, depth, active_votes = [], first_depth, votes
        while not candidate_dfs or not pending.isEmpty():
            if candidate_dfs:
                active_votes = votes.join(
                    staging.write(
                        _explode_buckets(pending).select(_BUCKET_KEYS).distinct()
                    ),
                    _BUCKET_KEYS,
                    "left_semi",
                )
            candidate_dfs.append(
                staging.write(
                    _generate_candidates(
                        pending, usage, active_votes, popularity, score, depth, n
                    )
                )
            )
            pending, depth = (
                staging.write(
                    pending.join(
                        candidate_dfs[-1].hint("merge"), "channel_id", "left_anti"
                    )
                ),
                8 * depth,
            )

        vote_totals = _sum_candidate_votes(
            reduce(DataFrame.union, candidate_dfs),
            votes.filter(F.col("place") >= first_depth),
        )
        enriched = shuffled_lookup(vote_totals, tracks, ["track_no"])
        scored = enriched.withColumn(
            "score", score(F.col("votes"), F.col("popularity"))
        )
        top_n = top_per_key(scored, ["channel_id"], [F.desc("score"), "track_no"], n)
        return materialized(
            top_n.select("channel_id", "position", *TRACK_KEYS, "score")
        )


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode("emblems").alias(*_BUCKET_KEYS)).drop("emblems")


def _compute_bucket_votes(usage: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each track's ``vote`` (smoothed mean interest) and ``place`` (rank) within each bucket."""
    interests = _explode_buckets(shuffled_lookup(usage, channels, ["channel_id"]))
    totals = interests.groupBy(*_BUCKET_KEYS, "track_no").agg(
        F.sum("interest").alias("pooled")
    )
    votes = shuffled_lookup(
        totals, _explode_buckets(channels).groupBy(*_BUCKET_KEYS).count(), _BUCKET_KEYS
    ).selectExpr(
        *_BUCKET_KEYS,
        "track_no",
        f"pooled DIV (count + {_SMOOTHING_PSEUDOCOUNT}) AS vote",
        "-pooled AS obscurity",
    )
    return with_row_index(votes, _BUCKET_KEYS, ["obscurity", "track_no"], "place").drop(
        "obscurity"
    )


def _generate_candidates(
    channels: DataFrame,
    usage: DataFrame,
    votes: DataFrame,
    popularity: np.ndarray,
    score: Callable,
    depth: int,
    n: int,
) -> DataFrame:
    """Return top-``n`` candidate tracks for the channels that can be resolved by scanning ``depth`` tracks per bucket.

    ``seen`` is the sum of a candidate's scanned votes, and ``unread`` lists the buckets that still need a lookup.
    """
    entry = F.when(
        F.col("place") < depth,
        F.struct("track_no", F.col("vote").cast("int").alias("vote")),
    )
    # The vote at the cutoff is an upper bound for every unread track in the bucket.
    cutoff = F.max(F.when(F.col("place") == depth, F.col("vote"))).alias("stop")
    prefixes = (
        votes.filter(F.col("place") <= depth)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list(entry).alias("head"), cutoff)
    )
    prefixes = prefixes.selectExpr(
        *_BUCKET_KEYS, "stop", "head.track_no AS tracks", "head.vote AS votes"
    )
    channel_prefixes = shuffled_lookup(
        _explode_buckets(channels), prefixes, _BUCKET_KEYS
    )
    by_channel = usage.join(channels, "channel_id", "left_semi").groupBy("channel_id")
    track_lists = channel_prefixes.unionByName(
        by_channel.agg(F.collect_list("track_no").alias("own")),
        allowMissingColumns=True,
    )

    def prune_group(group: pa.Table) -> pa.Table:
        candidates = _prune_candidates(group, popularity, score, depth, n)
        return candidates.append_column(
            "channel_id", pa.repeat(group["channel_id"][0], len(candidates))
        )

    id_type = dict(channels.dtypes)["channel_id"]
    return track_lists.groupBy("channel_id").applyInArrow(
        prune_group, f"{_CANDIDATE_SCHEMA}, channel_id {id_type}"
    )


def _prune_candidates(
    group: pa.Table, popularity: np.ndarray, score: Callable, depth: int, n: int
) -> pa.Table:
    """Return one channel's candidates from its bucket prefixes and used tracks, or no rows if it needs a deeper scan.

    ``popularity`` covers the most popular tracks. Its last value is only an upper bound for all remaining tracks.
    """
    used, scanned, votes = (
        group[name].combine_chunks().flatten().to_numpy()
        for name in ("own", "tracks", "votes")
    )
    parent_idx = group["tracks"].combine_chunks().value_parent_indices().to_numpy()
    cutoffs = group["stop"].fill_null(0).to_numpy()
    cutoff_sum = cutoffs.sum()

    # Tracks are numbered by popularity rank, so the lowest unused numbers score highest among tracks without votes.
    n_popular = max(n, min(depth, len(popularity)))
    unused = np.setdiff1d(
        np.arange(len(used) + n_popular + 1), used, assume_unique=True
    )
    tracks, track_idx = np.unique(
        np.concatenate([unused[:n_popular], scanned]), return_inverse=True
    )
    track_idx, is_unused = track_idx[n_popular:], ~np.isin(tracks, used)
    seen_votes, seen_cutoffs = (
        np.bincount(track_idx, weights, len(tracks))
        for weights in (votes, cutoffs[parent_idx])
    )
    max_popularity = popularity.take(tracks, mode="clip")
    lower_bound = score(seen_votes, max_popularity * (tracks < len(popularity) - 1))
    upper_bound = score(seen_votes + cutoff_sum - seen_cutoffs, max_popularity)
    threshold = np.partition(lower_bound[is_unused], -n)[-n]
    selected = np.flatnonzero(is_unused & (upper_bound >= threshold))

    is_unread = np.tile(cutoffs > 0, (len(tracks), 1))
    is_unread[track_idx, parent_idx] = False
    is_resolved = cutoff_sum == 0 or threshold > score(
        cutoff_sum, popularity.take(unused[n_popular], mode="clip")
    )
    if not is_resolved or is_unread[selected].sum() > _LOOKUPS_PER_RANK * depth:
        selected = selected[:0]
    candidate_idx, bucket_idx = np.nonzero(is_unread[selected])
    offsets = np.searchsorted(candidate_idx, np.arange(len(selected) + 1))
    buckets = pa.StructArray.from_arrays(
        [group[name].combine_chunks() for name in _BUCKET_KEYS], _BUCKET_KEYS
    )
    unread = pa.ListArray.from_arrays(offsets, buckets.take(bucket_idx))
    return pa.table(
        {
            "track_no": tracks[selected],
            "seen": seen_votes[selected].astype(np.int64),
            "unread": unread,
        }
    )


def _sum_candidate_votes(candidates: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute each candidate's total ``votes``: its scanned votes plus those looked up beyond the scan depth."""
    lookup_keys = candidates.select("channel_id", "track_no", F.inline("unread"))
    unread_votes = shuffled_lookup(
        lookup_keys, votes, [*_BUCKET_KEYS, "track_no"]
    ).select("channel_id", "track_no", "vote")
    all_votes = unread_votes.union(candidates.select("channel_id", "track_no", "seen"))
    return all_votes.groupBy("channel_id", "track_no").agg(F.sum("vote").alias("votes"))


@report
def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tracks per channel, holding out the last week for evaluation."""
    videos = filter_events_with_tracks(
        uploads(read_table(spark, data_dir, "upload_events")).filter(
            "channel_id IS NOT NULL"
        )
    )
    training, _ = split_by_time(
        materialized(videos.select("channel_id", *TRACK_KEYS, "published_at")),
        hours=7 * 24,
    )
    return suggest_tracks(training)
