"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical sets and prune those that provably have no match.
2. Cluster similar sets around a leader and partition each cluster into groups of bounded size.
3. Store the union of each group's shingles. These unions form the matrix.
4. Find candidate groups by prefix filtering. A set's overlap with a union is an upper bound on its
   overlap with any member, and only groups containing one of its rarest shingles can qualify.
5. Where the bound meets the threshold, compare the set exactly with each member of the group.

When a cluster spans several groups, the sets that match its leader form one family. They are
already connected and are never compared with each other, so the cost of a large near-duplicate
cluster is linear rather than quadratic. The result is the connected components of the match graph.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.batches import Columns, map_partitions, parent_row_indices
from modelyard.llm.components import connected_components, find_local_roots
from modelyard.llm.shingles import (
    SimilarityConfig,
    filter_candidate_sets,
    to_shingle_sets,
)
from modelyard.operators.skew import salted_join
from modelyard.runtime import broadcast_if_small, filter_without_pushdown, materialize

MAX_GROUP_SHINGLES = 2**16

# Minimum weight of a set when sizing groups, which bounds member count as well as shingle count.
_MIN_WEIGHT = 256
_N_VOTES = 16


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_group_shingles: int = MAX_GROUP_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for every
    input row. Duplicate rows match each other. Null or wordless texts have no shingles and match
    nothing. Rows with a null id match normally, but ``component_id`` is null only if no member has
    an id. The similarity threshold is inclusive. Other columns are ignored.
    """
    return _assign_representatives(docs, similarity, max_group_shingles).select(
        F.col("row.doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_group_shingles: int = MAX_GROUP_SHINGLES,
) -> DataFrame:
    """Keep the representative row of each of the ``near_duplicate_components``, with all columns."""
    key_col = documents.temp_column_name(docs)
    representatives = _assign_representatives(
        docs, similarity, max_group_shingles
    ).filter("row = keeper")
    keyed_docs = docs.withColumn(key_col, documents.row_key())
    retained_docs = keyed_docs.join(
        representatives.select(F.col("row").alias(key_col)), key_col, "left_semi"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, max_group_shingles: int
) -> DataFrame:
    """Return each ``row`` with its set ``size`` and its component's representative (``keeper``)."""
    texts = documents.select_keyed_texts(docs)
    sampled_sets = materialize(to_shingle_sets(texts, similarity, smallest=_N_VOTES))
    rows = sampled_sets.drop("shingles")
    row_count = F.count("*").alias("count")
    first_row = F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row"))
    agg_exprs = (
        first_row.alias("row"),
        row_count,
        F.any_value("shingles").alias("sample"),
    )
    distinct_sets = materialize(sampled_sets.groupBy("digest", "size").agg(*agg_exprs))
    assignments = _assign_cluster_partitions(
        materialize(filter_candidate_sets(texts, distinct_sets, similarity)),
        max_group_shingles,
    )
    groups = _build_groups(
        texts.join(broadcast_if_small(assignments), "row").drop("row"), similarity
    )
    roots = connected_components(_find_similar_pairs(groups, similarity)).toDF(
        "digest", "root"
    )
    root = F.coalesce("root", "digest")
    members = distinct_sets.join(roots, "digest", "left").withColumn("root", root)
    representatives = members.groupBy("root").agg(first_row.alias("keeper"), row_count)
    assigned_sets = salted_join(
        members, representatives.drop("count"), "root", "digest", sizes=representatives
    )
    representative_lookup = assigned_sets.select("digest", "keeper")
    assigned_rows = salted_join(
        rows, representative_lookup, "digest", "row", "left", sizes=distinct_sets
    )
    return assigned_rows.withColumn("keeper", F.coalesce("keeper", "row"))


def _select_cluster_leaders(sets: DataFrame) -> DataFrame:
    """Map each set's ``row`` to a cluster ``leader``, the row key of a set likely to be similar.

    Each sampled shingle votes for the most central set containing it: the one whose sampled
    shingles are most frequent overall, with ties broken by duplicate count. A set's leader is the
    candidate with the most votes from its sample.
    """
    samples = sets.selectExpr(
        "row", "size", "count AS copies", "explode(sample) AS shingle"
    )
    shingle_counts = samples.groupBy("shingle").count()
    samples_by_set = salted_join(
        samples, shingle_counts, "shingle", "row", sizes=shingle_counts
    ).groupBy("row", "copies")
    rank_key = F.struct(F.sum(F.floor(16 * F.log2("count"))), "copies", "row").alias(
        "nominee"
    )
    scored_sets = samples_by_set.agg(
        rank_key, F.collect_list("shingle").alias("sample")
    )
    candidates = scored_sets.select(F.explode("sample").alias("shingle"), "nominee")
    top_candidates = candidates.groupBy("shingle").agg(
        F.max("nominee").alias("nominee")
    )
    votes = salted_join(samples, top_candidates, "shingle", "row", sizes=shingle_counts)
    vote_counts = votes.groupBy("row", "size", "nominee").count().groupBy("row", "size")
    return vote_counts.agg(
        F.max_by("nominee.row", F.struct("count", "nominee")).alias("leader")
    )


def _assign_cluster_partitions(sets: DataFrame, max_group_shingles: int) -> DataFrame:
    """Assign each ``row`` a ``leader`` and hash-partition oversized clusters into ``parts``.

    The leader of a split cluster gets an extra row, flagged ``leads``, that lists every partition.
    """
    leaders = materialize(_select_cluster_leaders(sets))
    n_parts = F.ceil(F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / max_group_shingles)
    agg_exprs = (F.count("*").alias("count"), n_parts.alias("n_parts"))
    split_clusters = leaders.groupBy("leader").agg(*agg_exprs).filter("n_parts > 1")
    member_rows = salted_join(
        leaders, split_clusters, "leader", "row", "left", sizes=split_clusters
    ).selectExpr(
        "row",
        "leader",
        "array(pmod(xxhash64(row), n_parts)) AS parts",
        "false AS leads",
    )
    leader_rows = split_clusters.selectExpr(
        "leader", "leader", "sequence(0, n_parts - 1)", "true"
    )
    return materialize(member_rows.union(leader_rows))


def _build_groups(assigned_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one row per ``group`` with its ``members``, shingle ``union`` and ``family``.

    Each partition of a split cluster yields up to two groups. The group whose members match the
    leader has the leader's digest as its ``hub``, and groups with the same hub share a family.
    Every other group is its own family. Families are ordered, and those with a hub sort last.
    """
    sets = to_shingle_sets(assigned_texts, similarity).withColumn(
        "part", F.explode("parts")
    )
    member = F.struct("digest", "shingles")
    leader = F.col("head")
    partitions = sets.groupBy("leader", "part").agg(
        F.collect_set(F.when(~F.col("leads"), member)).alias("followers"),
        F.any_value(F.when(F.col("leads"), member), True).alias("head"),
    )

    def matches_leader(candidate: Column) -> Column:
        pair = (candidate["shingles"], leader["shingles"])
        overlap, *sizes = (
            F.array_size(s).cast("long") for s in (F.array_intersect(*pair), *pair)
        )
        return leader.isNotNull() & _meets_jaccard_threshold(
            overlap, sum(sizes), similarity
        )

    matched = F.filter("followers", matches_leader)
    unmatched = F.filter("followers", lambda candidate: ~matches_leader(candidate))
    stacked_groups = F.stack(
        F.lit(2), leader["digest"], matched, F.lit(None), unmatched
    ).alias("hub", "members")
    group_id = F.xxhash64("leader", "part", "hub")
    has_hub = F.col("hub").isNotNull()
    family_id = F.when(has_hub, F.xxhash64("hub")).otherwise(group_id)
    return materialize(
        partitions.select("leader", "part", stacked_groups)
        .filter("size(members) > 0")
        .select(
            group_id.alias("group"),
            F.struct(has_hub.alias("has_hub"), family_id.alias("name")).alias("family"),
            "hub",
            "members",
            F.array_distinct(F.flatten("members.shingles")).alias("union"),
        )
    )


def _find_similar_pairs(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges between sets to put every matching pair in the same component."""
    leader_edges = groups.filter("family.has_hub").select(
        F.explode("members.digest"), "hub"
    )
    standalone_groups = groups.filter("NOT family.has_hub AND size(members) > 1")
    blocks = _join_candidate_groups(groups, similarity).union(
        standalone_groups.select("members", "members")
    )
    verified_edges = map_partitions(
        blocks, partial(_compare, similarity), "one binary, other binary"
    )
    return leader_edges.union(verified_edges)


def _join_candidate_groups(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each group's ``members`` with other groups' ``queries`` that pass its overlap bound."""
    candidates = _find_candidate_families(groups, similarity)
    families = candidates.selectExpr("explode(array(own, family)) AS family").distinct()
    candidate_groups = groups.join(broadcast_if_small(families), "family", "left_semi")
    sets = candidate_groups.select(F.col("group").alias("home"), F.inline("members"))
    grouped_queries = candidates.join(sets, "digest").groupBy("home", "family")
    queries_by_family = grouped_queries.agg(
        F.collect_list(F.struct("digest", "shingles")).alias("queries")
    )
    queries_by_group = queries_by_family.join(
        candidate_groups.select("family", "group"), "family"
    ).drop("family")

    def passes_overlap_bound(query: Column) -> Column:
        upper_bound = F.size(F.array_intersect("union", query["shingles"]))
        return upper_bound >= _min_overlap(query["shingles"], similarity)

    joined = salted_join(queries_by_group, candidate_groups, "group", spread_by="home")
    pruned = joined.select(
        F.filter("queries", passes_overlap_bound).alias("queries"), "members"
    )
    return filter_without_pushdown(pruned, F.size("queries") > 0)


def _find_candidate_families(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``digest`` with every ``family`` that contains one of its rarest shingles.

    Only families that sort after the set's ``own`` are returned. Prefix filtering skips a set's
    ``min_overlap - 1`` most frequent shingles, since they cannot produce a match by themselves.
    This stops shared boilerplate from generating candidates for every document containing it.
    """
    cells = _find_cross_family_cells(groups)
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )["shingle"]
    ranked = groups.join(
        cells.groupBy("group").agg(shingles_by_frequency.alias("shared")), "group"
    )

    def keep_rarest_shingles(member: Column) -> Column:
        shared_shingles = F.array_intersect("shared", member["shingles"])
        shingles = member["shingles"]
        rarest = F.slice(
            shared_shingles, _min_overlap(shingles, similarity), F.size(shingles)
        )
        return member.withField("shingles", rarest)

    probes = ranked.select(
        "group", F.inline(F.transform("members", keep_rarest_shingles))
    )
    probe_shingles = probes.select(
        "group", "digest", F.explode("shingles").alias("shingle")
    )
    probe_cells = probe_shingles.join(cells, ["group", "shingle"])
    probe_columns = probe_cells.selectExpr("digest", "family AS own", "column")
    column_families = cells.select("column", "family").distinct()
    candidates = (
        probe_columns.distinct().join(column_families, "column").filter("family > own")
    )
    return materialize(candidates.select("digest", "own", "family").distinct())


def _find_cross_family_cells(groups: DataFrame) -> DataFrame:
    """Return matrix cells whose shingle occurs in multiple families, with its group ``count``.

    Shingles that occur in exactly the same groups share a ``column`` and need only one lookup.
    """
    cells = groups.select(
        "group", F.col("family.name"), F.explode("union").alias("shingle")
    )
    shingle_stats = cells.groupBy("shingle").agg(
        F.count("*").alias("count"),
        F.bit_xor("group").alias("column"),
        (F.min("name") != F.max("name")).alias("is_shared"),
    )
    shared_shingles = materialize(shingle_stats.filter("is_shared").drop("is_shared"))
    shared_cells = salted_join(
        cells.drop("name"), shared_shingles, "shingle", "group", sizes=shared_shingles
    )
    return materialize(shared_cells.join(groups.select("group", "family"), "group"))


def _min_overlap(shingles: Column | str, similarity: SimilarityConfig) -> Column:
    return F.ceil(F.size(shingles).cast("long") * similarity.percent / 100).cast("int")


def _meets_jaccard_threshold[Numbers](
    overlap: Numbers, size_sum: Numbers, similarity: SimilarityConfig
) -> Numbers:
    return overlap * (100 + similarity.percent) >= size_sum * similarity.percent


def _compare(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare queries with all group members; yield an edge from each non-root set to its root."""
    for batch in batches:
        for queries, members in zip(*batch.columns):
            sides = [side.values.field("shingles") for side in (queries, members)]
            common_shingles = np.intersect1d(*(side.flatten() for side in sides))
            left, right = (
                _build_incidence_matrix(side, common_shingles) for side in sides
            )
            size_sums = np.add.outer(
                *(side.value_lengths().to_numpy().astype(int) for side in sides)
            )
            query_indices, member_indices = np.nonzero(
                _meets_jaccard_threshold(
                    (left @ right.T).astype(int), size_sums, similarity
                )
            )
            digests = pa.concat_arrays(
                [side.values.field("digest") for side in (queries, members)]
            )
            roots = find_local_roots(
                len(digests), query_indices, len(left) + member_indices
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield digests.take(non_roots), digests.take(roots[non_roots])


def _build_incidence_matrix(sets: pa.ListArray, shingles: np.ndarray) -> np.ndarray:
    """Build a binary set-by-shingle incidence matrix. ``shingles`` must be sorted."""
    flat_shingles = sets.flatten().to_numpy()
    mask = np.isin(flat_shingles, shingles)
    # float32 represents integers exactly up to 2**24.
    matrix = np.zeros(
        (len(sets), len(shingles)), np.float32 if len(shingles) < 2**24 else float
    )
    matrix[
        parent_row_indices(sets.value_lengths().to_numpy())[mask],
        np.searchsorted(shingles, flat_shingles[mask]),
    ] = 1
    return matrix
