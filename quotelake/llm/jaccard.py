"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in tiles of one size band, where hashed bitmaps bound each pair's overlap before any intersection is
computed. Size bands alone would leave a constant fraction of all pairs, so two lossless filters decide which sets share
a tile. Both use prefix filtering: under any global shingle order, the first few shingles that two similar sets share
appear in a short prefix of both.

1. Deduplicate identical sets, recording the number of documents for each.
2. Prune a set if too few hashes in its prefix (its lowest hashes) appear in the prefix of any other set.
3. Order the shingles of the remaining sets by ascending frequency, and map each of the rarest to an anchor: the
   smallest set containing it. Similar sets share an anchor, while boilerplate sorts too late to produce one.
4. For anchors with many sets, group those near the centroid into a clique, which needs no pairwise comparison.
5. Hash-partition the sets of each anchor and band into blocks of bounded size. Each pair of blocks forms a tile, unless
   all of its set pairs are already covered by a clique or an earlier anchor.
6. Emit a spanning forest and counts per tile instead of pairs, then merge the forests into connected components.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotelake.functions.columns import integer_divide
from quotelake.llm.jaccard_tiles import LINK_SUMMARY_SCHEMA, NO_CLIQUE, link_tile
from quotelake.llm.rows import document_key, pack_rows, unpack_rows
from quotelake.llm.shingles import shingle_set
from quotelake.llm.staging import short_lived_shuffles
from quotelake.operators.graphs import connected_components
from quotelake.operators.joins import lookup_join
from quotelake.operators.layout import repartition_by_keys
from quotelake.scratch import materialize

# Fraction of a set's minimum required overlap that must appear in its prefix in step 2.
_WITNESS_FRACTION = Fraction(1, 10)
_MAX_UNSPLIT_SETS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and block size for the Jaccard join."""

    shingle_words: int = 5
    min_percent: int = 80
    block_shingles: int = 250_000
    """Upper bound on the average number of shingles per block. Affects work distribution only, never the result."""

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_shingles < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and min_percent from 1 to 100: {self}"
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum Jaccard similarity (intersection over union)."""
        return Fraction(self.min_percent, 100)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if their sets from ``shingle_set`` have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` counts the documents
    directly linked to it. There are no false negatives. Shingles are compared by 64-bit hash, so a collision occurs in
    about one in 10^13 pairs of thousand-word texts.

    Null texts and texts without words have no links. Every row is a document, so duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is. Other columns are ignored, and empty input produces
    empty output.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``jaccard_join`` component, breaking ties by hash."""
    components = _assign_components(docs, config)
    duplicate_keys = components.filter(col("doc_key") != col("first_key")).select(
        "doc_key"
    )
    dedup_window = Window.partitionBy("doc_key").orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    ranked = pack_rows(docs, doc_key=document_key()).withColumn(
        "repeat", row_number().over(dedup_window)
    )
    return unpack_rows(
        ranked.filter("repeat = 1").join(duplicate_keys, "doc_key", "left_anti")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``jaccard_join`` result plus each row's ``doc_key`` and its component's ``first_key``."""
    texts = docs.select("doc_id", document_key().alias("doc_key"), "text")
    with short_lived_shuffles(docs.sparkSession):
        summaries = materialize(_summarize_shingle_sets(texts, config), "members")
        distinct_sets = materialize(_group_identical_sets(summaries), "classes")
        candidates = materialize(
            _filter_candidates(summaries, distinct_sets, config), "contenders"
        )
        sets = materialize(_build_candidate_sets(texts, candidates, config), "sets")
        anchors = materialize(_compute_anchors(sets, config), "anchors")
        cliques = materialize(_find_cliques(sets, anchors, config), "cliques")
        links = materialize(
            _compute_tile_links(sets, anchors, cliques, config).unionByName(
                _summarize_clique_links(cliques)
            ),
            "links",
        )
        roots = connected_components(links.select("set_id", "linked_to"))
        components = materialize(
            _summarize_components(distinct_sets, links, roots), "outcomes"
        )
    # Avoid join skew: documents without words would otherwise all share the empty set's digest.
    keyed = summaries.withColumn(
        "digest", when(col("size") > 0, col("digest")).otherwise(col("doc_key"))
    )
    return lookup_join(keyed, components, ["digest"]).select(
        "doc_id",
        "doc_key",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("first.doc_key", "doc_key").alias("first_key"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic to avoid floating-point error."""
    return integer_divide(
        count * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )


def _summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``digest``, ``size`` and ``head`` (the prefix of lowest hashes for step 2) of each document's set."""
    hashed = texts.select(
        "doc_id", "doc_key", shingle_set("text", config.shingle_words).alias("set")
    )
    size = F.size("set.shingles").cast("long")
    prefix_length = (
        size
        - _ceil_fraction(size, config.threshold)
        + _ceil_fraction(size, _WITNESS_FRACTION)
    )
    prefix = F.slice("set.shingles", 1, prefix_length.cast("int"))
    return hashed.select(
        "doc_id", "doc_key", "set.digest", size.alias("size"), prefix.alias("head")
    )


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a ``set_id``, its number of ``copies`` and its ``first`` document."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "doc_key")
    by_set = summaries.filter(col("size") > 0).groupBy("digest", "size")
    distinct_sets = by_set.agg(
        F.count("*").alias("copies"), F.min(sort_key).alias("first")
    )
    return distinct_sets.withColumn("set_id", monotonically_increasing_id())


def _filter_candidates(
    summaries: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep sets whose prefix shares at least as many hashes with other prefixes as the smallest possible match needs."""
    prefixes = (
        summaries.select("digest", "head")
        .dropDuplicates(["digest"])
        .join(distinct_sets, "digest")
    )
    by_shingle = prefixes.select("set_id", explode("head").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.count("*").alias("sets"), F.min("set_id").alias("set_id")
    ).filter("sets = 1")
    with_counts = distinct_sets.join(
        unshared.groupBy("set_id").agg(F.count("*").alias("unshared")), "set_id", "left"
    )

    size = col("size")
    min_overlap = _ceil_fraction(size, config.threshold)
    prefix_length = least(
        size, size - min_overlap + _ceil_fraction(size, _WITNESS_FRACTION)
    )
    is_candidate = prefix_length - coalesce("unshared", lit(0)) >= _ceil_fraction(
        min_overlap, _WITNESS_FRACTION
    )
    return with_counts.filter(is_candidate).select(
        "set_id", "size", "copies", "first.doc_key"
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute each candidate's full shingle set. Rehashing these few texts is cheaper than storing every set."""
    candidate_texts = (
        texts.select("doc_key", "text")
        .dropDuplicates(["doc_key"])
        .join(candidates, "doc_key")
    )
    shingles = shingle_set("text", config.shingle_words)["shingles"]
    return candidate_texts.select(
        "set_id", "size", "copies", shingles.alias("shingles")
    )


def _compute_anchors(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the sorted ``anchors`` of each set that has any.

    An anchor packs a set's size and a hash of its id into one integer. A collision only makes two sets share tiles.
    """
    anchor_id = shiftleft("size", 32) + F.hash("set_id")
    postings = sets.select(
        "set_id",
        "size",
        anchor_id.alias("anchor"),
        explode("shingles").alias("shingle"),
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("anchor").alias("anchor"))
        .filter("sets > 1")
    )
    counts = (
        lookup_join(postings.drop("anchor"), shared, ["shingle"], "inner")
        .groupBy("set_id", "size", "sets", "anchor")
        .count()
    )

    # A shingle can be a pair's first shared shingle only if enough shingles follow it to reach the required overlap.
    suffix_window = Window.partitionBy("set_id", "size").orderBy(
        desc("sets"), desc("anchor")
    )
    prefix_anchors = counts.withColumn(
        "rest", F.sum("count").over(suffix_window)
    ).filter(col("rest") >= _ceil_fraction(col("size"), config.threshold))
    return prefix_anchors.groupBy("set_id", "size").agg(
        sort_array(collect_set("anchor")).alias("anchors")
    )


def _find_cliques(
    sets: DataFrame, anchors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sets that belong to a ``clique``, a group in which every pair is linked. Cliques are disjoint.

    Sets are clustered by their most frequent anchor. A cluster's centroid consists of the shingles found in over half
    of its sets, so it is at most twice the average set size. Jaccard distance satisfies the triangle inequality: two
    sets within half the maximum distance of the centroid are within the maximum distance of each other.
    """
    memberships = anchors.select("set_id", explode("anchors").alias("clique"))
    hot_anchors = (
        memberships.groupBy("clique")
        .agg(F.count("*").alias("sets"))
        .filter(col("sets") > _MAX_UNSPLIT_SETS)
    )
    by_set = lookup_join(memberships, hot_anchors, ["clique"], "inner").groupBy(
        "set_id"
    )
    clusters = by_set.agg(F.max(struct("sets", "clique")).alias("family")).select(
        "set_id", "family.*"
    )
    clustered_sets = sets.join(clusters, "set_id")

    counts = (
        clustered_sets.withColumn("shingle", explode("shingles"))
        .groupBy("clique", "sets", "shingle")
        .count()
    )
    centroids = (
        counts.filter("2 * count > sets")
        .groupBy("clique")
        .agg(collect_list("shingle").alias("centre"))
    )
    centroid_threshold = (1 + config.threshold) / 2
    min_overlap = _ceil_fraction(
        col("size") + F.size("centre"), centroid_threshold / (1 + centroid_threshold)
    )
    is_near = F.size(array_intersect("shingles", "centre")) >= min_overlap
    return (
        lookup_join(clustered_sets, centroids, ["clique"], "inner")
        .filter(is_near)
        .select("set_id", "copies", "clique")
    )


def _summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """Summarize the links within each clique in the same format as ``link_tile``."""
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("linked_to"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("partners")
    return lookup_join(cliques, totals, ["clique"], "inner").select(
        "set_id", "linked_to", link_count
    )


def _compute_tile_links(
    sets: DataFrame, anchors: DataFrame, cliques: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each set to its tiles and compare the sets within each tile."""
    threshold = config.threshold
    anchors = anchors.join(cliques.drop("copies"), "set_id", "left")
    anchors = anchors.withColumn("clique", coalesce("clique", lit(NO_CLIQUE)))
    tiled_sets = (
        _assign_tiles(anchors, config)
        .join(anchors.drop("size"), "set_id")
        .join(sets, "set_id")
    )
    tiles = repartition_by_keys(tiled_sets, "tile").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: link_tile(tile, threshold), LINK_SUMMARY_SCHEMA
    )


def _assign_tiles(anchors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each set to tiles for each of its anchors, in its own band and, to match smaller sets, the one below."""
    # Bands are slightly wider than the size ratio the threshold allows, so a match is at most one band away.
    own_band = floor(log("size") / math.log(1.001 / config.threshold))
    memberships = anchors.withColumn("anchor", explode("anchors"))
    # Pairs within a subgroup can be skipped here: they share an earlier anchor, or else a clique whose id is no earlier.
    subgroup = coalesce(nullif(col("anchors")[0], col("anchor")), "clique")
    memberships = memberships.select(
        "set_id", "size", "anchor", subgroup.alias("circle"), own_band.alias("own_band")
    )
    memberships = memberships.withColumn(
        "band", explode(array("own_band", col("own_band") - 1))
    )
    planned = lookup_join(
        memberships,
        _plan_comparison_groups(memberships, config),
        ["anchor", "band"],
        "inner",
    )

    # Core blocks are numbered after the fringe blocks and are paired only with fringe blocks.
    in_core = col("circle") == col("core")
    id_hash = F.hash("set_id")
    n_fringe_blocks = col("fringe_blocks")
    block = when(in_core, n_fringe_blocks + pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, n_fringe_blocks)
    )
    n_tiles = when(in_core, n_fringe_blocks).otherwise(
        n_fringe_blocks + col("core_blocks")
    )
    paired = planned.withColumn("block", block).withColumn(
        "other_block", explode(sequence(lit(0), n_tiles - 1))
    )
    block_pair = least("block", "other_block").alias("low_block"), greatest(
        "block", "other_block"
    ).alias("high_block")
    return paired.select(
        "set_id",
        "own_band",
        "block",
        struct("anchor", "band", *block_pair).alias("tile"),
    )


def _plan_comparison_groups(
    memberships: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the block counts for each ``anchor`` and ``band`` group that has pairs to compare.

    A group's ``core`` is its largest subgroup (``circle``), if that is large enough. All other sets form the fringe.
    """
    subgroups = memberships.groupBy("anchor", "band", "circle").agg(
        F.count("*").alias("sets"),
        F.sum("size").alias("shingles"),
        F.min("set_id").alias("least_id"),
        bit_xor(xxhash64("set_id")).alias("ids"),
        bool_or(col("own_band") == col("band")).alias("is_inhabited"),
    )
    is_large_subgroup = (col("circle") != NO_CLIQUE) & (col("sets") > _MAX_UNSPLIT_SETS)
    groups = subgroups.groupBy("anchor", "band").agg(
        F.sum("sets").alias("sets"),
        F.sum("shingles").alias("shingles"),
        struct(F.min("least_id"), bit_xor("ids")).alias("members"),
        bool_or("is_inhabited").alias("is_inhabited"),
        F.max(when(is_large_subgroup, struct("sets", "shingles", "circle"))).alias(
            "core"
        ),
    )
    core_sets, core_shingles = (
        coalesce(col("core")[name], lit(0)) for name in ("sets", "shingles")
    )
    to_compare = groups.filter("sets > 1 AND is_inhabited").filter(
        col("sets") > core_sets
    )

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        blocks_for_memory = least(n_sets, ceil(n_shingles / config.block_shingles))
        # Many small sets fit in one block but produce many pairs, so also split the group by set count.
        return greatest(
            blocks_for_memory, ceil(n_sets / sqrt(_MAX_UNSPLIT_SETS * col("sets")))
        )

    # Deduplicate groups with identical members: all their pairs belong to the first anchor.
    distinct_groups = to_compare.groupBy(
        "band", "sets", "shingles", "members", "core"
    ).agg(F.min("anchor").alias("anchor"))
    return distinct_groups.select(
        "anchor",
        "band",
        col("core.circle").alias("core"),
        count_blocks(core_sets, core_shingles).alias("core_blocks"),
        count_blocks(col("sets") - core_sets, col("shingles") - core_shingles).alias(
            "fringe_blocks"
        ),
    )


def _summarize_components(
    distinct_sets: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` document for each set whose documents have any links."""
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    joined = distinct_sets.join(link_counts, "set_id", "left").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    linked = joined.select(
        "digest",
        "first",
        coalesce("root", "set_id").alias("root"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
    ).filter("n_links > 0")
    representatives = linked.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(linked.drop("first"), representatives, ["root"], "inner").drop(
        "root"
    )
