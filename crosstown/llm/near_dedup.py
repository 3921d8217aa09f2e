"""Near-duplicate document detection using locality-sensitive hashing (LSH) of min-max hash signatures.

Identical texts collapse into one node, and nodes that match on a band share a bucket. Duplicate groups are
the connected components of the edges within buckets, each verified on the full shingle sets. The pairs in a
bucket are never enumerated, because a single bucket may hold a third of the corpus:

1. Each bucket's best-connected member is its leader, and each node is compared with its most
   frequent leaders. This resolves a bucket of duplicates in linear time.
2. A bucket that still spans several components is open (unresolved). For the members of open buckets,
   a prefix filter (Xiao et al., 2008) finds exactly the cross-component pairs that can still meet the
   threshold. Texts that only share boilerplate produce no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstown.llm.batches import arrow_udf_column, map_column
from crosstown.llm.documents import (
    ROW_KEY,
    TEXT_DIGEST,
    filter_kept_rows,
    filter_by_keys,
)
from crosstown.llm.minmax_hash import PARITY_WORDS, Similarity
from crosstown.operators.frames import aggregate
from crosstown.operators.graph.components import component_labels
from crosstown.operators.skew import count_groups, join_groups, salted_join
from crosstown.scratch import (
    SizedCheckpoint,
    store,
    checkpoint_lookup,
    checkpoint_state,
)

LEADERS_PER_NODE = 2
# In open buckets, up to this many of each node's most likely candidates are verified first.
# This merges a dense group without verifying its remaining pairs.
MAX_LEADERS_PER_NODE = 8


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and is null only if all its ids are null.
    A row is `kept` if that is its own id. A text without words matches nothing, not even its exact duplicates.
    """
    groups = _build_duplicate_groups(docs, similarity)
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group, and all rows without words. Rows are returned unchanged."""
    return filter_kept_rows(docs, _build_duplicate_groups(docs, similarity))


def _build_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = docs.select(
        F.expr(f"{ROW_KEY} AS row_key"),
        F.expr(f"{TEXT_DIGEST} AS digest"),
        arrow_udf_column(
            docs,
            similarity.sketch,
            "size long, buckets array<long>",
            F.make_valid_utf8("text"),
        ).alias("sketch"),
    )
    rows = store(
        sketches.selectExpr(
            "row_key", "digest", "sketch.*", "monotonically_increasing_id() AS row_id"
        )
    ).frame
    nodes = count_groups(
        rows,
        ["digest"],
        node="min(row_id)",
        first="min(struct(row_key.doc_id IS NULL, row_key.doc_id, digest, row_id))",
        buckets="first(buckets) FILTER (WHERE size > 0)",
    )

    labelled = store(
        _with_component(
            nodes.frame.select("digest", "node", "first"),
            _components(docs, nodes, similarity),
        )
    ).frame
    component_minima = count_groups(
        labelled, ["component"], "count > 1", first_of_all="min(first)"
    )
    canonical_rows = join_groups(
        labelled, component_minima, ["component"], "left"
    ).selectExpr("digest", "coalesce(first_of_all, first) AS keeper")
    return salted_join(
        rows.drop("buckets"), canonical_rows, ["digest"], counts=nodes
    ).selectExpr(
        "row_key",
        "row_key.doc_id",
        "size AS n_shingles",
        "if(size = 0, row_key.doc_id, keeper.doc_id) AS component_id",
        "size = 0 OR row_id = keeper.row_id AS kept",
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if it has no edges."""
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _components(
    docs: DataFrame, nodes: SizedCheckpoint, similarity: Similarity
) -> DataFrame:
    """Return `node` and `component` for every node with at least one verified edge."""
    node_buckets = nodes.frame.selectExpr("node", "explode(buckets) AS bucket")
    collisions = join_groups(
        node_buckets, count_groups(node_buckets, ["bucket"], "count > 1"), ["bucket"]
    )
    degree = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        collisions.select(
            "bucket", "node", F.expr("count = 2 AS is_pair"), degree.alias("reach")
        )
    ).frame

    candidate_nodes = nodes.frame.join(members.select("node").distinct(), "node")
    texts = _candidate_texts(
        docs, checkpoint_lookup(candidate_nodes.select("digest", "node"))
    )
    components = _merge_components(_confirm(_leader_pairs(members), texts, similarity))

    large_buckets = store(
        _with_component(
            members.filter("NOT is_pair").select("bucket", "node"), components
        )
    ).frame
    open_buckets = count_groups(
        large_buckets, ["bucket"], "is_open", is_open="min(component) < max(component)"
    )
    if not open_buckets.rows:
        return components
    open_nodes = (
        join_groups(large_buckets, open_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    prefixes = _build_prefixes(texts.join(open_nodes, "node"), similarity)

    dst_shard = F.pmod(F.xxhash64("dst"), F.lit(MAX_LEADERS_PER_NODE))
    pairs = _candidate_pairs(
        _with_component(prefixes, components), similarity
    ).withColumn("lane", dst_shard)
    nearest = aggregate(
        pairs,
        ["src", "lane"],
        dst="min(struct(distance, dst)).dst",
        has_more="min(dst) < max(dst)",
    )
    first_pass = store(nearest, more="count_if(has_more)")
    if first_pass.rows:
        components = _merge_components(
            _confirm(first_pass.frame, texts, similarity), components
        )
    if first_pass.measures["more"]:
        remaining_pairs = store(
            _candidate_pairs(
                _with_component(prefixes, components), similarity
            ).distinct()
        )
        components = _merge_components(
            _confirm(remaining_pairs.frame, texts, similarity), components
        )
    return components


def _candidate_texts(docs: DataFrame, candidate_nodes: SizedCheckpoint) -> DataFrame:
    """Return `node` and `text` for the nodes that share a bucket, without shuffling any other text."""
    matched_df = filter_by_keys(
        docs.select("text"), TEXT_DIGEST, candidate_nodes, "left_semi"
    )
    deduplicated_df = matched_df.withColumn(
        "digest", F.expr(TEXT_DIGEST)
    ).dropDuplicates(["digest"])
    return store(
        deduplicated_df.join(candidate_nodes.frame, "digest").select("node", "text")
    ).frame


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket leaders and with the leaders of its two-member buckets."""
    leaders = count_groups(
        members,
        ["bucket"],
        leader="max_by(node, struct(reach, node))",
        leader_reach="max(reach)",
    )
    pairs = join_groups(members, leaders, ["bucket"]).filter("node != leader")
    pair_counts = aggregate(
        pairs,
        ["node", "leader", "leader_reach"],
        votes="count(1)",
        is_pair="any(is_pair)",
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(
            F.desc("votes"), F.desc("leader_reach"), "leader"
        )
    )
    top_pairs = pair_counts.withColumn("rank", rank).filter(
        f"is_pair OR rank <= {LEADERS_PER_NODE}"
    )
    return store(top_pairs.selectExpr("node AS src", "leader AS dst")).frame


def _confirm(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs.select("src", "dst")
    for key in ("dst", "src"):
        joined = salted_join(
            joined,
            texts.toDF(key, f"{key}_text"),
            [key],
            counts=count_groups(pairs, [key]),
        )
    cols = (F.make_valid_utf8(name).cast("binary") for name in ("src_text", "dst_text"))
    return joined.filter(
        arrow_udf_column(joined, similarity.are_linked, "boolean", F.struct(*cols))
    ).select("src", "dst")


def _merge_components(
    new_edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Compute the connected components of `new_edges`, merged with any existing `components`."""
    new_edges = store(new_edges)
    if components is not None and not new_edges.rows:
        return components
    edges = new_edges.frame if components is None else new_edges.frame.union(components)
    # The next connected components run self-joins this repeatedly, so it must not inherit this run's size estimate.
    return checkpoint_state(component_labels(edges).toDF("node", "component")).frame


def _build_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the set `size`, `parity` bitmap and shared `prefix` shingles for each `node`.

    Shingles are sorted by ascending document frequency, and prefixes are long enough to overlap for any two
    matching sets. Shingles unique to one set (counted in `lone`) sort first, but are omitted as they cannot match.
    """
    utf8_df = texts.withColumn("text", F.make_valid_utf8("text"))
    sets = store(
        map_column(
            utf8_df,
            "text",
            similarity.spell_out,
            "shingles array<long>, parity array<long>",
        )
    ).frame
    node_shingles = sets.selectExpr("node", "explode(shingles) AS shingle")
    shared = join_groups(
        node_shingles,
        count_groups(node_shingles, ["shingle"], "count > 1"),
        ["shingle"],
    )
    ordered = aggregate(
        shared.repartition("node"),
        ["node"],
        shared="sort_array(collect_list(struct(count, shingle)))",
    )

    max_distance = 1 - similarity.ratio
    prefix_len = f"size * {max_distance.numerator} div {max_distance.denominator} + 1"
    prefixes = checkpoint_state(
        sets.selectExpr("node", "bigint(size(shingles)) AS size", "parity")
        .join(ordered, "node")
        .withColumn("lone", F.expr("size - size(shared)"))
        .filter(f"lone < {prefix_len}")
        .selectExpr(
            "node",
            "size",
            "parity",
            "lone",
            f"slice(shared.shingle, 1, int({prefix_len} - lone)) AS prefix",
        )
    )
    # Rows with a frequent shingle are salted by partition, so they must not be concentrated in a few partitions.
    return prefixes.frame.repartition("node")


def _candidate_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the cross-component pairs that pass every exact bound, with the Hamming `distance` of their bitmaps."""
    numer, denom = similarity.ratio.as_integer_ratio()
    # Positional filter: two sets can only overlap from their first shared shingle on, which caps the other set's size.
    postings = store(
        prefixes.selectExpr("*", "posexplode(prefix) AS (place, shingle)").selectExpr(
            *("shingle", "node", "component", "size", "parity"),
            f"(size - lone - place) * {numer + denom} div {numer} - size AS largest_partner",
        )
    ).frame
    cross_component_shingles = count_groups(
        aggregate(
            postings, ["shingle", "component"], holders="count(1)", size="min(size)"
        ),
        ["shingle"],
        "components > 1",
        count="sum(holders)",
        components="count(1)",
        major="max_by(component, struct(holders, component))",
        smallest="min(size)",
    )
    eligible = join_groups(postings, cross_component_shingles, ["shingle"]).filter(
        "largest_partner >= smallest"
    )
    # Exclude each shingle's largest component from the probe side, so that it is never joined with itself.
    probes = eligible.filter("component != major").selectExpr(
        "shingle", "struct(*) AS a"
    )
    distance = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
    )
    return (
        salted_join(
            eligible.selectExpr("shingle", "struct(*) AS b"),
            probes,
            ["shingle"],
            counts=cross_component_shingles,
        )
        .filter("b.component = b.major OR a.component < b.component")
        .filter("b.size <= a.largest_partner AND a.size <= b.largest_partner")
        .filter(
            f"({distance}) * {denom + numer}L <= (a.size + b.size) * {denom - numer}"
        )
        .selectExpr("a.node AS src", "b.node AS dst", f"{distance} AS distance")
    )
