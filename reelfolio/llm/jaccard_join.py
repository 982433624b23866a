"""Exact Jaccard similarity join on word shingles, using prefix filtering over document groups.

Given a global shingle order, two similar sets must share one of their first few shingles: the
prefix. Sets with the same size and prefix pass or fail every filter together, so they are collapsed
into a group. Pairs of groups are filtered, expanded to member pairs, and then verified
(Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

Text is split on ASCII whitespace and A-Z is lower-cased. A document's set holds its distinct
`width`-word shingles, compared by their 64-bit hashes; a shorter text is one shingle. A null text
or one without words has an empty set and matches nothing, not even its exact duplicates. Two
documents match if their Jaccard similarity is at least `threshold`. The comparison uses integer
arithmetic, so a pair exactly at the threshold matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.llm.batches import whole_text
from reelfolio.llm.shingles import BLOCK_BYTES, ordered_shingle_sets
from reelfolio.operators.components import component_labels, relabel
from reelfolio.operators.joins import adaptive_join, salted_join, unique_column_name
from reelfolio.operators.ranking import first_per_group, top_k_per_group
from reelfolio.settings import shuffle_cleanup
from reelfolio.sources.scratch import materialize, materialize_with_cleanup, release

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Groups that share a prefix shingle are joined in tiles of this many groups per side.
_TILE = 1000
# Each group is compared with this many hubs (most central groups) before the remaining pairs.
_NUM_HUBS = 2


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256))


def _alias_join_side(rows: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    """Suffix every column except `shared_cols` with its join side, `a` or `b`."""
    renames = {
        name: f"{name}_{side}" for name in rows.columns if name not in shared_cols
    }
    return rows.withColumnsRenamed(renames)


@dataclass(frozen=True)
class _Corpus:
    """Materialized tables of duplicate counts and shingle sets, with one row per distinct text."""

    copies: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, width: int, threshold: float) -> _Corpus:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity lies above 0 and at most at 1, not at {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(
            "doc_id", whole_text().alias("text"), _text_digest().alias("digest")
        )
        copies = texts.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text")).alias("bytes"),
        )
        copies = materialize(copies)
        total_bytes = (
            copies.agg(F.sum(F.col("bytes") + F.octet_length("digest"))).first()[0] or 0
        )
        n_blocks = max(
            total_bytes // BLOCK_BYTES,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            copies,
            materialize(ordered_shingle_sets(texts, n_blocks, width, exact_threshold)),
            exact_threshold,
        )

    def suffices(self, overlap: Column) -> Column:
        """Check whether sets of `size_a` and `size_b` with this overlap meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (F.col("size_a") + F.col("size_b")) * numerator
        )

    def passes_filter(self) -> Column:
        """Check whether two groups can match if the current shingle is the first they share."""
        return self.suffices(F.least("rest_a", "rest_b"))

    def members(self) -> DataFrame:
        """Return the candidate sets, each with its `prefix` and `group`.

        Shingles unique to one text sort first and match nothing, so they only
        shorten the prefix.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        ).cast("int")
        prefix = F.slice("shared", 1, F.size("shared") - min_overlap + 1)
        candidates = self.sets.filter(F.isnotnull("shared"))
        members = candidates.withColumns(
            {"n_shared": F.size("shared"), "prefix": prefix}
        )
        return members.withColumn("group", F.xxhash64("size", "prefix")).drop(
            "shared", "digest"
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the `(set_id_a, set_id_b)` pairs that meet the threshold, with their `overlap`."""
        sets = self.sets.filter(F.isnotnull("shared")).select(
            "set_id", "size", "shared"
        )
        joined = pairs.join(_alias_join_side(sets, "b"), "set_id_b").join(
            _alias_join_side(sets, "a"), "set_id_a"
        )
        with_overlap = joined.withColumn(
            "overlap", F.size(F.array_intersect("shared_a", "shared_b"))
        )
        return with_overlap.filter(self.suffices(F.col("overlap"))).drop(
            "shared_a", "shared_b"
        )


def _aggregate_groups(members: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = members.groupBy("group", "size", "n_shared", "prefix", *extra_keys)
    return grouped.agg(
        F.min("set_id").alias("leader"), F.max("centrality").alias("centrality")
    )


def _postings(groups: DataFrame) -> DataFrame:
    """Explode each group's prefix into a row per `shingle`; `rest` counts it and all later ones."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    n_remaining = F.col("n_shared") - F.col("place")
    return exploded.withColumn("rest", n_remaining).drop("prefix", "n_shared", "place")


def _member_pairs(
    corpus: _Corpus,
    members: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    condition: Column,
) -> DataFrame:
    """Return member pairs of groups that share a shingle, meet `condition` and pass the filter.

    Both sides carry each shingle's `n_probes` and `n_postings`, which size its grid of tiles.
    """

    def replicate_to_tiles(rows: DataFrame, own_col: str, other_col: str) -> DataFrame:
        own_tile = F.pmod("group", F.ceil(F.col(own_col) / _TILE))
        other_tiles = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(other_col) / _TILE) - 1)
        )
        return rows.withColumn(own_col, own_tile).withColumn(other_col, other_tiles)

    join_keys = ["shingle", "n_probes", "n_postings"]
    left = _alias_join_side(
        replicate_to_tiles(probes, "n_probes", "n_postings"), "a", *join_keys
    )
    right = _alias_join_side(
        replicate_to_tiles(postings, "n_postings", "n_probes"), "b", *join_keys
    )
    filtered = left.join(right, join_keys).filter(condition & corpus.passes_filter())
    group_pairs = filtered.select("group_a", "group_b").distinct()
    member_ids = members.select("group", "set_id")
    return group_pairs.join(_alias_join_side(member_ids, "a"), "group_a").join(
        _alias_join_side(member_ids, "b"), "group_b"
    )


def _hub_pairs(corpus: _Corpus, members: DataFrame) -> DataFrame:
    """Pair each member with the leaders of its own group and its most central candidate groups.

    These few pairs connect almost all of a near-duplicate cluster, regardless of its size.
    """
    groups = _aggregate_groups(members)
    postings = _postings(groups)
    hub = F.max(F.struct("centrality", "leader", "size", "rest")).alias("hub")
    hubs = _alias_join_side(
        postings.groupBy("shingle").agg(hub).select("shingle", "hub.*"), "a", "shingle"
    )
    joined = adaptive_join(
        _alias_join_side(postings, "b", "shingle", "group"), hubs, "shingle"
    )
    filtered = joined.filter(
        corpus.passes_filter() & (F.col("leader_a") != F.col("leader_b"))
    )
    candidate_hubs = filtered.select("group", "leader_a", "centrality_a").distinct()
    top_hubs = top_k_per_group(
        candidate_hubs,
        ["group"],
        [F.desc("centrality_a"), F.desc("leader_a")],
        _NUM_HUBS,
    )
    leaders = top_hubs.select("group", "leader_a").union(
        groups.select("group", "leader")
    )
    pairs = members.join(leaders, "group").filter(F.col("leader_a") != F.col("set_id"))
    return pairs.select(
        F.col("leader_a").alias("set_id_a"), F.col("set_id").alias("set_id_b")
    )


def _cross_component_pairs(corpus: _Corpus, labelled: DataFrame) -> DataFrame:
    """Return all pairs that pass the filter and whose members have different component labels.

    Groups are split by label. For each shingle, only the groups outside its most common label
    probe the others, so a component that is already connected is never paired with itself.
    """
    members = labelled.withColumn("group", F.xxhash64("group", "label"))
    postings = _postings(
        _aggregate_groups(members, "label").drop("leader", "centrality")
    )
    label_counts = postings.groupBy("shingle", "label").count()
    shingle_stats = label_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest"),
        (F.sum("count") - F.max("count")).alias("n_probes"),
        F.sum("count").alias("n_postings"),
    )
    multi_label_postings = adaptive_join(
        postings, shingle_stats.filter(F.col("n_probes") > 0), "shingle"
    )
    probes = multi_label_postings.filter(F.col("label") != F.col("commonest"))
    is_canonical_pair = (F.col("label_b") == F.col("commonest_b")) | (
        F.col("label_a") < F.col("label_b")
    )
    return _member_pairs(
        corpus, members, probes, multi_label_postings, is_canonical_pair
    )


def _cluster_corpus(corpus: _Corpus) -> DataFrame:
    members = corpus.members()
    initial_label = F.col("set_id")
    edge_cols = [F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")]
    labels = component_labels(
        materialize(corpus.verify(_hub_pairs(corpus, members)).select(*edge_cols))
    )
    labelled = relabel(members.withColumn("label", initial_label), labels)
    cross_edges = materialize(
        corpus.verify(_cross_component_pairs(corpus, labelled)).select(*edge_cols)
    )
    if not cross_edges.isEmpty():
        labels = component_labels(cross_edges.union(labels.select("label", "node")))
    sets = relabel(
        corpus.sets.select("digest", "size", initial_label.alias("label")), labels
    )
    texts = sets.join(corpus.copies, "digest")
    first_doc = F.min(
        F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    )
    representatives = texts.groupBy("label").agg(first_doc.alias("first"))
    return adaptive_join(texts, representatives, "label").select(
        "digest", "copies", "size", "first"
    )


def _cluster_texts(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Materialize a row per distinct text: `copies`, `size` and its cluster's `first` document."""
    with shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(
            lambda: _cluster_corpus(_Corpus.of(docs, width, threshold))
        )


def near_duplicate_classes(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Rows that share an id are treated as separate documents. A row with a null id matches like any
    other, and its `component_id` is null only if every id in its cluster is null.

    Clustering is exact, but pairs that are already connected are not verified: each group is first
    compared with its most central candidate groups, and then with all groups in other clusters.
    """
    key_col = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "found")
    cluster_info = F.struct("copies", "size", "first.first_id").alias(cluster_col)
    clusters = _cluster_texts(docs, width, threshold).select(
        F.col("digest").alias(key_col), cluster_info
    )
    joined = salted_join(
        docs.withColumn(key_col, _text_digest()),
        clusters,
        key_col,
        count=f"{cluster_col}.copies",
    )
    n_shingles = F.col(cluster_col)["size"]
    component_id = F.when(n_shingles > 0, F.col(cluster_col)["first_id"]).otherwise(
        F.col("doc_id")
    )
    return joined.withColumns(
        {"n_shingles": n_shingles, "component_id": component_id}
    ).drop(key_col, cluster_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the minimum `doc_id`.

    Null ids sort last. Ties are broken by a hash of the text and then of the other columns, and
    identical rows are deduplicated. Texts without words are all kept, once per id.
    """
    key_col, tiebreak_col, keep_col = (
        unique_column_name(docs, name) for name in ("document", "lot", "chosen")
    )
    representatives = _cluster_texts(docs, width, threshold).filter(
        F.col("digest") == F.col("first.digest")
    )
    keys_to_keep = representatives.select(
        _document_key(F.col("digest"), F.col("first.first_id")).alias(key_col)
    )
    keyed = docs.select(
        "*",
        _document_key(_text_digest(), F.col("doc_id")).alias(key_col),
        F.xxhash64(F.struct("*").dropFields("text").cast("string")).alias(tiebreak_col),
    )
    deduplicated = first_per_group(keyed, [key_col], [F.isnull("text"), tiebreak_col])
    flagged = deduplicated.join(
        keys_to_keep.withColumn(keep_col, F.lit(True)), key_col, "left"
    )
    return flagged.filter(F.col(keep_col) | ~whole_text().rlike(r"\S")).drop(
        key_col, tiebreak_col, keep_col
    )


def _document_key(digest: Column, doc_id: Column) -> Column:
    return F.concat(digest, F.concat_ws("", doc_id).cast("binary"))


@dataclass(frozen=True)
class SimilarityJoin:
    """All matching pairs in a corpus. Exact duplicates are not paired with each other.

    `members` has `doc_id`, `set_id` and `n_links` per document. Exact duplicates share a `set_id`,
    and `n_links` counts the other documents it matches, including exact duplicates. `links` has
    `set_id_a`, `set_id_b` and `similarity`, with one row per matching pair of distinct texts.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> SimilarityJoin:
    """Return every matching pair of distinct texts. Only `doc_id` and `text` are read.

    A cluster of n near-duplicates yields n^2 / 2 pairs. If only cluster membership is needed, use
    `near_duplicate_classes`.
    """
    with shuffle_cleanup(docs.sparkSession):
        corpus = _Corpus.of(docs, width, threshold)
        members = corpus.members()
        postings = _postings(_aggregate_groups(members).drop("leader", "centrality"))
        counts = [F.count("*").alias(name) for name in ("n_probes", "n_postings")]
        with_counts = adaptive_join(
            postings, postings.groupBy("shingle").agg(*counts), "shingle"
        )
        pairs = _member_pairs(
            corpus,
            members,
            with_counts,
            with_counts,
            F.col("group_a") <= F.col("group_b"),
        )
        is_canonical_pair = (F.col("group_a") < F.col("group_b")) | (
            F.col("set_id_a") < F.col("set_id_b")
        )
        similarity = F.col("overlap") / (
            F.col("size_a") + F.col("size_b") - F.col("overlap")
        )
        verified = corpus.verify(pairs.filter(is_canonical_pair)).withColumn(
            "similarity", similarity
        )
        links = materialize(verified.select("set_id_a", "set_id_b", "similarity"))
        texts = corpus.sets.select("digest", "set_id", "size").join(
            corpus.copies, "digest"
        )
        directed_edges = links.select("set_id_a", "set_id_b").union(
            links.select("set_id_b", "set_id_a")
        )
        neighbour_counts = (
            directed_edges.toDF("own", "set_id")
            .join(texts, "set_id")
            .select("own", "copies")
        )
        n_duplicates = (
            F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0).alias("n_links")
        )
        grouped_counts = (
            texts.select("set_id", n_duplicates)
            .union(neighbour_counts)
            .groupBy("set_id")
        )
        link_counts = grouped_counts.agg(F.sum("n_links").alias("n_links")).join(
            texts, "set_id"
        )
        link_counts = materialize(
            link_counts.select("digest", "set_id", "copies", "n_links")
        )
    release(corpus.copies, corpus.sets)
    digests = docs.select("doc_id", _text_digest().alias("digest"))
    joined = salted_join(digests, link_counts, "digest", count="copies")
    return SimilarityJoin(joined.select("doc_id", "set_id", "n_links"), links)
