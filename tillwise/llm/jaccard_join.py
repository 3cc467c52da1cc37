"""Exact n-gram Jaccard self-join with grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Documents with the same words are deduplicated into one *text*. Texts with the same prefix and size
form a *group*. Groups that share a prefix shingle become candidate pairs, which are pruned by size,
position and sketch, then expanded into their member texts and verified by comparing shingles.

The number of similar pairs in a near-duplicate cluster is quadratic in its size, and clustering
does not need them all. :func:`cluster_near_duplicates` therefore first compares each text with a
few likely matches. The full join then runs only across components, to find every missing edge.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm.components import connected_components
from tillwise.llm.shards import SHARD_BYTES, make_shards
from tillwise.llm.shingles import SKETCH_WORDS, SimilarityConfig, profile_documents
from tillwise.llm.workspace import Workspace, persist_result
from tillwise.operators.joins import join_aggregate

# Groups that share a shingle are salted into slices of about this size, each with its own join key.
_SLICE_GROUPS = 256


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Keys must be integers. A null or blank text forms a singleton cluster. A row with a null key
    matches nothing and has a null ``component_id``. Duplicate rows are all returned, in the same
    cluster. Empty input returns an empty DataFrame. ``shard_bytes`` limits memory per task and
    does not affect the result.
    """
    with Workspace() as workspace:
        corpus = _Corpus.of(
            make_shards(docs, key, text, shard_bytes), similarity, workspace
        )
        unclustered_df = corpus.texts.withColumn("component", F.lit(0))
        seed_edges = corpus.verify(
            _find_likely_pairs(
                unclustered_df,
                workspace.store(_group_texts(unclustered_df)),
                similarity,
            )
        )
        components = connected_components(
            seed_edges.select("id", "other_id"), workspace
        )

        clustered_df = _with_components(corpus.texts, components)
        new_edges = workspace.store(
            corpus.verify(_find_candidate_pairs(clustered_df, similarity, workspace))
        )
        if not new_edges.isEmpty():
            components = connected_components(
                components.union(new_edges.select("id", "other_id")), workspace
            )

        members = corpus.members().withColumnRenamed("text_id", "id")
        return persist_result(
            _with_components(members, components).select(
                "doc_id", "n_shingles", F.col("component").alias("component_id")
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from documents to texts.

    The pairs are (``id``, ``other_id``, ``jaccard``), with the smaller id first. The mapping is
    (``doc_id``, ``n_shingles``, ``text_id``), where ``text_id`` is the minimum id among the text's
    duplicates. Nulls, blanks and duplicate rows are handled as in :func:`cluster_near_duplicates`.
    """
    with Workspace() as workspace:
        corpus = _Corpus.of(
            make_shards(docs, key, text, shard_bytes), similarity, workspace
        )
        grouped_df = corpus.texts.withColumn("component", F.col("shape"))
        members = grouped_df.select("shape", "id")
        intra_group_pairs = members.join(
            members.toDF("shape", "other_id"), "shape"
        ).filter("id < other_id")
        pairs = _find_candidate_pairs(grouped_df, similarity, workspace).unionByName(
            intra_group_pairs.drop("shape")
        )
        return persist_result(corpus.verify(_deduplicate_pairs(pairs))), persist_result(
            corpus.members()
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose key is either null or the minimum in its cluster."""
    clusters = cluster_near_duplicates(docs, similarity, key, text)
    duplicate_ids = persist_result(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    wrapped_df = docs.select(
        F.struct("*").alias("row"), column(key).cast("bigint").alias("doc_id")
    )
    return wrapped_df.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


@dataclass(frozen=True)
class _Corpus:
    """Shingle profiles of all documents, and of the distinct texts that could have a match."""

    similarity: SimilarityConfig
    profiles: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, shards: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ) -> "_Corpus":
        is_candidate = (F.size("prefix") > 0) & F.col("id").isNotNull()
        with Workspace() as temp_workspace:
            profiled_df = profile_documents(temp_workspace.store(shards), similarity)
            digest = F.when(is_candidate, _digest(F.col("words")))
            profiles = workspace.store(profiled_df.withColumn("digest", digest))

        candidates = profiles.filter(F.col("digest").isNotNull())
        min_ids = candidates.groupBy("digest").agg(F.min("id").alias("id"))
        texts = candidates.join(min_ids, min_ids.columns, "left_semi").dropDuplicates(
            min_ids.columns
        )
        group_key = _digest(F.to_json(F.struct("size", "prefix")))
        return cls(
            similarity, profiles, workspace.store(texts.withColumn("shape", group_key))
        )

    def members(self) -> DataFrame:
        """Map each document to the id of its deduplicated text."""
        text_ids = self.texts.select("digest", F.col("id").alias("text_id"))
        docs = self.profiles.select("digest", F.col("id").alias("doc_id"), "size")
        singletons = docs.filter(F.col("digest").isNull()).withColumn(
            "text_id", F.col("doc_id")
        )
        mapped_df = docs.join(text_ids, "digest").unionByName(singletons)
        return mapped_df.select("doc_id", F.col("size").alias("n_shingles"), "text_id")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return pairs (``id``, ``other_id``) that meet the threshold, with their ``jaccard``.

        Put texts with very many candidates in ``other_id``: by that join the pairs already include
        words, so Spark sees their true size and splits the skewed partitions.
        """
        texts = self.texts.select("id", "size", "words")
        overlap = F.col("overlap")
        size = F.col("size")
        other_size = F.col("other_size")
        return (
            pairs.join(texts, "id")
            .join(_with_other_prefix(texts), "other_id")
            .withColumn(
                "overlap", self.similarity.overlap(F.col("words"), F.col("other_words"))
            )
            .filter(self.similarity.reached(overlap, size, other_size))
            .select(
                "id",
                "other_id",
                (overlap / (size + other_size - overlap)).alias("jaccard"),
            )
        )


def _group_texts(texts: DataFrame) -> DataFrame:
    """Group texts by ``shape`` and ``component``, using the minimum text id as the group id.

    Member sketches are aggregated with bitwise AND (``all_*``) and bitwise OR (``some_*``).
    """
    sketch = F.col("sketch")
    return texts.groupBy("shape", "component", "size", "unshared", "prefix").agg(
        F.min("id").alias("id"),
        *(F.bit_and(sketch[word]).alias(f"all_{word}") for word in range(SKETCH_WORDS)),
        *(F.bit_or(sketch[word]).alias(f"some_{word}") for word in range(SKETCH_WORDS)),
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Return one row per group and prefix ``shingle``; ``rest`` counts shingles from it onward."""
    exploded_df = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    suffix_length = F.col("size") - F.col("unshared") - F.col("place")
    return exploded_df.withColumn("rest", suffix_length).drop(
        "shape", "prefix", "place"
    )


def _find_likely_pairs(
    texts: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each text with its group's representative, and each group with its shingles' hubs.

    A prefix shingle's hub is the group where it appears earliest, which among near-duplicates is
    the one with the least unique text. This yields at most one pair per text and one per posting.
    """
    representatives = groups.select("shape", F.col("id").alias("other_id"))
    intra_group_pairs = (
        texts.select("shape", "id").join(representatives, "shape").drop("shape")
    )

    postings = _build_postings(groups).select("shingle", "id", "size", "rest")
    hub = F.struct((F.col("size") - F.col("rest")).alias("place"), "id", "size", "rest")
    hubs = postings.groupBy("shingle").agg(
        F.min(hub).alias("hub"), F.count("*").alias("groups")
    )
    inter_group_pairs = (
        join_aggregate(postings, hubs.filter("groups > 1"), ["shingle"], "inner")
        .filter(
            similarity.reached(
                F.least("rest", "hub.rest"), F.col("size"), F.col("hub.size")
            )
        )
        .select("id", F.col("hub.id").alias("other_id"))
    )
    return (
        intra_group_pairs.unionByName(inter_group_pairs)
        .filter("id != other_id")
        .distinct()
    )


def _find_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return all pairs of texts in different components that pass the candidate filters."""
    groups = workspace.store(_group_texts(texts))
    members = texts.select("shape", "component", F.col("id").alias("member")).join(
        groups.select("shape", "component", "id"), ["shape", "component"]
    )
    members = members.select("id", "member")
    return (
        _find_group_pairs(groups, similarity, workspace)
        .join(members, "id")
        .join(_with_other_prefix(members), "other_id")
        .select(F.col("member").alias("id"), F.col("other_member").alias("other_id"))
    )


def _find_group_pairs(
    groups: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return cross-component pairs of groups that share a prefix shingle and could match.

    Groups in a shingle's most frequent component (``main``) are excluded from the probe side, so
    they are never compared with each other.
    """
    postings = _build_postings(groups)
    cross_component_shingles = (
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("groups"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", "groups").alias("main"),
            F.ceil(F.sum("groups") / _SLICE_GROUPS).alias("slices"),
            F.min("smallest").alias("smallest"),
        )
        .filter("components > 1")
    )
    can_match = similarity.reached(F.col("rest"), F.col("size"), F.col("smallest"))
    entries = workspace.store(
        postings.join(workspace.store(cross_component_shingles), "shingle").filter(
            can_match
        )
    )

    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    probe_df = entries.filter("component != main").withColumn("slice", all_slices)
    index_df = _with_other_prefix(
        entries.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
    )
    join_condition = F.expr(
        "shingle = other_shingle AND slice = other_slice"
        " AND (other_component = main OR other_component < component)"
    )
    return _deduplicate_pairs(
        probe_df.join(index_df, join_condition & _can_reach_threshold(similarity))
    )


def _can_reach_threshold(similarity: SimilarityConfig) -> Column:
    """Check whether two groups could match, assuming this is their first shared shingle.

    The overlap is bounded by the shorter remaining suffix. It also excludes the unshared shingles,
    and one shingle for each sketch bit where all members of one group differ from all of the other.
    """
    differing_bits = (
        F.expr(
            f"bit_count(all_{word} & ~other_some_{word} | other_all_{word} & ~some_{word})"
        )
        for word in range(SKETCH_WORDS)
    )
    min_distance = reduce(
        operator.add, differing_bits, F.col("unshared") + F.col("other_unshared")
    )
    size = F.col("size")
    other_size = F.col("other_size")
    max_overlap = F.least(
        "rest", "other_rest", F.shiftright(size + other_size - min_distance, 1)
    )
    return similarity.reached(max_overlap, size, other_size)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = ("id", "other_id")
    return (
        pairs.select(F.least(*id_cols), F.greatest(*id_cols)).toDF(*id_cols).distinct()
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components, "id", "left")
    return joined_df.withColumn("component", F.coalesce("component", "id"))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))
