"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Implements the size-aware overlap join from Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018). With shingles sorted by ascending frequency, two similar sets share
at least two prefix shingles. Small sets generate candidates by enumerating all 2-subsets of their
prefix; large sets scan the posting lists of their prefix and count matches. The small/large size
boundary minimizes the estimated cost. Every candidate pair is then verified against the full sets.

Three steps run before the join, none of which introduces false negatives:

- Identical sets are deduplicated into a single node.
- Sets that share too few of their lowest hashes with any other set cannot match and are pruned.
  This avoids computing exact shingle frequencies for most of the corpus.
- Members of a hot (very long) posting list are compared with its most central member. This merges
  a large cluster of near-duplicates into one component, within which no pairs are generated.

Texts just below the threshold for such a cluster still share its posting lists. The bitmap filter from Sandes,
Teodoro and Melo (2017) prunes most of those pairs during the scan, so they are neither shuffled nor verified.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.components import find_connected_components
from reelgraph.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    to_keyed_bytes,
    row_key,
    unique_column_name,
    workspace,
)
from reelgraph.llm.shingles import shingle_sets
from reelgraph.llm.sieve import apply_bloom_filter, bloom_anti_join
from reelgraph.scratch import Scratch, materialize, materialize_counted

CROWDED_LIST = 32
LIST_BLOCK = 256

# Extra percentage of each set that the prefilter reads, beyond the fraction in which a match may differ.
_SCREEN_PERCENT = 5
# Cost ratio: a subset row goes through four shuffles, while a scanned posting is one comparison inside a join.
_ENTRIES_PER_SUBSET = 20
_SIZE_CLASSES_PER_DOUBLING = 4
_PARITY_WORDS = 8
_MEMBER_COLUMNS = ("node", "component", "size", "reach", "parity")


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ``boundary`` is the maximum size of a small set. It affects only performance and defaults to a
    cost-based choice. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be above 50 and at most 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component).

        Texts that are null or have no words have no shingles and no matches. Rows with a null or duplicate
        id are matched on their own text; ``component_id`` is null only if every id in the component is null.
        """
        return self._grouped(docs).select(
            "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate each component to a single row with its lowest id. Rows without words are always kept."""
        key_col = unique_column_name(docs, "key")
        with workspace(docs.sparkSession) as result_scratch:
            non_empty = self._grouped(docs).where("n_shingles > 0")
            key_counts = non_empty.groupBy(
                "key", F.expr("key = first AS is_first")
            ).count()
            duplicates = result_scratch.table(
                key_counts.where("NOT is_first OR count > 1").withColumnRenamed(
                    "key", key_col
                )
            )
        keyed = docs.withColumn(key_col, row_key())
        deduped = bloom_anti_join(keyed, duplicates, key_col)
        if not (repeated_keys := duplicates.where("is_first")).isEmpty():
            repeated_rows = apply_bloom_filter(
                keyed, repeated_keys, F.xxhash64(key_col)
            ).join(repeated_keys, key_col, "left_semi")
            deduped = deduped.unionByName(repeated_rows.dropDuplicates([key_col]))
        return deduped.drop(key_col)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``first`` (the lowest key in its component)."""
        texts = to_keyed_bytes(docs)
        with workspace(docs.sparkSession) as result_scratch:
            rows, nodes, candidate_nodes = self._screen(texts)
            candidate_texts = apply_bloom_filter(
                texts, candidate_nodes, F.xxhash64("key")
            ).join(candidate_nodes, "key")
            candidate_texts = candidate_texts.drop("key").dropDuplicates(["node"])
            sets = materialize(
                shingle_sets(candidate_texts, self.width).drop("digest"),
                **LARGE_ROW_WRITE_OPTIONS,
            )

            prefixes = materialize(self._prefixes(sets))
            clusters = self._merge_crowds(prefixes, sets)
            edges = self._verified(
                self._candidates(prefixes, clusters, parity_bitmaps(sets)), sets
            )
            labels = find_connected_components(
                edges if clusters is None else edges.union(clusters)
            )

            nodes = materialize(_labelled(nodes, labels))
            min_keys = materialize(
                nodes.groupBy("component").agg(_lowest_key().alias("first"))
            )
            grouped = rows.join(
                nodes.join(min_keys, "component").select("digest", "first"),
                "digest",
                "left",
            )
            return result_scratch.table(
                grouped.selectExpr(
                    "key", "size AS n_shingles", "coalesce(first, key) AS first"
                )
            )

    def _screen(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all rows with their set digest, one node per distinct set, and the nodes that pass the prefilter.

        Matching sets differ in at most 100 - ``percent`` percent of the larger set. Sketches holding a slightly
        larger fraction of their lowest hashes must therefore overlap by at least that extra margin.
        """
        outer_scratch = Scratch(texts.sparkSession)
        sketch_percent = 100 - self.percent + _SCREEN_PERCENT
        with Scratch(texts.sparkSession):
            sketches = shingle_sets(texts, self.width, sketch_percent)
            sketches = materialize(
                sketches.withColumn("node", F.monotonically_increasing_id()),
                **LARGE_ROW_WRITE_OPTIONS,
            )
            rows = outer_scratch.table(sketches.drop("shingles"))
            by_set = rows.where("size > 0").groupBy("digest", "size")
            nodes = outer_scratch.table(
                by_set.agg(F.min("node").alias("node"), _lowest_key().alias("key"))
            )

            duplicates = materialize(
                rows.select("node").join(nodes, "node", "left_anti")
            )
            postings = bloom_anti_join(sketches, duplicates, "node").select(
                "node", F.explode("shingles").alias("shingle")
            )
            shingle_owners = postings.groupBy("shingle").agg(
                F.expr("if(count(*) = 1, min(node), NULL) AS node")
            )
            unique_counts = shingle_owners.groupBy("node").agg(
                F.count("*").alias("unshared")
            )
            shared_count = F.expr(
                f"(size * {sketch_percent} + 99) DIV 100 - coalesce(unshared, 0)"
            )
            candidate_nodes = nodes.join(unique_counts, "node", "left").where(
                100 * shared_count >= _SCREEN_PERCENT * F.col("size")
            )
            return (
                rows,
                nodes,
                outer_scratch.table(candidate_nodes.select("key", "node")),
            )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return ``node``, ``size``, ``shingle`` and ``reach`` for the shared shingles in each set's prefix.

        ``reach`` is an upper bound on the overlap with any set whose first or second common shingle is this one.
        """
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        by_frequency_desc = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        ranked = postings.join(
            materialize(postings.groupBy("shingle").count().where("count > 1")),
            "shingle",
        )
        ranked = ranked.select(
            "node",
            "size",
            "shingle",
            (F.row_number().over(by_frequency_desc) + 1).alias("reach"),
        )
        return ranked.where(F.expr("100L * reach") >= self.percent * F.col("size"))

    def _merge_crowds(self, prefixes: DataFrame, sets: DataFrame) -> DataFrame | None:
        """Pre-cluster nodes by comparing them with the leaders of hot posting lists. Return None if no list is hot.

        Each iteration picks new leaders from the unmatched nodes, stopping once at most 10% of the pairs match.
        """
        edges, unmatched = None, prefixes
        while True:
            centrality = F.struct(
                (F.col("reach") / F.col("size")).alias("share"), "node", "size", "reach"
            )
            list_stats = unmatched.groupBy("shingle").agg(
                F.count("*").alias("length"), F.max(centrality).alias("leader")
            )
            leaders, hot_list_count = materialize_counted(
                list_stats.where(F.col("length") > CROWDED_LIST)
            )
            if not hot_list_count:
                break
            candidates = prefixes.join(leaders, "shingle").where(
                self._may_link("", "leader.") & F.expr("node != leader.node")
            )
            pairs, pair_count = materialize_counted(
                candidates.groupBy("node").agg(F.max("leader").node.alias("other"))
            )
            matches, match_count = materialize_counted(self._verified(pairs, sets))
            edges = matches if edges is None else edges.union(matches)
            if 10 * match_count <= pair_count:
                break
            resolved_nodes = (
                matches.select("node").union(leaders.select("leader.node")).distinct()
            )
            # Posting lists only shrink, so lists that are not hot now can be skipped in later iterations.
            hot_postings = unmatched.join(leaders, "shingle", "left_semi")
            unmatched = materialize(
                hot_postings.join(resolved_nodes, "node", "left_anti")
            )
        return None if edges is None else find_connected_components(edges)

    def _candidates(
        self, prefixes: DataFrame, clusters: DataFrame | None, bitmaps: DataFrame
    ) -> DataFrame:
        """Return cross-component node pairs that share at least two prefix shingles and pass the bitmap filter."""
        lengths = count_posting_list_lengths(prefixes, clusters)
        entries = materialize(
            prefixes.join(materialize(lengths.where("length > 1")), "shingle")
        )
        is_small = F.col("size") <= (
            choose_size_boundary(entries) if self.boundary is None else self.boundary
        )

        # Only the larger set of a pair probes, so small sets are indexed in the posting lists but never scan them.
        postings = entries.select(
            "node", "size", F.col("shingle").alias("signature"), "reach"
        )
        postings = postings.withColumn("votes", F.when(is_small, 0).otherwise(1))
        subsets = _pair_signatures(entries.where(is_small)).withColumn(
            "votes", F.lit(2)
        )
        hits = self._scan_lists(
            materialize(
                postings.unionByName(subsets).join(_labelled(bitmaps, clusters), "node")
            )
        )
        pairs = hits.groupBy("node", "other").agg(F.sum("votes").alias("votes"))
        return materialize(pairs.where("votes >= 2").drop("votes"))

    def _scan_lists(self, entries: DataFrame) -> DataFrame:
        """Join probe entries on signature to the entries of smaller sets in other components.

        Probes are first joined to one summary row per component, so they never scan their own component.
        A single-member summary includes its bitmap, so unclustered pairs can be pruned at that stage.
        Long posting lists are salted into blocks, and the probes are replicated to every block.
        """
        indexed = entries.where(self._may_link("", ""))
        summaries = indexed.groupBy(
            "signature", F.col("component").alias("other_component")
        )
        merged_parity = F.array(
            *(F.bit_or(F.col("parity")[word]) for word in range(_PARITY_WORDS))
        )
        summaries = materialize(
            summaries.agg(
                F.min("size").alias("best_size"),
                F.max("reach").alias("best_reach"),
                F.when(F.count("*") == 1, merged_parity).alias("best_parity"),
            )
        )
        block_counts = summaries.groupBy("signature").agg(
            F.ceil(F.count("*") / LIST_BLOCK).alias("blocks")
        )
        long_lists = materialize(block_counts.where("blocks > 1"))
        n_blocks = F.coalesce("blocks", F.lit(1))

        salt = F.pmod(F.xxhash64("other_component"), n_blocks)
        summaries = (
            summaries.join(long_lists, "signature", "left")
            .withColumn("block", salt)
            .drop("blocks")
        )
        probes = entries.where("votes > 0").join(long_lists, "signature", "left")
        probes = probes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        candidates = probes.join(summaries, ["signature", "block"])
        candidates = candidates.where(
            F.expr("component != other_component AND best_size <= size")
        )
        candidates = candidates.where(
            self._may_link("", "best_")
            & (F.isnull("best_parity") | self._is_close("best_"))
        )

        members = indexed.select(
            "signature",
            *(F.col(name).alias(f"other_{name}") for name in _MEMBER_COLUMNS),
        )
        pairs = candidates.join(members, ["signature", "other_component"])
        other_is_smaller = F.expr(
            "other_size < size OR (other_size = size AND other_node < node)"
        )
        hits = pairs.where(
            other_is_smaller & self._may_link("", "other_") & self._is_close("other_")
        )
        return hits.selectExpr("node", "other_node AS other", "votes")

    def _may_link(self, left_prefix: str, right_prefix: str) -> Column:
        """Check whether the ``size`` and ``reach`` columns with the given name prefixes allow enough overlap."""
        return self._is_enough(
            F.least(f"{left_prefix}reach", f"{right_prefix}reach"),
            F.col(f"{left_prefix}size") + F.col(f"{right_prefix}size"),
        )

    def _is_close(self, other_prefix: str) -> Column:
        """Evaluate the bitmap filter on the ``size`` and ``parity`` columns and their prefixed counterparts."""
        size_sum = F.col("size") + F.col(f"{other_prefix}size")
        max_overlap = (
            size_sum
            - symmetric_difference_lower_bound(
                F.col("parity"), F.col(f"{other_prefix}parity")
            )
        ) / 2
        return self._is_enough(max_overlap, size_sum)

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        return overlap.cast("bigint") * (100 + self.percent) >= size_sum * self.percent

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        joined = pairs
        for join_key, side_sets in (
            ("node", sets),
            ("other", sets.toDF("other", "other_size", "other_shingles")),
        ):
            joined = joined.join(
                apply_bloom_filter(side_sets, pairs, F.xxhash64(join_key)), join_key
            )
        overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        return joined.where(
            self._is_enough(overlap, F.col("size") + F.col("other_size"))
        ).select("node", "other")


def count_posting_list_lengths(
    prefixes: DataFrame, clusters: DataFrame | None
) -> DataFrame:
    """Return the posting list ``length`` for each ``shingle``, counting each component once.

    ``clusters`` labels all but the lowest node of each component. Most nodes are unclustered, so postings
    are counted directly, and only the clustered ones are joined to subtract the overcount.
    """
    counts = prefixes.select("shingle", F.lit(1).alias("length"))
    if clusters is not None:
        members = materialize(
            clusters.union(clusters.select("component", "component").distinct())
        )
        clustered = apply_bloom_filter(prefixes, members, F.xxhash64("node")).join(
            members, "node"
        )
        corrections = clustered.groupBy("shingle", "component").agg(
            (1 - F.count("*")).alias("length")
        )
        counts = counts.unionByName(corrections.drop("component"))
    return counts.groupBy("shingle").agg(F.sum("length").alias("length"))


def choose_size_boundary(entries: DataFrame) -> int:
    """Return the small-set size limit that minimizes the total cost of subset enumeration and posting list scans.

    ``entries`` has one row per ``node`` and prefix shingle, with the set's ``size`` and the ``length`` of the
    shingle's posting list. Only one row per size class, at most a few hundred, is collected to the driver.
    """
    extra_cost = F.expr(
        f"{_ENTRIES_PER_SUBSET} * count(*) * (count(*) - 1) / 2 - sum(length - 1)"
    )
    costs = entries.groupBy("node", "size").agg(extra_cost.alias("extra"))
    size_class = F.ceil(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    best, total_cost = (0.0, 0), 0.0
    for _, size, extra_cost in sorted(
        costs.groupBy(size_class).agg(F.max("size"), F.sum("extra")).collect()
    ):
        total_cost += extra_cost
        best = min(best, (total_cost, size))
    return best[1]


def parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Return a ``parity`` bitmap for each ``node``, built by flipping one bit for each of its ``shingles``."""
    word_index = F.expr(f"pmod(shiftright(shingle, 6), {_PARITY_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    words = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    )
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    return postings.groupBy("node").agg(F.array(*words).alias("parity"))


def symmetric_difference_lower_bound(parity: Column, other_parity: Column) -> Column:
    """Return the Hamming distance of two bitmaps, a lower bound on the size of their sets' symmetric difference.

    Shared shingles flip the same bits and cancel out. Above a thousand shingles the bound is too loose to prune pairs.
    """
    return sum(
        F.bit_count(parity[word].bitwiseXOR(other_parity[word]))
        for word in range(_PARITY_WORDS)
    )


def _pair_signatures(entries: DataFrame) -> DataFrame:
    """Hash each pair of prefix shingles in a set into a signature, keeping the later shingle's ``reach``."""
    prefix = F.sort_array(F.collect_list(F.struct("reach", "shingle"))).alias("prefix")
    prefixes = entries.groupBy("node", "size").agg(prefix)
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "later"))
    pairs = exploded.withColumn(
        "earlier", F.explode(F.slice("prefix", F.col("place") + 2, F.size("prefix")))
    )
    signature = F.xxhash64("earlier.shingle", "later.shingle").alias("signature")
    return pairs.select("node", "size", signature, "later.reach")


def _labelled(nodes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add a ``component`` column, defaulting to the node's own id if it has no label."""
    if labels is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _lowest_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
