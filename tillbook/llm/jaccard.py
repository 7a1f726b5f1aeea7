"""An exact self-join of documents on the Jaccard similarity of their word n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import token_groups
from tillbook.llm.batches import iter_slices
from tillbook.llm.components import connected_components
from tillbook.llm.documents import (
    DIGEST_COLUMNS,
    FactGetter,
    join_facts,
    join_facts_by_row,
    digest_columns,
    document_key,
    unused_column_prefix,
    text_or_empty,
)
from tillbook.llm.shingles import shingle_set, shingle_sets
from tillbook.llm.sieve import find_duplicate_records
from tillbook.llm.steps import Materializer, materialize_until_exit, working_tables
from tillbook.operators.joins import lookup_with_key_counts

# The prefilter samples this multiple of the tokens needed to prove that a document has no matches.
_PRUNING_MARGIN = 1.6
# MinHash values per label. With only one, a common passage would give many dissimilar documents
# the same label.
_N_LABEL_HASHES = 3


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, group_size: int = 256
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are computed by ``shingle_set``. The search uses a token-group matrix with about
    ``group_size`` sets per group and has no false negatives. Identical sets are deduplicated first.

    Every row is returned with ``n_shingles``, ``n_links`` (the number of other rows linked to it)
    and ``component_id``, the smallest id in its connected component, including its own. Counting
    links among n distinct, mutually similar texts takes (n / ``group_size``)^2 small matrix
    products, distributed across the cluster; ``drop_near_duplicates`` avoids this cost.

    Texts that are null or have no words get no links, and long texts are not truncated. Duplicate
    rows are linked to each other. ``component_id`` is null if every id in the component is null.
    Other columns pass through, and empty input produces empty output; see ``documents``.
    """

    def build_output_columns(get_fact: FactGetter) -> dict[str, Column]:
        min_id = get_fact("component").id
        doc_id = F.col("doc_id").cast("long")
        return {
            "n_shingles": get_fact("size").cast("long"),
            "n_links": get_fact("n_links"),
            "component_id": F.when(min_id < get_fact("doc").id, min_id).otherwise(
                doc_id
            ),
        }

    return join_facts(
        docs,
        _cluster_documents(docs, width, percent, group_size, count_links=True),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, group_size: int = 256
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, choosing a row with the smallest id.

    Rows without words have no links, so all are kept. Groups already known to be connected are not
    compared, so a large cluster of near-duplicates costs about as much to process as to read.
    """
    keep_col = unused_column_prefix(docs)

    def build_keep_flag(get_fact: FactGetter) -> dict[str, Column]:
        is_representative = (get_fact("component") == get_fact("doc")) & (
            get_fact("copy") == 1
        )
        return {keep_col: (get_fact("size") == 0) | is_representative}

    clusters = _cluster_documents(
        docs, width, percent, group_size, count_links=False
    ).drop("n_links")
    return (
        join_facts_by_row(docs, clusters, build_keep_flag)
        .filter(keep_col)
        .drop(keep_col)
    )


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, group_size: int, count_links: bool
) -> DataFrame:
    """Return each ``doc`` with its ``rows``, ``size``, ``component`` and the ``n_links`` found."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    tokens = shingle_set(F.col("text"), width).alias("tokens")
    with working_tables(docs.sparkSession, "jaccard") as store:
        doc_stats = store(_prefilter_documents(texts, width, percent))
        candidate_stats = doc_stats.filter(~F.col("alone")).hint("shuffle_hash")
        candidates = lookup_with_key_counts(
            texts, candidate_stats, ["doc"], sizes=doc_stats
        )
        candidates = candidates.select("doc", "rows", "label", tokens)
        candidates = store(
            candidates.select(
                "*", F.size("tokens").alias("size"), *digest_columns("tokens")
            )
        )
        distinct_sets = store(
            candidates.groupBy(DIGEST_COLUMNS).agg(
                F.min("doc").alias("node"),
                F.min("label").alias("label"),
                F.count("*").alias("copies"),
                F.first("tokens").alias("tokens"),
            )
        )
        groups = token_groups.build_groups(distinct_sets, group_size, store)
        find_links = _find_all_links if count_links else _find_spanning_links
        links, components = find_links(groups, percent, group_size, store)
        set_clusters = store(
            distinct_sets.join(components, "node", "left")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("partners")),
                "node",
                "left",
            )
            .select(
                *DIGEST_COLUMNS,
                "copies",
                F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias(
                    "n_links"
                ),
            )
        )
        digest_counts = set_clusters.withColumnRenamed("copies", "rows")
        doc_digests = candidates.drop("label", "tokens").distinct()
        clustered_docs = lookup_with_key_counts(
            doc_digests, set_clusters, DIGEST_COLUMNS, sizes=digest_counts
        )
        singleton_cols = F.col("doc").alias("component"), F.lit(0).cast("long").alias(
            "n_links"
        )
        pruned_docs = doc_stats.filter("alone").select(
            "doc", "rows", "size", *singleton_cols
        )
        return materialize_until_exit(
            pruned_docs.unionByName(clustered_docs.select(pruned_docs.columns)),
            "similar-documents",
        )


def _prefilter_documents(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each ``doc`` with its ``rows``, ``size``, ``alone`` flag and grouping ``label``.

    A document is flagged ``alone`` if it has no shingles, or too many unique to it to match any
    other. No query would probe its group, so it is pruned from the matrix. The check only needs
    shingles in a fixed hash range, counted across all documents. Documents that cannot be ruled
    out this way go through the normal search.

    Two sets share a MinHash value with probability equal to their Jaccard similarity. Labels use
    only shared shingles, so a near-duplicate's unique edits do not separate it from its matches.
    """
    sample_fraction = min(1.0, _PRUNING_MARGIN * (101 - percent) / 100)
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def emit_batch_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = (batch[row_slice] for row_slice in iter_slices(batch["text"]))
        return pa.concat_batches(
            [_emit_shingle_counts(chunk, width, max_hash) for chunk in chunks]
        )

    record_schema = "id long, version long, size int, private int"
    shingle_counts = find_duplicate_records(
        texts, "text", emit_batch_counts, record_schema
    )
    n_unique, size = F.sum("private"), F.max("size")
    min_hashes = [
        F.min(F.when(F.col("private") < 0, F.xxhash64(F.lit(seed), "key")))
        for seed in range(_N_LABEL_HASHES)
    ]
    # Label documents that narrowly avoid pruning separately, or they would dilute probed groups.
    likely_isolated = n_unique > sample_fraction * F.max("private")
    return (
        shingle_counts.groupBy("id", "version")
        .agg(
            F.count_if(F.col("private") >= 0).alias("rows"),
            size.alias("size"),
            (
                (size == 0) | (100 * n_unique > (100 - percent) * size.cast("long"))
            ).alias("alone"),
            F.xxhash64(likely_isolated, *min_hashes).alias("label"),
            (F.min("private") < 0).alias("shares"),
        )
        .select(
            F.struct("id", "version").alias("doc"),
            "rows",
            "size",
            "alone",
            F.when(F.col("shares"), F.col("label")).alias("label"),
        )
    )


def _emit_shingle_counts(
    batch: pa.RecordBatch, width: int, max_hash: int
) -> pa.RecordBatch:
    """Emit records for counting the sampled shingles that are unique to each document.

    Each text emits a marked record counting its shingle hashes up to ``max_hash``, plus a -1 record
    per such hash. Summing ``private`` over the marked and duplicate records gives the unique count.
    """
    shingles = shingle_sets(batch["text"], width)
    row_indices = np.arange(len(batch))
    sizes = shingles.value_lengths().to_numpy()
    tokens = shingles.flatten().to_numpy()
    is_sampled = tokens <= max_hash
    token_rows = np.repeat(row_indices, sizes)[is_sampled]
    ids, versions = (field.to_numpy() for field in batch["doc"].flatten())
    source_rows = np.append(row_indices, token_rows)
    is_marked = np.arange(len(source_rows)) < len(row_indices)
    return pa.record_batch(
        {
            "key": np.append(versions, tokens[is_sampled]),
            "marked": is_marked,
            "id": ids[source_rows],
            "version": versions[source_rows],
            "size": np.where(is_marked, sizes[source_rows], 0),
            "private": np.where(
                is_marked,
                np.bincount(token_rows, minlength=len(row_indices))[source_rows],
                -1,
            ),
        }
    )


def _meetings(visitors: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs of groups that share a ``token``, except self-pairs."""
    token_counts = [df.groupBy("token").count() for df in (visitors, hosts)]
    join_sizes = (
        token_counts[0]
        .union(token_counts[1])
        .groupBy("token")
        .agg(F.product("count").alias("rows"))
    )
    joined = lookup_with_key_counts(
        visitors, hosts.withColumnRenamed("group", "other"), ["token"], sizes=join_sizes
    )
    pair_cols = F.greatest("group", "other").alias("visitor"), F.least(
        "group", "other"
    ).alias("host")
    return joined.filter(F.col("group") != F.col("other")).select(*pair_cols).distinct()


def _find_all_links(
    groups: DataFrame, percent: int, group_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets and the resulting connected components."""
    probes = store(
        token_groups.select_probe_tokens(groups, percent, store)
        .select("token", "group")
        .distinct()
    )
    cross_group_links = token_groups.links_between(
        groups, store(_meetings(probes, probes)), percent, group_size
    )
    links = store(
        token_groups.links_within(groups, percent).unionByName(cross_group_links)
    )
    return links, connected_components(links, store)


def _find_spanning_links(
    groups: DataFrame, percent: int, group_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return enough links to preserve the full graph's connectivity, along with its components.

    The first pass compares the groups sharing a token with a single hub group, which connects most
    near-duplicates. Any missing link has an endpoint outside the token's largest component, so the
    second pass compares only groups containing such outliers with all the others, once per group
    regardless of its outlier count. A positional filter skips a set for a token that occurs too
    late in it, or in all the other sets, to allow enough overlap. This avoids pairing dissimilar
    texts that share a long passage.
    """
    probes = token_groups.select_probe_tokens(groups, percent, store)
    hubs = store(
        probes.groupBy("token").agg(
            F.min("group").alias("host"),
            F.count("*").alias("rows"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
        )
    )
    probes_with_hub = lookup_with_key_counts(probes, hubs, ["token"])
    hub_pairs = probes_with_hub.select(F.col("group").alias("visitor"), "host")
    initial_pairs = store(
        hub_pairs.filter(F.col("visitor") != F.col("host")).distinct()
    )
    cross_group_links = token_groups.links_between(
        groups, initial_pairs, percent, group_size
    )
    links = store(
        token_groups.links_within(groups, percent).unionByName(cross_group_links)
    )
    components = connected_components(links, store)

    eligible_probes = probes_with_hub.filter("least_size <= room AND size <= most_room")
    probes_with_component = eligible_probes.join(components, "node", "left")
    component = F.coalesce("component", "node").alias("component")
    memberships = store(
        probes_with_component.select("token", "group", component).distinct()
    )
    largest_components = store(
        memberships.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("rows"),
        )
    )
    has_outliers = F.bool_or(F.col("component") != F.col("largest.component")).alias(
        "has_strays"
    )
    postings = store(
        lookup_with_key_counts(memberships, largest_components, ["token"])
        .groupBy("token", "group")
        .agg(has_outliers)
    )
    candidate_pairs = _meetings(
        postings.filter("has_strays").drop("has_strays"), postings.drop("has_strays")
    )
    remaining_pairs = store(candidate_pairs.subtract(initial_pairs))
    if remaining_pairs.isEmpty():
        return links, components
    extra_links = store(
        token_groups.links_between(groups, remaining_pairs, percent, group_size)
    )
    star_edges = components.withColumnRenamed("component", "other")
    return links.unionByName(extra_links), connected_components(
        star_edges.union(extra_links.drop("n_links")), store
    )
