"""An exact Jaccard self-join on word shingles, through a token-group matrix (Li and others, 2021).

Similar documents are put into groups, and each group stores the union of its members' tokens (the
shingles). What a document shares with that union bounds what it shares with any member, so only a
group that passes the bound is opened and compared member by member.

The matrix is kept sparse, which loses no link:

1. Documents with equal sets are one row.
2. A token that only one set has can link nothing, and a set with too many such tokens leaves. Its
   smallest hashes are enough to show that, so most of the corpus is never shuffled whole.
3. A document is bounded only against groups with which it shares one of its rarest tokens, with
   enough tokens after that one on both sides to reach the threshold. So neither a line nor a
   template that thousands of documents have brings any of them together.
4. Many near copies that all lie close to one centre must link with each other. Such a clique is
   counted and not compared, and only the sets outside it are bounded against its groups.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit ones.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from gradetrail.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarise_cliques,
    summarise_links,
    with_components,
)
from gradetrail.llm.shingles import shingle_sets
from gradetrail.llm.steps import (
    assign_blocks,
    bloom_prefilter,
    materialize_with_conf,
    valid_text,
)
from gradetrail.operators.joins import (
    salted_lookup_by_count,
    lookup_join,
    salted_join,
    salted_lookup,
)
from gradetrail.operators.ranking import first_per_group
from gradetrail.sources.scratch import tidy

# How many more hundredths of a set are screened than may be missing from a similar set.
_PREFILTER_MARGIN = 5

# A group, and a block of its queries, has about this many tokens at most, or a single document.
_TOKENS_PER_GROUP = 1 << 17

_ROW_KEYS = ("doc_id", "text_hash")


def _min_overlap(size: Column, percent: int) -> Column:
    """The fewest tokens that a set of this size shares with any set that it links with."""
    return floor((size * percent + 99) / 100)


def _compute_signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row with the `digest`, size and `smallest` tokens of its set."""
    kind = pa.struct(
        {
            "digest": pa.binary(),
            "n_shingles": pa.int64(),
            "smallest": pa.list_(pa.int64()),
        }
    )

    def describe(tokens: np.ndarray) -> tuple:
        screened = len(tokens) * (100 - percent + _PREFILTER_MARGIN) // 100 + 1
        return xxhash.xxh3_128_digest(tokens), len(tokens), tokens[:screened].copy()

    @arrow_udf("struct<digest: binary, n_shingles: bigint, smallest: array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.array(map(describe, shingle_sets(texts, width)), kind)

    return materialize_with_conf(
        documents.withColumn("set", signature("text")).select(*_ROW_KEYS, "set.*")
    )


def _prefilter_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """The nodes that may have a link, judged by their smallest tokens.

    Two linked sets share at least `percent` of the larger, so among the smallest tokens of both
    they share at least _SCREEN_MARGIN hundredths of it.
    """
    private = (
        sets.select("node", explode("smallest").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("count"), F.max("node").alias("node"))
        .filter("count = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    shared = col("screened") - coalesce("private", lit(0))
    sizes = sets.selectExpr(
        "node", *_ROW_KEYS, "n_shingles", "size(smallest) AS screened"
    )
    hopeful = sizes.join(private, "node", "left").filter(
        100 * shared >= min(_PREFILTER_MARGIN, percent) * col("n_shingles")
    )
    return materialize_with_conf(hopeful.select("node", *_ROW_KEYS))


def _fetch_first_rows(
    rows: DataFrame, wanted: DataFrame, how: str, order: str = "key"
) -> DataFrame:
    """The first row for each wanted doc_id and text_hash, with a single shuffle of the rows."""
    wanted = wanted.withColumn("key", struct(*_ROW_KEYS)).drop(*_ROW_KEYS)
    # If the keys differed even in nullability, the join would cast one and shuffle it again.
    key = struct(*_ROW_KEYS).cast(wanted.schema["key"].dataType)
    keyed = rows.withColumn("key", key).drop(*_ROW_KEYS)
    return first_per_group(keyed, ["key"], [order]).join(wanted, "key", how)


def _build_token_sets(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(texts, width), pa.list_(pa.int64()))

    texts = _fetch_first_rows(
        bloom_prefilter(documents, nodes, "text_hash"), nodes, "inner"
    )
    return materialize_with_conf(texts.select("node", tokens("text").alias("tokens")))


def _rank_tokens_by_frequency(
    whole_sets: DataFrame, items: DataFrame, percent: int
) -> DataFrame:
    """The sets that can still link, with their shared tokens from the rarest, and a group `key`.

    The key is the least of the tokens that are about as common as the set's middle one. Near copies
    mostly agree on it, since it passes over both their private edits and common boilerplate.
    """
    postings = whole_sets.select("node", explode("tokens").alias("token"))
    counts = materialize_with_conf(
        postings.groupBy("token").count().filter("count > 1")
    )
    middle = "ranked[int(size(ranked) / 2)].count"
    typical = f"filter(ranked, it -> it.count BETWEEN {middle} / 2 AND {middle} * 2)"
    return materialize_with_conf(
        salted_lookup_by_count(postings, counts, ["token"], "inner", spread_by=["node"])
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("ranked"))
        .join(items, "node")
        .filter(F.size("ranked") >= _min_overlap(col("n_shingles"), percent))
        .selectExpr(
            "node",
            "struct(node, copies, n_shingles, ranked.token AS tokens) AS member",
            f"array_min({typical}.token) AS key",
        )
    )


def _explode_prefix_tokens(members: DataFrame, percent: int) -> DataFrame:
    """A row per `token` that can be the first which a `member` shares with a linked set.

    `room` is the largest size that the other set can then have, given the tokens that are left.
    """
    size = col("member.n_shingles")
    shared = F.size("member.tokens").cast("bigint")
    first = F.slice(
        "member.tokens", 1, (shared - _min_overlap(size, percent) + 1).cast("int")
    )
    return (
        members.withColumns({"size": size, "shared": shared, "first": first})
        .select("*", posexplode("first").alias("place", "token"))
        .withColumn(
            "room", expr(f"({100 + percent} * (shared - place)) DIV {percent} - size")
        )
    )


def _load(group_size: int) -> Column:
    return greatest(F.size("member.tokens") / _TOKENS_PER_GROUP, lit(1 / group_size))


def _compute_centres(ranked: DataFrame, crowded: DataFrame) -> DataFrame:
    """The tokens that most sets of a key have: under twice as many as its average set has."""
    return materialize_with_conf(
        salted_lookup_by_count(ranked, crowded, ["key"], "inner", spread_by=["node"])
        .selectExpr("key AS clique", "count", "explode(member.tokens) AS token")
        .groupBy("clique", "count", "token")
        .agg(count("*").alias("holders"))
        .filter("2 * holders > count")
        .groupBy("clique", "count")
        .agg(collect_list("token").alias("centre"))
    )


def _find_cliques(ranked: DataFrame, percent: int, group_size: int) -> DataFrame:
    """node, copies and `clique` of the sets near the centre of a key that overflows one group.

    Two sets share at least the centre less what each lacks of it, and their union is at most the
    centre plus what each adds. So they link if neither uses over half of the threshold's slack.
    """
    load = F.sum(_load(group_size)).alias("load")
    sizes = ranked.groupBy("key").agg(count("*").alias("count"), load)
    crowded = materialize_with_conf(sizes.filter("load > 1 AND count > 1").drop("load"))
    if crowded.isEmpty():
        return ranked.selectExpr("node", "member.copies", "key AS clique").limit(0)

    # A copy whose edit destroyed the common key has another of the centre's tokens as its own.
    centres = _compute_centres(ranked, crowded)
    offers = centres.selectExpr("clique", "count", "explode(centre) AS key")
    largest = materialize_with_conf(
        first_per_group(offers, ["key"], [desc("count"), "clique"]).drop("count")
    )
    hopeful = salted_lookup(ranked, largest, ["key"], "inner", spread_by=["node"])

    size = F.size("centre").cast("bigint")
    common = F.size(array_intersect("member.tokens", "centre"))
    used = 100 * (size - common) + percent * (col("member.n_shingles") - common)
    return materialize_with_conf(
        salted_lookup_by_count(
            hopeful, centres, ["clique"], "inner", spread_by=["node"]
        )
        .filter(2 * used <= (100 - percent) * size)
        .select("node", "member.copies", "clique")
    )


def _matrix(
    ranked: DataFrame, cliques: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """A row per group: its members and the union of their tokens.

    Of two groups, the one that comes first in `order` asks the other. The groups of a clique share
    one place in that order, after all the loose groups.
    """
    keyed = ranked.join(cliques.select("node", "clique"), "node", "left").selectExpr(
        "node",
        "member",
        "coalesce(clique, key) AS key",
        "clique IS NOT NULL AS in_clique",
    )
    order = """struct(in_clique, if(in_clique, 0, size(members)) AS size,
        if(in_clique, key, group) AS id) AS order"""
    return materialize_with_conf(
        assign_blocks(keyed, ["key", "in_clique"], _load(group_size), spread_by="node")
        .groupBy("key", "in_clique", "block")
        .agg(F.min("node").alias("group"), collect_list("member").alias("members"))
        .select(
            "group",
            "members",
            expr(order),
            sort_array(array_distinct(flatten("members.tokens"))).alias("union"),
        )
    )


def _queries(matrix: DataFrame, percent: int, group_size: int) -> DataFrame:
    """Blocks of the sets to bound against each group. A clique's groups are probed as one."""
    members = matrix.selectExpr(
        "order AS own_order", "explode(members) AS member"
    ).withColumn("node", col("member.node"))
    rarest = _explode_prefix_tokens(
        members.withColumn("load", _load(group_size)), percent
    )
    # The smaller of two linked sets has room for its own size at their first token. That is part of
    # the join's key, so sets that all lack such room are never paired.
    probes = rarest.selectExpr(
        "node",
        "own_order",
        "load",
        "token",
        "size",
        "room",
        "room < size AS needs_room",
    )
    columns = materialize_with_conf(
        rarest.groupBy(col("own_order").alias("order"), "token")
        .agg(
            expr("min(size) AS least_size"),
            expr("max(room) AS most_room"),
            expr(
                "if(bool_or(room >= size), array(false, true), array(false)) AS needs_room"
            ),
        )
        .withColumn("needs_room", explode("needs_room"))
    )
    in_clique = col("order.in_clique")
    met = materialize_with_conf(
        salted_lookup(
            probes, columns, ["token", "needs_room"], "inner", spread_by=["node"]
        )
        .filter("room >= least_size AND most_room >= size")
        .filter("own_order < order OR (own_order = order AND order.size > 1)")
        .select("order", "node", "load")
        .distinct()
    )
    asked = met.filter(~in_clique).selectExpr("order.id AS group", "node", "load")
    if not met.filter(in_clique).isEmpty():
        parts = matrix.filter(in_clique).select("order", "group")
        outsiders = salted_join(
            met.filter(in_clique), parts, ["order"], spread_by="node"
        )
        asked = asked.unionByName(materialize_with_conf(outsiders.drop("order")))
    blocks = assign_blocks(asked, ["group"], col("load"), spread_by="node")
    with_tokens = lookup_join(blocks, members, ["node"], "inner")
    return with_tokens.groupBy("group", "block").agg(
        collect_list("member").alias("queries")
    )


class _TokenGroup:
    """One row of the matrix. Which member has which token is worked out only if it is opened."""

    def __init__(self, union: np.ndarray, members: pa.StructArray, percent: int):
        self._union = union
        self._members = members
        self._percent = percent
        self._sizes = members.field("n_shingles").to_numpy()

    @cached_property
    def _holders(self) -> np.ndarray:
        tokens = self._members.field("tokens")
        rows = np.searchsorted(self._union, tokens.flatten().to_numpy())
        holders = np.zeros((len(self._union), len(tokens)), bool)
        holders[rows, np.repeat(np.arange(len(tokens)), tokens.value_lengths())] = True
        return holders

    def matches(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """The members that link with a set of this size, which shares only these tokens."""
        rows = np.searchsorted(self._union, tokens)
        rows = rows[self._union.take(rows, mode="clip") == tokens]
        least_union = size + max(self._sizes.min() - len(rows), 0)
        if 100 * len(rows) < self._percent * least_union:
            return np.zeros(0, int)
        common = self._holders[rows].sum(axis=0)
        return np.flatnonzero(
            100 * common >= self._percent * (size + self._sizes - common)
        )


def _verify_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tallies = []
        for row in zip(batch["union"], batch["members"], batch["queries"], strict=True):
            union, members, queries = (column.values for column in row)
            group = _TokenGroup(union.to_numpy(), members, percent)
            both = pa.concat_arrays([members, queries])
            nodes, copies, sizes = (column.to_numpy() for column in both.flatten()[:3])
            asking = np.arange(len(members), len(both))
            matches = []
            for query, tokens in zip(asking, queries.field("tokens"), strict=True):
                found = group.matches(tokens.values.to_numpy(), sizes[query])
                # Two members of the group find each other, and count only once.
                is_member = nodes[query] in nodes[: len(members)]
                matches.append(
                    found[nodes[found] > nodes[query]] if is_member else found
                )
            askers = np.repeat(asking, list(map(len, matches)))
            tallies.append(
                summarise_links(nodes, copies, askers, np.concatenate(matches))
            )
        yield from pa.concat_tables(tallies).combine_chunks().to_batches()


@tidy
def _compute_components(
    documents: DataFrame, width: int, percent: int, group_size: int
) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and n_links of every row."""
    if not 0 < percent <= 100:
        raise ValueError(f"a similarity of {percent} in 100 is out of range")
    documents = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), valid_text().alias("text")
    )
    signed = _compute_signatures(documents, width, percent)
    worded = signed.filter("n_shingles > 0")
    sets = first_per_group(worded, ["digest"], [asc_nulls_last("doc_id"), "text_hash"])
    sets = materialize_with_conf(sets.withColumn("node", monotonically_increasing_id()))
    items = materialize_with_conf(
        sets.selectExpr("digest", "node", "n_shingles", "doc_id AS first_id").join(
            worded.groupBy("digest").agg(count("*").alias("copies")), "digest"
        )
    )

    ranked = _rank_tokens_by_frequency(
        _build_token_sets(documents, _prefilter_candidates(sets, percent), width),
        items,
        percent,
    )
    cliques = _find_cliques(ranked, percent, group_size)
    matrix = _matrix(ranked, cliques, percent, group_size)
    tallies = materialize_with_conf(
        lookup_join(_queries(matrix, percent, group_size), matrix, ["group"], "inner")
        .select("union", "members", "queries")
        .mapInArrow(partial(_verify_groups, percent=percent), LINK_SUMMARY_SCHEMA)
        .unionByName(summarise_cliques(cliques))
    )

    classes = with_components(items, tallies).select(
        "digest", "component_id", "n_links"
    )
    linked = materialize_with_conf(classes.filter("n_links > 0"))
    return materialize_with_conf(
        salted_lookup(signed, linked, ["digest"], spread_by=["doc_id"]).selectExpr(
            *_ROW_KEYS,
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 80, group_size: int = 512
) -> DataFrame:
    """Link the documents (doc_id, text) that share `percent` of the union of their shingles.

    Returns doc_id, n_shingles, component_id (the least doc_id that links lead to) and n_links (how
    many other rows it links with directly) for every row. A group has about `group_size` members
    at most. More near copies than that cost linear work if they are about twice as close to their
    common text as the threshold asks; looser ones make several groups, which ask each other.

    A text that is null or has no words links with nothing. Every row is a document of its own, so
    repeated rows link with each other. A null id links like any other, but names no component.
    A text of any length is compared whole. Other columns are ignored; an empty table gives no rows.
    """
    return _compute_components(documents, width, percent, group_size).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, group_size: int = 512
) -> DataFrame:
    """Of each component of `jaccard_join`, the row with the least id, with its columns as they are.

    Of rows that repeat both id and text, the one whose other columns come first as JSON text stays.
    A component without any id keeps each text once. Null texts link with nothing, and so stay.
    """
    firsts = _compute_components(documents, width, percent, group_size).filter(
        "doc_id <=> component_id"
    )
    rows = documents.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        "to_json(struct(* EXCEPT (text))) AS others",
        "struct(*) AS row",
    )
    return _fetch_first_rows(
        rows, firsts.select(*_ROW_KEYS), "left_semi", "others"
    ).select("row.*")
