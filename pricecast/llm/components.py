"""Distributed union-find, and the components of similar sets that share a bucket. Both are native throughout."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
)

from pricecast.llm.columns import with_struct_fields
from pricecast.llm.staging import (
    ROWS_PER_SALT,
    StagedTable,
    auto_salted_join,
    salted_join,
    store,
)

_PIVOT_GROWTH = 64
_SKETCH_WORDS = 16
# Verifying a pair counts as handling this many plain rows.
_COST_PER_PAIR = 20


def connected_components(links: StagedTable) -> StagedTable:
    """For links from an ``id`` to a smaller ``parent``: each id that is not its component's least, with that least one.

    Every pass hooks each id to its least parent's parent, which halves all paths, and turns its other links into
    links between the parents. Passes therefore grow with the logarithm of a component's size, not with its diameter.
    """
    while links.n_rows:
        least = links.rows.groupBy("id").agg(F.min("parent").alias("least"))
        hooked = StagedTable(
            auto_salted_join(links, least, "id", "parent"), links.n_rows
        )
        above = least.select(
            col("id").alias("parent"), col("least").alias("grandparent")
        )
        is_hook = col("parent") == col("least")
        ends = when(is_hook, col("id")).otherwise(col("least")), coalesce(
            "grandparent", "parent"
        )
        moved = auto_salted_join(hooked, above, "parent", "id", "left").select(
            *_to_edge(*ends), (~is_hook | isnotnull("grandparent")).alias("moved")
        )
        distinct = (
            moved.filter("id != parent")
            .groupBy("id", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        links = store(distinct, flag=col("moved"), effort=links.n_rows)
        if not links.n_flagged:
            break
    return StagedTable(links.rows.select("id", "parent"), links.n_rows)


def find_similarity_components(
    members: StagedTable,
    items: DataFrame,
    tokens_of: Callable[[Column], Column],
    percent: int,
) -> StagedTable:
    """The components of the items that share a bucket and have a Jaccard similarity of at least ``percent``.

    ``members`` has ``bucket``, ``id`` and ``copies``; ``items`` has ``id`` and a ``value`` whose distinct 64-bit tokens
    ``tokens_of`` gives. The result is that of :func:`connected_components` over all such pairs, but they are never
    listed. Each bucket first compares its most copied member with the others, which settles a family of near copies in
    linear time. Members outside the bucket's largest component then serve as pivots, 64 times more in every pass, and
    meet only members of other components that a parity sketch cannot rule out. A bucket is done once no such member is
    left.
    """
    components = StagedTable(
        members.rows.select("id", col("id").alias("parent")).limit(0), 0
    )
    waiting = StagedTable(
        members.rows.withColumn("component", col("id")), members.n_rows
    )
    n_pivots = 1
    sketches = None
    while waiting.n_rows:
        stays = ~col("is_pivot") & (col("n_outside") > n_pivots)
        marked = store(
            _with_pivots(waiting, n_pivots), flag=stays, effort=waiting.n_rows
        )
        if not marked.n_rows:
            break
        if n_pivots == _PIVOT_GROWTH:
            items = store(
                items.join(marked.rows.select("id").distinct().hint("merge"), "id"),
                effort=marked.n_rows,
            ).rows
            sketches = store(
                _build_sketches(items, tokens_of), effort=marked.n_rows
            ).rows
        pairs = store(
            _generate_pivot_pairs(marked, n_pivots, sketches, percent),
            effort=marked.n_rows * n_pivots,
        )
        links = store(
            _verify_pairs(pairs, items, tokens_of, percent),
            effort=pairs.n_rows * _COST_PER_PAIR,
        )
        components = _merge_components(components, connected_components(links))
        labelled = marked.rows.filter(stays).join(
            components.rows.hint("merge"), "id", "left"
        )
        rest = labelled.select(
            "bucket", "id", "copies", coalesce("parent", "id").alias("component")
        )
        waiting = StagedTable(rest, marked.n_flagged)
        n_pivots = n_pivots * _PIVOT_GROWTH
    return components


def _with_pivots(members: StagedTable, n_pivots: int) -> DataFrame:
    """The members of buckets that hold several components, with about ``n_pivots`` of each marked as pivots."""
    parts = members.rows.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.max("copies").alias("copies")
    )
    if n_pivots == 1:
        parts = members.rows.withColumn("n", lit(1))
    buckets = parts.groupBy("bucket").agg(
        F.sum("n").alias("load"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(struct("n", "copies", "component")).component.alias("largest"),
    )
    inside = col("component") == col("largest")
    is_pivot = (
        inside if n_pivots == 1 else ~inside & (pmod("id", "n_outside") < n_pivots)
    )
    joined = auto_salted_join(members, buckets.filter("n_outside > 0"), "bucket", "id")
    return joined.withColumn("is_pivot", is_pivot).drop("largest")


def _generate_pivot_pairs(
    marked: StagedTable, n_pivots: int, sketches: DataFrame | None, percent: int
) -> DataFrame:
    """Each pair of a pivot and a member of another component once, beside the link that it would make."""
    members = (
        marked.rows
        if sketches is None
        else marked.rows.join(sketches.hint("merge"), "id")
    )
    carried = (
        ["id", "component"] if sketches is None else [*sketches.columns, "component"]
    )
    pivots = members.filter("is_pivot").select(
        "bucket", *[col(name).alias(f"pivot_{name}") for name in carried]
    )
    work = col("load") * ceil(F.least("n_outside", lit(n_pivots)) / _PIVOT_GROWTH)
    loads = (
        marked.rows.filter("is_pivot").select("bucket", work.alias("load")).distinct()
    )
    can_be_hot = marked.n_rows * math.ceil(n_pivots / _PIVOT_GROWTH) > ROWS_PER_SALT
    pairs = salted_join(
        members.select("bucket", *carried),
        pivots,
        "bucket",
        loads if can_be_hot else None,
        "id",
    )
    pairs = pairs.filter("component != pivot_component")
    if sketches is not None:
        hamming = sum(
            expr(f"bit_count(word_{word} ^ pivot_word_{word})")
            for word in range(_SKETCH_WORDS)
        )
        difference = greatest(hamming, F.abs(col("size") - col("pivot_size")))
        pairs = pairs.filter(
            (100 + percent) * difference
            <= (100 - percent) * (col("size") + col("pivot_size"))
        )
    return pairs.select(
        F.least("id", "pivot_id").alias("left"),
        greatest("id", "pivot_id").alias("right"),
        *_to_edge(col("component"), col("pivot_component")),
    ).distinct()


def _build_sketches(
    items: DataFrame, tokens_of: Callable[[Column], Column]
) -> DataFrame:
    """Each token flips one of 1,024 bits, so two sketches differ in no more bits than their sets do in tokens."""
    sets = with_struct_fields(items, struct(tokens_of(col("value")).alias("tokens")))
    tokens = sets.select("id", explode_outer("tokens").alias("token"))
    flips = tokens.selectExpr(
        "id", f"token & {_SKETCH_WORDS - 1} AS word", "1L << int(token >>> 58) AS bit"
    )
    words = [
        expr(f"bit_xor(IF(word = {word}, bit, 0L)) AS word_{word}")
        for word in range(_SKETCH_WORDS)
    ]
    return flips.groupBy("id").agg(count("*").alias("size"), *words)


def _verify_pairs(
    pairs: StagedTable,
    items: DataFrame,
    tokens_of: Callable[[Column], Column],
    percent: int,
) -> DataFrame:
    joined = pairs.rows
    for side, other in (("left", "right"), ("right", "left")):
        values = items.select(
            col("id").alias(side), col("value").alias(f"{side}_value")
        )
        joined = salted_join(joined, values, side, pairs.loads(side), other)
    tokens = [
        tokens_of(col(f"{side}_value")).alias(f"{side}_value")
        for side in ("left", "right")
    ]
    shared = size(array_intersect("left_value", "right_value")).cast("bigint")
    total = size("left_value").cast("bigint") + size("right_value")
    return (
        with_struct_fields(joined, struct(tokens))
        .filter((100 + percent) * shared >= percent * total)
        .select("id", "parent")
    )


def _merge_components(components: StagedTable, merges: StagedTable) -> StagedTable:
    """The components after some of their roots have been given a parent."""
    if not components.n_rows or not merges.n_rows:
        return components if components.n_rows else merges
    roots = merges.rows.select(col("id").alias("parent"), col("parent").alias("root"))
    moved = auto_salted_join(components, roots, "parent", "id", "left")
    return store(
        merges.rows.union(moved.select("id", coalesce("root", "parent"))),
        effort=components.n_rows + merges.n_rows,
    )


def _to_edge(one: Column, other: Column) -> tuple[Column, Column]:
    return greatest(one, other).alias("id"), F.least(one, other).alias("parent")
