"""Removing lines that repeat across a corpus, exactly or nearly, with native expressions only.

Each distinct line gets a MinHash signature of its character shingles. Lines that agree on a band of it are verified
by their exact Jaccard similarity, union-find joins the links into components, and one line of each component stays.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pricecast.llm.columns import (
    CODE_POINT_BYTES,
    to_code_points,
    let,
    prevent_inlining,
    temp_column_name,
    with_struct_fields,
)
from pricecast.llm.components import find_similarity_components
from pricecast.llm.staging import (
    StagedTable,
    auto_salted_join,
    with_bloom_flag,
    bloom_prefilter,
    store,
)

_THROWS_PER_SLOT = 3


@dataclass(frozen=True)
class LineDedupConfig:
    """Two lines link if the Jaccard similarity of their sets of ``shingle_chars`` characters is ``percent`` or more.

    With these defaults a pair meets in some band 99.5% of the time at 0.8, and 99.998% of the time at 0.9.
    """

    shingle_chars: int = 7
    percent: int = 80
    n_bands: int = 10
    band_rows: int = 4

    def starts(self, points: Column) -> Column:
        """Where the shingles start in :func:`code_points`. A line that is too short for one is its own shingle."""
        last = greatest(
            length(points) - self.shingle_chars * CODE_POINT_BYTES + 1, lit(1)
        )
        return sequence(lit(1), last, lit(CODE_POINT_BYTES))

    def shingle_at(self, points: Column, start: Column) -> Column:
        return xxhash64(substring(points, start, self.shingle_chars * CODE_POINT_BYTES))

    def shingles(self, line: Column) -> Column:
        def hashes(points: Column) -> Column:
            return transform(
                self.starts(points), lambda start: self.shingle_at(points, start)
            )

        return array_distinct(let(to_code_points(line), hashes))


def dedup_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Rewrite ``text`` without the lines that repeat an earlier one, and add ``n_removed_lines``.

    Lines end at ``\\n`` and are compared whole, by 64-bit hashes of them and their shingles. Of each component, the
    first line of the document with the least ``doc_id`` stays; null ids come last. Blank lines always stay, so null and
    empty texts are unchanged, while a text that loses every line becomes empty. Rows equal in id and text count as one
    document and get the same result. An empty table stays empty. Other columns pass through, null or not, except that
    ``n_removed_lines`` is replaced.
    """
    key = temp_column_name("doc_key")
    removed = temp_column_name("removed")
    by_doc = repeated_lines(docs, matching).groupBy(col("doc_key").alias(key))
    positions = by_doc.agg(collect_set("position").alias(removed)).hint("shuffle_hash")

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept, lambda position: lines[position]), "\n")

    text = when(isnull(removed), col("text")).otherwise(
        let(split("text", "\n"), remaining)
    )
    joined = docs.withColumn(key, xxhash64("doc_id", "text")).join(
        positions, key, "left"
    )
    n_removed = coalesce(array_size(removed), lit(0)).cast("bigint")
    return joined.withColumns({"text": text, "n_removed_lines": n_removed}).drop(
        key, removed
    )


def repeated_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """The ``doc_id`` and ``position`` of every line that has to go, with its ``component`` and its ``keeper``.

    ``doc_key`` tells apart different texts under one id.
    """
    lines = _explode_lines(docs)
    distinct = lines.groupBy("id").agg(
        any_value("line").alias("line"), count("*").alias("copies")
    )
    bands = store(compute_lsh_buckets(distinct, matching)).rows
    shared = store(bands.groupBy("bucket").count().filter("count > 1"))
    members = store(bloom_prefilter(bands, shared, "bucket"))

    # Only lines with a copy or a bucket mate go on, and only the latter with their text.
    mated = store(members.rows.select("id").distinct(), effort=members.n_rows)
    suspects = store(
        bands.filter("copies > 1").select("id").union(mated.rows).distinct()
    )
    marked = with_bloom_flag(
        bloom_prefilter(lines, suspects, "id"), mated, "id", "is_mated"
    )
    found = store(
        marked.select(
            "id",
            "doc_id",
            "doc_key",
            "position",
            expr("IF(is_mated, line, NULL) AS value"),
        )
    )
    texts = store(
        found.rows.filter(isnotnull("value"))
        .groupBy("id")
        .agg(any_value("value").alias("value")),
        effort=found.n_rows,
    )

    place = struct("doc_key", "position")
    components = find_similarity_components(
        members, texts.rows, matching.shingles, matching.percent
    )
    labelled = auto_salted_join(found, components.rows, "id", place, "left")
    labelled = StagedTable(
        labelled.withColumn("component", coalesce("parent", "id")), found.n_rows
    )
    order = struct(
        isnull("doc_id").alias("is_nameless"), "doc_id", "doc_key", "position"
    )
    keepers = labelled.rows.groupBy("component").agg(F.min(order).alias("keeper"))
    repeats = auto_salted_join(labelled, keepers, "component", place).filter(
        order != col("keeper")
    )
    return repeats.select("doc_id", "doc_key", "position", "component", "keeper")


def compute_lsh_buckets(lines: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """For distinct lines with ``id``, ``line`` and ``copies``: a row per band, with the band's hash as ``bucket``.

    The signature is the fast similarity sketch of Dahlgaard, Knudsen and Thorup. In each turn every shingle is hashed
    to a slot and to a time within the turn, and a slot keeps its least time, so two lines agree on it with their
    Jaccard similarity. Times after three throws per slot seldom win and are not aggregated; a slot that is still empty
    by then counts as a value of its own. Hence a shingle costs one hash, and not one for every slot.

    Turns and times are counted by distinct shingles, so the signature depends on their set alone, however long the line
    is and however it repeats itself. Lines that are partitioned by ``id`` are not shuffled.
    """
    listed = lines.select(
        "id",
        "copies",
        prevent_inlining(matching.shingles(col("line"))).alias("shingles"),
    )
    sized = listed.withColumns(
        {"n_shingles": array_size("shingles"), "least": array_min("shingles")}
    )

    n_throws = _THROWS_PER_SLOT * matching.n_bands * matching.band_rows
    turns = sized.withColumn(
        "turn", explode(sequence(lit(0), expr(f"{n_throws - 1} DIV n_shingles")))
    )
    throws = turns.withColumn("shingle", explode("shingles"))
    throws = throws.withColumn(
        "throw", expr("IF(turn = 0, shingle, xxhash64(shingle ^ turn))")
    )
    throws = throws.withColumn("time", expr("turn << 32 | throw >>> 32"))
    # The least shingle always counts, so that no line goes without a bucket.
    early = throws.filter(
        (col("time") * col("n_shingles") < n_throws << 32)
        | (col("shingle") == col("least"))
    )

    band = expr(f"(throw & 65535) * {matching.n_bands} >> 16 AS band")
    row = expr(f"(throw >>> 16 & 65535) * {matching.band_rows} >> 16 AS row")
    # In all rows but its own a throw counts as the greatest number. Masking it is faster than a branch.
    minima = [
        expr(f"min(time | -(row ^ {number}) >> 63 >>> 1)")
        for number in range(matching.band_rows)
    ]
    slots = early.select("id", "copies", "time", band, row).groupBy(
        "id", "copies", "band"
    )
    return slots.agg(xxhash64(*minima).alias("bucket")).drop("band")


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = with_struct_fields(
        docs.select("doc_id", "text"),
        struct(xxhash64("doc_id", "text").alias("doc_key")),
    )
    lines = keyed.select(
        "doc_id", "doc_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    # Looking at the first character spares nearly all lines the regular expression.
    filled = lines.filter((F.ascii("line") > ord(" ")) | col("line").rlike(r"\S"))
    return filled.withColumn("id", xxhash64("line"))
