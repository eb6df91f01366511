"""Fuzzy matching of product names that differ by a typo or extra whitespace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from orderloom.functions.text import normalize_name
from orderloom.functions.winners import key_of_most
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.components import connected_components
from orderloom.scaling.joins import join_group_statistics, lookup_join
from orderloom.scaling.limits import shuffle_partitions
from orderloom.scaling.staging import checkpoint


def product_spelling_groups(orders: DataFrame) -> DataFrame:
    """Map each product name to its ``canonical`` name, the most frequent one in its group.

    Two names match if, ignoring case and extra whitespace, their edit distance is at most one and
    they contain the same digits, so different model numbers never merge. Groups are the connected
    components of the match graph.
    """
    name_counts = checkpoint(
        drop_null_keys(orders, "product")
        .groupBy("product")
        .agg(count("*").alias("order_rows"))
        .withColumn("folded", normalize_name(col("product")))
    ).frame
    nodes = checkpoint(
        name_counts.select("folded")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    ).frame
    components = nodes.join(
        connected_components(one_edit_links(nodes)), "node", "left"
    ).select("folded", coalesce("root", "node").alias("group"))
    members = join_group_statistics(name_counts, components, ["folded"])
    groups = members.groupBy("group").agg(
        key_of_most(col("product"), col("order_rows")).alias("canonical"),
        count("*").alias("group_size"),
    )
    return join_group_statistics(members, groups, ["group"]).select(
        "product", "order_rows", "canonical", "group_size"
    )


def one_edit_links(nodes: DataFrame) -> DataFrame:
    """Return edges (``node`` ID pairs) connecting distinct ``folded`` strings one non-digit edit apart.

    Each string gets blocking keys: the patterns formed by replacing a non-digit with a wildcard or
    inserting one at any position. Two strings share a pattern if and only if they are one such edit
    apart, so linking each to the pattern's lowest node ID connects them without pairwise comparison.
    A block contains at most one string per character of the alphabet.

    A pattern is identified by hashes of the prefix and suffix around its wildcard. Each is the XOR of
    (position, character) hashes, so generating all patterns is linear in the string length.
    """
    text = col("folded")
    position = col("place")
    character = col("character")
    # Most model numbers occur in only one string, which cannot match anything and can be pruned.
    hashed_nodes = nodes.withColumn(
        "digits", xxhash64(regexp_replace(text, "[^0-9]+", ""))
    )
    shared_digits = checkpoint(
        hashed_nodes.groupBy("digits").count().where("count > 1").drop("count")
    )
    candidates = lookup_join(hashed_nodes, shared_digits, ["digits"], "semi")

    # Append a sentinel digit to allow insertion at the end; like any digit, it is never substituted.
    characters = candidates.repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    ).select(
        "node",
        "digits",
        length(text).alias("length"),
        split(concat(text, lit("0")), "").alias("characters"),
    )
    forward_hash = xxhash64(position, character)
    reverse_hash = xxhash64(col("length") - position, character)

    node_window = Window.partitionBy("node").orderBy("place")
    running_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
    suffix_hash = (
        bit_xor(reverse_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(reverse_hash).over(running_window))
    )

    substitution_suffix = when(~character.between("0", "9"), col("after"))
    insertion_suffix = col("after").bitwiseXOR(reverse_hash)
    patterns = (
        characters.select(
            "node",
            "length",
            "digits",
            posexplode("characters").alias("place", "character"),
        )
        .withColumns({"head": prefix_hash, "after": suffix_hash})
        .withColumn("tail", explode(array(substitution_suffix, insertion_suffix)))
        .where(isnotnull("tail"))
    )
    pattern_window = Window.partitionBy("head", "tail", "digits")
    return patterns.select("node", F.min("node").over(pattern_window).alias("first"))
