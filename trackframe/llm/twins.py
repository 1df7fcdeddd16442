"""Find near-duplicates that a similarity join can treat as one text, without pairwise comparison.

Shingles unique to one text affect its similarities only through their count. Two texts are *twins* if they
have the same number of unique shingles and their remaining shingles are identical, so any third text is
equally similar to both. For example, templated pages that differ only in a serial number or a timestamp
are all twins, and the join processes any number of them at the cost of a single text.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.shingles import shingle_hashes
from trackframe.llm.texts import batch_udf
from trackframe.operators.joins import lookup_join
from trackframe.workspace import stage


def find_near_duplicates(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``node`` whose similarity to its twins is at least ``threshold``, with its ``copies``.

    ``root`` is the group's representative node; ``twin_texts`` and ``twin_rows`` are its text and row counts.
    ``texts`` must contain the ``node``, ``copies`` and ``text`` of every text flagged ``may_merge``, and of
    every text that could be linked to one of them.
    """
    shingles = F.array_distinct(
        batch_udf(partial(shingle_hashes, width=width), "array<long>")("text")
    )
    shingle_sets = stage(
        texts.select("node", "copies", "may_merge", shingles.alias("shingles"))
    )
    unique_shingles = (
        shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.collect_list("shingle").alias("own"))
    )

    num_shingles = F.size("shingles")
    num_unique = F.size("own")
    group_key = F.to_json(
        F.struct(num_unique, F.sort_array(F.array_except("shingles", "own")))
    )
    members = stage(
        shingle_sets.filter("may_merge")
        .join(unique_shingles, "node", "left")
        .withColumn("own", F.coalesce("own", F.array()))
        .filter((num_shingles - num_unique) / (num_shingles + num_unique) >= threshold)
        .select("node", "copies", F.unhex(F.sha2(group_key, 256)).alias("outline"))
    )
    agg_exprs = [
        F.min("node").alias("root"),
        F.count("*").alias("twin_texts"),
        F.sum("copies").alias("twin_rows"),
    ]
    groups = stage(
        members.groupBy("outline").agg(*agg_exprs).filter(F.col("twin_texts") > 1)
    )
    return stage(
        lookup_join(members, groups, ["outline"], "inner", row_count="twin_texts").drop(
            "outline"
        )
    )


def collapse_near_duplicates(nodes: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Collapse each near-duplicate group in ``nodes`` to its root, with group totals in ``texts`` and ``copies``."""
    return (
        nodes.join(near_duplicates.drop("copies"), "node", "left")
        .filter(F.coalesce("root", "node") == F.col("node"))
        .withColumns(
            {
                "texts": F.coalesce("twin_texts", F.lit(1)),
                "copies": F.coalesce("twin_rows", "copies"),
            }
        )
        .drop("root", "twin_texts", "twin_rows")
    )


def expand_duplicate_links(
    near_duplicates: DataFrame, link_totals: DataFrame
) -> DataFrame:
    """Count the links omitted by collapsing: those within each group, plus the ``link_totals`` inherited from its root."""
    root_links = link_totals.select(
        F.col("node").alias("root"),
        F.struct("linked_texts", "linked_rows").alias("found"),
    )
    inherited = F.when(F.col("node") != F.col("root"), F.col("found"))
    return lookup_join(near_duplicates, root_links, ["root"]).select(
        "node",
        "root",
        (F.col("twin_texts") - 1 + F.zeroifnull(inherited["linked_texts"])).alias(
            "linked_texts"
        ),
        (
            F.col("twin_rows")
            - F.col("copies")
            + F.zeroifnull(inherited["linked_rows"])
        ).alias("linked_rows"),
    )
