"""Taxonomy lookups, sizes and audits over ordered edges.

Edges are ``taxonomy_id, parent, member, group_pos, member_pos``. A member may
be listed more than once; the *first* listed parent is the smallest
``(group_pos, member_pos)`` and the *last* the largest. Taxonomies are small,
fixed dimension tables; these aggregations never touch corpus rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBTHEME_LIMITS = {"min_groups": 15, "max_groups": 30, "min_size": 2, "max_size": 500}
THEME_LIMITS = {"min_groups": 3, "max_groups": 8, "min_size": 2, "max_size": None}


def _pos() -> F.Column:
    return F.struct("group_pos", "member_pos")


def taxonomy_lookup(edges: DataFrame) -> DataFrame:
    """One row per taxonomy and distinct member with its first and last listed parent."""
    return (edges.groupBy("taxonomy_id", "member")
            .agg(F.min_by("parent", _pos()).alias("first_parent"),
                 F.max_by("parent", _pos()).alias("last_parent"),
                 F.count(F.lit(1)).alias("n_edges")))


def parent_map(edges: DataFrame, taxonomy_id: str, member_col: str, parent_col: str,
               rule: str = "last") -> DataFrame:
    """``member -> parent`` for one taxonomy, resolving repeats by the ``first`` or ``last`` rule."""
    pick = F.max_by if rule == "last" else F.min_by
    return (edges.where(F.col("taxonomy_id") == taxonomy_id)
            .groupBy(F.col("member").alias(member_col))
            .agg(pick("parent", _pos()).alias(parent_col)))


def taxonomy_sizes(edges: DataFrame) -> DataFrame:
    """Member entries per group, plus a total row per taxonomy (parent and group_pos null)."""
    per_group = (edges.groupBy("taxonomy_id", "group_pos")
                 .agg(F.first("parent").alias("parent"),
                      F.count(F.lit(1)).alias("members")))
    groups = per_group.select("taxonomy_id", "group_pos", "parent", "members",
                              F.lit(1).cast("long").alias("groups"))
    totals = (per_group.groupBy("taxonomy_id")
              .agg(F.sum("members").cast("long").alias("members"),
                   F.count(F.lit(1)).alias("groups"))
              .select("taxonomy_id", F.lit(None).cast("int").alias("group_pos"),
                      F.lit(None).cast("string").alias("parent"), "members", "groups"))
    return groups.unionByName(totals)


def duplicate_members(edges: DataFrame, limit: int | None = None) -> DataFrame:
    """Members with two or more edges in one taxonomy, with the parents after the first.

    ``repeat_rank`` orders a taxonomy's duplicated members by the position of
    their second edge.
    """
    dup = (edges.groupBy("taxonomy_id", "member")
           .agg(F.array_sort(F.collect_list(
               F.struct("group_pos", "member_pos", "parent"))).alias("_e"))
           .where(F.size("_e") >= 2)
           .select("taxonomy_id", "member",
                   F.transform(F.slice("_e", 2, F.size("_e")), lambda e: e["parent"])
                   .alias("later_parents"),
                   F.col("_e")[1].alias("_second")))
    w = Window.partitionBy("taxonomy_id").orderBy(
        F.col("_second.group_pos"), F.col("_second.member_pos"))
    out = (dup.withColumn("repeat_rank", F.row_number().over(w).cast("int"))
           .drop("_second"))
    if limit is not None:
        out = out.where(F.col("repeat_rank") <= limit)
    return out


def audit_taxonomy(edges: DataFrame, groups: DataFrame, expected: DataFrame,
                   taxonomy_id: str, limits: dict) -> DataFrame:
    """Findings for one taxonomy against the members it was expected to cover.

    ``groups`` lists every group of the document (``taxonomy_id, group_pos,
    name``), so an empty group is still counted and sized. ``expected`` has one
    column ``member``. Findings: ``missing`` (expected, not a member),
    ``invented`` (member not expected), ``repeated`` (member with two or more
    edges), ``group_count`` (number of groups outside the limits) and
    ``group_size`` (distinct members of all groups with one name outside the limits).
    """
    e = edges.where(F.col("taxonomy_id") == taxonomy_id)
    g = groups.where(F.col("taxonomy_id") == taxonomy_id)
    members = e.select("member").distinct()
    exp = expected.select("member").distinct()
    one = F.lit(1).cast("long")
    missing = (exp.join(members, "member", "left_anti")
               .select(F.lit("missing").alias("finding"), F.col("member").alias("subject"),
                       one.alias("value")))
    invented = (members.join(exp, "member", "left_anti")
                .select(F.lit("invented").alias("finding"), F.col("member").alias("subject"),
                        one.alias("value")))
    repeated = (e.groupBy("member").agg(F.count(F.lit(1)).alias("value"))
                .where(F.col("value") >= 2)
                .select(F.lit("repeated").alias("finding"), F.col("member").alias("subject"),
                        F.col("value").cast("long")))
    sizes = (g.select("name").distinct()
             .join(e.groupBy(F.col("parent").alias("name")).agg(F.count_distinct("member").alias("size")),
                   "name", "left")
             .select("name", F.coalesce("size", F.lit(0)).alias("size")))
    n_groups = g.agg(F.count(F.lit(1)).alias("value"))
    count_bad = (F.col("value") < limits["min_groups"]) | (F.col("value") > limits["max_groups"])
    group_count = (n_groups.where(count_bad)
                   .select(F.lit("group_count").alias("finding"),
                           F.lit(None).cast("string").alias("subject"),
                           F.col("value").cast("long")))
    size_bad = F.col("size") < limits["min_size"]
    if limits.get("max_size") is not None:
        size_bad = size_bad | (F.col("size") > limits["max_size"])
    group_size = (sizes.where(size_bad)
                  .select(F.lit("group_size").alias("finding"), F.col("name").alias("subject"),
                          F.col("size").cast("long").alias("value")))
    out = missing.unionByName(invented).unionByName(repeated) \
        .unionByName(group_count).unionByName(group_size)
    return out.select(F.lit(taxonomy_id).alias("taxonomy_id"), "finding", "subject", "value")
