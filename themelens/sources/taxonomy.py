"""Taxonomy documents to ordered edges and back.

A taxonomy is stored as one JSON document, either in groups form
``{"groups": [{"name": ..., "members": [...]}]}`` or in map form
``{name: [members]}``. Both flatten to edges ``parent, member, group_pos,
member_pos`` that keep document order, which the first-listed and
last-listed conflict rules depend on. ``from_json`` into a map keeps the
document's key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.functions.json import allow_repeated_keys, json_object

GROUPS_SCHEMA = "groups array<struct<name: string, members: array<string>>>"
MAP_SCHEMA = "map<string, array<string>>"


def taxonomy_edges(taxonomies: DataFrame) -> DataFrame:
    """One row per member entry: taxonomy_id, level, parent, member, group_pos, member_pos."""
    groups = (taxonomies.where(F.col("form") == "groups")
              .select("taxonomy_id", "level",
                      F.from_json("body", GROUPS_SCHEMA)["groups"].alias("_groups"))
              .select("taxonomy_id", "level",
                      F.posexplode("_groups").alias("group_pos", "_g"))
              .select("taxonomy_id", "level", "group_pos",
                      F.col("_g")["name"].alias("parent"),
                      F.col("_g")["members"].alias("_members")))
    maps = (taxonomies.where(F.col("form") == "map")
            .select("taxonomy_id", "level",
                    F.map_entries(F.from_json("body", MAP_SCHEMA)).alias("_entries"))
            .select("taxonomy_id", "level",
                    F.posexplode("_entries").alias("group_pos", "_e"))
            .select("taxonomy_id", "level", "group_pos",
                    F.col("_e")["key"].alias("parent"),
                    F.col("_e")["value"].alias("_members")))
    both = groups.unionByName(maps)
    return (both.select("taxonomy_id", "level", "parent", "group_pos",
                        F.posexplode("_members").alias("member_pos", "member"))
            .select("taxonomy_id", "level", "parent", "member",
                    F.col("group_pos").cast("int"), F.col("member_pos").cast("int")))


def taxonomy_groups(taxonomies: DataFrame) -> DataFrame:
    """Every group of every document, members or not: taxonomy_id, level, group_pos, name."""
    groups = (taxonomies.where(F.col("form") == "groups")
              .select("taxonomy_id", "level",
                      F.posexplode(F.from_json("body", GROUPS_SCHEMA)["groups"])
                      .alias("group_pos", "_g"))
              .select("taxonomy_id", "level", "group_pos", F.col("_g")["name"].alias("name")))
    maps = (taxonomies.where(F.col("form") == "map")
            .select("taxonomy_id", "level",
                    F.posexplode(F.map_keys(F.from_json("body", MAP_SCHEMA)))
                    .alias("group_pos", "name")))
    return groups.unionByName(maps).withColumn("group_pos", F.col("group_pos").cast("int"))


def taxonomy_document(edges: DataFrame) -> DataFrame:
    """One groups-form JSON document per taxonomy, groups and members in position order.

    A position that no edge has, as that of an empty group, gets a group without
    members, so reading the document gives the same positions.
    """
    groups = (edges.groupBy("taxonomy_id", "group_pos")
              .agg(F.first("parent").alias("name"),
                   F.array_sort(F.collect_list(F.struct("member_pos", "member"))).alias("_m"))
              .select("taxonomy_id", "group_pos", "name",
                      F.transform("_m", lambda m: m["member"]).alias("members")))
    at = F.map_from_entries(F.collect_list(F.struct("group_pos", F.struct("name", "members"))))
    empty = F.struct(F.lit("").alias("name"), F.array().cast("array<string>").alias("members"))
    return (groups.groupBy("taxonomy_id").agg(at.alias("at"), F.max("group_pos").alias("last"))
            .select("taxonomy_id", F.to_json(F.struct(F.transform(
                F.sequence(F.lit(0), "last"), lambda k: F.coalesce(F.try_element_at("at", k), empty))
                .alias("groups"))).alias("body")))


def edges_of(edges: DataFrame, taxonomy_id: str) -> DataFrame:
    return edges.where(F.col("taxonomy_id") == taxonomy_id)


def read_taxonomy_file(spark, path: str, taxonomy_id: str, level: str, form: str) -> DataFrame:
    """One taxonomy JSON document from a file, as a row of the taxonomies table.

    ``form`` is ``groups`` or ``map``; the document is read whole, so key
    order is kept for :func:`taxonomy_edges`.
    """
    if form not in ("groups", "map"):
        raise ValueError("form must be 'groups' or 'map'")
    return (spark.read.text(path, wholetext=True)
            .select(F.lit(taxonomy_id).alias("taxonomy_id"), F.lit(level).alias("level"),
                    F.lit(form).alias("form"),
                    F.current_timestamp().alias("created_at"), F.col("value").alias("body")))


class BrokenTaxonomyError(ValueError):
    """Raised when a job needs a taxonomy whose document cannot be read."""


def taxonomy_checks(taxonomies: DataFrame) -> DataFrame:
    """``taxonomy_id, valid, groups, empty_groups``: whether each document can be read.

    A valid one is a whole JSON object with at least one group in its form;
    names and members are text, and a group in groups form may lack members.
    The counts are null for others.
    """
    def members(value: Column) -> Column:
        """The members if ``value`` is a list of texts, else null."""
        listed = F.try_variant_get(value, "$", "array<variant>")
        texts = F.forall(listed, lambda m: F.coalesce(F.schema_of_variant(m) == "STRING", F.lit(False)))
        return F.when(F.schema_of_variant(value).startswith("ARRAY") & texts, F.size(listed))

    def of_group(group: Column) -> Column:
        held = F.variant_get(group, "$.members", "variant")
        named = F.schema_of_variant(F.try_variant_get(group, "$.name", "variant")) == "STRING"
        return F.when(named, F.when(held.isNull(), 0).otherwise(members(held)))

    body, form = F.col("_body"), F.col("form")
    sizes = (F.when(form == "groups", F.transform(F.try_variant_get(body, "$.groups", "array<variant>"), of_group))
             .when(form == "map", F.transform(F.map_values(F.try_variant_get(body, "$", "map<string,variant>")),
                                              members)))
    valid = F.coalesce((F.size("_sizes") > 0) & F.forall("_sizes", lambda n: n.isNotNull()), F.lit(False))
    return (allow_repeated_keys(taxonomies).withColumn("_body", json_object("body")).withColumn("_sizes", sizes)
            .select("taxonomy_id", valid.alias("valid"),
                    F.when(valid, F.size("_sizes")).cast("long").alias("groups"),
                    F.when(valid, F.size(F.filter("_sizes", lambda n: n == 0))).cast("long").alias("empty_groups")))


def require_valid(taxonomies: DataFrame, *taxonomy_ids: str) -> None:
    """Fail, naming them, if documents of ``taxonomy_ids`` are missing or cannot be read."""
    valid = (taxonomy_checks(taxonomies.where(F.col("taxonomy_id").isin(*taxonomy_ids)))
             .where("valid").select("taxonomy_id").distinct().collect())
    broken = sorted(set(taxonomy_ids) - {r.taxonomy_id for r in valid})
    if broken:
        raise BrokenTaxonomyError(f"missing or unreadable taxonomies: {', '.join(broken)}")
