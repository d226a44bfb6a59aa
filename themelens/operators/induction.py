"""Taxonomy induction with a language model: propose group names, assign every item, audit.

One prompt holding a whole vocabulary stops working once the vocabulary
outgrows a model's context. Induction therefore runs in two kinds of calls:

* *proposal* calls name groups for the items, in batches; the proposed names
  are then grouped in the same way until one call has seen all that are left;
* *assignment* calls send every item, in hash-bucketed batches of
  ``batch_size``, with the final names, from Python workers
  (``mapInPandas``); items a reply leaves out or assigns to a name that was
  not proposed are sent again in the next round, until all are placed.

Replies are written before they are parsed, so a lazy re-evaluation never
calls the model again. Items are the rows of a DataFrame with columns
``item`` (the text shown and returned) and ``n`` (its weight, which orders
members); an optional ``context`` string column is shown next to the item.

Model replies are JSON objects: ``{"groups": [{"name", "members"}]}`` for a
proposal and ``{"assignments": [{"item", "group"}]}`` for an assignment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.functions.model import REPLY_SCHEMA, call_model_partitions
from themelens.operators.coding import assign_batches

PROPOSE_BATCH = 1_000
ASSIGN_BATCH = 200

PROPOSAL_PROMPT = (
    "Group the items below into {least} to {most} named groups of related meaning, with at least "
    "{members} items each. Use short, general names. "
    "Reply with a JSON object {{\"groups\": [{{\"name\": ..., \"members\": [...]}}]}} listing "
    "every item exactly once, unchanged.")
ASSIGNMENT_PROMPT = (
    "Assign each item below to exactly one of the listed groups. Reply with a JSON object "
    "{\"assignments\": [{\"item\": ..., \"group\": ...}]} with one entry per item, item "
    "unchanged, group copied from the list.")

PROPOSAL_REPLY = "struct<groups: array<struct<name: string, members: array<string>>>>"
ASSIGNMENT_REPLY = "struct<assignments: array<struct<item: string, group: string>>>"


def _shown(items: DataFrame) -> F.Column:
    text = F.regexp_replace(F.col("item"), "[\\r\\n\\t]", " ")
    if "context" in items.columns:
        return F.when(F.col("context").isNotNull() & (F.col("context") != ""),
                      F.concat(text, F.lit("\t("), F.col("context"), F.lit(")"))
                      ).otherwise(text)
    return text


def proposal_requests(items: DataFrame, prompt: str, batch_size: int = PROPOSE_BATCH,
                      salt: str = "") -> DataFrame:
    """Requests that together show every item once, up to ``batch_size`` in each."""
    keyed = items.select(F.col("item").alias("line_id"), _shown(items).alias("text"))
    grouped = (assign_batches(keyed, batch_size).groupBy("batch_id")
               .agg(F.array_sort(F.collect_list(F.struct("batch_pos", "line_id", "text")))
                    .alias("b")))
    return grouped.select(
        F.concat(F.lit(salt), F.col("batch_id")).alias("batch_id"),
        F.transform("b", lambda x: x["line_id"]).alias("line_ids"),
        F.concat(F.lit(prompt), F.lit("\n\nInput:\n"),
                 F.array_join(F.transform("b", lambda x: x["text"]), "\n")).alias("request"))


def proposed_names(replies: DataFrame) -> DataFrame:
    """Distinct group names of each request's first usable reply: name, group_pos."""
    parsed = (replies.where(F.col("reply").isNotNull())
              .select("batch_id", "attempt", F.from_json("reply", PROPOSAL_REPLY).alias("r"))
              .where(F.col("r.groups").isNotNull())
              .groupBy("batch_id").agg(F.min_by("r", "attempt").alias("r")))
    names = (parsed.select("batch_id", F.posexplode("r.groups").alias("pos", "g"))
             .select(F.trim("g.name").alias("name"), "batch_id", "pos")
             .where(F.col("name").isNotNull() & (F.col("name") != "")))
    return (names.groupBy("name").agg(F.min(F.struct("pos", "batch_id")).alias("first"))
            .select("name", F.col("first.pos").cast("int").alias("group_pos")))


def assignment_requests(items: DataFrame, names: DataFrame, prompt: str = ASSIGNMENT_PROMPT,
                        batch_size: int = ASSIGN_BATCH, salt: str = "") -> DataFrame:
    """Requests of up to ``batch_size`` items, each listing all proposed names.

    The name list is one small array (a scalar subquery over the proposal),
    bounded by the proposal's size, not by the data.
    """
    name_list = (names.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("group_pos", "name"))), lambda x: x["name"]),
        "\n").alias("names")).scalar())
    keyed = items.select(F.col("item").alias("line_id"), _shown(items).alias("text"))
    batched = assign_batches(keyed, batch_size)
    grouped = (batched.groupBy("batch_id")
               .agg(F.array_sort(F.collect_list(F.struct("batch_pos", "line_id", "text")))
                    .alias("b")))
    return grouped.select(
        F.concat(F.lit(salt), F.col("batch_id")).alias("batch_id"),
        F.transform("b", lambda x: x["line_id"]).alias("line_ids"),
        F.concat(F.lit(prompt), F.lit("\n\nGroups:\n"), name_list, F.lit("\n\nInput:\n"),
                 F.array_join(F.transform("b", lambda x: x["text"]), "\n")).alias("request"))


def call_model(requests: DataFrame, model_factory: Callable[[], Callable[[str], str]],
               attempts: int = 2, model_name: str = "model", partitions: int = 8) -> DataFrame:
    """Reply rows for every request, one per attempt, from Python workers."""
    call = call_model_partitions(model_factory, attempts, model_name=model_name)
    return requests.repartition(partitions).mapInPandas(call, REPLY_SCHEMA)


def assignments(replies: DataFrame, names: DataFrame) -> DataFrame:
    """Valid assignments of usable replies: requested item to a proposed name.

    Per batch the first reply that parses is used; within it the last entry
    for an item wins. Items outside the request and unknown names are dropped.
    """
    parsed = (replies.where(F.col("reply").isNotNull())
              .select("batch_id", "attempt", "line_ids",
                      F.from_json("reply", ASSIGNMENT_REPLY).alias("r"))
              .where(F.col("r.assignments").isNotNull()))
    first = (parsed.groupBy("batch_id")
             .agg(F.min_by(F.struct("line_ids", "r"), "attempt").alias("a")))
    rows = first.select("batch_id", F.col("a.line_ids").alias("line_ids"),
                        F.posexplode("a.r.assignments").alias("pos", "x"))
    rows = (rows.where(F.array_contains("line_ids", F.col("x.item")))
            .select("batch_id", F.col("x.item").alias("item"), F.col("x.group").alias("name"),
                    "pos"))
    latest = (rows.groupBy("item").agg(F.max_by("name", F.struct("batch_id", "pos"))
                                       .alias("name")))
    return latest.join(names, "name", "inner").select("item", "name")
