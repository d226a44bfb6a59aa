"""Taxonomy induction jobs: subthemes from frequent codes, themes from subthemes.

Each job writes every model reply under its work folder before parsing it,
assigns items in rounds until each is placed or the rounds run out, and
returns the groups as taxonomy edges (``parent, member, group_pos,
member_pos``) or as one groups-form JSON document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themelens.functions.model import REPLY_SCHEMA, stand_in_grouper_factory, stand_in_index_factory, stand_in_theme_factory
from themelens.functions.text import is_blank
from themelens.operators import induction as ind
from themelens.operators import taxonomy as tx
from themelens.operators import vocabulary as vo
from themelens.plans import inputs as I
from themelens.plans.trace_jobs import materialize, path_exists
from themelens.session import new_work_dir
from themelens.sources.taxonomy import taxonomy_document

# What a level of the taxonomy may look like: fewest and most groups, fewest and most members of one.
SUBTHEMES = {"least": 15, "most": 30, "members": 2, "largest": 500}
THEMES = {"least": 3, "most": 8, "members": 2, "largest": None}
# How often a taxonomy that fails its audit is repaired.
REPAIRS = 8


class UnplacedItemsError(RuntimeError):
    """Raised when the model places none of the items that are left."""


class TaxonomyAuditError(RuntimeError):
    """Raised when a taxonomy still fails its audit after all repairs."""


def stored_replies(requests: DataFrame, model: Callable[[], Callable], path: str, model_name: str = "model") -> DataFrame:
    """The model's replies to ``requests``, kept under ``path``.

    Each request is a task whose reply is stored at once. Requests that a stopped run had
    answered there are not sent again.
    """
    spark, same = requests.sparkSession, ["batch_id", "line_ids"]
    requests = materialize(requests, f"{path}-requests")
    todo = requests
    if path_exists(spark, path):
        todo = requests.join(spark.read.schema(REPLY_SCHEMA).parquet(path).select(*same), same, "left_anti")
    # With the second commit algorithm a finished task's file stays even if the job fails later.
    (ind.call_model(todo, model, model_name=model_name, partitions=max(1, todo.count())).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))
    return spark.read.schema(REPLY_SCHEMA).parquet(path).join(requests.select(*same), same, "left_semi")


def propose_names(items: DataFrame, model: Callable[[], Callable], out_dir: str, limits: dict,
                  batch_size: int = ind.PROPOSE_BATCH, model_name: str = "model") -> DataFrame:
    """Group names that every item had a part in: ``name, group_pos``.

    While the items fill several requests, the names that these propose are
    grouped again, in larger requests if they did not become fewer.
    """
    count, level = items.count(), 0
    while True:
        requests = ind.proposal_requests(items, ind.PROPOSAL_PROMPT.format(**limits), batch_size,
                                         salt=f"p{level}-")
        replies = stored_replies(requests, model, f"{out_dir}/proposals/level_{level}", model_name)
        names = materialize(ind.proposed_names(replies), f"{out_dir}/names/level={level}")
        if replies.select("batch_id").distinct().count() <= 1:
            return names
        fewer = names.count()
        if fewer >= count:
            batch_size *= 2
        items, count, level = names.select(F.col("name").alias("item")), fewer, level + 1


def assign_in_rounds(spark: SparkSession, items: DataFrame, model: Callable[[], Callable],
                     out_dir: str, limits: dict = SUBTHEMES, propose_batch: int = ind.PROPOSE_BATCH,
                     batch_size: int = ind.ASSIGN_BATCH,
                     model_name: str = "model") -> tuple[DataFrame, DataFrame]:
    """Propose names, then assign items round by round until each is placed.

    Returns ``(names, assigned)``: proposed names with ``group_pos``, and
    ``item, name, round``. Fails, naming some of the items, when a round places
    none. Blank items cannot be shown to a model on a line of their own and are
    left out.
    """
    items = materialize(items.select(*[c for c in ("item", "n", "context")
                                       if c in items.columns])
                        .where(~is_blank("item")), f"{out_dir}/items")
    names = propose_names(items, model, out_dir, limits, propose_batch, model_name)
    return names, place_items(spark, items, names, model, out_dir, batch_size, model_name)


def place_items(spark: SparkSession, items: DataFrame, names: DataFrame, model: Callable[[], Callable], out_dir: str,
                batch_size: int = ind.ASSIGN_BATCH, model_name: str = "model") -> DataFrame:
    """``item, name, round``: every item under one of the names, asked for in rounds until all are placed."""
    assigned = spark.createDataFrame([], "item string, name string, round int")
    left, todo, r = items.count(), items, 0
    while left:
        requests = ind.assignment_requests(todo, names, batch_size=batch_size, salt=f"r{r}-")
        replies = stored_replies(requests, model, f"{out_dir}/replies/round_{r}", model_name)
        placed = materialize(ind.assignments(replies, names).withColumn("round", F.lit(r)),
                             f"{out_dir}/assigned/round_{r}")
        assigned = assigned.unionByName(placed)
        todo = materialize(todo.join(placed, "item", "left_anti"), f"{out_dir}/left/round_{r}")
        before, left, r = left, todo.count(), r + 1
        if left == before:
            some = ", ".join(x["item"] for x in todo.orderBy("item").limit(20).collect())
            raise UnplacedItemsError(f"the model places none of {left} items: {some}")
    return assigned


def audited_assignment(spark: SparkSession, items: DataFrame, model: Callable[[], Callable], out_dir: str,
                       limits: dict = SUBTHEMES, **kw) -> tuple[DataFrame, DataFrame]:
    """As :func:`assign_in_rounds`, but repaired until the groups keep to their limits.

    The model is asked again only about what is wrong. Too many groups are grouped
    themselves; the items of a group that is too small go to the other groups; one that
    is too large is divided, as is the largest while there are too few. Fails with the
    remaining faults when these repairs don't help. Few items need fewer groups:
    as many as they fill with twice the fewest members.
    """
    names, assigned = assign_in_rounds(spark, items, model, out_dir, limits, **kw)
    least = min(limits["least"], items.count() // (2 * limits["members"]))
    asked = {key: kw[key] for key in ("batch_size", "model_name") if key in kw}
    for k in range(REPAIRS + 1):
        # One row per group, of which a taxonomy has dozens.
        sizes = {r["name"]: r["n"] for r in assigned.groupBy("name").agg(F.count("*").alias("n")).orderBy("name").collect()}
        small = [name for name, n in sizes.items() if n < limits["members"]]
        large = [name for name, n in sizes.items() if limits["largest"] and n > limits["largest"]]
        if len(sizes) < least and not large:
            large = [max(sizes, key=sizes.get)] if sizes else []
        if not sizes or not small and not large and len(sizes) <= limits["most"]:
            break
        if k == REPAIRS:
            raise TaxonomyAuditError(f"{len(sizes)} groups; too small: {small}; too large or to be divided: {large}")
        repair = f"{out_dir}/repair={k}"
        if len(sizes) > limits["most"]:
            groups = assigned.groupBy(F.col("name").alias("item")).agg(F.count("*").alias("n"))
            _, merged = assign_in_rounds(spark, groups, model, repair, limits, **kw)
            assigned = (assigned.withColumnRenamed("name", "old")
                        .join(merged.select(F.col("item").alias("old"), "name"), "old").select("item", "name", "round"))
        else:
            wrong = small if small and len(small) < len(sizes) else large
            again = items.join(assigned.where(F.col("name").isin(wrong)).select("item"), "item", "left_semi")
            if wrong is large:
                _, placed = assign_in_rounds(spark, again, model, repair, limits, **kw)
            else:
                others = spark.createDataFrame([(n, i) for i, n in enumerate(sizes) if n not in wrong], "name string, group_pos int")
                placed = place_items(spark, again, others, model, repair, **asked)
            assigned = assigned.where(~F.col("name").isin(wrong)).unionByName(placed)
        assigned = materialize(assigned, f"{repair}/groups")
    order = Window.orderBy(F.desc("n"), "name")
    names = (assigned.groupBy("name").agg(F.count("*").alias("n"))
             .select("name", (F.row_number().over(order) - 1).alias("group_pos")))
    return names, assigned


def as_edges(names: DataFrame, assigned: DataFrame, items: DataFrame) -> DataFrame:
    """Edges in the proposal's group order, members ordered by weight then text."""
    # Names that got no item leave no gap; a taxonomy has dozens of them.
    used = (names.join(assigned.select("name").distinct(), "name")
            .select("name", (F.row_number().over(Window.orderBy("group_pos", "name")) - 1).alias("group_pos")))
    ranked = (assigned.join(items.select("item", "n"), "item")
              .join(used, "name")
              .select(F.col("name").alias("parent"), F.col("item").alias("member"),
                      "group_pos", "n"))
    return (ranked.groupBy("parent", "group_pos")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"),
                                                      F.col("member")))).alias("m"))
            .select("parent", "group_pos",
                    F.posexplode(F.transform("m", lambda x: x["member"]))
                    .alias("member_pos", "member"))
            .select("parent", "member", F.col("group_pos").cast("int"),
                    F.col("member_pos").cast("int")))


def frequent_code_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent codes as induction items, weighted by occurrences."""
    return (vo.frequent_codes(vo.code_frequencies(I.records(spark, tables_dir)))
            .select(F.col("code").alias("item"), "n"))


def assign_codes_to_subthemes_job(spark: SparkSession, items: DataFrame, out_dir: str,
                                  model: Callable[[], Callable], audited: bool = False, **kw) -> DataFrame:
    """Every frequent code with its subtheme and the round that placed it; blank codes are left out.

    With ``audited`` the groups also keep to their limits, see :func:`audited_assignment`.
    """
    items = materialize(items, f"{out_dir}/asked")
    _, assigned = (audited_assignment if audited else assign_in_rounds)(spark, items, model, out_dir, **kw)
    return (items.where(~is_blank("item")).select("item").join(assigned, "item", "left")
            .select(F.col("item").alias("code"), F.col("name").alias("subtheme"), "round"))


def induce_subthemes_job(spark: SparkSession, items: DataFrame, out_dir: str,
                         model: Callable[[], Callable], taxonomy_id: str = "induced-subthemes",
                         audited: bool = False, **kw) -> DataFrame:
    """The induced code taxonomy as one groups-form JSON document; ``audited`` as in the assignment of codes."""
    items = materialize(items, f"{out_dir}/asked")
    names, assigned = (audited_assignment if audited else assign_in_rounds)(spark, items, model, out_dir, **kw)
    edges = as_edges(names, assigned, items).withColumn("taxonomy_id", F.lit(taxonomy_id))
    return taxonomy_document(edges)


def subtheme_items(edges: DataFrame, code_counts: DataFrame, subthemes_id: str) -> DataFrame:
    """Subthemes as items: weight = occurrences of their codes, shown with all their codes."""
    members = (edges.where(F.col("taxonomy_id") == subthemes_id)
               .select(F.col("parent").alias("item"), F.col("member").alias("code"))
               .distinct()
               .join(code_counts, "code", "left")
               .withColumn("n", F.coalesce("n", F.lit(0))))
    return (members.groupBy("item")
            .agg(F.sum("n").cast("long").alias("n"),
                 F.array_sort(F.collect_list(
                     F.struct((-F.col("n")).alias("k"), F.col("code")))).alias("top"))
            .select("item", "n",
                    F.array_join(F.transform("top", lambda x: x["code"]), ", ")
                    .alias("context")))


def induce_themes_job(spark: SparkSession, items: DataFrame, out_dir: str,
                      model: Callable[[], Callable], taxonomy_id: str = "induced-themes",
                      **kw) -> DataFrame:
    """The induced subtheme-to-theme taxonomy as one groups-form JSON document."""
    names, assigned = assign_in_rounds(spark, items, model, out_dir, limits=THEMES, **kw)
    edges = as_edges(names, assigned, items).withColumn("taxonomy_id", F.lit(taxonomy_id))
    return taxonomy_document(edges)


def induce_subthemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Induce subthemes over the frequent codes with the deterministic stand-in grouper."""
    return induce_subthemes_job(spark, frequent_code_items(spark, tables_dir),
                                new_work_dir(spark, "induce-subthemes"),
                                stand_in_grouper_factory, model_name="stand-in-grouper")


def assign_codes_to_subthemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent code assigned to a subtheme by a stand-in model, repaired until the taxonomy passes its audit."""
    return assign_codes_to_subthemes_job(spark, frequent_code_items(spark, tables_dir),
                                         new_work_dir(spark, "assign-codes"),
                                         stand_in_index_factory, audited=True,
                                         model_name="stand-in-index")


def induce_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Induce themes over the run subthemes, each shown with its codes."""
    counts = vo.code_frequencies(I.records(spark, tables_dir))
    items = subtheme_items(I.edges(spark, tables_dir), counts, I.RUN_SUBTHEMES)
    return induce_themes_job(spark, items, new_work_dir(spark, "induce-themes"),
                             stand_in_theme_factory, model_name="stand-in-grouper")


def audit_induced(edges: DataFrame, items: DataFrame, taxonomy_id: str,
                  limits: dict = tx.SUBTHEME_LIMITS) -> DataFrame:
    """Audit findings of induced edges against the items they were to cover."""
    groups = edges.select("taxonomy_id", "group_pos", F.col("parent").alias("name")).distinct()
    return tx.audit_taxonomy(edges, groups, items.select(F.col("item").alias("member")),
                             taxonomy_id, limits)
