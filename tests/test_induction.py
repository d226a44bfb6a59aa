"""Taxonomy induction: every item is placed exactly once, and unplaced items are retried."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from themelens.functions.model import StandInGrouper, stand_in_grouper_factory
from themelens.plans import induction


class ForgetfulGrouper(StandInGrouper):
    """Leaves out every second item of an assignment reply, so later rounds must place them."""

    def __call__(self, request: str) -> str:
        reply = json.loads(super().__call__(request))
        if "assignments" in reply:
            reply["assignments"] = reply["assignments"][::2]
        return json.dumps(reply)


def forgetful_factory():
    return ForgetfulGrouper()


# Python workers do not import the tests folder; ship this module's model by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _items(spark):
    rows = [("python scripting", 30), ("python testing", 12), ("cloud cost", 25),
            ("cloud  networks", 11), ("Équipe agile", 10), ("", 10), ("team work", 40),
            ("team work ", 10)]
    return spark.createDataFrame(rows, "item string, n long")


def test_document_places_every_item_once(spark, scratch):
    doc = induction.induce_subthemes_job(spark, _items(spark), scratch,
                                         stand_in_grouper_factory).collect()
    groups = json.loads(doc[0]["body"])["groups"]
    members = [m for g in groups for m in g["members"]]
    assert sorted(members) == sorted(r["item"] for r in _items(spark).collect() if r["item"])


def test_rounds_place_items_a_reply_left_out(spark, scratch):
    out = induction.assign_codes_to_subthemes_job(spark, _items(spark), scratch,
                                                  forgetful_factory, batch_size=3)
    rows = out.collect()
    assert len(rows) == 7
    assert all(r["subtheme"] is not None for r in rows)
    assert max(r["round"] for r in rows) >= 1


def test_induced_themes_over_run_subthemes(spark, small_dir):
    doc = induction.induce_themes(spark, small_dir).collect()
    groups = json.loads(doc[0]["body"])["groups"]
    assert 3 <= len(groups) <= 8
    assert all(len(g["members"]) >= 2 for g in groups)


class StubbornGrouper(StandInGrouper):
    """Never assigns anything."""

    def __call__(self, request: str) -> str:
        return super().__call__(request) if "\n\nGroups:\n" not in request else '{"assignments": []}'


def stubborn_factory():
    return StubbornGrouper()


def test_items_that_are_never_placed_are_named(spark, scratch):
    with pytest.raises(induction.UnplacedItemsError, match="cloud cost"):
        induction.induce_subthemes_job(spark, _items(spark), scratch, stubborn_factory)


def test_names_come_from_all_items_over_several_requests(spark, scratch):
    out = induction.assign_codes_to_subthemes_job(spark, _items(spark), scratch,
                                                  stand_in_grouper_factory, propose_batch=2)
    assert {r["subtheme"] for r in out.collect()} == {"Python", "Cloud", "Équipe", "Team"}


class ScatteringGrouper(StandInGrouper):
    """First proposes a group for every third item, later groups by the last digit of an item."""

    def __call__(self, request: str) -> str:
        head, _, rest = request.partition("\n\nInput:\n")
        lines = [line.split("\t")[0] for line in rest.split("\n\n")[0].split("\n") if line]
        many = any(line.startswith("code") for line in lines)
        name = lambda item: f"group {int(item.split()[1]) // 3}" if many else f"part {int(item.split()[1]) % 16}"
        if "\n\nGroups:\n" in request:
            groups = request.split("\n\nGroups:\n")[1].split("\n\n")[0].split("\n")
            return json.dumps({"assignments": [
                {"item": item, "group": name(item) if name(item) in groups else groups[0]} for item in lines]})
        return json.dumps({"groups": [{"name": n, "members": []} for n in dict.fromkeys(map(name, lines))]})


def scattering_factory():
    return ScatteringGrouper()


def test_forty_groups_are_repaired_until_the_audit_passes(spark, scratch):
    items = spark.createDataFrame([(f"code {k}", 10) for k in range(120)], "item string, n long")
    plain, _ = induction.assign_in_rounds(spark, items, scattering_factory, f"{scratch}/plain")
    assert plain.count() == 40
    names, assigned = induction.audited_assignment(spark, items, scattering_factory, f"{scratch}/audited")
    edges = induction.as_edges(names, assigned, items).selectExpr("'t' AS taxonomy_id", "*")
    assert induction.audit_induced(edges, items, "t").collect() == []


def test_a_taxonomy_beyond_repair_is_an_error(spark, scratch, monkeypatch):
    monkeypatch.setattr(induction, "REPAIRS", 1)
    items = spark.createDataFrame([(f"word{k} x", 10) for k in range(70)], "item string, n long")
    with pytest.raises(induction.TaxonomyAuditError, match="too small"):
        induction.audited_assignment(spark, items, stand_in_grouper_factory, scratch)


def test_items_are_derived_once(spark, scratch):
    path = f"{scratch}/reads"

    def noted(item):
        with open(path, "a") as reads:
            reads.write("read\n")
        return item

    items = spark.range(40).select(F.udf(noted, "string")(F.concat(F.lit("item "), F.col("id"))).alias("item"), F.lit(1).alias("n"))
    placed = induction.assign_codes_to_subthemes_job(spark, items, f"{scratch}/job", stand_in_grouper_factory)
    assert placed.where("subtheme IS NOT NULL").count() == 40
    assert len(open(path).readlines()) == 40
