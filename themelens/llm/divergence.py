"""How much the wording of each source differs from that of the others in its language.

Sources are compared by the shares of all terms that their language uses. Comparing
two of them term by term would pair every two sources that use a term. Instead, a
source's row of terms is walked through the index of who uses each term, and the
differences add up in one array with a place for every peer, as in Gustavson's
multiplication of sparse matrices. That covers only terms that both use. All others
follow from how often each share occurs in a source, since a term that a source
lacks has the same small share there as every other such term.

Shares are whole numbers of billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themelens.llm.common import read, saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms that a task counts before it hands them on.
HELD_TERMS = 500_000
# Entries of the term index in one block; a block holds all sources of its terms.
ENTRIES_PER_BLOCK = 500_000
# Pairs of shares compared at once in a block.
COMPARED = 2_000_000

# Bytes of terms: letters, with A-Z in lower case, and everything outside ASCII. All others separate them.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in ascii_letters else 32 for b in range(256))


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by source; an empty term stands for the source itself."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            n = len(terms)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * (n + 1), "source": [source] * (n + 1), "term": ["", *(t.decode() for t in terms)],
                "n": [0, *terms.values()], "documents": [0, *(documents[lang, source][t] for t in terms)]})
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.encode().translate(TERM_BYTES).split()
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, and one more so that it is never 0."""
    whole = (n + 1).cast("decimal(20,0)") * 1_000_000_000
    return 1 + F.call_function("div", whole, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _common_terms(block: pa.Table) -> pa.Table:
    """For each two sources, what their common terms differ from the sum of what each alone accounts for."""
    codes = lambda name: block.column(name).combine_chunks().dictionary_encode()
    term, sources = codes("term").indices.to_numpy(), codes("source")
    order = np.argsort(term, kind="stable")
    term, peer = term[order], sources.indices.to_numpy()[order]
    share, absent = (block.column(name).to_numpy()[order] for name in ("share", "absent"))
    begin = np.searchsorted(term, np.arange(term[-1] + 2))
    users = np.diff(begin)[term]
    differ = lambda p, q: (p - q) * (p - q) // q

    by_source = np.argsort(peer, kind="stable")
    found = []
    for own in np.split(by_source, np.flatnonzero(np.diff(peer[by_source])) + 1):
        total, touched = np.zeros(len(sources.dictionary), "int64"), np.zeros(len(sources.dictionary), bool)
        for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(users[own]) // COMPARED)) + 1):
            n = users[part]
            at = np.arange(n.sum()) + np.repeat(begin[term[part]] - np.cumsum(n) + n, n)
            p, p_absent, q, q_absent = np.repeat(share[part], n), absent[part[0]], share[at], absent[at]
            np.add.at(total, peer[at], differ(p, q) - differ(p, q_absent) - differ(p_absent, q) + differ(p_absent, q_absent))
            touched[peer[at]] = True
        touched[peer[own[0]]] = False
        peers = np.flatnonzero(touched)
        found.append((np.full(len(peers), peer[own[0]]), peers, total[peers]))
    one, other, value = map(np.concatenate, zip(*found))
    return pa.table({"lang": pa.array([block.column("lang")[0].as_py()] * len(one), pa.string()),
                     "source": sources.dictionary.take(pa.array(one)), "item": sources.dictionary.take(pa.array(other)),
                     "common": value})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source in ``text, lang, source``.

    Terms are runs of letters and of characters outside ASCII, without the case of
    A-Z; those in at least ``min_documents`` documents of a language count. With
    shares p in the source and q in what it is compared with, a term adds
    (p - q)^2 / q, rounded down. Rows of ``part`` "pair" name every other source of
    the language and the sum over all its terms; rows of "term" name the
    ``top_terms`` terms that the source uses more than its language does.

    Ranks go by falling value, then by item. Null texts, languages and sources
    count as empty; a source without terms is compared like any other. An empty
    table gives no rows. Other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInArrow(_counted_terms, "lang string, source string, term string, n long, documents long")
    of_term = Window.partitionBy("lang", "term")
    terms = saved(
        counted.repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .select("lang", "source", "term", "n", F.sum("documents").over(of_term).alias("documents"),
                F.sum("n").over(of_term).alias("lang_n"), (F.col("source") == F.min("source").over(of_term)).alias("once"))
        .where((F.col("documents") >= min_documents) | (F.col("term") == "")).drop("documents"), "source-terms")

    is_term = F.col("term") != ""
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if(is_term & F.col("once")).alias("terms"))
    absent = _share(F.lit(0), F.col("total"), F.col("terms"))
    sources = saved(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
                    .withColumn("absent", absent), "term-sources")
    shares = saved(terms.where(is_term).join(sources, ["lang", "source"])
                   .select("lang", "source", "term", "absent", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                           _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "term-shares")

    blocks = shares.count() // ENTRIES_PER_BLOCK + 1
    common = (shares.select("lang", "source", "term", "share", "absent",
                            F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
              .groupBy("lang", "block").applyInArrow(_common_terms, "lang string, source string, item string, common long")
              .groupBy("lang", "source", "item").agg(F.sum("common").alias("common")))
    often = (shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
             .groupBy("lang", "source").agg(F.collect_list(F.struct("share", "n")).alias("shares")))
    sides = saved(sources.join(often, ["lang", "source"], "left")
                  .select("lang", "source", "terms", "absent", F.coalesce("shares", F.array()).alias("shares")), "share-counts")
    other = sides.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"),
                         F.col("shares").alias("item_shares"))
    neither = _difference(F.col("absent"), F.col("item_absent"))

    def alone(shares: str, difference) -> Column:
        return F.aggregate(shares, F.lit(0).cast("long"),
                           lambda total, s: total + s["n"] * (difference(s["share"]) - neither))

    pairs = (sides.join(other, "lang").where("source <> item").join(common, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * neither + alone("shares", lambda p: _difference(p, F.col("item_absent")))
                      + alone("item_shares", lambda q: _difference(F.col("absent"), q))
                      + F.coalesce("common", F.lit(0))).alias("value")))
    telling = (shares.where("share > lang_share")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _difference(F.col("share"), F.col("lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of all sources differs, language by language."""
    return source_divergence(read(spark, tables_dir, "documents"))
