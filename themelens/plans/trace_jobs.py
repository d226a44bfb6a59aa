"""Jobs from raw tables to the trace: postings, sentences, the parsed log, taxonomies.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over
the whole tables; the ``*_job`` functions also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.operators import postings as po
from themelens.operators import taxonomy as tx
from themelens.operators import trace as tr
from themelens.plans import inputs as I
from themelens.session import new_work_dir
from themelens.sources import files
from themelens.sources import taxonomy as tsrc
from themelens.sources.code_log import code_log_quarantine as _quarantine
from themelens.sources.code_log import load_code_log as _load
from themelens.sources.tables import require_columns


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Later stages then restart from the written table, not from the raw
    inputs, if an executor is lost.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def current_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per posting id: the latest fetch."""
    return I.current(spark, tables_dir)


def current_postings_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merge the postings feed into the current table under ``out_dir`` as updates keyed by id.

    Each run writes a new version folder (``v=<n>``) from the previous version
    plus the feed, so a failed run leaves the last good version in place.
    """
    base = f"{out_dir}/current_postings"
    feed = I.postings(spark, tables_dir)
    version = latest_version(spark, base)
    if version is None:
        merged = po.current_postings(feed)
        nxt = 0
    else:
        stored = spark.read.parquet(f"{base}/v={version}")
        merged = po.current_postings(stored.unionByName(feed.select(*stored.columns)))
        nxt = version + 1
    return materialize(merged, f"{base}/v={nxt}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored_waves(spark: SparkSession, base: str, file: str = "_SUCCESS") -> set[str]:
    """The ``run/wave`` folders under ``base`` that hold such a file; by default those written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/*/*/{file}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {"/".join(f.getPath().toString().split("/")[-3:-1]) for f in found or []}


def latest_version(spark: SparkSession, base: str) -> int | None:
    """Highest ``v=<n>`` folder under ``base`` that holds a committed table."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return max(found) if found else None


def postings_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed checks: rows, ids, exact repeats, refetched ids, empty descriptions and titles."""
    return po.postings_checks(I.postings(spark, tables_dir))


def segment_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered sentences of the current postings."""
    return I.sentences(spark, tables_dir)


def load_code_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the coding log (blank and corrupt lines left out)."""
    return _load(I.code_log(spark, tables_dir))


def load_code_log_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`load_code_log`, failing on the first corrupt line."""
    return _load(I.code_log(spark, tables_dir), strict=True)


def code_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that are neither blank nor a JSON object, as stored."""
    return _quarantine(I.code_log(spark, tables_dir))


def code_log_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the parsed log table and the quarantine side table; return the parsed records."""
    raw = I.code_log(spark, tables_dir)
    files.write_parquet(_quarantine(raw), f"{out_dir}/code_log_quarantine")
    return materialize(_load(raw), f"{out_dir}/code_log_records")


def taxonomy_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered parent-member edges of every taxonomy document."""
    return I.edges(spark, tables_dir)


def taxonomy_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxonomy rewritten as one groups-form JSON document."""
    return tsrc.taxonomy_document(I.edges(spark, tables_dir))


def taxonomy_document_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write one JSON document per taxonomy under ``out_dir/<taxonomy_id>``."""
    docs = tsrc.taxonomy_document(I.edges(spark, tables_dir))
    files.write_parquet(docs, f"{out_dir}/taxonomy_documents")
    docs.select("taxonomy_id", "body").write.mode("overwrite").partitionBy("taxonomy_id") \
        .text(f"{out_dir}/taxonomy_json")
    return spark.read.parquet(f"{out_dir}/taxonomy_documents")


def taxonomy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First- and last-listed parent of every member."""
    return tx.taxonomy_lookup(I.edges(spark, tables_dir))


def taxonomy_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member entries per taxonomy group, with a total row per taxonomy."""
    return tx.taxonomy_sizes(I.edges(spark, tables_dir))


def duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members a taxonomy lists more than once, with their later parents."""
    return tx.duplicate_members(I.edges(spark, tables_dir))


def attach_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence with its logged codes, sentences without a record kept."""
    return tr.attach_codes(I.sentences(spark, tables_dir), I.records(spark, tables_dir))


def build_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace over the whole tables, without writing it."""
    return I.trace(spark, tables_dir)


TRACE_EXPORT = [("job_id", "job_id"), ("line_id", "line_id"), ("sentence", "sentence"),
                ("code", "code"), ("subtheme", "subtheme"), ("theme", "theme")]


def build_trace_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the trace table (Parquet) and its CSV export; return the written trace."""
    trace = materialize(I.checked_trace(spark, tables_dir), f"{out_dir}/trace")
    require_columns(trace, tr.TRACE_COLUMNS, "trace")
    files.write_csv(trace, f"{out_dir}/trace_csv", TRACE_EXPORT, single_file=False)
    return trace


def clean_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace with null text as empty strings, stripped."""
    return I.clean(spark, tables_dir, strip=True)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and coded rows of the trace, the report denominators."""
    return tr.corpus_totals(I.clean(spark, tables_dir))


def job_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's sorted themes and subthemes."""
    return tr.job_label_sets(I.clean(spark, tables_dir))


def current_postings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`current_postings_job` into a fresh folder under the checkpoint root."""
    return current_postings_job(spark, tables_dir, new_work_dir(spark, "current-postings"))


def build_trace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`build_trace_job` into a fresh folder under the checkpoint root."""
    return build_trace_job(spark, tables_dir, new_work_dir(spark, "trace"))


def taxonomy_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxonomy written back as one groups-form JSON document."""
    return taxonomy_document_job(spark, tables_dir, new_work_dir(spark, "taxonomy-documents"))


def segment_postings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sentences table into a fresh folder and return it."""
    out = new_work_dir(spark, "sentences")
    return materialize(I.sentences(spark, tables_dir), f"{out}/sentences")


def code_log_quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corrupt log lines as a table into a fresh folder and return it."""
    return materialize(code_log_quarantine(spark, tables_dir),
                       f"{new_work_dir(spark, 'quarantine')}/code_log_quarantine")


def load_code_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`code_log_job` into a fresh folder: parsed records plus the quarantine table."""
    return code_log_job(spark, tables_dir, new_work_dir(spark, "code-log"))


def read_trace(spark: SparkSession, path: str) -> DataFrame:
    """The trace in a CSV file or folder with the headings of :data:`TRACE_EXPORT`, in any order.

    Ids of postings become numbers; missing text is ''. The reports take this
    trace as it is.
    """
    rows = files.read_csv(spark, path, [name for _, name in TRACE_EXPORT])
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("sentence", "code", "subtheme", "theme")]
    return rows.select(F.col("job_id").cast("long"), "line_id",
                       F.regexp_extract("line_id", "_([0-9]+)$", 1).try_cast("int").alias("line_no"), *text)


def import_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trace as CSV and read it back."""
    out = new_work_dir(spark, "trace")
    build_trace_job(spark, tables_dir, out)
    return read_trace(spark, f"{out}/trace_csv")


def taxonomy_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each taxonomy document can be read, with its groups."""
    return tsrc.taxonomy_checks(I.taxonomies(spark, tables_dir))
