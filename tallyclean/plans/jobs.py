"""One job per named query. Each takes a session and the folder holding the input
tables, and returns a DataFrame; jobs whose work includes writing (stages, exports,
manifests) write under the session's checkpoint folder and return what they read back.

Jobs over the clean table build it lazily from ``order_lines_raw``; the whole run in
``plans.run`` writes it once and reads every report from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.operators import clean as C
from tallyclean.operators import customers, feed_reports, order_lines
from tallyclean.operators import inject as G
from tallyclean.operators import quality as Q
from tallyclean.operators import reports as A
from tallyclean.operators import validate as V
from tallyclean.functions.numbers import parse_discount, parse_quantity
from tallyclean.functions.numbers import parse_money as parse_money_text
from tallyclean.functions.text import normalize_id, normalize_label, normalize_postal, strip_spaces
from tallyclean.operators.change_log import change_log
from tallyclean.operators.fill import fill_missing
from tallyclean.operators.render import clean_as_text
from tallyclean.operators.sales_impact import sales_impact_by_defect as impact_of_defects
from tallyclean.plans.merge import merge_feed, withdraw_file
from tallyclean.plans.run import RunStopped, clean_and_report
from tallyclean.schema import CSV_HEADER, FREE_TEXT_COLUMNS, ID_COLUMNS, LABEL_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from tallyclean.sources.clustered import write_clustered
from tallyclean.sources.feed import load_feed, load_feed_with_files
from tallyclean.sources.files import read_csv_file, read_manifest, write_csv, write_manifest
from tallyclean.sources.stage import publish, read_stage, save_stage
from tallyclean.sources.tables import read_table
from tallyclean.sources.workspace import job_dir
from tallyclean.streaming.clean_stream import start_clean
from tallyclean.streaming.feed_stream import start_feed_load
from tallyclean.streaming.profile_stream import current_profile, start_profile


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines_raw")


def source_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines_source")


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows of order_lines_raw (not yet checked against the constraints)."""
    return C.clean(raw_table(spark, root))


def _publish_report(df: DataFrame, out: str, name: str, order: list | None = None) -> DataFrame:
    """Save a report as a stage, export it as one ordered CSV file, and return the stored
    rows in that order."""
    spark = df.sparkSession
    save_stage(df, out, name)
    stored = read_stage(spark, out, name)
    if order is not None:
        publish(spark, out, f"{name}_csv",
                lambda f: write_csv(stored, f"{f}/{name}.csv", order_by=order or None, single_file=True))
    return stored.orderBy(*order) if order else stored


# ---- quality listings and profile -------------------------------------------------------

def _listing(defect_type: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Q.flagged(raw_table(spark, root), defect_type)
    job.__name__ = f"dq_{defect_type}"
    job.__doc__ = f"Raw rows flagged by the {defect_type.replace('_', ' ')} check, repeats kept."
    return job


dq_negative_sales = _listing("negative_sales")
dq_currency_formatted_sales = _listing("currency_formatted_sales")
dq_null_customer_name = _listing("null_customer_name")
dq_null_postal_code = _listing("null_postal_code")
dq_mixed_date_formats = _listing("mixed_date_formats")
dq_whitespace_case_labels = _listing("whitespace_case_labels")
dq_malformed_order_id = _listing("malformed_order_id")
dq_malformed_customer_id = _listing("malformed_customer_id")
dq_malformed_product_id = _listing("malformed_product_id")


def dq_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row keys held by several raw rows (and the null key), with copies and surplus."""
    return Q.duplicate_keys(raw_table(spark, root))


def dq_flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every (raw row, check) flag of the nine row-level checks, written to a quarantine
    table and read back."""
    out = job_dir(spark, "quality", root)
    return _publish_report(Q.flagged_rows(raw_table(spark, root)), out, "flagged_rows")


def profile_raw_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ten quality counts of the raw table, one row per check; saved as the quality
    summary table and exported as CSV ordered by defect type."""
    out = job_dir(spark, "quality", root)
    return _publish_report(Q.profile(raw_table(spark, root)), out, "dq_summary", [F.col("defect_type").asc()])


# ---- column repairs -----------------------------------------------------------------

def normalize_ids(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", *[normalize_id(c).alias(c) for c in ID_COLUMNS])


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", *[normalize_label(c).alias(c) for c in LABEL_COLUMNS])


def trim_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", *[strip_spaces(c).alias(c) for c in FREE_TEXT_COLUMNS])


def normalize_postal_code(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", normalize_postal("postal_code").alias("postal_code"))


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.parsed_dates(raw_table(spark, root))


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select(
        "row_id", parse_money_text("sales", absolute=True).alias("sales"), parse_money_text("profit", absolute=False).alias("profit")
    )


def repair_quantity(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", parse_quantity("quantity").alias("quantity"))


def repair_discount(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root).select("row_id", parse_discount("discount").alias("discount"))


# ---- row filters and deduplication ----------------------------------------------------

def filter_parseable_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.keep_parseable(raw_table(spark, root))


def filter_valid_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.keep_valid_dates(raw_table(spark, root))


def dedup_by_row_id(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per row_id among the parseable rows, raw columns unchanged."""
    return C.dedup(C.keep_parseable(raw_table(spark, root)), C.text_hash())


def _rejects(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "order_lines_raw", with_position=True)
    return C.rejects(raw, identity=["_file", "_pos"])


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row left out of the clean table, with its reason, written to a quarantine
    table beside the clean table. Rows are identified by their file and position, which
    stay the same however often the scan is repeated."""
    return _publish_report(_rejects(spark, root), job_dir(spark, "clean_order_lines", root), "rejects")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows left out of the clean table per reason, with their share of the raw rows."""
    raw = raw_table(spark, root)
    return C.reject_summary(_rejects(spark, root), raw)


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each raw spelling of the four labels with its normalised value and row count."""
    return Q.label_variants(raw_table(spark, root))


def cleaning_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every cell that cleaning repaired, with its raw and its clean text, written beside the
    clean table."""
    return _publish_report(change_log(raw_table(spark, root)), job_dir(spark, "clean_order_lines", root), "change_log")


def sales_impact_by_defect(spark: SparkSession, root: str) -> DataFrame:
    """The gap between dirty and clean sales, split by the defect that causes it."""
    return impact_of_defects(raw_table(spark, root))


def double_entered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines entered under more than one row id, with the sales they count too often."""
    return order_lines.double_entered(C.clean_rows(raw_table(spark, root)))


# ---- constraints ----------------------------------------------------------------------

def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return V.check_key(C.clean_rows(raw_table(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return V.check_not_null(clean_table(spark, root))


def check_row_constraints(spark: SparkSession, root: str) -> DataFrame:
    return V.check_rows(clean_table(spark, root))


def post_clean_audit(spark: SparkSession, root: str) -> DataFrame:
    return V.audit(clean_table(spark, root))


# ---- reports --------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.kpi_summary(clean_table(spark, root))


def approx_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.kpi_summary(clean_table(spark, root), approximate=True)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and margin per region, exported by total sales descending."""
    order = [F.col("total_sales").desc_nulls_first(), F.col("region").asc_nulls_last()]
    return _publish_report(A.sales_by(clean_table(spark, root), "region"), job_dir(spark, "reports", root),
                           "sales_by_region", order)


def profitability_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Measures per category and sub-category, exported by total profit ascending."""
    order = [F.col("total_profit").asc_nulls_last(), F.col("category").asc_nulls_last(),
             F.col("sub_category").asc_nulls_last()]
    return _publish_report(A.profitability(clean_table(spark, root)), job_dir(spark, "reports", root),
                           "profitability_by_category", order)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return A.top_products(clean_table(spark, root))


def discount_performance(spark: SparkSession, root: str) -> DataFrame:
    return A.discount_performance(clean_table(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trend(clean_table(spark, root))


def approx_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_monthly_orders(clean_table(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again, and what they spend."""
    return customers.customer_retention(clean_table(spark, root))


def customer_region_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose clean rows carry more than one region or segment."""
    return customers.customer_conflicts(clean_table(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy in the same order, and whether more often than by chance."""
    return order_lines.bought_together(C.clean_rows(raw_table(spark, root)))


def business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dirty against clean totals, exported ordered by metric name."""
    raw = raw_table(spark, root)
    return _publish_report(A.business_summary(raw, C.clean(raw)), job_dir(spark, "reports", root),
                           "business_summary", [F.col("metric_name").asc()])


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_table(spark, root)
    return A.run_summary(raw, C.clean(raw), Q.profile(raw))


# ---- defect injection -----------------------------------------------------------------

def render_canonical_text(spark: SparkSession, root: str) -> DataFrame:
    return G.render_canonical_text(source_table(spark, root))


def sample_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """60 source rows with positive sales, drawn with salt 'negative_sales', seed 42."""
    return G.pick(source_table(spark, root), "row_id", 60, G.SEED, "negative_sales", F.col("sales") > 0)


def _canonical(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The source as text, rendered once and stored for ``job``: drawing defects reads it several
    times."""
    out = job_dir(spark, job, root)
    save_stage(G.render_canonical_text(source_table(spark, root)), out, "canonical_text")
    return read_stage(spark, out, "canonical_text")


def _injected(*kinds: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return G.corrupt(_canonical(spark, root, job.__name__), G.plan_of(*kinds))
    return job


inject_negative_values = _injected("negative_sales", "negative_quantity", "negative_discount")
inject_currency_sales = _injected("negative_sales", "negative_quantity", "negative_discount",
                                  "currency_formatted_sales")
inject_null_markers = _injected("null_markers_customer_name", "null_markers_postal_code",
                                "null_markers_state/province")
inject_date_formats = _injected("mixed_order_date_formats", "mixed_ship_date_formats")
inject_label_noise = _injected("whitespace_and_case_ship mode", "whitespace_and_case_category",
                               "whitespace_and_case_region")
inject_id_noise = _injected("malformed_order_id", "malformed_customer_id", "malformed_product_id")
inject_duplicate_rows = _injected("duplicate_rows")
for _f, _n in [(inject_negative_values, "inject_negative_values"), (inject_currency_sales, "inject_currency_sales"),
               (inject_null_markers, "inject_null_markers"), (inject_date_formats, "inject_date_formats"),
               (inject_label_noise, "inject_label_noise"), (inject_id_noise, "inject_id_noise"),
               (inject_duplicate_rows, "inject_duplicate_rows")]:
    _f.__name__ = _n
del _f, _n


def corruption_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What the default injection plan asks for; fails when a draw falls short."""
    return _dirty(spark, root, "corruption_manifest")[1]


def inject_defects_by_rate(spark: SparkSession, root: str) -> DataFrame:
    return G.corrupt_by_rate(G.render_canonical_text(source_table(spark, root)), 0.005)




# ---- jobs that publish outputs ----------------------------------------------------------

def _publish_clean(clean: DataFrame, out: str) -> DataFrame:
    """Write the clean table, check every constraint on what was written, then publish."""
    save_stage(clean, out, "clean_orders", check=V.enforce)
    return read_stage(clean.sparkSession, out, "clean_orders")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The constrained clean table, published only if every constraint holds."""
    return _publish_clean(clean_table(spark, root), job_dir(spark, "clean_order_lines", root))


def stage_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Saves the clean rows under one stage name twice, as two runs would, and reads the
    name back: exactly one copy."""
    out = job_dir(spark, "stage_refresh", root)
    clean = clean_table(spark, root)
    save_stage(clean, out, "clean_orders")
    save_stage(clean, out, "clean_orders")
    return read_stage(spark, out, "clean_orders")


def load_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """The raw line table loaded from the export feed, saved as a stage and read back."""
    out = job_dir(spark, "load_raw_csv", root)
    save_stage(load_feed(feed_table(spark, root)), out, "raw")
    return read_stage(spark, out, "raw")


def dq_summary_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The ten quality counts per export file; a header-only file has ten zero rows."""
    return Q.profile_by(load_feed_with_files(feed_table(spark, root)), "file_name", is_row="is_row")


def check_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """What is wrong with each export file, before any is loaded."""
    return feed_reports.check_files(feed_table(spark, root))


def reject_summary_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each export file that cleaning rejects, per reason."""
    return feed_reports.rejects_by_file(feed_table(spark, root))


def monthly_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each order month's sales grew as later files brought late lines."""
    return feed_reports.monthly_restatement(feed_table(spark, root))


def fill_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows of all export files, with missing names, states and postal codes filled from
    rows that agree on them. The clean rows are stored first: filling reads them several times."""
    out = job_dir(spark, "fill_missing_values", root)
    save_stage(feed_reports.accepted_rows(feed_table(spark, root)).select(*RAW_COLUMNS), out, "accepted")
    return fill_missing(read_stage(spark, out, "accepted"))


def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean table as one CSV file ordered by row_id and reads it back."""
    out = job_dir(spark, "export_clean_csv", root)
    text = clean_as_text(clean_table(spark, root))
    folder = publish(spark, out, "clean_csv",
                     lambda f: write_csv(text, f"{f}/clean_orders.csv", order_by=[F.col("row_id").asc()], single_file=True))
    return read_csv_file(spark, f"{folder}/clean_orders.csv")


def clustered_clean_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean table split by order month and ordered by order id; reads it back."""
    out = job_dir(spark, "clustered_clean_write", root)
    folder = publish(spark, out, "clean_by_month", lambda f: write_clustered(clean_table(spark, root), f))
    back = spark.read.parquet(folder)
    return back.select(*RAW_COLUMNS, F.col("order_month").cast("string").alias("order_month"))


def clean_idempotence(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows rendered as export text and cleaned again."""
    return C.clean(clean_as_text(clean_table(spark, root)))


# ---- defect injection with outputs ---------------------------------------------------

def _dirty(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The dirty table and its manifest; fails when any kind has too few eligible rows."""
    return G.corrupt(_canonical(spark, root, job)), G.manifest(source_table(spark, root))


def make_dirty_table(spark: SparkSession, root: str) -> DataFrame:
    """The dirty table with its manifest: both are published (Parquet stage, CSV file and
    JSON manifest) and the dirty rows are read back from the stage."""
    out = job_dir(spark, "make_dirty_table", root)
    dirty, manifest = _dirty(spark, root, "make_dirty_table")
    save_stage(dirty, out, "dirty")
    stored = read_stage(spark, out, "dirty")
    publish(spark, out, "dirty_csv",
            lambda f: write_csv(stored, f"{f}/orders_dirty.csv", header=CSV_HEADER, single_file=True,
                                       empty_as_null=True))
    publish(spark, out, "manifest", lambda f: write_manifest(manifest, f"{f}/manifest.json"))
    return stored


def write_dirty_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dirty table as one CSV file with the export header; reads it back."""
    out = job_dir(spark, "write_dirty_csv", root)
    dirty, _ = _dirty(spark, root, "write_dirty_csv")
    folder = publish(spark, out, "dirty_csv",
                     lambda f: write_csv(dirty, f"{f}/orders_dirty.csv", header=CSV_HEADER, single_file=True,
                                       empty_as_null=True))
    return read_csv_file(spark, f"{folder}/orders_dirty.csv")


def write_manifest_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corruption manifest as JSON and reads it back."""
    out = job_dir(spark, "write_manifest_json", root)
    _, manifest = _dirty(spark, root, "write_manifest_json")
    folder = publish(spark, out, "manifest", lambda f: write_manifest(manifest, f"{f}/manifest.json"))
    return read_manifest(spark, f"{folder}/manifest.json")


def detected_vs_injected(spark: SparkSession, root: str) -> DataFrame:
    """Per quality check: defects the plan injected that feed it, against rows it finds."""
    dirty, _ = _dirty(spark, root, "detected_vs_injected")
    return G.detected_vs_injected(Q.profile(dirty))


def corrupt_clean_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Mismatches per clean column between cleaning the dirty table and cleaning the
    undamaged text rows, plus missing and extra row keys."""
    canonical = _canonical(spark, root, "corrupt_clean_round_trip")
    return G.round_trip(C.clean(canonical), C.clean(G.corrupt(canonical)))


# ---- whole runs -------------------------------------------------------------------------

def clean_and_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run over the export feed; returns its closing totals."""
    return clean_and_report(feed_table(spark, root), job_dir(spark, "clean_and_report_run", root))


def rerun_after_abort(spark: SparkSession, root: str) -> DataFrame:
    """A run halted after cleaning, then started again over the same outputs to the end."""
    out = job_dir(spark, "rerun_after_abort", root)
    feed = feed_table(spark, root)
    try:
        clean_and_report(feed, out, halt_after="clean_orders")
    except RunStopped:
        pass
    return clean_and_report(feed, out)


def incremental_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every export file merged, in arrival order, into the clean table by row key. A
    second call merges only files that are new since."""
    return merge_feed(feed_table(spark, root), job_dir(spark, "incremental_feed_merge", root))


def withdraw_feed_file(spark: SparkSession, root: str) -> DataFrame:
    """Every export file merged, then the first to arrive taken back out of the clean table."""
    feed, out = feed_table(spark, root), job_dir(spark, "withdraw_feed_file", root)
    merged = merge_feed(feed, out)
    first = feed.agg(F.min(F.struct("received_at", "file_name")).alias("file")).first().file
    return merged if first is None else withdraw_file(feed, out, first.file_name)


# ---- streaming --------------------------------------------------------------------------

#: Size of the files that one batch of a stream takes.
_STREAM_BATCH_BYTES = 1 << 30


def _stream_of(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table ``name`` as a stream, whether it is one file or a folder of part files: a stream
    accepts a single file only through a pattern that matches it. Batches are bounded by size and
    not by files, since every batch has its own cost, however small its files are."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", _STREAM_BATCH_BYTES).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_load_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed loaded by a streaming query into the raw table, read back when done."""
    out = job_dir(spark, "stream_load_feed", root)
    records = _stream_of(spark, root, "feed_records", feed_table(spark, root).schema)
    start_feed_load(records, f"{out}/raw", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/raw").select(*RAW_COLUMNS)


def stream_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean table kept by a streaming query over the raw lines, read back when done."""
    out = job_dir(spark, "stream_clean_order_lines", root)
    raw = _stream_of(spark, root, "order_lines_raw", RAW_SCHEMA)
    start_clean(raw, f"{out}/clean", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/clean").select(*RAW_COLUMNS)


def stream_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """The ten quality counts kept by a streaming query over the raw lines."""
    out = job_dir(spark, "stream_quality_profile", root)
    raw = _stream_of(spark, root, "order_lines_raw", RAW_SCHEMA)
    start_profile(raw, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return current_profile(spark, f"{out}/counts")
