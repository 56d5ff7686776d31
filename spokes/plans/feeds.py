"""Catalog file jobs: parse raw CSV lines, type them strictly, validate, load and merge.

Catalog files arrive as raw lines (``feed_lines``); a delivery is the lines sharing
feed_file and received_at, and its line 1 is the header.  Parsing, casting and rule
checks are Spark expressions (regex split, pattern-guarded casts), so a line never
leaves the JVM.  The header check joins each data line to its delivery's header flag.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.lineage import materialize

from spokes.functions.casting import cast_failure, strict_bigint, strict_money
from spokes.functions.csvline import split_fields, strip_bom, strip_trailing_cr
from spokes.functions.rules import ratio, violations
from spokes.functions.text import blank_to_null
from spokes.functions.time import month_start, utc_date
from spokes.operators.dedupe import first_per_key
from spokes.operators.joins import lookup_join
from spokes.plans.catalog import canonical_brand, catalog_rules, clean_descriptions, clean_frame
from spokes.session import output_dir
from spokes.sources import sinks, tables, versions
from spokes.sources.tables import PRODUCT_COLUMNS

log = logging.getLogger(__name__)

# The only valid header: the seven catalog columns in this order.
HEADER = PRODUCT_COLUMNS
DELIVERY = ["feed_file", "received_at"]
LINE_KEY = ["feed_file", "received_at", "line_no"]
LOADED_COLUMNS = LINE_KEY + PRODUCT_COLUMNS + ["cast_errors", "violations"]
QUARANTINE_COLUMNS = LINE_KEY + ["status", "raw_line"]
PRODUCT_KEY = ["product_id", "brand", "product_line", "product_class", "product_size"]


# ---------------------------------------------------------------- building blocks

def header_ok(line) -> F.Column:
    """True when a header line is exactly the seven catalog columns in order."""
    fields = split_fields(strip_bom(strip_trailing_cr(line)))
    return fields == F.array(*[F.lit(c) for c in HEADER])


def header_flags(lines: DataFrame) -> DataFrame:
    """(feed_file, received_at, header_ok) for every delivery with a line 1."""
    first = lines.where(F.col("line_no") == 1)
    return first.groupBy(*DELIVERY).agg(F.min(header_ok(F.col("line"))).alias("header_ok"))


def classify_lines(flagged: DataFrame) -> DataFrame:
    """Status and field texts of data lines that carry their delivery's ``header_ok``."""
    split = flagged.select(*LINE_KEY, "header_ok", strip_trailing_cr(F.col("line")).alias("__text"))
    # The split runs inside a one-element explode: filters written later on field values
    # are not pushed below it, so the regex split runs once per line, not once per use.
    split = split.select("*", F.explode(F.array(split_fields(F.col("__text")))).alias("__fields"))
    status = (F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
              .when(F.size("__fields") != len(HEADER), F.lit("field_count"))
              .otherwise(F.lit("ok")))
    with_status = split.withColumn("status", status)
    ok = F.col("status") == "ok"
    return with_status.select(
        *LINE_KEY, "status",
        *[F.when(ok, F.col("__fields")[i]).alias(c) for i, c in enumerate(HEADER)],
        F.when(~ok, F.col("__text")).alias("raw_line"))


def parsed_frame(lines: DataFrame) -> DataFrame:
    """One row per data line: status and the seven field texts (or the raw line)."""
    data = lines.where(F.col("line_no") > 1).select(*LINE_KEY, "line")
    return classify_lines(lookup_join(data, header_flags(lines), DELIVERY, how="left"))


def typed_frame(parsed: DataFrame) -> DataFrame:
    """Strictly typed ok rows with ``cast_errors`` naming the columns that failed."""
    return typed_lines(parsed.where(F.col("status") == "ok"))


def typed_lines(parsed: DataFrame, *more: str) -> DataFrame:
    """The columns of ``typed_frame``, and ``more``, for lines of any status."""
    t = {c: blank_to_null(F.col(c)) for c in HEADER}
    pid, lp, sc = (strict_bigint(t["product_id"]), strict_money(t["list_price"]),
                   strict_money(t["standard_cost"]))
    errors = F.concat_ws(",", cast_failure("product_id", t["product_id"], pid),
                         cast_failure("list_price", t["list_price"], lp),
                         cast_failure("standard_cost", t["standard_cost"], sc))
    return parsed.select(*LINE_KEY, *more, pid.alias("product_id"),
                         *[t[c].alias(c) for c in ["brand", "product_line", "product_class",
                                                   "product_size"]],
                         lp.alias("list_price"), sc.alias("standard_cost"),
                         errors.alias("cast_errors"))


def loaded_frame(typed: DataFrame) -> DataFrame:
    """Typed rows with ``violations``; no row is dropped."""
    return typed.withColumn("violations", violations(catalog_rules(typed))).select(*LOADED_COLUMNS)


def catalog_date(feed_file) -> F.Column:
    """The date written after 'catalog_' in the file name."""
    return F.to_date(F.regexp_extract(feed_file, r"catalog_(\d{4}-\d{2}-\d{2})", 1))


def load_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loaded_frame(typed_frame(parsed_frame(tables.feed_lines(spark, sf_dir))))


def usable_rows(loaded: DataFrame) -> DataFrame:
    """Loaded rows that typed cleanly and carry a real product id."""
    return loaded.where((F.col("cast_errors") == "") & F.col("product_id").isNotNull()
                        & (F.col("product_id") != 0))


def latest_catalog_frame(rows: DataFrame) -> DataFrame:
    """Per product id, the distinct rows of the last delivery (in catalog order) holding it.

    ``rows`` carries the catalog columns plus feed_file, received_at and catalog_date.
    Equal to applying deliveries in order as upserts keyed by product id.
    """
    w = Window.partitionBy("product_id").orderBy(
        F.col("catalog_date").desc(), F.col("received_at").desc(), F.col("feed_file").desc())
    best = rows.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1)
    return best.select(*PRODUCT_COLUMNS, "feed_file", "catalog_date", "received_at").distinct()


def price_history_frame(rows: DataFrame) -> DataFrame:
    """Validity intervals of each product's (list_price, standard_cost).

    ``rows``: usable loaded rows with non-NULL list_price and their catalog_date.
    """
    day = Window.partitionBy(*PRODUCT_KEY, "catalog_date").orderBy(
        F.col("received_at").desc(), F.col("feed_file").desc(), F.col("line_no").desc())
    observed = (rows.withColumn("__r", F.row_number().over(day)).where(F.col("__r") == 1)
                .select(*PRODUCT_KEY, "catalog_date", "list_price", "standard_cost"))
    by_date = Window.partitionBy(*PRODUCT_KEY).orderBy("catalog_date")
    marked = (observed.withColumn("__first", F.row_number().over(by_date) == 1)
              .withColumn("__plp", F.lag("list_price").over(by_date))
              .withColumn("__psc", F.lag("standard_cost").over(by_date)))
    same = F.col("list_price").eqNullSafe(F.col("__plp")) & F.col("standard_cost").eqNullSafe(F.col("__psc"))
    starts = marked.where(F.col("__first") | ~same)
    versions = Window.partitionBy(*PRODUCT_KEY).orderBy("catalog_date")
    return starts.select(
        *PRODUCT_KEY, "list_price", "standard_cost", F.col("catalog_date").alias("valid_from"),
        F.lead("catalog_date").over(versions).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def history_input(loaded: DataFrame) -> DataFrame:
    return (usable_rows(loaded).where(F.col("list_price").isNotNull())
            .withColumn("catalog_date", catalog_date(F.col("feed_file"))))


# ---------------------------------------------------------------- jobs

def parse_catalog_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every data line of every delivery with its status and field texts."""
    return parsed_frame(tables.feed_lines(spark, sf_dir))


def cast_catalog_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed values of every ok data line, with the names of failed casts."""
    return typed_frame(parse_catalog_lines(spark, sf_dir)).select(
        "feed_file", "received_at", "line_no", *PRODUCT_COLUMNS, "cast_errors")


def write_catalog(loaded: DataFrame, quarantine: DataFrame, root: str) -> None:
    """Replace the catalog table (by receive date) and the quarantine of unreadable lines."""
    day = utc_date(F.col("received_at")).alias("received_date")
    sinks.replace_table(loaded.select("*", day), f"{root}/catalog", ["received_date"])
    sinks.replace_table(quarantine.select("*", day), f"{root}/quarantine", ["received_date"])


def read_catalog(spark: SparkSession, root: str, schema) -> DataFrame:
    full = sinks.with_date_partition(schema, "received_date")
    return sinks.read_partitioned(spark, f"{root}/catalog", full).select(*LOADED_COLUMNS)


def load_catalog_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main load: every delivery typed and validated into the catalog table.

    Lines with a bad header or a wrong field count go to the quarantine with their raw
    text.  The table is replaced on every run, so a rerun never doubles it.
    """
    root = out_dir or output_dir(spark, sf_dir, "catalog_load")
    parsed = materialize(parsed_frame(tables.feed_lines(spark, sf_dir)))
    loaded = loaded_frame(typed_frame(parsed))
    quarantine = parsed.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS)
    write_catalog(loaded, quarantine, root)
    counts = {r["status"]: r["n"] for r in
              parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("load_catalog_files: lines by status %s", counts)
    return read_catalog(spark, root, loaded.schema)


def feed_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery: lines by outcome, lateness and whether it is a re-delivery."""
    lines = tables.feed_lines(spark, sf_dir)
    parsed = materialize(parsed_frame(lines))
    typed = loaded_frame(typed_frame(parsed)).select(*LINE_KEY, "cast_errors", "violations")
    per_line = parsed.select(*LINE_KEY, "status").join(typed, LINE_KEY, "left")
    counts = per_line.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("status") == "ok").alias("ok_lines"),
        F.count_if(F.col("status") == "bad_header").alias("bad_header_lines"),
        F.count_if(F.col("status") == "field_count").alias("field_count_lines"),
        F.count_if(F.col("cast_errors") != "").alias("cast_error_lines"),
        F.count_if(F.col("violations") != "").alias("rule_error_lines"))
    deliveries = lines.select(*DELIVERY).distinct()
    deliveries = lookup_join(deliveries, header_flags(lines), DELIVERY, how="left")
    deliveries = lookup_join(deliveries, counts, DELIVERY, how="left")
    cdate = catalog_date(F.col("feed_file"))
    first_receipt = F.min("received_at").over(Window.partitionBy("feed_file"))
    zero = F.lit(0).cast("bigint")
    return deliveries.select(
        "feed_file", "received_at", cdate.alias("catalog_date"),
        F.datediff(utc_date(F.col("received_at")), cdate).cast("int").alias("days_late"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        *[F.coalesce(c, zero).alias(c) for c in ["data_lines", "ok_lines", "bad_header_lines",
                                                  "field_count_lines", "cast_error_lines",
                                                  "rule_error_lines"]],
        (first_receipt < F.col("received_at")).alias("redelivery"))


def catalog_lines_by_status_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data lines received each day: loaded, quarantined, and loaded ones that break a rule."""
    lines = tables.feed_lines(spark, sf_dir)
    day, ok = utc_date(F.col("received_at")).alias("day"), F.col("status") == "ok"
    checked = typed_lines(parsed_frame(lines), "status")
    counts = checked.withColumn("violations", violations(catalog_rules(checked))).groupBy(day).agg(
        F.count_if(ok).alias("loaded_lines"), F.count_if(~ok).alias("quarantined_lines"),
        F.count_if(ok & (F.col("violations") != "")).alias("rule_failing_lines"))
    # A day on which only headers arrived has a row of zeros.
    return lookup_join(lines.select(day).distinct(), counts, ["day"]).na.fill(0)


def sync_catalog_with_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog with the prices and costs of the newest files, and what they change.

    An entry is a product id with one description.  Entries that no file prices are kept, and
    entries that only the files hold are added.
    """
    root = out_dir or output_dir(spark, sf_dir, "synced_catalog")
    aliases = tables.brand_aliases(spark, sf_dir)
    highest = [F.col("list_price").desc_nulls_last(), F.col("standard_cost").asc_nulls_last()]
    prices = F.struct("list_price", "standard_cost")
    catalog = clean_frame(tables.products(spark, sf_dir), aliases).where("product_id != 0")
    old = first_per_key(catalog, PRODUCT_KEY, highest).select(*PRODUCT_KEY, prices.alias("old"))
    listed = clean_descriptions(history_input(load_feed(spark, sf_dir)), aliases)
    newest = [F.col("catalog_date").desc_nulls_last(), F.col("received_at").desc()]
    new = first_per_key(listed, PRODUCT_KEY, newest + highest).select(*PRODUCT_KEY, prices.alias("new"))
    entries = old.unionByName(new, allowMissingColumns=True).groupBy(*PRODUCT_KEY).agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed"))
    now = F.coalesce("new", "old")
    synced = entries.select(*PRODUCT_KEY, action.alias("action"), now["list_price"].alias("list_price"),
                            now["standard_cost"].alias("standard_cost"), F.col("old.list_price").alias("old_price"),
                            F.col("old.standard_cost").alias("old_cost"))
    sinks.replace_table(synced, root)
    return spark.read.schema(synced.schema).parquet(root)


def merge_into_current(spark: SparkSession, table: str, loaded: DataFrame) -> DataFrame:
    """Upsert the deliveries in ``loaded`` into the versioned table of current catalog rows.

    ``{table}_deliveries`` lists what has been merged; those deliveries are skipped.  It is
    written last: after a stop in between, the deliveries are merged again, and their rows
    replace themselves.
    """
    rows = usable_rows(loaded).withColumn("catalog_date", catalog_date(F.col("feed_file")))
    merged, current = versions.read(spark, f"{table}_deliveries"), versions.read(spark, table)
    if merged is not None:
        rows = lookup_join(rows, merged, DELIVERY, "left_anti")
    incoming = materialize(rows.select(*PRODUCT_COLUMNS, "feed_file", "catalog_date", "received_at"))
    arrived = incoming.select(*DELIVERY).distinct()
    if current is not None:
        if incoming.isEmpty():
            return current
        incoming = lookup_join(current, arrived, DELIVERY, "left_anti").select(*incoming.columns).unionByName(incoming)
    current = versions.publish(latest_catalog_frame(incoming), table)
    versions.publish(arrived if merged is None else merged.unionByName(arrived), f"{table}_deliveries")
    return current


def merge_latest_catalog(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalog: each product id with the rows of its latest delivery."""
    table = out_dir or output_dir(spark, sf_dir, "current_catalog")
    return merge_into_current(spark, table, load_feed(spark, sf_dir)).drop("received_at")


def catalog_price_history(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                          buckets: int = 64) -> DataFrame:
    """Bring the price history table up to date with the catalog files and return it.

    The table is kept in ``buckets`` by product id.  Deliveries that it does not cover yet,
    late files among them, change the intervals of the products they list, so the buckets of
    those products are built anew and the others stay as they are.  The covered deliveries are
    noted last: after a stop, the same buckets are built again.
    """
    table = f"{out_dir or output_dir(spark, sf_dir, 'price_history')}/{buckets}_buckets"
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int")
    rows = history_input(load_feed(spark, sf_dir)).withColumn("bucket", bucket)
    deliveries = tables.feed_lines(spark, sf_dir).select(*DELIVERY).distinct()
    covered = versions.read(spark, f"{table}_deliveries")
    if covered is None:
        history = price_history_frame(rows).withColumn("bucket", bucket)
        sinks.replace_table(history, table, ["bucket"])
    else:
        new = lookup_join(deliveries, covered, DELIVERY, "left_anti")
        changed = [r.bucket for r in lookup_join(rows, new, DELIVERY, "left_semi").select("bucket").distinct().collect()]
        history = price_history_frame(rows.where(F.col("bucket").isin(changed))).withColumn("bucket", bucket)
        if changed:
            sinks.replace_partitions(history, table, ["bucket"])
    versions.publish(deliveries, f"{table}_deliveries")
    return sinks.read_partitioned(spark, table, history.schema).drop("bucket")


def catalog_price_changes(spark: SparkSession, sf_dir: str,
                          from_date: dt.date = dt.date(2025, 6, 1),
                          to_date: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Price and cost changes that took effect in [from_date, to_date]."""
    history = price_history_frame(history_input(load_feed(spark, sf_dir)))
    w = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    with_prev = (history.withColumn("old_price", F.lag("list_price").over(w))
                 .withColumn("old_cost", F.lag("standard_cost").over(w))
                 .withColumn("has_prev", F.lag("valid_from").over(w).isNotNull()))
    return (with_prev.where(F.col("has_prev") & F.col("valid_from").between(
        F.lit(from_date), F.lit(to_date)))
        .select(*PRODUCT_KEY, F.col("valid_from").alias("changed_on"), "old_price",
                F.col("list_price").alias("new_price"), "old_cost",
                F.col("standard_cost").alias("new_cost")))


def catalog_price_index_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean list price per brand and catalog month, indexed to the brand's first month."""
    rows = usable_rows(load_feed(spark, sf_dir)).where(F.col("list_price").isNotNull())
    rows = canonical_brand(rows, tables.brand_aliases(spark, sf_dir))
    monthly = rows.groupBy("brand", month_start(catalog_date(F.col("feed_file"))).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), ratio(F.sum("list_price"), F.count("list_price"))
        .alias("avg_price"))
    # One row per brand and month: a small table.
    base = F.min_by("avg_price", "month").over(Window.partitionBy("brand"))
    return monthly.withColumn("price_index", F.col("avg_price") / base)


def unmatched_brand_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Brand spellings in the catalog and the catalog files that no alias covers."""
    keys = tables.brand_aliases(spark, sf_dir).select(F.trim("alias").alias("brand_value")).distinct()
    from_products = tables.products(spark, sf_dir).select(
        F.lit("products").alias("source"), blank_to_null(F.col("brand")).alias("brand_value"))
    from_feeds = cast_catalog_strict(spark, sf_dir).select(
        F.lit("feed_lines").alias("source"), blank_to_null(F.col("brand")).alias("brand_value"))
    values = from_products.unionByName(from_feeds).where(F.col("brand_value").isNotNull())
    counted = values.groupBy("source", "brand_value").agg(F.count(F.lit(1)).alias("rows"))
    return lookup_join(counted, keys, ["brand_value"], how="left_anti")
