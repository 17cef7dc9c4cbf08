"""Sales fact: one enriched row per point-of-sale check.

The fact joins every check dated on or after a cutoff with

* the store master (display name, region, service type),
* the store's guest-attribute lookup (nationality and feedback id),
* the seat table (table type),
* the first kitchen order line of its order (ordering channel), and
* the gift-voucher sales of its item lines,

and renames or derives 35 columns. The lookups are left outer equi-joins:
a check is never dropped, and a missing lookup gives the documented default.

Plan at scale: one scan of each table with the cutoff pushed into the
three large ones; the three store tables are small (bounded by the number
of stores), so Spark broadcasts them when its size check
(``spark.sql.autoBroadcastJoinThreshold``) says so and sort-merges them
otherwise; the voucher lines are aggregated map-side before their shuffle,
so the fact never fans out over item lines. Each lookup is reduced to one
row per join key (with a match count), which lets Catalyst remove the join
from reports that read none of its columns. No lookup collects values into
a list, so a hot store, day or order is never gathered into one row; skewed
join partitions are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    business_date, concat_text, order_channel, padded_weekday, region, service_type,
    table_type)
from tallyhouse.functions.codes import (
    ORDER_CHANNELS, OWN_BYOD, OWN_DELIVERY, UNKNOWN_CHANNEL, decode, order_channel_labels)
from tallyhouse.operators.filters import (
    DEFAULT_SALES_SINCE, LOCAL_OFFSET_HOURS, first_order_lines, live_checks,
    sales_since, voucher_lines)
from tallyhouse.operators.keys import assert_unique
from tallyhouse.schemas import MONEY, MONEY_COLUMNS, SALES_FACT
from tallyhouse.sources import SourceTables

CHECK_KEY = ["storecode", "date", "checkno"]
ORDER_KEY = ["storecode", "date", "orderno"]
VOUCHER_KEY = ["storecode", "date", "checkno", "orderno"]
NATIONALITY_SENTINEL = "00"
NATIONALITY_OTHER = "Other"


def store_dimension(stores: DataFrame) -> DataFrame:
    """storecode, display name ``storecode-shortname``, region and default
    service type of every store."""
    return stores.select(
        "storecode",
        concat_text(F.col("storecode"), "-", F.col("shortname")).alias("storename"),
        region(F.col("city")).alias("city"),
        service_type(F.col("storecode")).alias("servicetype"))


def guest_code(guestattribute):
    """The guest code: the first two characters of the guest attribute."""
    return F.substring(guestattribute, 1, 2)


def nationality(code, attributename):
    """``Other`` for the sentinel code, else the looked-up name (NULL if none)."""
    return F.when(code == NATIONALITY_SENTINEL, F.lit(NATIONALITY_OTHER)).otherwise(attributename)


def feedback_id(storecode, orderno, date):
    """``storecode-orderno-yyyyMMdd``; NULL parts count as empty text."""
    return concat_text(storecode, "-", orderno, "-", date)


def check_nationality(checks: DataFrame, attrs: DataFrame) -> DataFrame:
    """Guest nationality and feedback id of every check with a guest attribute."""
    coded = checks.where(F.col("guestattribute").isNotNull()).select(
        *CHECK_KEY, "orderno", guest_code(F.col("guestattribute")).alias("attributecode"))
    lookup = attrs.select("storecode", "attributecode", "attributename")
    joined = coded.join(lookup, ["storecode", "attributecode"], "left")
    return joined.select(
        *CHECK_KEY,
        F.col("attributecode").alias("nationalitycode"),
        nationality(F.col("attributecode"), F.col("attributename")).alias("nationality"),
        feedback_id(F.col("storecode"), F.col("orderno"), F.col("date")).alias("feedback_id"))


def first_order_channel(order_lines: DataFrame, own_delivery: str = OWN_DELIVERY,
                        own_byod: str = OWN_BYOD) -> DataFrame:
    """Ordering channel of each order, decoded from its turn-1/line-1 row."""
    return first_order_lines(order_lines).select(
        *ORDER_KEY, "orderby",
        order_channel(F.col("orderby"), own_delivery, own_byod).alias("orderbyfirstturn"))


def voucher_sales(lines: DataFrame, prefix: str = "9988") -> DataFrame:
    """Gift-voucher sales without VAT per check and order.

    Every line counts, repeats included; NULL amounts are skipped. A NULL
    order number forms its own group.
    """
    return voucher_lines(lines, prefix).groupBy(*VOUCHER_KEY).agg(
        F.sum("totalwithoutvat").cast(MONEY).alias("vouchersale"))


def _lookup(df: DataFrame, keys: list[str], values: dict[str, str], name: str) -> DataFrame:
    """One row per lookup key with its values and how many rows share the key.

    Being unique on the join key lets Catalyst drop the whole join from any
    plan that reads none of its columns; the count keeps a repeated key
    visible, so it fails the columns that read it instead of being hidden.
    """
    return df.groupBy(*keys).agg(
        *[F.any_value(src).alias(dst) for src, dst in values.items()],
        F.count(F.lit(1)).alias(f"_{name}_matches"))


def _checked(value, name: str, what: str):
    """``value``, or a job failure when its lookup matched more than once."""
    matches = F.col(f"_{name}_matches")
    return F.when(matches > 1, F.raise_error(F.lit(
        f"{what} lookup matches more than one row for a check"))).otherwise(value)


def _channel_lookup(order_lines: DataFrame, own_delivery: str, own_byod: str) -> DataFrame:
    """First-order-line channel per order, unique per order key.

    Codes are mapped straight to the position of their label, so the
    per-order aggregation is a hash aggregation on integers.
    """
    labels = order_channel_labels(own_delivery, own_byod)
    mapping = {**ORDER_CHANNELS, "8": own_delivery, "9": own_delivery, "O": own_byod}
    position = decode(F.coalesce(F.col("orderby"), F.lit("0")),
                      {code: str(labels.index(label)) for code, label in mapping.items()},
                      str(labels.index(UNKNOWN_CHANNEL))).cast("int")
    grouped = first_order_lines(order_lines).groupBy(*ORDER_KEY).agg(
        F.min(position).alias("_channel"), F.count(F.lit(1)).alias("_order_matches"))
    return grouped.select(*ORDER_KEY, F.element_at(
        F.array(*[F.lit(x) for x in labels]), F.col("_channel") + 1).alias("_channel_label"),
        "_order_matches")


def _enriched_checks(checks: DataFrame, lines: DataFrame, order_lines: DataFrame,
                     stores: DataFrame, attrs: DataFrame, seats: DataFrame,
                     since: str, until: str | None, own_delivery: str,
                     own_byod: str) -> DataFrame:
    """Checks in the date range joined with every lookup and its match count."""
    def dated(df: DataFrame) -> DataFrame:
        df = sales_since(df, since)
        return df if until is None else df.where(F.col("date") <= F.lit(until))

    headers = dated(checks).withColumn("_code", guest_code(F.col("guestattribute")))
    store_rows = _lookup(stores, ["storecode"], {"shortname": "shortname", "city": "_city"},
                         "store")
    attr_rows = _lookup(attrs.withColumnRenamed("attributecode", "_code"),
                        ["storecode", "_code"], {"attributename": "attributename"}, "attr")
    seat_rows = _lookup(seats, ["storecode", "tableno"], {"tabletype": "tabletype"}, "seat")
    channel_rows = _channel_lookup(dated(order_lines), own_delivery, own_byod)
    # One row per check and order: summed map-side before its shuffle, and
    # unique on the join key, so it neither fans out nor survives in plans
    # that do not read it.
    vouchers = voucher_sales(dated(lines))
    # Both are narrow and unique per key: hashing them spares sorting the wide checks.
    return (headers
            .join(store_rows, "storecode", "left")
            .join(attr_rows, ["storecode", "_code"], "left")
            .join(seat_rows, ["storecode", "tableno"], "left")
            .join(channel_rows.hint("shuffle_hash"), ORDER_KEY, "left")
            .join(vouchers.hint("shuffle_hash"), VOUCHER_KEY, "left"))


def sales_fact(checks: DataFrame, lines: DataFrame, order_lines: DataFrame,
               stores: DataFrame, attrs: DataFrame, seats: DataFrame,
               since: str = DEFAULT_SALES_SINCE, until: str | None = None,
               own_delivery: str = OWN_DELIVERY, own_byod: str = OWN_BYOD,
               offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The 35-column sales fact of checks dated ``since`` (inclusive) to
    ``until`` (inclusive, open when None), as ``yyyyMMdd`` text.

    The date bounds are applied to all three large inputs (they join on the
    raw date), so each scan reads only the wanted dates. Every lookup is
    unique on its join key, so a report that reads only check columns plans
    no lookup join at all. Repeated check ids are not checked here; see
    :func:`require_unique_ids` and :func:`sales_fact_key_check`.
    """
    joined = _enriched_checks(checks, lines, order_lines, stores, attrs, seats, since,
                              until, own_delivery, own_byod)
    has_attribute = F.col("guestattribute").isNotNull()
    day = business_date(F.col("date"))
    money = {c: F.col(c) for c in MONEY_COLUMNS}
    money["vouchersale"] = F.coalesce(F.col("vouchersale"), F.lit(0).cast(MONEY))
    money_order = MONEY_COLUMNS[:6] + ["vouchersale"] + MONEY_COLUMNS[6:]
    return joined.select(
        concat_text(F.col("storecode"), F.col("date"), F.col("checkno")).alias("id"),
        "storecode",
        _checked(concat_text(F.col("storecode"), "-", F.col("shortname")), "store", "store")
        .alias("storename"),
        _checked(region(F.col("_city")), "store", "store").alias("city"),
        day.alias("date"),
        padded_weekday(day).alias("weekday"),
        "tablestarttime",
        F.col("systemtime").alias("cashsaletime"),
        "checkno",
        "guest",
        F.when(has_attribute, nationality(
            F.col("_code"), _checked(F.col("attributename"), "attr", "guest attribute")))
        .alias("nationality"),
        F.when(has_attribute, feedback_id(F.col("storecode"), F.col("orderno"), F.col("date")))
        .alias("feedback_id"),
        *[money[c].alias(c) for c in money_order],
        "orderno",
        "tableno",
        "isdelete",
        F.when(F.col("_order_matches").isNull(), F.lit("POS"))
        .otherwise(_checked(F.col("_channel_label"), "order", "first order line"))
        .alias("orderbyfirstturn"),
        _checked(table_type(F.col("tabletype")), "seat", "seat").alias("tabletype"),
        service_type(F.col("storecode"), F.col("posno")).alias("servicetype"),
        (F.col("update") - F.expr(f"INTERVAL {int(offset_hours)} HOURS")).alias("updated_at"),
    )


def sales_fact_key_check(checks: DataFrame, lines: DataFrame, order_lines: DataFrame,
                         stores: DataFrame, attrs: DataFrame, seats: DataFrame,
                         since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Ids the fact would hold more than once, with how many rows carry each.

    A check whose lookups match several rows would appear once per
    combination of matches, so its rows count as the product of its match
    counts; repeated checks add up. Only the keys and match counts are read.
    """
    joined = _enriched_checks(checks, lines, order_lines, stores, attrs, seats, since, None,
                              OWN_DELIVERY, OWN_BYOD)
    copies = F.lit(1).cast("bigint")
    for name in ("store", "attr", "seat", "order"):
        matches = F.coalesce(F.col(f"_{name}_matches"), F.lit(1))
        if name == "attr":
            # the sentinel code is "Other" without consulting the lookup
            matches = F.when(F.col("_code") == NATIONALITY_SENTINEL, F.lit(1)).otherwise(matches)
        copies = copies * matches
    ids = joined.select(
        concat_text(F.col("storecode"), F.col("date"), F.col("checkno")).alias("id"),
        copies.alias("_copies"))
    counted = ids.groupBy("id").agg(F.sum("_copies").alias("n"))
    return counted.where((F.col("n") > 1) | F.col("id").isNull())


def require_unique_ids(fact: DataFrame, key: str = "id") -> DataFrame:
    """Lazy variant of the id check, for pipelines that must not run an
    extra job: ids are counted in a window inside the same job and a count
    above one raises before any row is returned or written. The result is
    hash partitioned by the key."""
    counted = fact.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit(f"repeated {key}: "), F.col(key).cast("string")))).otherwise(F.lit(True))
    return counted.where(guard.cast("boolean")).drop("_n")


def sales_fact_from(src: SourceTables, since: str = DEFAULT_SALES_SINCE,
                    until: str | None = None, **options) -> DataFrame:
    """:func:`sales_fact` over the raw tables of a source folder."""
    return sales_fact(src.pos_checks, src.check_lines, src.order_lines, src.stores,
                      src.guest_attributes, src.seats, since=since, until=until,
                      **options)


def live_sales(src: SourceTables, since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Fact rows of checks not flagged deleted: the base of the sales reports."""
    return live_checks(sales_fact_from(src, since))


# Jobs over a source folder.

def sales_fact_job(spark: SparkSession, source_dir: str,
                   since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """The sales fact since the cutoff; fails before returning if an id repeats.

    The check reads only what the id is made of (three key columns of the
    checks: every lookup join drops out of that plan), which is far cheaper
    than counting ids over the finished 35-column rows. Lookups cannot
    repeat a check, since each is unique per key; one that matches twice
    fails the columns that read it.
    """
    fact = sales_fact_from(SourceTables(spark, source_dir), since)
    assert_unique(fact, ["id"], "sales fact")
    return fact


def sales_fact_key_check_job(spark: SparkSession, source_dir: str,
                             since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Ids the fact batch would write more than once (empty when loadable)."""
    src = SourceTables(spark, source_dir)
    return sales_fact_key_check(src.pos_checks, src.check_lines, src.order_lines, src.stores,
                                src.guest_attributes, src.seats, since)


def store_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_dimension(SourceTables(spark, source_dir).stores)


def check_nationality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return check_nationality(src.pos_checks, src.guest_attributes)


def first_order_channel_job(spark: SparkSession, source_dir: str,
                            own_delivery: str = OWN_DELIVERY,
                            own_byod: str = OWN_BYOD) -> DataFrame:
    return first_order_channel(SourceTables(spark, source_dir).order_lines,
                               own_delivery, own_byod)


def voucher_sales_by_check_job(spark: SparkSession, source_dir: str,
                               prefix: str = "9988") -> DataFrame:
    return voucher_sales(SourceTables(spark, source_dir).check_lines, prefix)


__all__ = ["SALES_FACT", "check_nationality", "first_order_channel", "live_sales",
           "require_unique_ids", "sales_fact", "sales_fact_from", "store_dimension",
           "voucher_sales"]
