"""Analytics over the staged event log: typing, recovery of dropped rows, clock
checks, cross-agent matching, incident grouping and severity statistics.

The normalising load keeps no dates, clocks or severities; these jobs recover them.
Instants are integer milliseconds (no zone) so gaps and buckets are exact. Jobs that
look at observations rather than delivered rows take one row per (src_file, src_line),
so a redelivered file counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.functions.temporal import (
    MS_PER_DAY, clock_from_text, clock_millis, date_from_text, epoch_millis, local_clock_parts,
    millis_to_timestamp_ntz,
)
from gridstage.functions.text import not_blank, parse_decimal_mark_text, parse_int_text, strip_space
from gridstage.operators.scans import max_before
from gridstage.plans.staging import data_rows, distinct_lines
from gridstage.sources.warehouse import Warehouse

THREE_HOURS_MS = 10_800_000
MS_PER_HOUR = 3_600_000


def with_types(rows: DataFrame) -> DataFrame:
    """Add event_date, utc_ms, local_ms, start_utc, start_local, tr_ms, angle.

    Built as successive projections (stripped text, then dates and clocks, then instants)
    so that every intermediate is computed once per row.
    """
    stripped = rows.select(
        "*",
        strip_space("data_evento").alias("_d"),
        strip_space("inicio_utc").alias("_u"),
        strip_space("inicio_bsb").alias("_l0"))
    clocks = stripped.select(
        "*",
        date_from_text(F.col("_d")).alias("event_date"),
        clock_from_text(F.col("_u")).alias("_uc"),
        clock_from_text(F.regexp_replace("_l0", r"\*$", "")).alias("_lc"),
        F.col("_l0").endswith("*").alias("_star"))
    local_date = F.when(F.col("_star"), F.date_sub("event_date", 1)).otherwise(F.col("event_date"))
    instants = clocks.select(
        "*",
        epoch_millis(F.col("event_date"), F.col("_uc")).alias("utc_ms"),
        epoch_millis(local_date, F.col("_lc")).alias("local_ms"))
    return (instants
            .withColumn("start_utc", millis_to_timestamp_ntz(F.col("utc_ms")))
            .withColumn("start_local", millis_to_timestamp_ntz(F.col("local_ms")))
            .withColumn("tr_ms", parse_int_text("tr_ms"))
            .withColumn("angle", parse_decimal_mark_text("variacao_defasagem"))
            .drop("_d", "_u", "_l0", "_star", "_uc", "_lc"))


def typed_event_log(events: DataFrame) -> DataFrame:
    """Every data row (copies included) with its date, instants and measures typed."""
    return with_types(data_rows(events)).select(
        "src_file", "src_line", "event_date", "start_utc", "start_local", "tr_ms", "angle")


_TYPED_INPUT = ["idx", "data_evento", "agente", "inicio_utc", "inicio_bsb", "tr_ms", "variacao_defasagem"]


def observations(events: DataFrame) -> DataFrame:
    """Typed data rows, one per (src_file, src_line)."""
    return with_types(distinct_lines(data_rows(events), _TYPED_INPUT))


def _instants(events: DataFrame) -> DataFrame:
    """(utc_ms, agente, n): observations per start instant and agent. Those without an
    instant are kept, one row per agent: a filter here would parse every row twice."""
    stripped = data_rows(events).select(
        "src_file", "src_line", "agente", strip_space("data_evento").alias("_d"), strip_space("inicio_utc").alias("_u"))
    start = epoch_millis(date_from_text(F.col("_d")), clock_from_text(F.col("_u")))
    lines = distinct_lines(stripped.withColumn("utc_ms", start), ["agente", "utc_ms"])
    return lines.groupBy("utc_ms", "agente").agg(F.count(F.lit(1)).alias("n"))


def fill_continuation_rows(events: DataFrame) -> DataFrame:
    """Continuation rows (no index, an agent, past the headers) with the index and date
    of the nearest numbered line above them in the same file."""
    lines = distinct_lines(events, ["idx", "data_evento", "agente"])
    numbered = F.col("idx").isNotNull() & (F.col("idx") != F.lit("#"))
    marker = F.when(numbered, F.struct("src_line", "idx", "data_evento"))
    scanned = max_before(lines, ["src_file"], "src_line", marker, "_above")
    return (scanned.where(F.col("idx").isNull() & not_blank("agente") & (F.col("src_line") > 2))
            .select("src_file", "src_line", F.col("_above.idx").alias("filled_idx"),
                    F.col("_above.data_evento").alias("filled_date")))


def audit_clock_offsets(events: DataFrame) -> DataFrame:
    """Rows whose local clock is not UTC minus three hours, or whose previous-day
    marker disagrees with the UTC clock."""
    rows = distinct_lines(data_rows(events), ["inicio_utc", "inicio_bsb"])
    local_ms, starred = local_clock_parts("inicio_bsb")
    u = clock_millis("inicio_utc")
    checked = rows.select("src_file", "src_line", u.alias("u"), local_ms.alias("l"), starred.alias("star"))
    d = F.when(F.col("star"), F.lit(-MS_PER_DAY)).otherwise(F.lit(0))
    offset = (F.col("l") + d) - (F.col("u") - F.lit(THREE_HOURS_MS))
    star_ok = F.col("star") == (F.col("u") < F.lit(THREE_HOURS_MS))
    return (checked.where(F.col("u").isNotNull() & F.col("l").isNotNull())
            .select("src_file", "src_line", offset.cast("long").alias("offset_ms"),
                    star_ok.alias("star_ok"))
            .where((F.col("offset_ms") != 0) | ~F.col("star_ok")))


def match_cross_agent_events(events: DataFrame, window_ms: int = 1000) -> DataFrame:
    """Pairs of observations of different agents starting within ``window_ms``.

    Instants are bucketed by ``window_ms``; each row meets the rows of its own and the
    next bucket, so only near neighbours are compared, never all pairs of a group.
    """
    obs = observations(events).where(F.col("utc_ms").isNotNull()).select(
        "src_file", "src_line", "agente", "utc_ms")
    cols = ["src_file", "src_line", "agente", "utc_ms"]
    bucketed = obs.withColumn("_b", F.floor(F.col("utc_ms") / window_ms)).checkpoint(eager=True)
    x = bucketed.select(*[F.col(c).alias(f"{c}_x") for c in cols], "_b")
    # y meets x in its own bucket and in the bucket before it.
    y = bucketed.select(*[F.col(c).alias(f"{c}_y") for c in cols],
                        F.col("_b").alias("_yb"),
                        F.explode(F.array(F.col("_b"), F.col("_b") - 1)).alias("_b"))
    x_first = F.struct("src_file_x", "src_line_x") < F.struct("src_file_y", "src_line_y")
    same_bucket = F.col("_yb") == F.col("_b")
    pairs = x.join(y, "_b").where(
        (~same_bucket | x_first)
        & (F.col("agente_x") != F.col("agente_y"))
        & (F.abs(F.col("utc_ms_y") - F.col("utc_ms_x")) <= window_ms))
    # Each unordered pair is met once; name its rows so that a has the smaller
    # (src_file, src_line).
    def pick(c: str) -> Column:
        return F.when(x_first, F.col(f"{c}_x")).otherwise(F.col(f"{c}_y"))

    def other(c: str) -> Column:
        return F.when(x_first, F.col(f"{c}_y")).otherwise(F.col(f"{c}_x"))

    return pairs.select(
        pick("src_file").alias("file_a"), pick("src_line").alias("line_a"),
        other("src_file").alias("file_b"), other("src_line").alias("line_b"),
        pick("agente").alias("agente_a"), other("agente").alias("agente_b"),
        (other("utc_ms") - pick("utc_ms")).alias("delta_ms"))


def incident_clusters(events: DataFrame, gap_ms: int = 2000, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Runs of start instants (all agents) with no gap over ``gap_ms``.

    Works on one row per instant and agent, ordered inside fixed time buckets (an hour by
    default). Runs inside a bucket are found first; what a bucket carries on from earlier
    ones comes from one small row per bucket. So neither a hot instant, a hot day nor the
    global order lands in one task.
    """
    rows = _instants(events).withColumn("_bucket", F.floor(F.col("utc_ms") / bucket_ms))
    in_bucket = Window.partitionBy("_bucket").orderBy("utc_ms")
    gap = F.col("utc_ms") - F.lag("utc_ms").over(in_bucket)
    # Rows before the first gap of their bucket have no _run yet.
    runs = (rows.withColumn("_start", F.when(gap > gap_ms, F.col("utc_ms")))
            .withColumn("_run", F.max("_start").over(in_bucket))
            .groupBy("_bucket", "_run", "agente")
            .agg(F.min("utc_ms").alias("_first"), F.max("utc_ms").alias("_last"), F.sum("n").alias("n"))
            .checkpoint(eager=True).where(F.col("_bucket").isNotNull()))
    buckets = runs.groupBy("_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("_run").alias("_run"))
    order = Window.orderBy("_bucket")
    before = F.lag("_last").over(order)
    opened = buckets.withColumn(
        "_opens", F.when(before.isNull() | (F.col("_first") - before > gap_ms), F.col("_first")))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carry = opened.select("_bucket", F.greatest(F.max("_opens").over(order), F.max("_run").over(earlier)).alias("_carry"))
    # Two-digit years bound the buckets: at most one per hour of a century.
    return (runs.join(F.broadcast(carry), "_bucket")
            .groupBy(F.coalesce("_run", "_carry").alias("incident"))
            .agg(F.max("_last").alias("_end"), F.sum("n").alias("observations"),
                 F.countDistinct("agente").alias("agents"))
            .select(millis_to_timestamp_ntz(F.col("incident")).alias("incident_start"),
                    millis_to_timestamp_ntz(F.col("_end")).alias("incident_end"),
                    F.col("observations").cast("long"), F.col("agents").cast("long")))


def severity_summary_monthly(events: DataFrame) -> DataFrame:
    obs = observations(events).where(F.col("event_date").isNotNull())
    return (obs.groupBy("agente", F.trunc("event_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("events"), F.count("tr_ms").alias("tr_count"),
                 F.avg("tr_ms").alias("tr_avg"), F.max("tr_ms").alias("tr_max"),
                 F.avg("angle").alias("angle_avg"), F.max(F.abs("angle")).alias("angle_max_abs")))


def out_of_order_event_rows(events: DataFrame) -> DataFrame:
    """Observations starting before the latest observation listed above them."""
    obs = observations(events).select("src_file", "src_line", "utc_ms", "start_utc")
    scanned = max_before(obs, ["src_file"], "src_line", F.col("utc_ms"), "_prev_max")
    return (scanned.where(F.col("utc_ms").isNotNull() & (F.col("utc_ms") < F.col("_prev_max")))
            .select("src_file", "src_line", "start_utc",
                    (F.col("_prev_max") - F.col("utc_ms")).alias("behind_ms")))


def daily_event_counts(events: DataFrame) -> DataFrame:
    return (observations(events).groupBy("event_date", "agente")
            .agg(F.count(F.lit(1)).alias("events")))


def event_rate_anomalies(events: DataFrame, window_days: int = 28, min_days: int = 7,
                         factor: float = 3.0) -> DataFrame:
    """Agent days whose observation count departs from the agent's own median over the
    previous ``window_days`` calendar days by more than ``factor`` either way, a sign
    of a delivery gap or a flood: (agente, event_date, events, trailing_median,
    history_days, ratio). Only days with observations count as history, and a day
    needs ``min_days`` of them.

    The window runs over daily counts, one row per agent and day, so an agent holding
    a third of all rows still has at most one row per calendar day in its partition.
    """
    daily = (daily_event_counts(events).where(F.col("event_date").isNotNull())
             .withColumn("_day", F.unix_date("event_date")))
    trailing = Window.partitionBy("agente").orderBy("_day").rangeBetween(-window_days, -1)
    # The frame holds at most window_days counts (one per day), so its sorted values
    # are a small array and the median is read from its middle.
    history = F.sort_array(F.collect_list("events").over(trailing))
    n = F.size("_history")
    middle = (F.try_element_at("_history", (n / 2 + 0.5).cast("int")).cast("double")
              + F.try_element_at("_history", (n / 2 + 1).cast("int")).cast("double")) / 2
    odd_middle = F.try_element_at("_history", ((n + 1) / 2).cast("int")).cast("double")
    scored = (daily.select("agente", "event_date", "events", history.alias("_history"))
              .select("agente", "event_date", "events",
                      F.when(n % 2 == 1, odd_middle).otherwise(middle).alias("trailing_median"),
                      n.cast("long").alias("history_days")))
    ratio = F.col("events") / F.col("trailing_median")
    return (scored.where((F.col("history_days") >= min_days) & (F.col("trailing_median") > 0))
            .withColumn("ratio", ratio)
            .where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor)))


def approx_distinct_instants(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (date, clock) texts per agent."""
    rows = data_rows(events)
    return rows.groupBy("agente").agg(
        F.approx_count_distinct(F.struct("data_evento", "inicio_utc"), rsd).cast("long")
        .alias("instants_estimate"))


def approx_severity_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of tr_ms per agent from mergeable summaries."""
    obs = observations(events).where(F.col("tr_ms").isNotNull())
    q = F.percentile_approx("tr_ms", [0.5, 0.9, 0.99], accuracy)
    return (obs.groupBy("agente").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("agente", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def severity_regression(events: DataFrame) -> DataFrame:
    """Least-squares line tr_ms = intercept + slope * angle per agent (n >= 3)."""
    obs = observations(events).where(F.col("tr_ms").isNotNull() & F.col("angle").isNotNull())
    y = F.col("tr_ms").cast("double")
    stats = obs.groupBy("agente").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("angle").alias("_vx"),
        (F.min("angle") < F.max("angle")).alias("_x_varies"), (F.min(y) < F.max(y)).alias("_y_varies"),
        F.covar_pop("angle", y).alias("_cxy"), F.avg("angle").alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(y).alias("_vy"))
    slope = F.when(F.col("_x_varies"), F.col("_cxy") / F.col("_vx"))
    r2 = F.when(F.col("_x_varies") & F.col("_y_varies"),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return (stats.where(F.col("n") >= 3)
            .select("agente", "n", slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2")))


# Classes of link evidence.
FOLDER_EMOJI = "\U0001F4C2"


def link_kind(c: Column) -> Column:
    t = F.regexp_replace(c, r"[\s\p{Z}]+$", "")
    return (F.when(t.isNull() | (t == ""), F.lit("blank"))
            .when(t == F.lit(FOLDER_EMOJI), F.lit("folder"))
            .when(F.lower(t).startswith("http://") | F.lower(t).startswith("https://"), F.lit("url"))
            .otherwise(F.lit("note")))


def link_availability_by_agent(events: DataFrame) -> DataFrame:
    rows = data_rows(events)
    stacked = rows.select("agente", F.explode(F.array(
        F.struct(F.lit("link_sincro").alias("link_column"), link_kind(F.col("link_sincro")).alias("link_kind")),
        F.struct(F.lit("link_oscilo").alias("link_column"), link_kind(F.col("link_oscilo")).alias("link_kind")),
    )).alias("_l"))
    return (stacked.groupBy("agente", F.col("_l.link_column").alias("link_column"),
                            F.col("_l.link_kind").alias("link_kind"))
            .agg(F.count(F.lit(1)).alias("rows")))


def agent_terminal_coverage(events: DataFrame, metadata: DataFrame) -> DataFrame:
    per_agent = data_rows(events).groupBy("agente").agg(F.count(F.lit(1)).alias("data_rows"))
    known = (metadata.where(F.col("agente").isNotNull())
             .groupBy("agente").agg(F.count(F.lit(1)).alias("metadata_rows")))
    return (per_agent.join(known, "agente", "left")
            .select("agente", "data_rows",
                    F.coalesce("metadata_rows", F.lit(0)).alias("metadata_rows"))
            .withColumn("covered", F.col("metadata_rows") > 0))


def duplicate_file_deliveries(events: DataFrame, metadata: DataFrame) -> DataFrame:
    def one(df: DataFrame, name: str) -> DataFrame:
        lines = df.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("_c"))
        return (lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"),
                                               F.max("_c").alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(name).alias("table_name"), "src_file", "lines", "copies"))
    return one(events, "eventos_raw").unionByName(one(metadata, "metadados_raw"))


# -- folder-level entry points -------------------------------------------------------

def _events(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged_events()


def typed_event_log_of(spark, root):
    return typed_event_log(_events(spark, root))


def fill_continuation_rows_of(spark, root):
    return fill_continuation_rows(_events(spark, root))


def audit_clock_offsets_of(spark, root):
    return audit_clock_offsets(_events(spark, root))


def match_cross_agent_events_of(spark, root):
    return match_cross_agent_events(_events(spark, root))


def incident_clusters_of(spark, root):
    return incident_clusters(_events(spark, root))


def severity_summary_monthly_of(spark, root):
    return severity_summary_monthly(_events(spark, root))


def out_of_order_event_rows_of(spark, root):
    return out_of_order_event_rows(_events(spark, root))


def daily_event_counts_of(spark, root):
    return daily_event_counts(_events(spark, root))


def event_rate_anomalies_of(spark, root):
    return event_rate_anomalies(_events(spark, root))


def approx_distinct_instants_of(spark, root):
    return approx_distinct_instants(_events(spark, root))


def approx_severity_quantiles_of(spark, root):
    return approx_severity_quantiles(_events(spark, root))


def severity_regression_of(spark, root):
    return severity_regression(_events(spark, root))


def link_availability_by_agent_of(spark, root):
    return link_availability_by_agent(_events(spark, root))


def agent_terminal_coverage_of(spark, root):
    wh = Warehouse(spark, root)
    return agent_terminal_coverage(wh.staged_events(), wh.staged_metadata())


def duplicate_file_deliveries_of(spark, root):
    wh = Warehouse(spark, root)
    return duplicate_file_deliveries(wh.staged_events(), wh.staged_metadata())
