"""Data-quality reports on the mart's inputs.

They explain where mart rows come from or go: visits lost to unknown hosts,
dictionary keys that multiply rows, malformed URLs, goal-catalog gaps,
redelivered and late records, channel-column noise and NULL defaults, and
how the channel rules fire.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.channels import ChannelRule, channel_label, rule_passes
from visitmart.functions.dates import month_key, seconds_between
from visitmart.functions.urls import site_key, url_host
from visitmart.operators.channels import as_rules
from visitmart.operators.dimensions import bounded_broadcast
from visitmart.operators.records import record_digest
from visitmart.operators.regions import unmatched_visits
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.schemas import RULE_COLUMNS, TRACKED_GOALS
from visitmart.sources.tables import Inputs


def unmatched_site_keys(inputs: Inputs) -> DataFrame:
    """Per site key that matches no host (NULL its own group): records,
    distinct visits, first and last date."""
    lost = unmatched_visits(inputs.visits.select("VisitID", "Date", "StartURL"), inputs.hosts)
    return lost.groupBy("site_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("VisitID").alias("visits"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def ambiguous_host_keys(inputs: Inputs) -> DataFrame:
    """Host keys held by more than one dictionary row: rows, distinct
    non-NULL regions, and exact repeats (rows minus distinct label pairs,
    NULL equal to NULL)."""
    return (
        inputs.hosts.where(F.col("Host_type").isNotNull())
        .groupBy("Host_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Region_name").alias("regions"),
            F.count_distinct(F.struct("Region_name", "Mrf")).alias("_pairs"),
        )
        .where(F.col("rows") > 1)
        .select("Host_type", "rows", "regions", (F.col("rows") - F.col("_pairs")).alias("exact_repeats"))
    )


def url_host_mismatches(inputs: Inputs) -> DataFrame:
    """(site key, real host) pairs that differ, with their record counts."""
    v = inputs.visits.where(F.col("StartURL").isNotNull()).select(
        site_key(F.col("StartURL")).alias("site_key"), url_host(F.col("StartURL")).alias("url_host")
    )
    return v.where(~F.col("site_key").eqNullSafe(F.col("url_host"))).groupBy("site_key", "url_host").agg(
        F.count(F.lit(1)).alias("records")
    )


def _goal_names(inputs: Inputs) -> DataFrame:
    return inputs.goals.where(F.col("Goal_id").isNotNull()).groupBy("Goal_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count("Goal_name").alias("named_rows"),
        F.min("Goal_name").alias("Goal_name"),
    )


def untracked_goal_frequency(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per goal id reached but not tracked: occurrences, distinct visits and
    the smallest catalog name."""
    ids = [int(i) for i in tracked]
    occ = (
        inputs.visits.select("VisitID", F.explode("GoalsID").alias("GoalID"))
        .where(F.col("GoalID").isNotNull() & ~F.col("GoalID").isin(ids))
        .groupBy("GoalID", "VisitID")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("GoalID")
        .agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("visits"))
    )
    names = bounded_broadcast(_goal_names(inputs).select(F.col("Goal_id"), "Goal_name"))
    return occ.join(names, occ["GoalID"] == names["Goal_id"], "left").select("GoalID", "Goal_name", "occurrences", "visits")


def tracked_goal_catalog_check(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per tracked goal: catalog rows, named rows, occurrences over all
    records, and a status (missing, duplicate, unnamed or ok)."""
    ids = sorted({int(i) for i in tracked})
    spark = inputs.visits.sparkSession
    grid = spark.createDataFrame([(i,) for i in ids], "GoalID BIGINT")
    occ = (
        inputs.visits.select(F.explode(F.filter("GoalsID", lambda x: x.isin(ids))).alias("GoalID"))
        .groupBy("GoalID")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    cat = _goal_names(inputs).where(F.col("Goal_id").isin(ids)).withColumnRenamed("Goal_id", "GoalID")
    out = grid.join(cat, "GoalID", "left").join(occ, "GoalID", "left")
    catalog_rows = F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("bigint")
    named_rows = F.coalesce(F.col("named_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(catalog_rows == 0, "missing")
        .when(catalog_rows > 1, "duplicate")
        .when(named_rows == 0, "unnamed")
        .otherwise("ok")
    )
    return out.select(
        "GoalID",
        catalog_rows.alias("catalog_rows"),
        named_rows.alias("named_rows"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
        status.alias("status"),
    )


def redelivered_visits(inputs: Inputs) -> DataFrame:
    """Visit ids held by several records, and whether all copies are equal
    in every column (NULL equal to NULL, arrays element by element)."""
    variants = inputs.visits.groupBy("VisitID", record_digest(inputs.visits).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        variants.groupBy("VisitID")
        .agg(F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("records") > 1)
        .select("VisitID", "records", (F.col("_variants") == 1).alias("identical"))
    )


def late_visit_records(inputs: Inputs, lateness_hours: float = 24.0, chunk_rows: int = 1 << 20) -> DataFrame:
    """Records whose DateTime is more than ``lateness_hours`` before the
    largest DateTime of all records that arrived before them.

    Arrival order is the table order: file paths in order, rows by their
    Parquet row index. The running maximum is computed without a global
    sort or a single task: rows are cut into chunks of ``chunk_rows``
    consecutive rows of one file; a window inside each chunk gives the
    maximum so far within the chunk, and a window over the (few) chunk
    maxima gives the maximum of everything before the chunk.
    """
    rows = inputs.visits.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        "VisitID",
        "DateTime",
    ).withColumn("_chunk", (F.col("_row") / F.lit(chunk_rows)).cast("long"))
    in_chunk = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    windowed = rows.withColumn("_within", F.max("DateTime").over(in_chunk))
    # Chunk maxima need only DateTime and the row index; Spark reads those
    # two columns again and reduces them map-side to one row per chunk.
    chunk_max = windowed.groupBy("_file", "_chunk").agg(F.max("DateTime").alias("_cmax"))
    before_chunk = chunk_max.select(
        "_file",
        "_chunk",
        F.max("_cmax").over(Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    with_prefix = windowed.join(bounded_broadcast(before_chunk, 1_000_000), ["_file", "_chunk"])
    hw = F.greatest(F.col("_within"), F.col("_prior"))
    lag = seconds_between(F.col("DateTime"), hw) / 3600.0
    out = with_prefix.select("VisitID", "DateTime", hw.alias("high_water"), lag.alias("lag_hours"))
    return out.where(F.col("lag_hours") > lateness_hours)


def other_sources_utm_pairs(inputs: Inputs, top: int = 50) -> DataFrame:
    """The ``top`` raw (utm source, medium) pairs among records labelled by
    the catch-all (highest-numbered) rule, where source or medium is set."""
    rules = as_rules(inputs.rules)
    fallback = rules[-1].label
    src, med = F.col("LastsignUTMSource"), F.col("LastsignUTMMedium")
    set_ = (src.isNotNull() & (src != "")) | (med.isNotNull() & (med != ""))
    counts = (
        inputs.visits.where(set_)
        .where(channel_label(rules) == fallback)
        .groupBy(src.alias("source"), med.alias("medium"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    order = [F.col("records").desc(), F.col("source").asc_nulls_first(), F.col("medium").asc_nulls_first()]
    topk = counts.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "medium", "records")


# Upper-case letters of any script, white space at either end, or any
# control character (tab, newline, ...).
NOISE_PATTERN = r"\p{Lu}|\p{Cc}|^[\s\p{Z}]|[\s\p{Z}]\z"


def channel_input_noise(inputs: Inputs) -> DataFrame:
    """Raw channel-column values that the case-sensitive rules would miss,
    per column, with their record counts. NULL and '' are not noise."""
    cols = list(RULE_COLUMNS.items())
    long = inputs.visits.select(
        F.explode(F.array(*[F.struct(F.lit(short).alias("column_name"), F.col(full).alias("value")) for short, full in cols])).alias("_c")
    ).select("_c.column_name", "_c.value")
    return long.where(F.col("value").rlike(NOISE_PATTERN)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records")
    )


NULL_CHECKED_COLUMNS = (
    "StartURL",
    "GoalsID",
    "LastsignTrafficSource",
    "LastSocialNetwork",
    "LastsignUTMSource",
    "LastsignUTMMedium",
    "LastAdvEngine",
)


def null_channel_inputs(inputs: Inputs, columns: Sequence[str] = NULL_CHECKED_COLUMNS) -> DataFrame:
    """Per month and checked column: NULL records and all records. One
    aggregation over the table, then unpivoted to one row per column."""
    per_month = inputs.visits.groupBy(month_key(F.col("Date")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n_{c}") for c in columns],
    )
    long = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_records")) for c in columns])
    ).alias("_c")
    return per_month.select("month", "records", long).select(
        "month", "_c.column_name", F.col("_c.null_records").cast("bigint").alias("null_records"), "records"
    )


def channel_rule_hits(inputs: Inputs) -> DataFrame:
    """Per rule: records for which it passes on its own, records it labels
    (passes and no earlier rule does), and the difference. One aggregation
    over the visits."""
    rules = as_rules(inputs.rules)
    flags = inputs.visits.select(*[rule_passes(r).alias(f"_f{r.rule_no}") for r in rules])
    winner = F.coalesce(*[F.when(F.col(f"_f{r.rule_no}"), F.lit(r.rule_no)) for r in rules])
    aggs = []
    for r in rules:
        aggs.append(F.count(F.when(F.col(f"_f{r.rule_no}"), 1)).alias(f"_p{r.rule_no}"))
        aggs.append(F.count(F.when(winner == r.rule_no, 1)).alias(f"_w{r.rule_no}"))
    totals = flags.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.rule_no).alias("rule_no"),
                    F.lit(r.label).alias("label"),
                    F.col(f"_p{r.rule_no}").alias("passing"),
                    F.col(f"_w{r.rule_no}").alias("winning"),
                )
                for r in rules
            ]
        )
    ).alias("_r")
    return totals.select(rows).select(
        F.col("_r.rule_no").cast("int").alias("rule_no"),
        "_r.label",
        F.col("_r.passing").cast("bigint").alias("passing"),
        F.col("_r.winning").cast("bigint").alias("winning"),
        (F.col("_r.passing") - F.col("_r.winning")).cast("bigint").alias("shadowed"),
    )


def relabel_impact(inputs: Inputs, new_rules: Sequence[ChannelRule]) -> DataFrame:
    """How records would move between channels under ``new_rules``:
    record counts per (old label, new label), unchanged pairs included."""
    old = channel_label(as_rules(inputs.rules))
    new = channel_label(sorted(new_rules, key=lambda r: r.rule_no))
    return inputs.visits.groupBy(old.alias("old_label"), new.alias("new_label")).agg(F.count(F.lit(1)).alias("records"))


def without_pattern(rules: Sequence[ChannelRule], rule_no: int, column: str) -> list[ChannelRule]:
    """A copy of ``rules`` with one test of one rule removed."""
    return [r.with_pattern(column, None) if r.rule_no == rule_no else r for r in rules]


# Reference SQL (DuckDB) for the reports above.
UNMATCHED_SITE_KEYS_SQL = (
    MART_CTES_SQL
    + """
SELECT site_key, count(*) AS records, count(DISTINCT VisitID) AS visits, min(Date) AS first_date, max(Date) AS last_date
FROM site_keys k WHERE NOT EXISTS (SELECT 1 FROM mrf_dict h WHERE h.Host_type = k.site_key)
GROUP BY site_key"""
)

AMBIGUOUS_HOST_KEYS_SQL = """
SELECT Host_type, count(*) AS rows, count(DISTINCT Region_name) AS regions,
       count(*) - count(DISTINCT (Region_name, Mrf)) AS exact_repeats
FROM mrf_dict WHERE Host_type IS NOT NULL GROUP BY Host_type HAVING count(*) > 1"""

URL_HOST_MISMATCHES_SQL = (
    MART_CTES_SQL
    + """,
u AS (SELECT site_key,
             regexp_extract(CASE WHEN strpos(StartURL, '://') > 0 THEN substr(StartURL, strpos(StartURL, '://') + 3) ELSE StartURL END,
                            '^[^/?#:]*', 0) AS url_host
      FROM site_keys WHERE StartURL IS NOT NULL)
SELECT site_key, url_host, count(*) AS records FROM u WHERE site_key IS DISTINCT FROM url_host GROUP BY ALL"""
)

UNTRACKED_GOAL_FREQUENCY_SQL = """
WITH e AS (SELECT VisitID, unnest(GoalsID) AS GoalID FROM visits),
o AS (SELECT GoalID, count(*) AS occurrences, count(DISTINCT VisitID) AS visits FROM e
      WHERE GoalID IS NOT NULL AND GoalID NOT IN (61240537, 61240611, 248900155, 248901372) GROUP BY GoalID)
SELECT o.GoalID, (SELECT min(Goal_name) FROM goals g WHERE g.Goal_id = o.GoalID) AS Goal_name, o.occurrences, o.visits
FROM o"""

TRACKED_GOAL_CATALOG_CHECK_SQL = """
WITH t AS (SELECT unnest([61240537, 61240611, 248900155, 248901372]::BIGINT[]) AS GoalID),
c AS (SELECT t.GoalID,
             (SELECT count(*) FROM goals g WHERE g.Goal_id = t.GoalID) AS catalog_rows,
             (SELECT count(Goal_name) FROM goals g WHERE g.Goal_id = t.GoalID) AS named_rows,
             (SELECT count(*) FROM (SELECT unnest(GoalsID) AS x FROM visits) e WHERE e.x = t.GoalID) AS occurrences
      FROM t)
SELECT GoalID, catalog_rows, named_rows, occurrences,
       CASE WHEN catalog_rows = 0 THEN 'missing' WHEN catalog_rows > 1 THEN 'duplicate'
            WHEN named_rows = 0 THEN 'unnamed' ELSE 'ok' END AS status
FROM c"""

REDELIVERED_VISITS_SQL = """
WITH v AS (SELECT VisitID, count(*) AS n FROM visits GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT VisitID, count(*) AS variants FROM (SELECT DISTINCT * FROM visits) GROUP BY VisitID)
SELECT v.VisitID, v.n AS records, d.variants = 1 AS identical FROM v JOIN d USING (VisitID)"""

OTHER_SOURCES_UTM_PAIRS_SQL = (
    MART_CTES_SQL
    + """,
c AS (SELECT LastsignUTMSource AS source, LastsignUTMMedium AS medium, count(*) AS records
      FROM labelled
      WHERE sources = (SELECT label FROM channel_rules ORDER BY rule_no DESC LIMIT 1)
        AND (coalesce(LastsignUTMSource, '') <> '' OR coalesce(LastsignUTMMedium, '') <> '')
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, source ASC NULLS FIRST, medium ASC NULLS FIRST) AS INTEGER) AS rank,
       source, medium, records
FROM c ORDER BY rank LIMIT 50"""
)

CHANNEL_INPUT_NOISE_SQL = """
WITH l AS (
  SELECT 'traffic' AS column_name, LastsignTrafficSource AS value FROM visits UNION ALL
  SELECT 'social', LastSocialNetwork FROM visits UNION ALL
  SELECT 'source', LastsignUTMSource FROM visits UNION ALL
  SELECT 'medium', LastsignUTMMedium FROM visits UNION ALL
  SELECT 'engine', LastAdvEngine FROM visits)
SELECT column_name, value, count(*) AS records FROM l
WHERE regexp_matches(value, '\\p{Lu}|\\p{Cc}|^[\\s\\p{Z}]|[\\s\\p{Z}]\\z')
GROUP BY ALL"""

NULL_CHANNEL_INPUTS_SQL = """
WITH m AS (SELECT *, CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month FROM visits),
c AS (SELECT unnest(['StartURL', 'GoalsID', 'LastsignTrafficSource', 'LastSocialNetwork',
                     'LastsignUTMSource', 'LastsignUTMMedium', 'LastAdvEngine']) AS column_name)
SELECT m.month, c.column_name,
       count(*) FILTER (WHERE CASE c.column_name
            WHEN 'StartURL' THEN m.StartURL IS NULL WHEN 'GoalsID' THEN m.GoalsID IS NULL
            WHEN 'LastsignTrafficSource' THEN m.LastsignTrafficSource IS NULL
            WHEN 'LastSocialNetwork' THEN m.LastSocialNetwork IS NULL
            WHEN 'LastsignUTMSource' THEN m.LastsignUTMSource IS NULL
            WHEN 'LastsignUTMMedium' THEN m.LastsignUTMMedium IS NULL
            ELSE m.LastAdvEngine IS NULL END) AS null_records,
       count(*) AS records
FROM m CROSS JOIN c GROUP BY ALL"""

CHANNEL_RULE_HITS_SQL = (
    MART_CTES_SQL
    + """
SELECT r.rule_no, r.label,
       (SELECT count(*) FROM rule_tests t WHERE t.rule_no = r.rule_no AND t.passes) AS passing,
       (SELECT count(*) FROM (SELECT record_no, min(rule_no) AS w FROM rule_tests WHERE passes GROUP BY record_no) x
         WHERE x.w = r.rule_no) AS winning,
       (SELECT count(*) FROM rule_tests t WHERE t.rule_no = r.rule_no AND t.passes)
       - (SELECT count(*) FROM (SELECT record_no, min(rule_no) AS w FROM rule_tests WHERE passes GROUP BY record_no) x
           WHERE x.w = r.rule_no) AS shadowed
FROM channel_rules r"""
)

RELABEL_IMPACT_SQL = (
    MART_CTES_SQL
    + """,
alt_tests AS (
  SELECT k.record_no, r.rule_no, r.label,
    CASE WHEN r.mode = 'all' THEN
         (r.traffic IS NULL OR regexp_matches(coalesce(k.LastsignTrafficSource, ''), r.traffic))
     AND (r.social IS NULL OR r.rule_no = 3 OR regexp_matches(coalesce(k.LastSocialNetwork, ''), r.social))
     AND (r.source IS NULL OR regexp_matches(coalesce(k.LastsignUTMSource, ''), r.source))
     AND (r.medium IS NULL OR regexp_matches(coalesce(k.LastsignUTMMedium, ''), r.medium))
     AND (r.engine IS NULL OR regexp_matches(coalesce(k.LastAdvEngine, ''), r.engine))
    ELSE
         coalesce(r.traffic IS NOT NULL AND regexp_matches(coalesce(k.LastsignTrafficSource, ''), r.traffic), false)
      OR coalesce(r.social IS NOT NULL AND r.rule_no <> 3 AND regexp_matches(coalesce(k.LastSocialNetwork, ''), r.social), false)
      OR coalesce(r.source IS NOT NULL AND regexp_matches(coalesce(k.LastsignUTMSource, ''), r.source), false)
      OR coalesce(r.medium IS NOT NULL AND regexp_matches(coalesce(k.LastsignUTMMedium, ''), r.medium), false)
      OR coalesce(r.engine IS NOT NULL AND regexp_matches(coalesce(k.LastAdvEngine, ''), r.engine), false)
    END AS passes
  FROM site_keys k CROSS JOIN channel_rules r),
alt AS (SELECT record_no, arg_min(label, rule_no) AS new_label FROM alt_tests WHERE passes GROUP BY record_no)
SELECT c.sources AS old_label, a.new_label, count(*) AS records
FROM channels c JOIN alt a USING (record_no) GROUP BY ALL"""
)


def mart_row_reconciliation(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per month: visit records, records matching a host, (record, host row)
    pairs, the mart rows expected by the row law, the rows the mart plan
    produces, and their difference (0 when the mart is right).

    The law is evaluated from counts, without expanding any row: a pair
    contributes ``sum(max(1, catalog rows of g))`` over its tracked goals g,
    or ``max(1, catalog rows of 0)`` without one. Host multiplicities come
    from a broadcast count per host key; goal multiplicities are read into a
    literal map of the tracked ids and 0.
    """
    from visitmart.plans.mart import mart_rows

    ids = [int(i) for i in tracked]
    goal_counts = (
        inputs.goals.where(F.col("Goal_id").isin([0, *ids]))
        .groupBy("Goal_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    mult = {int(r.Goal_id): int(r.n) for r in goal_counts}
    tracked_mult = {g: mult.get(g, 1) for g in ids}
    weight = F.create_map(*[v for g, n in tracked_mult.items() for v in (F.lit(g), F.lit(n))])
    tl = F.filter(F.coalesce(F.col("GoalsID"), F.array().cast("array<bigint>")), lambda x: x.isin(ids))
    per_pair = F.when(F.size(tl) == 0, F.lit(mult.get(0, 1))).otherwise(
        F.aggregate(tl, F.lit(0).cast("long"), lambda acc, g: acc + F.element_at(weight, g))
    )
    hosts = bounded_broadcast(
        inputs.hosts.where(F.col("Host_type").isNotNull()).groupBy(F.col("Host_type").alias("_hk")).agg(
            F.count(F.lit(1)).alias("_hosts")
        )
    )
    keyed = inputs.visits.select(month_key(F.col("Date")).alias("month"), site_key(F.col("StartURL")).alias("_sk"), per_pair.alias("_rows"))
    law = (
        keyed.join(hosts, keyed["_sk"] == hosts["_hk"], "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("_hosts").alias("matched_records"),
            F.coalesce(F.sum("_hosts"), F.lit(0)).cast("bigint").alias("host_pairs"),
            F.coalesce(F.sum(F.col("_hosts") * F.col("_rows")), F.lit(0)).cast("bigint").alias("expected_rows"),
        )
    )
    built = (
        mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules, tracked)
        .groupBy(month_key(F.col("Date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("mart_rows"))
    )
    out = law.join(built, "month", "left").withColumn("mart_rows", F.coalesce(F.col("mart_rows"), F.lit(0)).cast("bigint"))
    return out.select(
        "month", "records", "matched_records", "host_pairs", "expected_rows", "mart_rows",
        (F.col("mart_rows") - F.col("expected_rows")).alias("difference"),
    )


MART_ROW_RECONCILIATION_SQL = (
    MART_CTES_SQL
    + """,
hk AS (SELECT Host_type, count(*) AS n FROM mrf_dict WHERE Host_type IS NOT NULL GROUP BY 1),
gk AS (SELECT Goal_id, count(*) AS n FROM goals WHERE Goal_id IS NOT NULL GROUP BY 1),
per_record AS (
  SELECT CAST(year(l.Date) * 100 + month(l.Date) AS INTEGER) AS month, hk.n AS hosts,
         CASE WHEN len(l.tracked) = 0 THEN coalesce((SELECT n FROM gk WHERE Goal_id = 0), 1)
              ELSE (SELECT sum(coalesce(gk.n, 1)) FROM unnest(l.tracked) AS t(g) LEFT JOIN gk ON gk.Goal_id = t.g) END AS rows
  FROM labelled l LEFT JOIN hk ON hk.Host_type = l.site_key),
law AS (SELECT month, count(*) AS records, count(hosts) AS matched_records,
               coalesce(sum(hosts), 0) AS host_pairs, coalesce(sum(hosts * rows), 0) AS expected_rows
        FROM per_record GROUP BY month),
built AS (SELECT CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month, count(*) AS mart_rows FROM mart_rows GROUP BY 1)
SELECT law.month, law.records, law.matched_records, CAST(law.host_pairs AS BIGINT) AS host_pairs,
       CAST(law.expected_rows AS BIGINT) AS expected_rows, coalesce(built.mart_rows, 0) AS mart_rows,
       coalesce(built.mart_rows, 0) - CAST(law.expected_rows AS BIGINT) AS difference
FROM law LEFT JOIN built USING (month)"""
)
