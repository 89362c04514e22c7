"""Data-quality checks on valid shifts: repeats, overlaps, identities, streaks.

Shifts here carry ``start_abs`` and ``end_abs``: wall-clock minutes since
1970-01-01, so intervals can be compared across dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftpay.functions.text import normalized_name
from shiftpay.functions.timesheet import is_present, trim_blanks
from shiftpay.operators.components import connected_components
from shiftpay.operators.entries import epoch_minutes

PERSON = ["person_id", "person_name"]


def with_absolute_minutes(shifts: DataFrame) -> DataFrame:
    """Add ``start_abs`` and ``end_abs`` (minutes since 1970-01-01, wall clock)."""
    return shifts.withColumns({
        "start_abs": epoch_minutes(F.col("work_date"), F.col("start_min")),
        "end_abs": epoch_minutes(F.col("work_date"), F.col("end_min")),
    })


def minutes_to_ts(minutes: Column) -> Column:
    """Wall-clock timestamp ``minutes`` after 1970-01-01 00:00."""
    return F.timestamp_add("MINUTE", minutes, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def resubmitted(shifts: DataFrame) -> DataFrame:
    """Groups of two or more entries for the same person and the same start and end."""
    key = [*PERSON, "start_abs", "end_abs"]
    return (shifts.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sort_array(F.collect_list("entry_id")).alias("entry_ids"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted"))
            .filter(F.col("entries") >= 2)
            .select(*PERSON, minutes_to_ts(F.col("start_abs")).alias("start_ts"),
                    minutes_to_ts(F.col("end_abs")).alias("end_ts"),
                    "entries", "entry_ids", "first_submitted", "last_submitted"))


def overlaps(shifts: DataFrame) -> DataFrame:
    """For each shift, how many of the same person's other shifts overlap it, and by how many minutes.

    No pairs are formed.  Each shift contributes a start event and an end
    event; events are summed per person and minute, and running totals over
    a person's event minutes give, at any minute x, the number and the sum of
    starts and ends before x.  For shift a = [s, e):

        others overlapping  = starts before e - ends at or before s - 1
        minutes overlapping = W(e) - W(s) - (e - s)

    where W(x) = sum over the person's shifts b of |[s_b, e_b) before x|,
    which the running sums give as x * (starts - ends) - (sum of starts - sum of ends).
    The running window holds one row per distinct event minute of a person,
    which the calendar bounds, however many shifts share those minutes.
    """
    ends = F.array(F.struct(F.col("start_abs").alias("t"), F.lit(1).alias("cs"), F.lit(0).alias("ce")),
                   F.struct(F.col("end_abs").alias("t"), F.lit(0).alias("cs"), F.lit(1).alias("ce")))
    events = (shifts.select(*PERSON, F.inline(ends))
              .groupBy(*PERSON, "t")
              .agg(F.sum("cs").cast("bigint").alias("cs"), F.sum("ce").cast("bigint").alias("ce")))
    upto = Window.partitionBy(*PERSON).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.col("t")
    prefix = (events
              .withColumns({"ns": F.sum("cs").over(upto), "ne": F.sum("ce").over(upto),
                            "ss": F.sum(F.col("cs") * t).over(upto), "se": F.sum(F.col("ce") * t).over(upto)})
              .select(*PERSON, "t",
                      (F.col("ns") - F.col("cs")).alias("starts_before"),
                      F.col("ne").alias("ends_upto"),
                      (t * (F.col("ns") - F.col("cs")) - (F.col("ss") - F.col("cs") * t)
                       - t * (F.col("ne") - F.col("ce")) + (F.col("se") - F.col("ce") * t)).alias("covered")))
    at_start = prefix.select(*PERSON, F.col("t").alias("start_abs"),
                             F.col("ends_upto").alias("ends_by_start"), F.col("covered").alias("w_start"))
    at_end = prefix.select(*PERSON, F.col("t").alias("end_abs"),
                           F.col("starts_before").alias("starts_before_end"), F.col("covered").alias("w_end"))
    joined = (shifts.select("entry_id", *PERSON, "start_abs", "end_abs")
              .join(at_start, [*PERSON, "start_abs"])
              .join(at_end, [*PERSON, "end_abs"]))
    return (joined
            .select("entry_id", *PERSON,
                    (F.col("starts_before_end") - F.col("ends_by_start") - 1).alias("overlapping"),
                    (F.col("w_end") - F.col("w_start") - (F.col("end_abs") - F.col("start_abs")))
                    .alias("overlap_minutes"))
            .filter(F.col("overlapping") > 0))


def name_conflicts(entries: DataFrame) -> DataFrame:
    """Person ids seen with more than one exact name spelling."""
    named = (entries.select("entry_id", trim_blanks("person_id").alias("person_id"),
                            trim_blanks("person_name").alias("person_name"))
             .filter(is_present(F.col("person_id")) & is_present(F.col("person_name")))
             .distinct())
    per_name = named.groupBy(*PERSON).agg(F.count(F.lit(1)).alias("entries"))
    return (per_name.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("name_count"),
                 F.sort_array(F.collect_list("person_name")).alias("names"),
                 F.sum("entries").alias("entries"))
            .filter(F.col("name_count") >= 2))


def identity_edges(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (person_id, name_key) links and all distinct non-empty person ids.

    The name key ignores case, accents, Unicode form and spacing; it is
    computed once per distinct spelling, not per entry.
    """
    trimmed = entries.select(trim_blanks("person_id").alias("person_id"),
                             trim_blanks("person_name").alias("person_name"))
    ids = trimmed.filter(is_present(F.col("person_id"))).select("person_id").distinct()
    pairs = (trimmed.filter(is_present(F.col("person_id")) & is_present(F.col("person_name")))
             .distinct())
    spellings = pairs.select("person_name").distinct().withColumn("name_key", normalized_name(F.col("person_name")))
    edges = pairs.join(spellings, "person_name").select("person_id", "name_key").distinct()
    return edges, ids


def identity_clusters(entries: DataFrame) -> DataFrame:
    """Each person id with its cluster (smallest id) and the cluster's id and name counts.

    Ids and names are the nodes of one graph, marked so that ids sort first and a cluster's
    least node is its smallest id.  An id without names is a cluster of its own.
    """
    edges, ids = identity_edges(entries)
    clusters = connected_components(edges.select(F.concat(F.lit("i"), "person_id").alias("a"),
                                                 F.concat(F.lit("n"), "name_key").alias("b")))
    is_id = F.col("node").startswith("i")
    counts = clusters.groupBy("component").agg(F.count(F.when(is_id, 1)).alias("ids"), F.count(F.when(~is_id, 1)).alias("names"))
    found = (clusters.filter(is_id).join(counts, "component")
             .select(F.expr("substring(node, 2)").alias("person_id"), F.expr("substring(component, 2)").alias("cluster_id"), "ids", "names"))
    return (ids.join(found, "person_id", "left")
            .select("person_id", F.coalesce("cluster_id", "person_id").alias("cluster_id"),
                    F.coalesce("ids", F.lit(1).cast("bigint")).alias("ids_in_cluster"),
                    F.coalesce("names", F.lit(0).cast("bigint")).alias("names_in_cluster")))


def work_streaks(daily: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive work dates (earliest on ties) and work days.

    Gaps and islands: consecutive dates minus their rank within the person
    share one anchor date.  The window holds one row per person-day, which
    the calendar bounds.
    """
    days = daily.select(*PERSON, "work_date").distinct()
    rank = F.row_number().over(Window.partitionBy(*PERSON).orderBy("work_date"))
    runs = (days.withColumn("anchor", F.date_sub(F.col("work_date"), rank))
            .groupBy(*PERSON, "anchor")
            .agg(F.count(F.lit(1)).alias("length"), F.min("work_date").alias("start")))
    # Longest run first, then earliest start: length in the high digits, the
    # start date (days from a far-off epoch, reversed) in the low ones, so a
    # plain bigint orders the runs and the aggregation stays hash-based.
    rank_key = F.col("length") * F.lit(10 ** 8) + (F.lit(5 * 10 ** 7) - F.unix_date("start"))
    best = runs.groupBy(*PERSON).agg(
        F.max("length").alias("streak_days"),
        F.max_by("start", rank_key).alias("streak_start"),
        F.sum("length").alias("work_days"))
    return best.select(*PERSON, F.col("streak_days").cast("int"), "streak_start",
                       F.col("work_days").cast("bigint"))


def hourly_staffing(shifts: DataFrame) -> DataFrame:
    """Shifts on duty, distinct persons and worked minutes in each wall-clock hour.

    A shift is not spread over its hours: it adds itself at its first hour and takes
    itself away after its last, and running sums over the hours give the counts.  For
    persons, ranges of hours that overlap are first joined.  Shifts are summed per hour
    before the sums run, so the windows hold one row per hour, or one per different
    range of hours of a person, which the calendar bounds.
    """
    start, end = F.floor(F.col("start_abs") / 60).cast("bigint"), F.floor((F.col("end_abs") - 1) / 60).cast("bigint") + 1
    # Several shifts of a person over the same hours are one range of hours.
    ranges = (shifts.withColumns({"first": start, "after": end}).groupBy(*PERSON, "first", "after")
              .agg(F.count(F.lit(1)).alias("shifts"), F.sum(F.col("start_abs") - F.col("first") * 60).alias("before_start"),
                   F.sum(F.col("after") * 60 - F.col("end_abs")).alias("past_end")))
    earlier = Window.partitionBy(*PERSON).orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("first"), F.coalesce(F.max("after").over(earlier), F.col("first")))
    new = ranges.withColumn("unseen", F.least(reached, F.col("after")))

    def event(hour: str, on_duty, persons, idle):
        return F.struct(F.col(hour).alias("hour"), on_duty.alias("on_duty"), persons.alias("persons"), idle.alias("idle"))

    none, one, count = F.lit(0).cast("bigint"), (F.col("unseen") < F.col("after")).cast("bigint"), F.col("shifts")
    events = (new.withColumn("last", F.col("after") - 1)
              .select(F.inline(F.array(event("first", count, none, F.col("before_start")), event("last", none, none, F.col("past_end")),
                                       event("unseen", none, one, none), event("after", -count, -one, none))))
              .groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("on_duty", "persons", "idle")]))
    by_hour = Window.orderBy("hour")
    runs = events.select("hour", "idle", F.lead("hour").over(by_hour).alias("next"),
                         *[F.sum(c).over(by_hour).alias(c) for c in ("on_duty", "persons")]).filter("on_duty > 0")
    hours = runs.select("on_duty", "persons", "idle", F.col("hour").alias("start"),
                        F.explode(F.sequence(F.col("hour"), F.col("next") - 1)).alias("hour"))
    idle = F.when(F.col("hour") == F.col("start"), F.col("idle")).otherwise(none)
    return hours.select(minutes_to_ts(F.col("hour") * 60).alias("hour_start"), "on_duty", "persons",
                        (F.col("on_duty") * 60 - idle).alias("worked_minutes"))
