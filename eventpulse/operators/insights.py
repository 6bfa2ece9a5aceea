"""What lies behind a state's score: stories, actors, kinds of events, places and alerts.

``counted_events`` gives the rows that the current summary counts; the other functions take
them, or the event history, and reduce them per state before anything is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import parse_decimal
from eventpulse.operators.audit import is_calendar_date
from eventpulse.operators.clean import clean_events
from eventpulse.rules import BACKFILL, UPDATE

EXACT = T.DecimalType(18, 6)


def counted_events(archive: DataFrame, updates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Archive rows kept by the backfill rule and update rows kept by the update rule."""
    kept = clean_events(archive, BACKFILL, carry).withColumn("from_archive", F.lit(True))
    return kept.unionByName(clean_events(updates, UPDATE, carry).withColumn("from_archive", F.lit(False)))


def exact_score() -> Column:
    """The conflict/cooperation score as a decimal, whose sums don't depend on their order."""
    return F.trim("GoldsteinScale").try_cast(EXACT)


def _top(df: DataFrame, groups: list[str], by: Column, k: int) -> DataFrame:
    """Rows of the first ``k`` ranks in each group; equal values share a rank."""
    return df.withColumn("rank", F.rank().over(Window.partitionBy(*groups).orderBy(by.desc()))).where(F.col("rank") <= k)


def top_stories(events: DataFrame, k: int = 10) -> DataFrame:
    """Per state and month, the articles with the most mentions.

    An event's repeated or re-released rows count once, with their largest number.
    """
    story = ["action_state", "month_year", "SOURCEURL"]
    number = F.trim("NumMentions")
    mentions = F.coalesce(F.when(number.rlike(r"^[0-9]+\z"), number.try_cast("long")), F.lit(0))
    per_event = events.where(F.col("month_year").isNotNull() & (F.col("SOURCEURL") != "")).groupBy(
        *story, "GLOBALEVENTID").agg(F.max(mentions).alias("mentions"))
    stories = per_event.groupBy(*story).agg(F.sum("mentions").alias("mentions"), F.count("GLOBALEVENTID").alias("events"))
    return _top(stories, story[:2], F.col("mentions"), k).select(
        "action_state", "month_year", "rank", F.col("SOURCEURL").alias("sourceurl"), "mentions", "events")


def supporters_and_challengers(events: DataFrame, k: int = 10) -> DataFrame:
    """Per state and year, the actors whose events add most to its stability or take most."""
    name = F.upper(F.trim("Actor1Name"))
    named = events.where(F.col("year").isNotNull() & (name != ""))
    actors = named.groupBy("action_state", "year", name.alias("actor_name")).agg(
        F.count("*").alias("event_rows"), F.sum(exact_score()).alias("effect")).where("effect <> 0")
    sides = actors.withColumn("side", F.when(F.col("effect") > 0, "supports").otherwise("challenges"))
    return _top(sides, ["action_state", "year", "side"], F.abs("effect"), k).select(
        "action_state", "year", "side", "rank", "actor_name", "event_rows", F.col("effect").cast("double").alias("effect"))


def score_changes(events: DataFrame) -> DataFrame:
    """Each monthly change of an impact score, split by the kind of event behind it.

    A month's points are shares of its score, so they add up to it. A kind that occurs in only
    one of two neighbouring months has 0 points in the other.
    """
    series = ["action_state", "actor_type"]
    months = [*series, "month_year"]
    events = events.where(F.col("month_year").isNotNull())
    in_order = Window.partitionBy(*series).orderBy("month_year")
    totals = (
        events.groupBy(*months).agg(
            F.count_distinct(F.when(F.col("from_archive"), F.col("GLOBALEVENTID"))).alias("ids"),
            F.count_if(~F.col("from_archive")).alias("rows"))
        .select(*months, (F.col("ids") + F.col("rows")).alias("total"),
                F.lag("month_year").over(in_order).alias("earlier"), F.lead("month_year").over(in_order).alias("later"))
    )
    points = events.groupBy(*months, "EventRootCode").agg(F.sum("norm").alias("norm")).join(totals, months).withColumn(
        "points", 100 * F.col("norm").cast("double") / F.col("total"))
    # Each kind's points count in their own month and as the earlier points of the next one.
    now = points.where(F.col("earlier").isNotNull()).select(
        *series, "month_year", F.col("earlier").alias("prev_month"), "EventRootCode", "points", F.lit(0.0).alias("before"))
    then = points.where(F.col("later").isNotNull()).select(
        *series, F.col("later").alias("month_year"), F.col("month_year").alias("prev_month"), "EventRootCode",
        F.lit(0.0).alias("points"), F.col("points").alias("before"))
    both = now.unionByName(then).groupBy(*months, "prev_month", "EventRootCode").agg(
        F.sum("points").alias("points"), F.sum("before").alias("prev_points"))
    return both.select(*months, "prev_month", F.col("EventRootCode").alias("event_root_code"), "points", "prev_points",
                       F.round(F.col("points") - F.col("prev_points"), 9).alias("change")).select(
        *series, "month_year", "prev_month", "event_root_code", "points", "prev_points", "change")


def _dated_events(history: DataFrame, *carry: str) -> DataFrame:
    """Events kept by the backfill rule whose date is a real one, as ``day``, counted from 1970."""
    dated = history.where(is_calendar_date(F.col("SQLDATE")))
    date = F.to_date(F.lpad(F.col("sqldate").cast("string"), 8, "0"), "yyyyMMdd")
    return clean_events(dated, BACKFILL, carry).withColumn("day", F.unix_date(date))


def conflict_alerts(history: DataFrame, days: int = 28, min_conflicts: int = 5) -> DataFrame:
    """Days with far more conflict events in a state than in the ``days`` before.

    Days without conflict count as 0 there. The test is made in whole numbers, so a day just
    at the limit gives no alert.
    """
    daily = _dated_events(history, "GoldsteinScale").groupBy("action_state", "day").agg(
        F.count_if(exact_score() < 0).alias("conflicts"))
    state = Window.partitionBy("action_state")
    before = state.orderBy("day").rangeBetween(-days, -1)
    total, squares = (F.coalesce(F.sum(x).over(before), F.lit(0))
                      for x in (F.col("conflicts"), F.col("conflicts") * F.col("conflicts")))
    measured = daily.select("*", total.alias("total"), squares.alias("squares"), F.min("day").over(state).alias("first"))
    above = days * F.col("conflicts") - F.col("total")
    spread = days * F.col("squares") - F.col("total") * F.col("total")  # times days squared
    return measured.where(
        (F.col("conflicts") >= min_conflicts) & (F.col("day") >= F.col("first") + days)
        & (above > 0) & (above * above > 9 * spread)
    ).select("action_state", F.date_from_unix_date("day").alias("day"), "conflicts",
             (F.col("total") / days).alias("expected"), (F.sqrt(spread.cast("double")) / days).alias("spread"))


def event_follow_ups(history: DataFrame, days: int = 30) -> DataFrame:
    """How often one kind of event follows another between the same two actors.

    A pair's days come first, each with its kinds of events, so even the busiest pair has no
    more rows than the calendar has days.
    """
    a, b = F.col("Actor1Code"), F.col("Actor2Code")
    kept = _dated_events(history, "Actor1Code", "Actor2Code", "EventRootCode").where(
        (b != "null") & (F.col("EventRootCode") != ""))
    pair_days = kept.groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), "day").agg(
        F.collect_set("EventRootCode").alias("codes"))
    after = Window.partitionBy("a", "b").orderBy("day").rangeBetween(1, days)
    followed = pair_days.select("codes", F.array_distinct(F.flatten(F.collect_list("codes").over(after))).alias("next"))
    # One row a kind and its follower, with a row of no follower for every occurrence.
    pairs = followed.select(F.explode("codes").alias("code"), "next").select(
        "code", F.explode(F.concat(F.array(F.lit(None).cast("string")), "next")).alias("next_code")).groupBy(
        "code", "next_code").agg(F.count("*").alias("n"))
    occurrences = F.sum(F.when(F.col("next_code").isNull(), F.col("n")))
    counted = pairs.select(
        "*", occurrences.over(Window.partitionBy("code")).alias("cases"),
        F.sum("n").over(Window.partitionBy("next_code")).alias("followed_by_it"),
        occurrences.over(Window.partitionBy(F.lit(0))).alias("all"))  # a row per pair of kinds: few
    share = F.col("n") / F.col("cases")
    return counted.where("next_code IS NOT NULL").select(
        "code", "next_code", "cases", F.col("n").alias("followed"), share.alias("share"),
        (share / (F.col("followed_by_it") / F.col("all"))).alias("lift"))


def local_conflict_map(history: DataFrame) -> DataFrame:
    """Per year and half-degree cell, how far the scores around it lie from the country's.

    Events are summed per cell; then each cell adds its sums to the eight around it.
    """
    lat, long = parse_decimal("ActionGeo_Lat"), parse_decimal("ActionGeo_Long")
    kept = clean_events(history, BACKFILL, ("ActionGeo_Lat", "ActionGeo_Long", "GoldsteinScale")).where(
        F.col("year").isNotNull() & lat.between(-90, 90) & long.between(-180, 180))
    cells = kept.groupBy("year", F.floor(lat * 2).alias("south"), F.floor(long * 2).alias("west")).agg(
        F.count("*").alias("events"), F.sum(exact_score()).alias("score"),
        F.sum(exact_score() * exact_score()).alias("squares"))
    years = cells.groupBy("year").agg(
        F.sum("events").alias("n"), F.sum("score").alias("all_score"), F.sum("squares").alias("all_squares"))
    around = F.sequence(F.lit(-1), F.lit(1))
    spread = cells.select("*", F.explode(around).alias("up")).select("*", F.explode(around).alias("right"))
    own = (F.col("up") == 0) & (F.col("right") == 0)
    near = spread.groupBy("year", (F.col("south") + F.col("up")).alias("south"), (F.col("west") + F.col("right")).alias("west")).agg(
        F.sum(F.when(own, F.col("events"))).alias("events"), F.sum("events").alias("near_events"),
        F.sum("score").alias("near_sum")).where("events IS NOT NULL")
    n = F.col("n").cast("decimal(12,0)")
    near_n = F.col("near_events").cast("decimal(12,0)")
    # Both differences are exact, so equal means give 0 and equal scores no spread.
    apart = (F.col("near_sum").cast("decimal(24,6)") * n - F.col("all_score").cast("decimal(24,6)") * near_n).cast("double")
    varied = (F.col("all_squares").cast("decimal(26,6)") * n
              - F.col("all_score").cast("decimal(18,3)") * F.col("all_score").cast("decimal(18,3)")).cast("double")
    z = F.when(varied > 0, apart / F.sqrt(F.col("near_events")) / F.sqrt(varied))
    return near.join(years, "year").select(
        "year", (F.col("south") / 2).alias("south"), (F.col("west") / 2).alias("west"), "events", "near_events",
        (F.col("near_sum").cast("double") / F.col("near_events")).alias("near_score"), z.alias("z"))


def state_pages(report: DataFrame, roles: DataFrame, actors: DataFrame, stories: DataFrame) -> DataFrame:
    """One row per state of a report: its roles' latest scores, and for its latest month the
    ranked actors of that year and stories of that month. Lists without entries are empty."""
    report = report.where(F.col("month_year").isNotNull())
    newest = F.max_by(F.struct("month_year", "impact_score", "verdict"), "month_year")
    series = report.groupBy("action_state", "actor_type").agg(newest.alias("last"))
    labelled = series.join(roles.select(F.col("code").alias("actor_type"), "label"), "actor_type", "left")
    entry = F.struct("actor_type", "label", "last.month_year", "last.impact_score", "last.verdict")
    pages = labelled.groupBy("action_state").agg(
        F.max("last.month_year").alias("month_year"), F.sort_array(F.collect_list(entry)).alias("roles"))

    def ranked(rows: DataFrame, name: str, into: str) -> DataFrame:
        return rows.groupBy(*[c for c in rows.columns if c not in ("rank", name)]).agg(
            F.sort_array(F.collect_list(F.struct("rank", name)))[name].alias(into))

    of_year = actors.select("action_state", "year", "side", "rank", "actor_name")
    pages = pages.withColumn("year", F.floor(F.col("month_year") / 100).cast("int"))
    for side, into in (("supports", "supporters"), ("challenges", "challengers")):
        names = ranked(of_year.where(F.col("side") == side).drop("side"), "actor_name", into)
        pages = pages.join(names, ["action_state", "year"], "left")
    pages = pages.join(ranked(stories.select("action_state", "month_year", "rank", "sourceurl"), "sourceurl", "stories"),
                       ["action_state", "month_year"], "left")
    none = F.array().cast("array<string>")
    return pages.select("action_state", "month_year", "roles",
                        *[F.coalesce(c, none).alias(c) for c in ("supporters", "challengers", "stories")])
