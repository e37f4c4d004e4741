"""What client sessions tell about pages and load: pages seen together, visits open at once, and what brings visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import numbered, top_k_per_group
from loglens.sources.scratch import checkpoint_root

#: Pages of a visit that are paired with each other in one task.
CHUNK_PAGES = 256
MINUTE = 60
DAY_MINUTES = 1440


def seen_together(views: DataFrame, visit: list[str], page: str) -> DataFrame:
    """(page, other, visits): how many visits have both of two different pages, for ``page`` < ``other``.

    ``views`` has a row or more for each page of a visit.  A visit's pages are cut into chunks, and equal
    pairs of chunks are counted before they are taken apart.  So a popular set of pages is one row
    however many visits have it, and a visit to very many pages is dealt to many tasks.
    """
    pages = views.groupBy(*visit).agg(F.sort_array(F.collect_set(page)).alias("pages")).where(F.size("pages") > 1)
    starts = lambda first: F.explode(F.sequence(first, F.size("pages"), F.lit(CHUNK_PAGES)))
    chunk = lambda start: F.slice("pages", start, CHUNK_PAGES)
    left = pages.select("pages", starts(F.lit(1)).alias("i"))
    chunks = left.select(chunk(F.col("i")).alias("a"), "pages", starts(F.col("i")).alias("j")).select("a", chunk(F.col("j")).alias("b"))
    counted = chunks.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.select("n", "b", F.explode("a").alias("page")).select("n", "page", F.explode("b").alias("other"))
    return pairs.where(F.col("page") < F.col("other")).groupBy("page", "other").agg(F.sum("n").alias("visits"))


def related_pages(views: DataFrame, visit: list[str], pages: DataFrame, k: int = 5) -> DataFrame:
    """(path, rank, other_path, sessions): for each page the ``k`` pages that most visits view along with it.

    ``views`` has the ``visit`` columns and ``request_path``; only paths of ``pages`` count.  Ties go to
    the smaller path.  Pages are numbered in order of their paths, so that pairs are pairs of numbers.
    """
    checkpoint_root(views.sparkSession)
    catalogue = numbered(pages.select("path").distinct(), ["path"], "page").checkpoint(eager=True)
    viewed = views.select(*visit, F.col("request_path").alias("path")).distinct().join(catalogue, "path")
    pairs = seen_together(viewed, visit, "page")
    ways = F.inline(F.array(F.struct("page", "other"), F.struct(F.col("other").alias("page"), F.col("page").alias("other"))))
    ranked = top_k_per_group(pairs.select("visits", ways), ["page"], k, [F.desc("visits"), F.asc("other")])
    others = catalogue.select(F.col("page").alias("other"), F.col("path").alias("other_path"))
    return ranked.join(catalogue, "page").join(others, "other").select("path", "rank", "other_path", F.col("visits").alias("sessions"))


def open_per_minute(visits: DataFrame) -> DataFrame:
    """(minute, visits, peak) for each UTC minute with an open visit; ``visits`` has ``start`` and ``end`` timestamps.

    A visit is open in every second from its start to its end.  ``visits`` counts those open at any time
    in the minute, ``peak`` those open in its busiest second.  Starts and ends are summed up per second,
    then per minute and day, so that running sums need a second's place in its minute, a minute's place
    in its day, and a day's among all days, never one window over the whole log.
    """
    checkpoint_root(visits.sparkSession)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    edge = lambda ts, starts, ends: F.struct(F.unix_seconds(ts).alias("second"), starts.alias("starts"), ends.alias("ends"))
    edges = visits.select(F.inline(F.array(edge("start", one, none), edge("end", none, one))))
    edges = edges.groupBy("second").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))

    # Within a minute, relative to the visits open when it begins; those that end in a second are still open in it.
    upto = Window.partitionBy("minute").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("starts") - F.col("ends")
    edges = edges.withColumn("minute", F.floor(F.col("second") / MINUTE)).withColumn("open", F.sum(change).over(upto) + F.col("ends"))
    minutes = edges.groupBy("minute").agg(F.sum("starts").alias("starts"), F.sum(change).alias("change"), F.max("open").alias("top"))
    minutes = minutes.select(F.floor(F.col("minute") / DAY_MINUTES).alias("day"), "*", none.alias("before")).checkpoint(eager=True)

    # One row a day, and one for each day without a start or end over which a visit stays open.
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    in_order = Window.orderBy("day")
    days = days.select("day", "change", F.sum("change").over(in_order).alias("after"), F.lead("day").over(in_order).alias("next"))
    last = F.when(F.col("after") > 0, F.col("next") - 1).otherwise(F.col("day"))
    days = days.select("*", F.explode(F.sequence("day", last)).alias("each"))
    before = F.col("after") - F.when(F.col("each") == F.col("day"), F.col("change")).otherwise(0)
    midnights = days.select(F.col("each").alias("day"), (F.col("each") * DAY_MINUTES).alias("minute"), none, none, none, before)

    steps = minutes.union(midnights).groupBy("day", "minute").agg(*[F.max(c).alias(c) for c in ("starts", "top", "before")], F.sum("change").alias("change"))
    in_day = Window.partitionBy("day").orderBy("minute")
    before = F.sum("before").over(in_day) + F.sum("change").over(in_day) - F.col("change")  # only midnight has the day's own figure
    following = F.coalesce(F.lead("minute").over(in_day), (F.col("day") + 1) * DAY_MINUTES)
    steps = steps.select("minute", "starts", "top", "change", before.alias("before"), following.alias("next"))
    after = F.col("before") + F.col("change")
    last = F.when(after > 0, F.col("next") - 1).otherwise(F.col("minute"))
    filled = steps.select("*", F.explode(F.sequence("minute", last)).alias("each"))
    own = F.col("each") == F.col("minute")
    return filled.select(
        F.timestamp_seconds(F.col("each") * MINUTE).alias("minute"),
        F.when(own, F.col("before") + F.col("starts")).otherwise(after).alias("visits"),
        F.when(own, F.col("before") + F.greatest("top", none)).otherwise(after).alias("peak"),
    ).where("visits > 0")


def source_credit(rows: DataFrame, lookback_seconds: int) -> DataFrame:
    """(source, visits, conversions): which sources bring visits, and which get the credit for conversions.

    ``rows`` needs host, session_start, seq, event_time, ``source`` (null if none) and ``converts``.  A
    visit converts at its first row that does.  The credit goes to the source of the client's latest row
    with one, up to that row and at most ``lookback_seconds`` before it, in this visit or an earlier one;
    otherwise to ``''``.  ``visits`` are those with a row of the source, for ``''`` those without any.

    Visits are summed up to one row each before a client's visits meet in order.
    """
    checkpoint_root(rows.sparkSession)
    visit = ["host", "session_start"]
    at = F.struct("seq", "event_time", "source")
    useful = rows.where(F.col("source").isNotNull() | F.col("converts") | (F.col("seq") == 1))
    useful = useful.select(*visit, "seq", "event_time", "source", "converts").checkpoint(eager=True)
    first = useful.groupBy(*visit).agg(F.min(F.when(F.col("converts"), F.struct("seq", "event_time"))).alias("conversion"))
    sourced = useful.where(F.col("source").isNotNull()).join(first.where("conversion is not null"), visit, "left")
    latest = sourced.groupBy(*visit).agg(
        F.max(at).alias("last"),
        F.max(F.when(F.col("seq") <= F.col("conversion.seq"), at)).alias("before"),
    )
    earlier = Window.partitionBy("host").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    each = first.join(latest, visit, "left").withColumn("touch", F.coalesce("before", F.last("last", ignorenulls=True).over(earlier)))
    in_time = F.unix_micros("conversion.event_time") - F.unix_micros("touch.event_time") <= F.lit(lookback_seconds * 1_000_000)
    credit = F.coalesce(F.when(in_time, F.col("touch.source")), F.lit(""))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    conversions = each.where("conversion is not null").select(credit.alias("source"), none.alias("visits"), one.alias("conversions"))
    direct = each.where("last is null").select(F.lit("").alias("source"), one, none)
    brought = useful.where(F.col("source").isNotNull()).select(*visit, "source").distinct().select("source", one, none)
    return conversions.union(direct).union(brought).groupBy("source").agg(F.sum("visits").alias("visits"), F.sum("conversions").alias("conversions"))
