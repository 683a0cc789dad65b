"""What customers rent: peaks, films that go together, and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.predicates import as_date
from lakestrata.operators.versions import current_rentals

#: Films of one account whose pairs are counted in one task.
FILMS_PER_PART = 64


def _by_copy(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals with the store and film of their copy."""
    copies = inventory.select(F.col("inventory_id").alias("copy_id"), "store_id", "film_id")
    return current_rentals(rental).join(copies, F.col("inventory_id") == F.col("copy_id"))


def film_peak_demand(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and film: copies owned, the most rentals out at one moment,
    and the first moment of that peak.

    A sweep over the moments at which rentals begin and end.  Running sums
    restart each day, and the days' totals are summed apart, so no task holds
    more than one film's day or one film's list of days.
    """
    key = ["store_id", "film_id"]
    out = _by_copy(rental, inventory).where("return_date IS NULL OR return_date > rental_date")
    moments = out.select(*key, F.inline(F.array(*[
        F.struct(F.col(moment).alias("moment"), F.lit(change).alias("change"))
        for moment, change in (("rental_date", 1), ("return_date", -1))
    ]))).where("moment IS NOT NULL").groupBy(*key, "moment").agg(F.sum("change").alias("change"))
    day = Window.partitionBy(*key, "day").orderBy("moment")
    running = moments.withColumn("day", F.to_date("moment")).withColumn("out", F.sum("change").over(day))
    days = running.groupBy(*key, "day").agg(
        F.sum("change").alias("change"),
        F.max("out").alias("most"),
        F.min_by("moment", F.struct(-F.col("out"), "moment")).alias("moment"),
    )
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (
        days.withColumn("peak", F.col("most") + F.coalesce(F.sum("change").over(before), F.lit(0)))
        .groupBy(*key)
        .agg(F.max("peak").alias("peak_out"), F.min_by("moment", F.struct(-F.col("peak"), "moment")).alias("peak_at"))
    )
    return (
        inventory.groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .join(peaks, key, "left")
        .select(*key, "copies", F.coalesce("peak_out", F.lit(0)).cast("long").alias("peak_out"), "peak_at")
    )


def films_rented_together(rental: DataFrame, inventory: DataFrame, film: DataFrame, most: int = 10) -> DataFrame:
    """For each film the ``most`` others with the greatest share of accounts in
    common: those that rented both among those that rented either.

    Each account's films are counted once.  An account with many films is
    dealt to several tasks, each of which pairs some of them with the rest.
    Pairs are counted where they arise before any is moved.
    """
    known = film.select(F.col("film_id").alias("known_id"))
    rented = _by_copy(rental, inventory).join(known, F.col("film_id") == F.col("known_id"), "left_semi")
    rented = rented.select("customer_id", "film_id").distinct()
    accounts = rented.groupBy("film_id").agg(F.count("*").alias("accounts"))
    sets = rented.groupBy("customer_id").agg(F.array_sort(F.collect_list("film_id")).alias("films"))
    parts = F.ceil(F.size("films") / FILMS_PER_PART).cast("int")
    dealt = sets.where(F.size("films") > 1).select("customer_id", "films", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    pairs = (
        dealt.repartition("customer_id", "part")
        .select("films", "parts", "part", F.posexplode("films").alias("place", "a"))
        .where("place % parts = part")
        .select("a", F.explode(F.expr("slice(films, place + 2, size(films))")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_accounts"))
    )
    sizes = lambda name: accounts.toDF(name, f"accounts_{name}")
    similarity = F.col("shared_accounts") / (F.col("accounts_a") + F.col("accounts_b") - F.col("shared_accounts"))
    scored = pairs.join(sizes("a"), "a").join(sizes("b"), "b").withColumn("similarity", similarity)
    both = F.inline(F.array(*[F.struct(F.col(x).alias("film_id"), F.col(y).alias("other_film_id")) for x, y in ("ab", "ba")]))
    order = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "other_film_id")
    return (
        scored.select(both, "shared_accounts", "similarity")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("film_id", "rank", "other_film_id", "shared_accounts", "similarity")
    )


def store_demand_forecast(
    rental: DataFrame, inventory: DataFrame, as_of: dt.date | str = dt.date(2005, 8, 14), horizon_days: int = 14
) -> DataFrame:
    """Expected rentals per store and day after ``as_of``, beside those that
    the table holds.

    A store's numbers follow a straight line through its own history, times a
    factor for each weekday: the rentals on that weekday over what the line
    gives for them.  Nothing dated after ``as_of`` is learned from.  A store
    without history is expected to have no rentals.
    """
    last = F.lit(as_date(as_of))
    counts = _by_copy(rental, inventory).groupBy("store_id", F.to_date("rental_date").alias("day")).agg(F.count("*").alias("rentals"))
    # from here on one row per store and day: a few hundred a year
    past = counts.where(F.col("day") <= last)
    begun = past.groupBy("store_id").agg(F.min("day").alias("first"))
    history = (
        begun.select("store_id", F.explode(F.sequence("first", last)).alias("day"))
        .join(past, ["store_id", "day"], "left")
        .select("store_id", "day", F.coalesce("rentals", F.lit(0)).alias("rentals"), F.date_diff("day", last).alias("t"))
    )
    lines = history.groupBy("store_id").agg(
        F.coalesce(F.regr_slope("rentals", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("rentals", "t"), F.avg("rentals")).alias("level"),
    )
    on_line = F.greatest(F.col("level") + F.col("slope") * F.col("t"), F.lit(0.0))
    factors = (
        history.join(lines, "store_id")
        .groupBy("store_id", F.weekday("day").alias("weekday"))
        .agg(F.try_divide(F.sum("rentals"), F.sum(on_line)).alias("factor"))
    )
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day")
    forecast = on_line * F.coalesce("factor", F.lit(1.0))
    return (
        inventory.select("store_id").distinct()
        .select("store_id", ahead)
        .withColumns({"weekday": F.weekday("day"), "t": F.date_diff("day", last)})
        .join(lines, "store_id", "left")
        .join(factors, ["store_id", "weekday"], "left")
        .join(counts, ["store_id", "day"], "left")
        .select("store_id", "day", F.round(F.coalesce(forecast, F.lit(0.0)), 3).alias("forecast"), F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"))
    )
