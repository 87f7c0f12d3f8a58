"""How the in-force book changes from one run date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.runtime import small_side

# Exit flags of a policy record and what the movement table calls them, in order of precedence.
EXITS = {"surrender": "surrenders", "death": "deaths", "other": "others"}
MOVEMENTS = ("new_business", "reappeared", "switched_in", "switched_out", *EXITS.values(), "unexplained")


def policy_movements(snapshots: DataFrame, ends: DataFrame) -> DataFrame:
    """Every policy of two neighbouring run dates, with what happened to it between them.

    ``snapshots`` has one row per policy and run date.  ``ends`` has the
    policies' records with ``end_date``, ``allcause`` and the exit flags.
    Returns ``as_of_date`` (the later date), ``policy_id``, the product
    ``before`` and ``now`` (NULL where the policy is missing) and
    ``movement``: a name of ``MOVEMENTS``, ``switched``, or NULL for none.
    """
    dates = snapshots.select("as_of_date").distinct()
    calendar = small_side(dates.select("as_of_date", *[
        f("as_of_date").over(Window.orderBy("as_of_date")).alias(name) for f, name in ((F.lag, "_earlier"), (F.lead, "_later"))]))
    # A snapshot closes its own period and opens the next one.
    seen = snapshots.select("policy_id", "as_of_date", "product_code", "issue_date").join(calendar, "as_of_date")
    sides = F.array(
        F.struct(F.col("as_of_date").alias("_to"), F.col("_earlier").alias("_from"), F.col("product_code").alias("now"),
                 F.lit(None).cast("string").alias("before")),
        F.struct(F.col("_later").alias("_to"), F.col("as_of_date").alias("_from"), F.lit(None).cast("string").alias("now"),
                 F.col("product_code").alias("before")))
    pairs = seen.select("policy_id", "issue_date", F.inline(sides)).where(F.col("_to").isNotNull() & F.col("_from").isNotNull())
    pairs = pairs.groupBy("policy_id", "_to", "_from").agg(
        F.max("now").alias("now"), F.max("before").alias("before"), F.max(F.when(F.col("now").isNotNull(), F.col("issue_date"))).alias("_issued"))

    gone = pairs.where(F.col("now").isNull()).select("policy_id", "_to", "_from")
    ended = (F.col("allcause") == 1) & (F.col("end_date") > F.col("_from")) & (F.col("end_date") <= F.col("_to"))
    exits = gone.join(ends.where(F.col("allcause") == 1), "policy_id").where(ended).groupBy("policy_id", "_to").agg(
        *[F.max(F.col(flag) == 1).alias(f"_{flag}") for flag in EXITS])
    cause = F.coalesce(*[F.when(F.col(f"_{flag}"), F.lit(name)) for flag, name in EXITS.items()], F.lit("unexplained"))
    movement = (
        F.when(F.col("now").isNull(), cause)
        .when(F.col("before").isNull() & (F.col("_issued") > F.col("_from")), "new_business")
        .when(F.col("before").isNull(), "reappeared")
        .when(F.col("before") != F.col("now"), "switched"))
    return pairs.join(exits, ["policy_id", "_to"], "left").select(
        F.col("_to").alias("as_of_date"), "policy_id", "before", "now", movement.alias("movement"))


def movement_table(movements: DataFrame) -> DataFrame:
    """Policies per run date and product: opening, each of ``MOVEMENTS``, and closing."""
    switched = F.col("movement") == "switched"
    sides = F.array(
        F.struct(F.col("before").alias("product_code"), F.lit(True).alias("_opens"),
                 F.when(switched, "switched_out").when(F.col("now").isNull(), F.col("movement")).alias("_movement")),
        F.struct(F.col("now").alias("product_code"), F.lit(False).alias("_opens"),
                 F.when(switched, "switched_in").when(F.col("before").isNull(), F.col("movement")).alias("_movement")))
    rows = movements.select("as_of_date", F.inline(sides)).where(F.col("product_code").isNotNull())
    return rows.groupBy("as_of_date", "product_code").agg(
        F.count_if("_opens").alias("opening"), *[F.count_if(F.col("_movement") == m).alias(m) for m in MOVEMENTS],
        F.count_if(~F.col("_opens")).alias("closing"))
