"""Point-in-time lookups: the highest fact that was known when a question was asked.

A plain join would compare every question with every earlier fact of its key.
Here both are cut into stretches of time.  The highest fact of each stretch
is carried into the later ones, one row per key and stretch, and the questions
meet only the facts of their own stretch.  A busy key so spreads over as many
tasks as it has stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 86_400


def highest_known(facts: DataFrame, questions: DataFrame, key: str, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``key, at, value``: for each distinct question the highest ``value`` among facts up to its time.

    ``facts`` has ``key``, a timestamp ``at`` and an orderable ``value`` (such as a
    struct); ``questions`` has ``key`` and ``at``.  A fact of the very time of the
    question is known.  Questions without one get a null value; rows with a
    null key or time are left out.
    """
    stretch = F.floor(F.unix_seconds("at") / stretch_seconds).alias("stretch")
    usable = F.col("at").isNotNull() & F.col(key).isNotNull()
    unknown = F.lit(None).cast(facts.schema["value"].dataType).alias("value")
    fact, question = F.lit(False).alias("asked"), F.lit(True).alias("asked")
    told = facts.where(usable).select(key, "at", "value", stretch, fact)
    asked = questions.where(usable).select(key, "at").distinct().select(key, "at", unknown, stretch, question)

    highest = told.groupBy(key, "stretch").agg(F.max("value").alias("value")).select("*", fact)
    wanted = asked.select(key, "stretch").distinct().select("*", unknown, question)
    earlier = Window.partitionBy(key).orderBy("stretch").rangeBetween(Window.unboundedPreceding, -1)
    carried = highest.unionByName(wanted).withColumn("value", F.max("value").over(earlier)).where("asked and value is not null")
    # A null time comes first, so that what is carried in is known to every question of the stretch.
    carried = carried.select(key, F.lit(None).cast("timestamp").alias("at"), "value", "stretch", fact)

    so_far = Window.partitionBy(key, "stretch").orderBy(F.col("at").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    return told.unionByName(asked).unionByName(carried).withColumn("value", F.max("value").over(so_far)).where("asked").select(key, "at", "value")
