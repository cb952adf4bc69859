"""The matrices and marketing actions in force for each branch, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import date_lit
from restock.operators.matrices import matrix_links
from restock.operators.programmes import PROGRAMME_B_ANY_QUANTITY, PROGRAMME_B_BANDED, enrolled_actions


def assortment_calendar(matrices: DataFrame, campaigns: DataFrame, branches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``branch_id, day, kind, id`` for every day from ``first`` to ``last``, each judged at noon.

    Each rule's first and last day are cut to the period before its days are
    listed, so rules meet branches once, not once a day.
    """
    links = matrix_links(matrices, branches).select(
        "branch_id", F.when(F.col("is_exclusion"), "exclusion").otherwise("matrix").alias("kind"), F.col("matrix_id").alias("id"),
        F.col("valid_from").alias("begins"), F.col("valid_to").alias("ends"),
    )
    kinds = (PROGRAMME_B_BANDED, *PROGRAMME_B_ANY_QUANTITY)
    used = campaigns.where(
        ((F.col("programme") == "A") & (F.col("state") == 0)) | ((F.col("programme") == "B") & F.col("action_type").isin(*kinds))
    )
    # Noon of a day is at or after the start if the day isn't before the start moved back by half a day.
    noon = F.expr("interval 12 hours")
    moment = F.expr("interval 1 microsecond")
    actions = enrolled_actions(used, branches).select(
        "branch_id", F.when(F.col("programme") == "A", "programme_a").otherwise("programme_b").alias("kind"), F.col("campaign_id").alias("id"),
        F.date_add(F.to_date(F.col("starts_at") - noon - moment), 1).alias("begins"), F.to_date(F.col("ends_at") - noon).alias("ends"),
    )
    rules = links.unionByName(actions).withColumn("begins", F.greatest("begins", date_lit(first))).withColumn(
        "ends", F.least("ends", date_lit(last))
    )
    days = F.explode(F.sequence("begins", "ends"))
    return rules.where("begins <= ends").select("branch_id", days.alias("day"), "kind", "id").distinct()
