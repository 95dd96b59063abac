"""Event losses of analysis groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.session import materialize


def group_analyses(members: DataFrame) -> DataFrame:
    """(group_id, analysis_id) for each analysis that a group reaches, also through other groups.

    Each round doubles the length of the ways that are followed, until none leads to a new group.
    """
    rows = members.where("entity_type = 'group_member' AND group_id IS NOT NULL")
    own = rows.where("member_analysis_id IS NOT NULL").select("group_id", F.col("member_analysis_id").alias("analysis_id"))
    inner = rows.where("member_group_id IS NOT NULL").select("group_id", F.col("member_group_id").alias("inner_id"))
    every = rows.select("group_id", F.col("group_id").alias("inner_id"))
    reach = materialize(inner.unionByName(every).distinct(), "groups")
    size = reach.count()
    while True:
        further = reach.select(F.col("group_id").alias("inner_id"), F.col("inner_id").alias("next_id"))
        reach = materialize(reach.join(further, "inner_id").select("group_id", F.col("next_id").alias("inner_id")).unionByName(reach).distinct(), "groups")
        if (new_size := reach.count()) == size:
            break
        size = new_size
    return reach.join(own.withColumnRenamed("group_id", "inner_id"), "inner_id").select("group_id", "analysis_id").distinct()


def group_event_losses(members: DataFrame, losses: DataFrame) -> DataFrame:
    """One row for each group, perspective and event that an analysis of the group has losses for.

    Of several rows for an analysis' event the last one counts. Independent deviations add up as squares, all else as it is.
    """
    values = ["positionValue", "stdDevI", "stdDevC", "expValue"]
    latest = losses.groupBy("analysis_id", "perspective", "eventId").agg(F.max_by(F.struct(*values), "seq").alias("last")).select("analysis_id", "perspective", "eventId", "last.*")
    return latest.join(group_analyses(members), "analysis_id").groupBy("group_id", "perspective", "eventId").agg(
        F.count("*").alias("analyses"), F.sum("positionValue").alias("positionValue"),
        F.sqrt(F.sum(F.col("stdDevI") * F.col("stdDevI"))).alias("stdDevI"), F.sum("stdDevC").alias("stdDevC"), F.sum("expValue").alias("expValue"),
    )
