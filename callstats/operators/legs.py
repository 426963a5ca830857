"""Call legs with their source, destination and acting parties.

A leg (``call_segments`` row) names its source and destination participants;
each participant points at one party record holding the extension number
(``dn``) and its type. All three tables grow with traffic, so the joins are
left to the planner (sort-merge at scale, broadcast when a side is small at
run time). Filters on party columns are pushed by Catalyst into the party
side before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Party record types.
DN_EXTENSION = 0
DN_EXTERNAL_LINE = 13
# Plain call leg (no transfer or other action).
PLAIN_LEG = 1
# Columns of a resolved leg: the leg and its source, destination and acting parties.
LEG_COLUMNS = ("leg_id", "call_id", "seq_order", "action_id", "start_time", "end_time",
               "src_dn", "src_dn_type", "src_display_name",
               "dst_dn", "dst_dn_type", "dst_caller_number", "act_dn")


def participant_parties(participants: DataFrame, party: DataFrame, role: str,
                        columns: dict[str, str]) -> DataFrame:
    """``(<role>_part_id, <role>_<alias>...)`` for participants whose party exists."""
    p = participants.select(F.col("id").alias(f"{role}_part_id"), "info_id")
    i = party.select(F.col("id").alias("info_id"),
                     *[F.col(src).alias(f"{role}_{alias}") for alias, src in columns.items()])
    return p.join(i, "info_id").drop("info_id")


def outgoing_legs(segments: DataFrame, participants: DataFrame, party: DataFrame, *,
                  with_action_party: bool = True) -> DataFrame:
    """Every leg whose source and destination participant and party exist.

    Legs missing any of the four links are absent. The acting party is looked
    up the same way through ``action_party_id`` with a left join, so a null or
    broken acting link keeps the leg with a null ``act_dn``. Reports that do
    not show the acting party leave it out (``with_action_party=False``):
    ids are unique, so it cannot change their rows. ``segments`` may also be
    legs that the load job has resolved; those need no join.
    """
    if "src_dn" in segments.columns:
        return segments.select(*LEG_COLUMNS)
    src = participant_parties(participants, party, "src",
                              {"dn": "dn", "dn_type": "dn_type", "display_name": "display_name"})
    dst = participant_parties(participants, party, "dst",
                              {"dn": "dn", "dn_type": "dn_type", "caller_number": "caller_number"})
    legs = (segments
            .select(F.col("id").alias("leg_id"), "call_id", "seq_order", "action_id",
                    "start_time", "end_time", "src_part_id", "dst_part_id", "action_party_id")
            .join(src, "src_part_id")
            .join(dst, "dst_part_id"))
    if with_action_party:
        act = participant_parties(participants, party, "act", {"dn": "dn"})
        legs = legs.join(act, legs["action_party_id"] == act["act_part_id"], "left")
    else:
        legs = legs.withColumn("act_dn", F.lit(None).cast("string"))
    return legs.select(*LEG_COLUMNS)


def external_first_legs(segments: DataFrame, participants: DataFrame, party: DataFrame, *,
                        first_leg_only: bool = True,
                        external_only: bool = True) -> DataFrame:
    """Outgoing legs of the operator reports: plain legs from an extension.

    ``first_leg_only`` keeps ``seq_order = 1``; ``external_only`` keeps legs
    to an external line. Reports differ on both, so both are switches.
    """
    legs = outgoing_legs(segments, participants, party, with_action_party=False)
    cond = (F.col("action_id") == PLAIN_LEG) & (F.col("src_dn_type") == DN_EXTENSION)
    if first_leg_only:
        cond = cond & (F.col("seq_order") == 1)
    if external_only:
        cond = cond & (F.col("dst_dn_type") == DN_EXTERNAL_LINE)
    return legs.filter(cond)
