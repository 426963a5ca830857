"""Builders of small made-up rows for rule tests."""

from __future__ import annotations

import datetime as dt

from callstats.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5)


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A time on January ``day`` 2026."""
    return dt.datetime(2026, 1, day, hour, minute, second)


def queue_call(i, start, *, to_dn="1017", servicing=60000, waiting=1000, polling=2000,
               caller="+100", call_id=None):
    return {"id": i, "call_history_id": call_id or f"C{i}", "q_num": "800", "time_start": start,
            "time_end": start, "ts_waiting_ms": waiting, "ts_polling_ms": polling,
            "ts_servicing_ms": servicing, "count_polls": 1, "from_userpart": caller,
            "from_displayname": None, "to_dn": to_dn}


def attempt(i, start, end, *, ag_num="1017", reason="Cancelled", call_id="C1", polling=1500):
    return {"id": i, "q_num": "800", "ag_num": ag_num, "time_start": start, "time_end": end,
            "ts_polling_ms": polling, "reason_noanswercode": 0, "reason_noanswerdesc": reason,
            "q_call_history_id": call_id}


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def leg_tables(spark, legs):
    """Segments plus participants and parties: extension 1017 (type 0) calling line 2000 (type 13).

    ``legs`` are (id, start, end, caller_number) tuples; every leg is a plain first leg.
    """
    segs = [{"id": i, "call_id": i, "seq_order": 1, "type": 0, "src_part_id": 1, "dst_part_id": 2,
             "start_time": s, "end_time": e, "action_id": 1, "action_party_id": None}
            for i, s, e, _ in legs]
    numbers = sorted({n for *_, n in legs})
    parts = [{"id": 1, "call_id": 0, "info_id": 10, "role": 0, "is_inbound": False, "end_status": 0}]
    parties = [{"id": 10, "role": 0, "dn_type": 0, "dn": "1017", "caller_number": "1017",
                "display_name": "Op"}]
    for k, n in enumerate(numbers):
        parts.append({"id": 100 + k, "call_id": 0, "info_id": 200 + k, "role": 1, "is_inbound": False,
                      "end_status": 0})
        parties.append({"id": 200 + k, "role": 1, "dn_type": 13, "dn": "10000", "caller_number": n,
                        "display_name": None})
    index = {n: 100 + k for k, n in enumerate(numbers)}
    for seg, (_, _, _, n) in zip(segs, legs):
        seg["dst_part_id"] = index[n]
    return (frame(spark, "call_segments", segs), frame(spark, "call_participants", parts),
            frame(spark, "party_info", parties))
