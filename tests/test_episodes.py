import random

import pytest
from pyspark.sql import functions as F
from vigil.plans import batch

SCHEMA = "tagName string, isAlarm boolean, dataTime long"


def walk(rows):
    """Episodes by going through each tag's moments one by one."""
    moments = {}
    for tag, alarm, time in rows:
        if time and alarm is not None:
            moments.setdefault(tag, {}).setdefault(time, []).append(alarm)
    found = set()
    for tag, times in moments.items():
        open_ = None
        for time in sorted(times):
            alarms = sum(times[time])
            if alarms:
                start, _, n = open_ or (time, None, 0)
                open_ = (start, time, n + alarms)
            elif open_:
                found.add((tag, open_[0], open_[1], time, open_[2]))
                open_ = None
        if open_:
            found.add((tag, open_[0], open_[1], None, open_[2]))
    return found


def test_no_alarm_is_lost_or_counted_twice(spark, sf001):
    alarms = batch.filter_alarms(spark, sf001).where("dataTime <> 0").count()
    assert batch.alarm_episodes(spark, sf001).agg(F.sum("alarms")).first()[0] == alarms
