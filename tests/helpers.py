import collections
import datetime
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def multiset(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def table_rows(df):
    return multiset(df.collect())
