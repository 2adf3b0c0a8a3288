import math
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(r):
    return tuple("~" if x is None else str(x) for x in r)


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)
