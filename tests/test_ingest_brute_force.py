"""The ingest contract against a plain-Python rendering of the same rules, on generated messages."""

import datetime as dt
import decimal
import json
import random
import re

from sensorflow.operators import ingest as ig

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?")
EPOCH = dt.datetime(1970, 1, 1)


def parse_time(text):
    if re.fullmatch(r"[0-9]+", text):
        n = int(text)
        if n >= 2**63:
            return None
        if n < 31_536_000_000:
            return EPOCH + dt.timedelta(seconds=n)
        if n < 31_536_000_000_000:
            return EPOCH + dt.timedelta(milliseconds=n)
        if n < 31_536_000_000_000_000:
            return EPOCH + dt.timedelta(microseconds=n)
        return EPOCH + dt.timedelta(microseconds=n // 1000)
    if not ISO.fullmatch(text):
        return None
    t = re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", text).replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    elif not re.search(r"[+-][0-9]{2}:[0-9]{2}$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _no_constants(name):
    raise ValueError(name)


def expected(value: str | None):
    """(reject_reason, typed fields) by the contract's rules, in their order."""
    try:
        doc = json.loads(value, parse_float=decimal.Decimal, parse_constant=_no_constants) if value is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "not_json", None
    missing = object()
    get = {k: doc.get(k, missing) for k in ("device_id", "latitude", "longitude", "aqi", "temperature", "timestamp")}

    def number(x):
        return isinstance(x, (int, decimal.Decimal)) and not isinstance(x, bool)

    dev = get["device_id"]
    if not isinstance(dev, str) or len(dev) > 50:
        return "device_id", None
    if not number(get["latitude"]):
        return "latitude", None
    if not number(get["longitude"]):
        return "longitude", None
    aqi = get["aqi"]
    if aqi is not missing and aqi is not None and not (number(aqi) and aqi == int(aqi) and -2**31 <= aqi < 2**31):
        return "aqi", None
    temp = get["temperature"]
    if temp is not missing and temp is not None and not (number(temp) and abs(decimal.Decimal(temp)) < decimal.Decimal("999.995")):
        return "temperature", None
    ts = get["timestamp"]
    parsed = None
    if ts is not missing and ts is not None:
        parsed = parse_time(ts) if isinstance(ts, str) else None
        if parsed is None:
            return "timestamp", None
    rounded = None if temp in (missing, None) else decimal.Decimal(temp).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    when = AS_OF.replace(tzinfo=None) if ts is missing else parsed
    return None, (dev, float(get["latitude"]), float(get["longitude"]), None if aqi in (missing, None) else aqi, rounded, when)


def _messages(n, seed=3):
    # Made-up gateway payloads for the test, mixing valid readings with every kind of fault.
    rng = random.Random(seed)
    devices = ["device_000007", "DEVICE_000001", "capteur_été_" + "ü" * 38, "device_000002 ", "", "x" * 50, "x" * 51, None, 17]
    numbers = ["51.5", "-0.1234567", "1e2", "0", "-0", "12.0", '"51.5"', "null", "true", "99999999999999999999"]
    aqis = ["42", "-3", "12.6", '"12"', "null", "2147483648", "0", "1e1", "5.0", "1.5e1", "15e-1", "true", "150"]
    temps = ["21.555", "21.5", "-0.004", "999.994", "999.995", "-1000.0", "1234.5", '"20.1"', "null", "0.125", "-0.125"]
    times = ["2026-03-01T10:00:00Z", "2026-03-01 10:00:00", "2026-03-01T10:00:00.123456789-05:00", "now", "",
             "1774847619", "1774847619000", "2026-02-30T00:00:00Z", "12:30:00", " 2026-03-01T10:00:00Z", "2026-03-01T10:00:00+14:00"]
    out = []
    for i in range(n):
        if rng.random() < 0.05:
            out.append(rng.choice(['{"device_id":"d', "not json", "[]", "", None, '{"a":NaN}', "42"]))
            continue
        fields = []
        for key, pool in (("device_id", devices), ("latitude", numbers), ("longitude", numbers),
                          ("aqi", aqis), ("temperature", temps), ("timestamp", times)):
            if rng.random() < 0.04:
                continue
            # Mostly the first (ordinary) values, so that enough messages pass to check the typed fields.
            choice = pool[rng.randrange(3)] if rng.random() < 0.8 else rng.choice(pool)
            if key in ("device_id", "timestamp"):
                text = json.dumps(choice) if rng.random() < 0.9 else rng.choice(["null", "5"])
            else:
                text = choice
            fields.append(f'"{key}":{text}')
        out.append("{" + ",".join(fields) + "}")
    return out


def test_contract_matches_plain_python(spark):
    values = _messages(2000)
    rows = [(None, None if v is None else v.encode(), "iot-events", 0, i, dt.datetime(2026, 3, 1)) for i, v in enumerate(values)]
    got = {r["offset"]: r for r in ig.ingest_contract(spark.createDataFrame(rows, KAFKA), AS_OF).collect()}
    for i, value in enumerate(values):
        reason, fields = expected(value)
        row = got[i]
        assert row["reject_reason"] == reason, (value, row)
        if fields is not None:
            actual = (row["device_id"], row["latitude"], row["longitude"], row["aqi"], row["temperature"], row["timestamp"])
            assert actual == fields, (value, actual, fields)
