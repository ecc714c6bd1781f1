"""Typed JSON reads against a plain-Python rendering of the rules, on generated values."""

import decimal
import json

from pyspark.sql import functions as F

from sensorflow.functions.json import json_double, json_int, json_long, json_string, parse_json_text

NUMBERS = ["0", "7", "-7", "12.5", "-12.5", "12.49", "0.5", "-0.5", "2.5E0", "1e2", "123456789012", "9223372036854775807",
           "99999999999999999999", "1e30", "3.000"]
TEXTS = ['"12"', '" 7 "', '"34.6"', '"-0.5"', '"x"', '""', '"1e2"']
OTHERS = ["null", '{"a":1}', "[1,2]"]


def _round_half_away(d: decimal.Decimal) -> int:
    return int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def _integer(token: str, bits: int):
    value = json.loads(token, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    if isinstance(value, str):
        try:
            value = decimal.Decimal(value.strip())
        except decimal.InvalidOperation:
            return None
    if not isinstance(value, decimal.Decimal):
        return None
    if abs(value) >= decimal.Decimal(10) ** 20:
        return None
    n = _round_half_away(value)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _double(token: str):
    value = json.loads(token)
    if isinstance(value, str):
        try:
            return float(value.strip()) if value.strip() else None
        except ValueError:
            return None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return None


def test_typed_reads_match_plain_python(spark):
    tokens = NUMBERS + TEXTS + OTHERS
    docs = [(f'{{"v":{t}}}', t) for t in tokens] + [('{"w":1}', None), ('{"v":', None)]
    df = spark.createDataFrame(docs, "doc string, token string")
    v = parse_json_text(F.col("doc"))
    got = df.select(
        "token",
        json_long(v, "$.v").alias("long"),
        json_int(v, "$.v").alias("int"),
        json_double(v, "$.v").alias("double"),
        json_string(v, "$.v").alias("string"),
    ).collect()
    for row in got:
        token = row["token"]
        if token is None:  # missing path or invalid document
            assert (row["long"], row["int"], row["double"], row["string"]) == (None, None, None, None)
            continue
        assert row["long"] == _integer(token, 64), token
        assert row["int"] == _integer(token, 32), token
        assert row["double"] == _double(token), token
        if token.startswith('"'):
            assert row["string"] == json.loads(token), token
        if token == "null":
            assert row["string"] is None
