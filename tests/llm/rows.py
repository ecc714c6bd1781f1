"""Small documents for the tests, all made up: copies, near copies, and odd rows."""

from pyspark.sql import types as T

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards pack twelve boxes of liquor jugs near the old stone bridge"

TEXTS = [
    PROSE,
    PROSE.replace(" ", "\n", 3).replace(" ", " \t", 1),
    PROSE,
    PROSE.upper(),
    "",
    None,
    " ",
    "42 -- !!",
    "short",
    "don't  stop\n\nnow <|endoftext|> 'll é日本 " * 3,
    PROSE * 40,
    "x" * 5000,
]


def documents(spark, texts=TEXTS, first=0):
    """Documents with ids from ``first``, one without id, and columns whose names the operators use themselves."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("digest", T.StringType()),
        T.StructField("shard", T.IntegerType()), T.StructField("fp", T.StringType()), T.StructField("part", T.StringType()),
    ])
    rows = [(first + k, text, "d", 1, "f", None) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *([(None, "no id", None, None, None, None)] if texts else [])], schema)
