"""Rearranges texts so that a model learns to fill in their middle from what stands before and after.

A text is counted in units: a word with the white space before it, or white space at the end.  Two cuts drawn from the document's id
part it into prefix, middle and suffix.  A regular expression made for each row, with a counted group for the prefix and one for the middle,
captures all three parts in one match, and the replacement puts them in their new order behind marks.  The groups are possessive: they
never go back, so texts of any length take one pass.

Defined results: a NULL text counts as empty, and a NULL id as an empty one.  Empty texts and those that hold a mark
themselves stay plain.  Documents with equal ids are cut by the same draws.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"
_SPACE = r"\x20\x09-\x0D"
UNIT = rf"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that the document's id decides."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Per document its units ``n``, the ``form`` and the ``output`` text.

    ``cut_percent`` of the texts are cut.  Of these, ``suffix_first_percent`` take the form ``spm`` (suffix, prefix, middle) and the others
    ``psm``; the rest stay ``plain``.
    """
    first, second, cut, order = _draws(F.col("doc_id"), seed)
    counted = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(UNIT)).cast("long").alias("n"),
        F.struct(first.alias("first"), second.alias("second"), cut.alias("cut"), order.alias("order")).alias("draws"),
    )
    plain = (F.col("n") == 0) | F.col("text").rlike(_ANY_MARK) | (F.col("draws.cut") % 100 >= cut_percent)
    form = F.when(plain, "plain").when(F.col("draws.order") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.col(f"draws.{name}") % (F.col("n") + 1) for name in ("first", "second")]
    start, end = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)", start, end - start)
    replacement = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    ready = counted.select("doc_id", "text", "n", form.alias("form"), pattern.alias("pattern"))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", F.col("pattern"), replacement))
    return ready.select("doc_id", "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text, as an array; NULL if it is plain."""
    split = F.split(output, _ANY_MARK, -1)
    return F.when(form == "spm", F.array(split[2], split[3], split[1])).when(form == "psm", F.array(split[1], split[3], split[2]))


def rearranged_checksums(docs: DataFrame) -> DataFrame:
    """Per document the form, the lengths of prefix and middle, and checksums of the output and of the text rebuilt from it."""
    made = fill_in_middle(docs).withColumn("parts", parts(F.col("output"), F.col("form")))
    restored = F.coalesce(F.array_join("parts", ""), F.col("output"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
        F.length(F.col("parts")[1]).cast("long").alias("middle_chars"),
        F.sha2(F.col("output"), 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
