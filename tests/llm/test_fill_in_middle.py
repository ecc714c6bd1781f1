"""Rearranged texts against a plain-Python version that cuts lists of units."""

import hashlib
import re

from sensorflow.llm import fill_in_middle
from tests.llm.rows import PROSE, TEXTS, documents

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_python(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = _sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, _sha(text), _sha(text)
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), _sha(output), _sha(text)


def test_matches_plain_python(spark):
    odd = ["a<P>b", "<", "ends with <P", "M> begins", "$1 \\2 {3}", "é日本 😀😀 x y\n\n", "\r\n\t a \x0b", PROSE + "  ", "line break\u0085x"]
    texts = [*TEXTS, *odd * 12]
    rows = fill_in_middle.rearranged_checksums(documents(spark, texts)).collect()
    found = {row["doc_id"]: tuple(row)[1:] for row in rows}
    assert len(rows) == len(texts) + 1
    assert found == {k: _plain_python(k, text) for k, text in [*enumerate(texts), (None, "no id")]}
    assert {row["form"] for row in rows} == {"plain", "spm", "psm"}


def test_very_long_texts_take_one_pass(spark):
    texts = ["word " * 300_000, " " * 2_000_000 + "x", "x" * 2_000_000] * 4
    for row in fill_in_middle.rearranged_checksums(documents(spark, texts).repartition(8)).where("doc_id is not null").collect():
        assert tuple(row)[1:] == _plain_python(row["doc_id"], texts[row["doc_id"]])


def test_empty_table_and_repeated_ids(spark):
    assert fill_in_middle.rearranged_checksums(documents(spark, [])).collect() == []
    docs = documents(spark, [PROSE])
    assert fill_in_middle.rearranged_checksums(docs.union(docs)).distinct().count() == 2
