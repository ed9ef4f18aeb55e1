"""Fill-in-the-middle texts against a plain restatement, and back to the texts that they were made from."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from segmentary.llm import infill

SCHEMA = "doc_id long, text string, key string, n int, form string, output string, draws int"
TEXTS = [None, "", "\n", "\n\n\n", "a", "a\nb", "a\nb\n", "über\n\n終わり\r\n😀", "has <P> in it\nand more", "<", "x<\n<P\nM>", " \n\t\n", "line\n" * 50_000,
         "one very long line " * 60_000, "a\nb"] + [f"first {i}\nsecond\n\nthird\nfourth {i}" for i in range(60)]


def plain_restatement(doc_id, text, rate=100, spm_rate=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text, text
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("rate, spm_rate", [(100, 50), (60, 0), (60, 100)])
def test_texts_are_cut_and_restored(spark, rate, spm_rate):
    rows = [(i if i != 5 else None, t, "k", 1, "f", "o", 2) for i, t in enumerate(TEXTS)]
    rows += rows[-3:]  # repeated rows
    done = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(2), rate=rate, spm_rate=spm_rate)
    got = done.withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted((plain_restatement(i, t, rate, spm_rate) for i, t, *_ in rows), key=order)


def test_other_marks_and_empty_table(spark):
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    done = infill.fill_in_middle(docs, marks=marks)
    back = done.select("doc_id", infill.restored(F.col("output"), F.col("form"), marks).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    for wrong in (("aba", "x", "y"), ("ab", "bc", "d"), ("", "x", "y"), ("x", "x", "y"), ("axb", "x", "y")):
        with pytest.raises(ValueError):
            infill.fill_in_middle(docs, marks=wrong)


def test_digests_over_a_folder(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = [(*r[:5], sha(r[5]), sha(r[6])) for r in (plain_restatement(*d) for d in docs)]
    assert sorted(map(tuple, infill.infill_digests(spark, odd).collect()), key=str) == sorted(expected, key=str)
