"""Which recurring lines go, on made-up documents that include odd ones."""

from segmentary.llm import templates


def test_short_lines_stay_until_many_documents_share_them(spark):
    code = "def f{}(x):\n  return 0;\n}}\nThank you."
    rows = [(i, code.format(chr(97 + i)), 1, "x") for i in range(9)]
    schema = "doc_id long, text string, line int, own string"
    few = templates.drop_recurring_lines(spark.createDataFrame(rows, schema)).collect()
    assert {r.doc_id: r.text for r in few} == {i: text for i, text, *_ in rows}
    rows += [(9, "Thank you.\nend", 1, "x")]
    many = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, schema)).collect()}
    assert many[0] == rows[0][1] and many[9] == "end" and "Thank you." not in many[5] and "return 0;" in many[5]


def test_very_long_repeated_and_missing_texts(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr")
    long = "\n".join(f"line {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} of a very long text" for i in range(15_000))
    rows = [(1, f"{long}\n{passage}"), (2, f"own\n{passage}"), (2, f"own\n{passage}"), (3, None), (4, ""), (None, passage), (5, "word " * 50_000 + "end")]
    got = sorted((str(r.doc_id), r.text) for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), similarity=1.0).collect() if r.text is not None)
    assert got == sorted([("1", rows[0][1]), ("2", "own"), ("2", "own"), ("4", ""), ("None", passage), ("5", rows[-1][1])])
