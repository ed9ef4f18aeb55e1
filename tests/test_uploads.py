"""Upload files with columns chosen by header, and customer ids that are text."""

import datetime as dt
import os
import random

import pytest

from segmentary.operators import scoring

PURCHASES = {"customer_id": "Member", "order_date_text": "Day, bought", "product_id": "Prod", "quantity": "Qty"}
CATALOGUE = {"product_id": "id", "product_name": "name", "product_price": "price"}


@pytest.fixture
def files(scratch):
    """Made-up upload files: columns in no usual order, quotes, commas and a line break inside a member's id."""
    purchases, catalogue = os.path.join(scratch, "purchases.csv"), os.path.join(scratch, "catalogue.csv")
    with open(purchases, "w", encoding="utf-8") as out:
        out.write('Note,Qty,"Day, bought",Prod,Member\n')
        out.write('x,2,05-02-2023,1,"CUSTOMER ""A"", 1"\n')
        out.write(',1,06-02-2023,1,"CUSTOMER\nB"\n')
        out.write(',1,31-02-2023,1,C\n,1,07-03-2023,9,C\n,3,07-03-2023,2,C\n,5,07-03-2023,2,NA\n')
    with open(catalogue, "w", encoding="utf-8") as out:
        out.write("price,name,id\n10.5,Tea,1\n2,Milk,2\n")
    return purchases, catalogue


def test_ties_follow_the_bytes_of_text_ids(spark):
    rand = random.Random(3)
    ids = {"".join(rand.choices("ab\u00e9\U0001f600", k=rand.randint(1, 20))) for _ in range(150)} | {"a" * 13, "a" * 14, "a" * 14 + "\0"}
    rows = [(i, 1, rand.randint(1, 3), 5.0) for i in ids]
    got = scoring.quartile_scores(spark.createDataFrame(rows, "customer_id string, recency int, frequency long, monetary double"), band_limit=9)
    scores = {r.customer_id: (r.r, r.f, r.m) for r in got.collect()}
    n, bins = len(rows), {}
    for at in (1, 2, 3):
        for k, row in enumerate(sorted(rows, key=lambda x: (x[at], x[0].encode())), 1):
            bins.setdefault(row[0], []).append(scoring.bin_of_rank(k, n))
    assert scores == {i: (5 - r, f, m) for i, (r, f, m) in bins.items()}
