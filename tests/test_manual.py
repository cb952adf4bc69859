"""Manual orders on the stored snapshots and placed lines, against plain Python."""

from __future__ import annotations

import pytest
from restock.plans import queries
from restock.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_picks_and_lines(spark, size):
    folder = str(data_dir() / size)
    t = Tables(spark, folder)
    stored = {}
    for r in t.snapshots.collect():
        stored.setdefault(r.demand_id, []).append(r)
    bought = {(r.order_id, r.demand_id) for r in t.placed_lines.collect() if r.donor_id is None}
    picks, lines = {}, {}
    for m in sorted(queries._requests(spark, folder).collect(), key=lambda m: m.msg_id):
        snaps = [s for d in m.demand_ids for s in stored.get(d, [])]
        liked = {tuple(x) for s in snaps for x in s.recommended or [] if x and None not in x}
        fitting = [
            ((o.drug_id, o.form_id, o.supplier_id) not in liked, o.price is None, o.price or 0, o.offer_id, o.demand_id)
            for s in snaps for o in s.offers or []
            if o and None not in (o.offer_id, o.demand_id, o.offer_stock, o.min_qty, o.pack)
            and o.offer_stock >= m.qty >= o.min_qty and o.pack > 0 and m.qty % o.pack == 0
        ]
        if fitting:
            other, _, _, offer, demand = min(fitting)
            picks[m.msg_id] = (demand, offer, not other)
            if (m.order_id, demand) not in bought:
                bought.add((m.order_id, demand))
                lines[m.msg_id] = (m.order_id, demand, offer)
    assert {r.msg_id: (r.demand_id, r.offer_id, r.recommended) for r in queries.manual_order_pick(spark, folder).collect()} == picks
    assert {r.msg_id: (r.order_id, r.demand_id, r.offer_id) for r in queries.manual_order_apply(spark, folder).collect()} == lines
    assert any(p[2] for p in picks.values()) and 0 < len(lines) < len(picks)


def test_each_rejection_with_its_limit(spark):
    from restock.operators import manual as mo

    offer = "struct<offer_demand_id:long,offer_id:long,sku_id:long,drug_id:long,form_id:long,supplier_id:long,price:decimal(15,2),offer_stock:int,min_qty:int,pack:int>"
    snapshots = spark.createDataFrame(
        [(1, [(1, 7, 1, 1, 1, 1, None, 5, 2, 4), (1, 8, 1, 1, 1, 1, None, None, 3, 0)], []), (2, [], None),
         (3, [(3, 9, 1, 1, 1, 1, None, 6, 1, 4), (3, 10, 1, 1, 1, 1, None, 2, 1, 3)], None)],
        f"demand_id long, offers array<{offer}>, recommended array<struct<drug_id:long,form_id:long,supplier_id:long>>",
    )
    requests = spark.createDataFrame(
        [(1, 50, 7, [1]), (2, 50, 1, [1]), (3, 50, 2, [2]), (4, 50, 4, [1]), (5, 50, 4, [1]), (6, 50, 3, [3])],
        "msg_id long, order_id long, qty long, demand_ids array<long>",
    )
    got = mo.manual_order_results(requests, snapshots, spark.createDataFrame([], "order_id long, demand_id long"))
    found = {r.msg_id: (r.outcome, r.offer_id, r.rejections and [tuple(x) for x in r.rejections]) for r in got.collect()}
    assert found == {
        1: ("rejected", None, [(1, 5), (3, 4)]), 2: ("rejected", None, [(2, 2), (3, 4)]), 3: ("rejected", None, [(4, 0)]),
        4: ("added", 7, None), 5: ("already_bought", None, None), 6: ("rejected", None, []),
    }


def test_snapshot_text_reads_back(spark):
    from pyspark.sql import functions as F

    snapshots = Tables(spark, str(data_dir() / "odd")).snapshots
    texts = queries.snapshot_json(spark, str(data_dir() / "odd"))
    kinds = {f.name: f.dataType.simpleString() for f in snapshots.schema}
    schema = f"offers {kinds['offers'].replace('array<struct<', 'array<struct<')}, recommended_suppliers {kinds['recommended']}"
    back = texts.withColumn("b", F.from_json("body", schema)).select("demand_id", "b.*").collect()
    stored = {r.demand_id: r for r in snapshots.collect()}
    assert len(back) == len(stored) and any(r.offers for r in back)
    for r in back:
        own = stored[r.demand_id]
        assert len(r.offers) == len(set(r.offers)) and set(r.offers) == {o for o in own.offers or [] if o}
        assert set(r.recommended_suppliers) == {o for o in own.recommended or [] if o}
        prices = [(o.price is not None, o.price or 0) for o in r.offers]
        assert prices == sorted(prices)
    assert " " not in "".join(r.body for r in texts.collect())
