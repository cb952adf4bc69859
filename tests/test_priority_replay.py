"""Priority edits against a plain replay of the inbox, one message at a time.

The replay reads the tables with pandas, parses each body with the standard
JSON module and applies the rules message by message, so it shares no code
with the Spark job.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from restock.plans import queries
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return int(v) if float(v).is_integer() else None
    try:
        return int(str(v).strip())
    except ValueError:
        return None


def _messages(folder: str, kinds: tuple[str, ...]) -> list[tuple[int, dict, object, str]]:
    inbox = pd.read_parquet(f"{folder}/inbox.parquet").drop_duplicates("msg_id")
    out = []
    for r in inbox[inbox["kind"].isin(kinds)].sort_values("msg_id").itertuples():
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        key = [_num(body.get(k)) for k in ("owner_id", "drug_id", "form_id")]
        if None in key:
            continue
        if r.kind == "priority" and _num(body.get("maker_id")) is None:
            continue
        if r.kind == "maker_use" and _num(body.get("in_use")) not in (0, 1):
            continue
        out.append((r.msg_id, r.kind, body, r.sent_at))
    return out


def replay(folder: str):
    rows = pd.read_parquet(f"{folder}/maker_priorities.parquet")
    prio = {}
    use = {}
    for r in rows.itertuples():
        k = (r.owner_id, r.drug_id, r.form_id, r.maker_id)
        prio[k] = None if pd.isna(r.priority) else int(r.priority)
        use[k] = None if pd.isna(r.in_use) else bool(r.in_use)
    log = []
    for msg_id, kind, body, sent_at in _messages(folder, ("priority", "maker_use")):
        product = tuple(_num(body.get(k)) for k in ("owner_id", "drug_id", "form_id"))
        makers = [k for k in prio if k[:3] == product]
        if kind == "priority":
            key = (*product, _num(body.get("maker_id")))
            if key not in prio:
                continue
            value = _num(body.get("priority"))
            if prio[key] == value:
                continue
            if value is not None and value > 0:
                for other in makers:
                    if other != key and prio[other] == value:
                        log.append((msg_id, *other, 2, value, None, sent_at))
                        prio[other] = None
            log.append((msg_id, *key, 2, prio[key], value, sent_at))
            prio[key] = value
        else:
            maker = _num(body.get("maker_id"))
            new = _num(body.get("in_use")) == 1
            for k in makers:
                if maker is None or k[3] == maker:
                    old = bool(use[k])
                    if old != new:
                        log.append((msg_id, *k, 1, int(old), int(new), sent_at))
                    use[k] = new
    return prio, use, log


@pytest.mark.parametrize("folder", FOLDERS)
def test_priority_edit_matches_replay(spark, folder):
    path = str(data_dir() / folder)
    prio, use, _ = replay(path)
    got = {
        (r.owner_id, r.drug_id, r.form_id, r.maker_id): (r.priority, r.in_use)
        for r in queries.priority_edit(spark, path).collect()
    }
    assert got == {k: (prio[k], use[k]) for k in prio}


@pytest.mark.parametrize("folder", FOLDERS)
def test_priority_set_matches_replay(spark, folder):
    path = str(data_dir() / folder)
    prio, _, _ = replay(path)
    got = {(r.owner_id, r.drug_id, r.form_id, r.maker_id): r.priority for r in queries.priority_set(spark, path).collect()}
    assert got == prio


@pytest.mark.parametrize("folder", FOLDERS)
def test_priority_log_search_matches_replay(spark, folder):
    path = str(data_dir() / folder)
    _, _, log = replay(path)
    skus = pd.read_parquet(f"{path}/skus.parquet")
    drugs = {
        (r.drug_id, r.form_id) for r in skus.itertuples() if "ro" in str(r.drug_name).lower()
    }
    makers = {r.maker_id for r in skus.itertuples() if r.maker_name is not None and "ro" in r.maker_name.lower()}
    lo, hi = dt.date(2024, 1, 5), dt.date(2024, 1, 10)
    want = sorted(
        (m, o, d, f, k, kind, old, new)
        for m, o, d, f, k, kind, old, new, at in log
        if lo <= pd.Timestamp(at).date() <= hi and ((d, f) in drugs or k in makers)
    )
    got = sorted(
        (r.msg_id, r.owner_id, r.drug_id, r.form_id, r.maker_id, r.kind, r.old_value, r.new_value)
        for r in queries.priority_log_search(spark, path).collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_log_matches_replay(spark, folder):
    path = str(data_dir() / folder)
    _, _, log = replay(path)
    want = sorted((m, o, d, f, k, kind, old, new) for m, o, d, f, k, kind, old, new, _ in log)
    got = sorted(
        (r.msg_id, r.owner_id, r.drug_id, r.form_id, r.maker_id, r.kind, r.old_value, r.new_value)
        for r in queries.priority_change_log(spark, path).collect()
    )
    assert got == want


def test_fold_streams_a_hot_product_in_small_batches(spark):
    """One product takes most edits; its rows reach the fold in batches of 7, from shuffled input."""
    import random

    from restock.operators.priorities import priority_fold

    rng = random.Random(7)
    stored = [(1, 1, 1, m, p) for m, p in ((10, 1), (11, 1), (12, None), (13, 2))] + [(1, 2, 1, 20, 1), (1, 2, 1, 21, 2)]
    edits = []
    for msg_id in rng.sample(range(1, 5000), 600):
        product, makers = ((1, 1, 1), (10, 11, 12, 13, 14)) if rng.random() < 0.9 else ((1, 2, 1), (20, 21))
        value = rng.choice([None, 0, 1, 2, 3])
        edits.append((msg_id, *product, rng.choice(makers), value, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=msg_id), "u"))
    rng.shuffle(edits)

    state = {r[:4]: r[4] for r in stored}
    want_log = []
    for msg_id, o, d, f, m, value, _, _ in sorted(edits):
        key = (o, d, f, m)
        if key not in state or state[key] == value:
            continue
        if value is not None and value > 0:
            for other in [k for k in state if k[:3] == key[:3] and k != key and state[k] == value]:
                want_log.append((msg_id, *other, value, None))
                state[other] = None
        want_log.append((msg_id, *key, state[key], value))
        state[key] = value

    rows = spark.createDataFrame(stored, "owner_id long, drug_id long, form_id long, maker_id long, priority int")
    inbox = spark.createDataFrame(
        edits,
        "msg_id long, owner_id long, drug_id long, form_id long, maker_id long, priority int, "
        "sent_at timestamp_ntz, user_name string",
    ).repartition(5)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = priority_fold(rows, inbox).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    got_rows = {(r.owner_id, r.drug_id, r.form_id, r.maker_id): r.new_value for r in out if r.rec == "row"}
    got_log = sorted(
        (r.msg_id, r.owner_id, r.drug_id, r.form_id, r.maker_id, r.old_value, r.new_value) for r in out if r.rec == "log"
    )
    assert got_rows == state
    assert got_log == sorted(want_log)
