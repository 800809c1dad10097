"""Sequential jobs checked against straightforward Python folds over the same rows."""

from eventlens.plans import amounts, orders
from tests.compare import assert_same_rows


def _fold_pairs(rows, within):
    """Plain walk: one waiting slot per order id, as the job describes it."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r["order_id"], []).append(r)
    out = []

    def emit(status, b=None, s=None):
        out.append((b["order_id"] if b else s["order_id"], status,
                    b["record_id"] if b else None, s["record_id"] if s else None,
                    b["ts"] if b else None, s["ts"] if s else None))

    def single(w, status):
        emit(status, w if w["side"] == "big" else None, w if w["side"] == "small" else None)

    for oid, rs in by_id.items():
        rs.sort(key=lambda r: (r["ts"], r["arrived_at"], r["record_id"]))
        slot = None
        for r in rs:
            if slot is not None and r["ts"] > slot["ts"] + within:
                single(slot, slot["side"] + "_only")
                slot = None
            if slot is None:
                slot = r
            elif slot["side"] != r["side"]:
                b, s = (slot, r) if slot["side"] == "big" else (r, slot)
                emit("matched", b, s)
                slot = None
            else:
                single(slot, "replaced")
                slot = r
        if slot is not None:
            single(slot, slot["side"] + "_only")
    return out


def test_pair_once_matches_fold(spark, sf001, odd):
    for folder in (sf001, odd):
        big, small = orders._sides(spark, folder)
        rows = [dict(r.asDict(), side="big") for r in big.select("order_id", "ts", "arrived_at", "record_id").collect()]
        rows += [dict(r.asDict(), side="small") for r in small.select("order_id", "ts", "arrived_at", "record_id").collect()]
        expected = _fold_pairs(rows, 60_000)
        got = orders.order_pair_once(spark, folder)
        cols = got.columns
        assert_same_rows(cols, [tuple(r) for r in got.collect()], cols, expected, "pair_once")
        assert len(expected) >= len(rows) // 2


def _fold_episodes(rows, horizon, threshold):
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r)
    out = []
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["ts"], r["line_id"]))
        cur = None
        for r in rs:
            if cur is not None and r["ts"] > cur[2] + horizon:
                out.append(tuple(cur))
                cur = None
            if cur is None:
                if r["amount"] < threshold:
                    cur = [key, r["line_id"], r["ts"], 1, r["amount"]]
            else:
                cur[3] += 1
                cur[4] += r["amount"]
        if cur is not None:
            out.append(tuple(cur))
    return out


def test_triggered_sums_match_fold(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [r.asDict() for r in amounts.amounts(spark, folder).select("key", "ts", "line_id", "amount").collect()]
        expected = _fold_episodes(rows, 120_000, 100.0)
        for block_ms in (86_400_000, 3_600_000, 120_000):
            got = amounts.triggered_amount_sum(spark, folder, block_ms=block_ms)
            cols = got.columns
            assert_same_rows(cols, [tuple(r) for r in got.collect()], cols, expected, "episodes")


def test_window_apply_matches_pandas(spark, sf001):
    from eventlens.plans import scores
    rows = scores.score_rows(spark, sf001).select("row_id", "class_name", "ts_ms", "student", "score").toPandas()
    rows["ws"] = rows["ts_ms"] // 3_600_000
    expected = set()
    for (cls, ws), g in rows.groupby(["class_name", "ws"]):
        g = g.sort_values(["score", "row_id"], ascending=[False, True])
        expected.add((cls, int(ws), len(g), float(g["score"].median()), g["student"].iloc[0], int(g["score"].iloc[0])))
    got = {(r["class_name"], int(r["window_start"].timestamp() // 3600) if r["window_start"].tzinfo else
            int((r["window_start"] - __import__("datetime").datetime(1970, 1, 1)).total_seconds() // 3600),
            r["rows"], r["median_score"], r["top_student"], r["top_score"])
           for r in scores.window_rows_apply(spark, sf001).collect()}
    assert got == expected
