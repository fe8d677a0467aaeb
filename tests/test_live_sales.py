"""Current sales from batches in any order. All rows are made up."""

import os
import random

from tests.rows import raw_frame
from tillstar.streaming.live_sales import current_sales, merge_sales, start_live_sales


def rows():
    out = []
    for i in range(90):
        out.append({"transaction_id": str(i % 30), "date": f"2023-01-{1 + i * 7 % 11:02d}" if i % 13 else "junk", "source_file": f"f{i % 4}",
                    "line_no": i, "order_status": f"s{i}", "email": "bad" if i % 5 == 0 else "a.b@example.test"})
    return out + out[:10] + [{"transaction_id": None, "source_file": "f", "line_no": 1}]


def accepted(all_rows):
    """Accepted sales by plain search over all rows."""
    best = {}
    for r in all_rows:
        if r["transaction_id"] is not None:
            version = (r["date"] != "junk", r["date"], r["source_file"], r["line_no"])
            if int(r["transaction_id"]) not in best or version > best[int(r["transaction_id"])][0]:
                best[int(r["transaction_id"])] = version, r
    return {k: r["order_status"] for k, (_, r) in best.items() if r["email"] != "bad"}


def test_batches_in_any_order_give_the_same_sales(spark, scratch):
    shuffled, path = rows(), os.path.join(scratch, "live")
    assert current_sales(spark, path) is None
    random.Random(3).shuffle(shuffled)
    cuts = [0, 5, 60, len(shuffled)]
    for low, high in [*zip(cuts, cuts[1:]), (5, 60)]:  # one batch comes twice
        merge_sales(raw_frame(spark, shuffled[low:high]), path, part_ids=8)
        if high == 60 and low == 5:
            partial = {r.transaction_id: r.order_status for r in current_sales(spark, path).collect()}
            assert partial == accepted(shuffled[:60]) or partial == accepted(shuffled)
    assert {r.transaction_id: r.order_status for r in current_sales(spark, path).collect()} == accepted(shuffled)


def test_stream_resumes_where_it_stopped(spark, scratch):
    folder, path, progress = (os.path.join(scratch, n) for n in ("in", "live", "progress"))
    everything = rows()
    for part in (everything[:40], everything[40:]):
        frame = raw_frame(spark, part)
        frame.coalesce(1).write.mode("append").parquet(folder)
        start_live_sales(spark.readStream.schema(frame.schema).parquet(folder), path, progress).awaitTermination()
    assert {r.transaction_id: r.order_status for r in current_sales(spark, path).collect()} == accepted(everything)
